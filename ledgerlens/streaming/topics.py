"""Topic transport: a Kafka cluster, or a folder of landed message files.

Both yield the Kafka record layout ``(key, value, topic, partition, offset, timestamp,
timestampType)``. The Kafka path needs the Spark Kafka connector on the classpath; the file
path reads Parquet files of that layout (for example files landed by a connector that
archives a topic), one micro-batch taking a bounded number of files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import MESSAGE_SCHEMA


@dataclass
class TopicSource:
    """Where messages come from.

    ``format`` is ``"kafka"`` (``options`` carries ``kafka.bootstrap.servers`` and any other
    consumer settings) or ``"files"`` (``path`` is a folder of Parquet message files).
    """

    format: str = "kafka"
    path: str | None = None
    options: dict = field(default_factory=dict)


def kafka_read_options(
    options: dict[str, str], topics: list[str], starting_offsets: str = "earliest", max_messages_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka reader for ``topics``.

    ``options`` names the brokers in ``kafka.bootstrap.servers`` and may hold any other setting of
    the reader or, behind ``kafka.``, of the consumer; it can't change what the arguments set.
    """
    own = {"subscribe": ",".join(topics), "startingOffsets": starting_offsets}
    if max_messages_per_trigger:
        own["maxOffsetsPerTrigger"] = str(max_messages_per_trigger)
    return _with_brokers(options) | own


def kafka_write_options(options: dict[str, str], acks: str = "all") -> dict[str, str]:
    """Options of Spark's Kafka writer; a message counts as sent once ``acks`` replicas have it."""
    if acks not in ("all", "-1", "0", "1"):
        raise ValueError(f"acks must be all, -1, 0 or 1, not {acks!r}")
    return _with_brokers(options) | {"kafka.acks": acks}


def _with_brokers(options: dict[str, str]) -> dict[str, str]:
    if not options.get("kafka.bootstrap.servers"):
        raise ValueError("name the brokers in the option kafka.bootstrap.servers")
    return dict(options)


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    topics: list[str],
    max_messages_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the messages of ``topics``.

    For Kafka, ``max_messages_per_trigger`` caps every micro-batch (``maxOffsetsPerTrigger``)
    and ``starting_offsets`` applies to a first run; a restart resumes from the checkpoint.
    For files, each micro-batch takes at most ``max_files_per_trigger`` files; the cap in
    messages holds when files were landed with at most that many messages each.
    """
    if source.format == "kafka":
        settings = kafka_read_options(source.options, topics, starting_offsets, max_messages_per_trigger)
        return spark.readStream.format("kafka").options(**settings).load()
    if source.format == "files":
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(source.path).where(F.col("topic").isin(*topics))
    raise ValueError(f"unknown topic source format: {source.format!r}")


def land_messages(messages: DataFrame, path: str, max_messages_per_file: int | None = None) -> None:
    """Append messages (Kafka record layout) to a file topic folder.

    Each file is sorted by broker time, partition and offset, and holds at most
    ``max_messages_per_file`` messages when given.
    """
    writer = messages.select(*MESSAGE_SCHEMA.fieldNames()).sortWithinPartitions(
        "timestamp", "partition", "offset"
    ).write.mode("append")
    if max_messages_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_messages_per_file))
    writer.parquet(path)


def publish(messages: DataFrame, target: TopicSource, acks: str = "all") -> None:
    """Send ``(topic, key, value)`` text messages from the executors.

    Kafka delivery waits for ``acks`` (all in-sync replicas by default). For a file topic,
    every message is stamped with its Spark partition, a per-partition increasing offset and
    the send time.
    """
    if target.format == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**kafka_write_options(target.options, acks)).save()
        return
    stamped = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    stamped.write.mode("append").parquet(target.path)


def read_topic_batch(spark: SparkSession, source: TopicSource, topics: list[str]) -> DataFrame:
    """Everything a file topic holds, as a batch DataFrame."""
    if source.format != "files":
        raise ValueError("batch reads are implemented for file topics")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source.path).where(F.col("topic").isin(*topics))
