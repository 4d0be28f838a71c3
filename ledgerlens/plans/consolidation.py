"""Job that builds one clean transaction table for the whole period from all its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.consolidate import consolidate
from ledgerlens.schemas import TRANSACTION_COLUMNS, TRANSACTION_TOPIC
from ledgerlens.session import ensure_utc, run_folder
from ledgerlens.sources.csv_export import parse_lines
from ledgerlens.sources.messages import tag_messages
from ledgerlens.sources.tables import read_export_lines, read_messages, read_transactions
from ledgerlens.sources.versions import VersionedTable

#: The tables that a run stores: the transactions, and what was refused.
TRANSACTIONS, BAD_LINES, BAD_MESSAGES = "transactions", "malformed_lines", "rejected_messages"


def consolidate_sources(
    exported: DataFrame, lines: DataFrame, messages: DataFrame, target: str, version: str = "current",
) -> DataFrame:
    """Store one transaction table from typed rows, CSV shard lines and topic messages below ``target``.

    Malformed lines and rejected messages are stored beside it, each with its reason. Lines and
    payloads are parsed once, into a fresh folder. All three tables are versioned: readers see the
    earlier version until a run has finished, and a rerun on the same sources changes no row.
    """
    spark = exported.sparkSession
    work = run_folder(spark, "consolidate")
    parse_lines(lines, "transaction").write.parquet(f"{work}/lines")
    parsed = spark.read.parquet(f"{work}/lines")
    tagged = tag_messages(messages.where(F.col("topic") == TRANSACTION_TOPIC), keep=["timestamp"])
    tagged.drop("block").write.parquet(f"{work}/messages")
    tagged = spark.read.parquet(f"{work}/messages")

    VersionedTable(f"{target}/{BAD_LINES}").commit(
        parsed.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"), version)
    VersionedTable(f"{target}/{BAD_MESSAGES}").commit(
        tagged.where("reason IS NOT NULL").select("topic", "partition", "offset", "key", "reason"), version)
    accepted = tagged.where("reason IS NULL").select(F.col("timestamp").alias("broker_time"), "partition", "offset", "transaction.*")
    result = VersionedTable(f"{target}/{TRANSACTIONS}")
    result.commit(consolidate(exported, parsed.where("reason IS NULL"), accepted), version)
    return result.read(spark).select(*TRANSACTION_COLUMNS)


def consolidate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction of the typed export, the CSV shards and the message topic."""
    ensure_utc(spark)
    target = run_folder(spark, "consolidate_transactions")
    return consolidate_sources(read_transactions(spark, folder), read_export_lines(spark, folder), read_messages(spark, folder), target)
