"""Stream ingest: decode topic messages and append their rows to stored tables.

Each topic runs as its own streaming query with its own checkpoint, so a restart resumes from
the consumed offsets and never skips or repeats a committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.messages import decode_topic

# The micro-batch interval of the ingest jobs.
DEFAULT_TRIGGER = {"processingTime": "2 seconds"}


def start_ingest(
    stream: DataFrame,
    kind: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start decoding ``kind``'s topic from ``stream``, handing each micro-batch to ``write_batch``.

    Key, partition, offset and broker time are not kept: stored rows are the typed columns.
    """
    decoded = decode_topic(stream, kind)
    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available in every query, then stop them all.

    If one query fails, the others are stopped too and the failure is raised.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        stop_all(queries)
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_until_failure(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block while the queries run; when any of them ends with an error, stop all and raise.

    ``awaitAnyTermination`` raises the error of a failed query; the ``finally`` clause then
    stops the other one, so a failed stream never goes unnoticed behind a healthy one.
    """
    try:
        while any(q.isActive for q in queries):
            try:
                spark.streams.awaitAnyTermination()
            finally:
                spark.streams.resetTerminated()
    finally:
        stop_all(queries)
