"""Live dashboard tables and stream monitors, kept current as messages arrive.

The aggregates keep their state in the checkpoint (state store) and rewrite a snapshot of the
full result at every micro-batch. No watermark is set on block time: backfilled and late
blocks arrive out of order, and none may be dropped for lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.operators.common import top_k
from ledgerlens.sources.messages import decode_topic

MESSAGE_META = ["topic", "partition", "offset", "broker_time"]


def _decode_with_meta(messages: DataFrame, kind: str) -> DataFrame:
    """Decoded rows of ``kind`` carrying topic, partition, offset and ``broker_time``."""
    return decode_topic(messages.withColumnRenamed("timestamp", "broker_time"), kind, keep=MESSAGE_META)


def live_daily_partials(stream: DataFrame) -> DataFrame:
    """Streaming daily partial sums of the transaction topic (every message counted)."""
    return reports.daily_partials(decode_topic(stream, "transaction"))


def live_block_metrics(stream: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Streaming block metrics per bucket; repeated deliveries of one block hash count once.

    The de-duplication state holds one entry per block hash; competing sibling blocks have
    their own hashes and count as blocks of their own.
    """
    blocks = (
        decode_topic(stream, "block")
        .where(F.col("hash").isNotNull() & F.col("timestamp").isNotNull())
        .select("hash", "timestamp", "transaction_count", "gas_used", "gas_limit", "size",
                "difficulty", "base_fee_per_gas")
        .dropDuplicates(["hash"])
    )
    return reports.aggregate_block_metrics(blocks, bucket)


def live_miner_counts(stream: DataFrame, as_of: dt.date | str | None, days: int = 30) -> DataFrame:
    """Streaming block counts per producer inside the trailing window (every message counted)."""
    blocks = decode_topic(stream, "block")
    return reports.recent_blocks(blocks, as_of, days).groupBy("miner").agg(
        F.count("miner").alias("total_block_reward")
    )


def rank_miners(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of the producer counts, ties by miner ascending with NULL last."""
    return top_k(counts, k, F.col("total_block_reward").desc(), F.col("miner").asc_nulls_last())


def _event_time(kind: str) -> Column:
    return F.col("block_timestamp" if kind == "transaction" else "timestamp")


def decoded_with_event_time(messages: DataFrame) -> DataFrame:
    """Messages of both topics with ``event_time`` (block time) and ``broker_time``; messages
    without an event time are left out."""
    parts = []
    for kind in ("transaction", "block"):
        d = _decode_with_meta(messages, kind)
        parts.append(d.select("topic", "partition", "offset",
                              _event_time(kind).alias("event_time"), "broker_time"))
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("event_time").isNotNull())


def late_messages(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages that reached the broker more than the threshold after their block time."""
    delay_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    d = decoded_with_event_time(messages).withColumn("_delay_us", delay_us)
    return d.where(F.col("_delay_us") > threshold_seconds * 1_000_000).select(
        "topic", "partition", "offset", "event_time", "broker_time",
        F.floor(F.col("_delay_us") / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def stream_lag_by_hour(messages: DataFrame) -> DataFrame:
    """Per topic and hour of arrival: messages, mean and largest delay behind block time."""
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1e6)
    d = decoded_with_event_time(messages).withColumn("_delay", delay)
    return d.groupBy("topic", F.window("broker_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("_delay").alias("mean_delay_seconds"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def competing_block_state(messages: DataFrame) -> DataFrame:
    """Per height: the distinct hashes seen and the hash of the latest message."""
    d = _decode_with_meta(messages, "block").where(
        F.col("number").isNotNull() & F.col("hash").isNotNull()
    )
    return d.groupBy("number").agg(
        F.collect_set("hash").alias("_hashes"),
        F.max_by("hash", F.struct("broker_time", "partition", "offset")).alias("winner"),
    )


def finish_competing_blocks(state: DataFrame) -> DataFrame:
    """Heights with at least two distinct hashes: count, sorted hash list and winner."""
    return state.where(F.size("_hashes") >= 2).select(
        "number",
        F.size("_hashes").cast("bigint").alias("hashes"),
        F.sort_array("_hashes").alias("hash_list"),
        "winner",
    )


def competing_blocks(messages: DataFrame) -> DataFrame:
    """Block heights that the block topic carried with more than one distinct hash."""
    return finish_competing_blocks(competing_block_state(messages))


def decoded_transactions_with_meta(messages: DataFrame) -> DataFrame:
    """Decoded transaction messages with hash and block time, keeping broker time, partition
    and offset to order deliveries."""
    return _decode_with_meta(messages, "transaction").where(
        F.col("hash").isNotNull() & F.col("block_timestamp").isNotNull()
    ).select("hash", "block_timestamp", "gas_price", "broker_time", "partition", "offset")


def latest_transactions(decoded: DataFrame) -> DataFrame:
    """One row per transaction hash from its latest message (broker time, partition, offset)."""
    latest = decoded.groupBy("hash").agg(
        F.max_by(F.struct("block_timestamp", "gas_price"), F.struct("broker_time", "partition", "offset")).alias("r")
    )
    return latest.select("hash", "r.block_timestamp", "r.gas_price")


def sliding_gas_price(latest: DataFrame, length: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Gas price level per sliding window of block time over one row per transaction."""
    w = F.window("block_timestamp", length, slide)
    return latest.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg(F.col("gas_price").cast("double")).alias("avg_gas_price"),
        F.max("gas_price").alias("max_gas_price"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "transactions", "avg_gas_price", "max_gas_price")


def hourly_gas_price_sliding(messages: DataFrame) -> DataFrame:
    """Sliding one-hour gas price windows every ten minutes, each hash once (latest message)."""
    return sliding_gas_price(latest_transactions(decoded_transactions_with_meta(messages)))


def payload_digest() -> Column:
    """What stands for a message's payload when deliveries are compared; NULL for a NULL payload."""
    return F.sha2(F.col("value"), 256)


def repeated_deliveries_marked(messages: DataFrame, horizon_seconds: int = 600, digest: Column | None = None) -> DataFrame:
    """Messages with ``_repeat``: an earlier message (broker time, partition, offset) of the same
    topic, key and payload arrived at most the horizon before it. NULL payloads never repeat.

    The window is keyed by (topic, key, payload digest): a group holds the deliveries of one
    message, a handful of rows.
    """
    digest = payload_digest() if digest is None else digest
    w = Window.partitionBy("topic", "key", digest).orderBy("timestamp", "partition", "offset")
    prev = F.lag("timestamp").over(w)
    gap = F.unix_micros("timestamp") - F.unix_micros(prev)
    repeat = digest.isNotNull() & prev.isNotNull() & (gap <= horizon_seconds * 1_000_000)
    return messages.withColumn("_repeat", F.coalesce(repeat, F.lit(False)))


def dedupe_deliveries(messages: DataFrame, horizon_seconds: int = 600) -> DataFrame:
    """Messages that are not repeated deliveries within the horizon (batch form)."""
    return repeated_deliveries_marked(messages, horizon_seconds).where(~F.col("_repeat")).select(
        "topic", "partition", "offset", "key", "value"
    )


# Reference SQL (DuckDB) over view topic_messages, used by the tests.

def _sql_sources():
    from ledgerlens.sources.messages import decoded_topic_sql
    return decoded_topic_sql("transaction"), decoded_topic_sql("block")


def _event_times_sql() -> str:
    tx, blocks = _sql_sources()
    return f"""(
SELECT topic, "partition", "offset", block_timestamp AS event_time, broker_time FROM {tx}
UNION ALL
SELECT topic, "partition", "offset", "timestamp", broker_time FROM {blocks})"""


def live_transaction_stats_sql() -> str:
    return reports.daily_transaction_stats_sql(_sql_sources()[0])


def live_block_metrics_sql() -> str:
    blocks = _sql_sources()[1]
    return reports.block_metrics_sql(f'(SELECT * FROM {blocks} WHERE hash IS NOT NULL AND "timestamp" IS NOT NULL)')


def live_top_miners_sql(as_of: str = "2021-09-29") -> str:
    return reports.top_miners_sql(as_of, 30, 10, _sql_sources()[1])


def late_messages_sql(threshold_seconds: int = 3600) -> str:
    return f"""
SELECT topic, "partition", "offset", event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) // 1000000 AS delay_seconds
FROM {_event_times_sql()}
WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > {threshold_seconds * 1_000_000}
"""


def stream_lag_by_hour_sql() -> str:
    return f"""
SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', broker_time))) AS hour_start,
       COUNT(*) AS messages,
       AVG((epoch_us(broker_time) - epoch_us(event_time)) / 1e6) AS mean_delay_seconds,
       MAX((epoch_us(broker_time) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM {_event_times_sql()} WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def competing_blocks_sql() -> str:
    return f"""
SELECT number, COUNT(DISTINCT hash) AS hashes, list_sort(list(DISTINCT hash)) AS hash_list,
       first(hash ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS winner
FROM {_sql_sources()[1]} WHERE number IS NOT NULL AND hash IS NOT NULL
GROUP BY number HAVING COUNT(DISTINCT hash) >= 2
"""


def hourly_gas_price_sliding_sql() -> str:
    return f"""
WITH l AS (
  SELECT hash,
         first(block_timestamp ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS bt,
         first(gas_price ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS gp
  FROM {_sql_sources()[0]} WHERE hash IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY hash),
x AS (SELECT gp, (epoch_us(bt) // 600000000 - unnest([0, 1, 2, 3, 4, 5])) * 600000000 AS ws FROM l)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp(ws // 1000000 + 3600) AS window_end,
       COUNT(*) AS transactions, AVG(CAST(gp AS DOUBLE)) AS avg_gas_price, MAX(gp) AS max_gas_price
FROM x GROUP BY ws
"""


STREAM_DEDUPE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", key, value FROM (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, key, value
                                   ORDER BY "timestamp", "partition", "offset") AS prev
  FROM topic_messages)
WHERE value IS NULL OR prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 600000000
"""

STREAM_INGEST_SQL = """
SELECT 'transactions_stream' AS table_name, COUNT(*) AS rows_stored FROM topic_messages WHERE topic = 'eth_transactions'
UNION ALL
SELECT 'blocks_stream', COUNT(*) FROM topic_messages WHERE topic = 'eth_blocks'
"""
