"""Approximate reports in bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.operators.common import distinct_by_hash, lower_address


def approx_daily_active_senders(transactions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct transactions and a HyperLogLog++ estimate of distinct
    senders (lower-cased) with the given relative standard deviation."""
    # With copies dropped first, a day has one sketch for each task instead of one for each row.
    txs = distinct_by_hash(transactions, ["block_timestamp", "from_address"])
    return txs.groupBy(utc_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct(lower_address("from_address"), relative_sd).alias("est_senders"),
    )


def approx_gas_price_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: transactions and gas price quantiles 0.5, 0.9 and 0.99 from a mergeable
    quantile summary with rank error at most 1/accuracy of the day's count."""
    txs = distinct_by_hash(transactions, ["block_timestamp", "gas_price"]).where(F.col("gas_price").isNotNull())
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy)
    return txs.groupBy(utc_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("_q")
    ).select("tx_date", "transactions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def _misra_gries(counters: dict, items: pd.Series, k: int) -> dict:
    """Fold a batch of items into a Misra-Gries summary of at most ``k`` counters."""
    for key, c in items.value_counts().items():
        counters[key] = counters.get(key, 0) + int(c)
    if len(counters) > k:
        cut = sorted(counters.values(), reverse=True)[k]
        counters = {key: c - cut for key, c in counters.items() if c > cut}
    return counters


def heavy_hitter_summaries(keys: DataFrame, column: str, k: int) -> DataFrame:
    """One Misra-Gries summary of ``k`` counters per partition, as ``(key, count)`` rows, plus
    one row with a NULL key holding the partition's row count.

    Each counter undercounts by at most (partition rows)/(k+1), so summed over partitions the
    estimate of a key is at most n/(k+1) below its true count and never above it.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counters = _misra_gries(counters, pdf[column], k)
        yield pd.DataFrame({"key": [*counters.keys(), None], "count": [*counters.values(), rows]},
                           columns=["key", "count"]).astype({"count": "int64"})

    return keys.select(column).mapInPandas(summarize, "key string, count long")


def approx_top_receivers(transactions: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Receivers (lower-cased) taking at least ``share`` of all transactions with a receiver,
    found with per-partition Misra-Gries summaries of ``counters`` counters.

    Estimates are at most n/(counters+1) below the true count. Reporting estimates of at least
    ``share - 1/(counters+1) - share/4`` of n (0.74% for the defaults) reports every address at
    or above ``share`` and none under half of it. The merged summaries hold at most
    ``counters`` rows per partition; the total row count travels with them as one extra row.
    """
    if 1.0 / (counters + 1) > share / 4:
        raise ValueError("counters must exceed 4/share so that estimates are within share/4 of n")
    txs = distinct_by_hash(transactions, ["to_address"]).where(F.col("to_address").isNotNull())
    keys = txs.select(lower_address("to_address").alias("to_address"))
    merged = heavy_hitter_summaries(keys, "to_address", counters).groupBy("key").agg(
        F.sum("count").alias("est_transactions")
    )
    total = merged.where(F.col("key").isNull()).select(F.lit(1).alias("_one"), F.col("est_transactions").alias("_n"))
    found = merged.where(F.col("key").isNotNull()).withColumn("_one", F.lit(1))
    floor = share - 1.0 / (counters + 1) - share / 4
    return found.join(F.broadcast(total), "_one").where(
        F.col("est_transactions") >= F.col("_n") * floor
    ).select(F.col("key").alias("to_address"), "est_transactions")
