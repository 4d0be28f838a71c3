"""Data-quality checks: row shape rules, de-duplication and consistency between tables.

Sequence checks (missing heights, nonce gaps, sessions) split every key into bounded ranges
(height or nonce buckets, hour buckets of time) and stitch the ranges back together from a
small per-range summary, so a sender holding a large share of all rows never lands in a
single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.formats import is_address, is_hash
from ledgerlens.schemas import BLOCK_REQUIRED, TRANSACTION_REQUIRED

# Heights or nonces per range when detecting gaps.
RANGE_SIZE = 1 << 16


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any_negative(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def transaction_rule() -> Column:
    """The first shape rule a transaction row breaks, or NULL when it passes all of them."""
    def bad_optional_address(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_address(c)

    return _first_rule([
        ("required", _any_null(TRANSACTION_REQUIRED)),
        ("hash_format", ~is_hash("hash") | ~is_hash("block_hash")),
        ("address_format", ~is_address("from_address") | bad_optional_address("to_address")
         | bad_optional_address("receipt_contract_address")),
        ("status", F.col("receipt_status").isNotNull() & ~F.col("receipt_status").isin(0, 1)),
        ("negative", _any_negative(["value", "gas", "gas_price", "receipt_gas_used"])),
        ("gas_exceeded", F.col("receipt_gas_used") > F.col("gas")),
    ])


def block_rule() -> Column:
    """The first shape rule a block row breaks, or NULL when it passes all of them."""
    return _first_rule([
        ("required", _any_null(BLOCK_REQUIRED)),
        ("hash_format", ~is_hash("hash") | (F.col("parent_hash").isNotNull() & ~is_hash("parent_hash"))),
        ("address_format", F.col("miner").isNotNull() & ~is_address("miner")),
        ("negative", _any_negative(["number", "size", "gas_limit", "gas_used", "transaction_count",
                                    "base_fee_per_gas"])),
        ("gas_exceeded", F.col("gas_used") > F.col("gas_limit")),
    ])


def classify(df: DataFrame, rule: Column) -> DataFrame:
    """``df`` with a ``rule`` column: the first broken rule, NULL for valid rows."""
    return df.withColumn("rule", rule)


def validate_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into (valid rows, failing rows as ``hash, block_number, rule``)."""
    c = classify(transactions, transaction_rule())
    valid = c.where(F.col("rule").isNull()).drop("rule")
    failing = c.where(F.col("rule").isNotNull()).select("hash", "block_number", "rule")
    return valid, failing


def validate_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split blocks into (valid rows, failing rows as ``hash, number, rule``)."""
    c = classify(blocks, block_rule())
    valid = c.where(F.col("rule").isNull()).drop("rule")
    failing = c.where(F.col("rule").isNotNull()).select("hash", "number", "rule")
    return valid, failing


def dedupe_by_hash(df: DataFrame, *within: str) -> DataFrame:
    """One row per hash (exact text); copies sharing a hash are identical rows.

    ``within`` names columns that follow from the hash, where the rows are dealt by these.
    """
    return df.dropDuplicates([*within, "hash"])


def _bucketed(col: str, size: int) -> Column:
    return F.floor(F.col(col) / F.lit(size)).cast("bigint")


def block_gaps(blocks: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Maximal runs of heights missing between the lowest and highest stored height.

    Heights are split into ranges of ``range_size``; gaps inside a range come from a window
    per range, gaps across ranges from a one-row-per-range summary.
    """
    nums = (
        blocks.select("number").where(F.col("number").isNotNull())
        .withColumn("_r", _bucketed("number", range_size))
        .repartition("_r")
        .dropDuplicates(["_r", "number"])
    )
    within = (
        nums.withColumn("_prev", F.lag("number").over(Window.partitionBy("_r").orderBy("number")))
        .where(F.col("number") - F.col("_prev") > 1)
        .select((F.col("_prev") + 1).alias("gap_start"), (F.col("number") - 1).alias("gap_end"))
    )
    ranges = nums.groupBy("_r").agg(F.min("number").alias("lo"), F.max("number").alias("hi"))
    across = (
        ranges.withColumn("_prev_hi", F.lag("hi").over(Window.orderBy("_r")))
        .where(F.col("lo") - F.col("_prev_hi") > 1)
        .select((F.col("_prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    gaps = within.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def nonce_gaps(transactions: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """Per sender (exact text): runs of missing nonces between the nonces present."""
    nonces = (
        transactions.select("from_address", "nonce").where(F.col("nonce").isNotNull())
        .withColumn("_r", _bucketed("nonce", range_size))
        .repartition("from_address", "_r")
        .dropDuplicates(["from_address", "_r", "nonce"])
    )
    w = Window.partitionBy("from_address", "_r").orderBy("nonce")
    within = (
        nonces.withColumn("after_nonce", F.lag("nonce").over(w))
        .where(F.col("nonce") - F.col("after_nonce") > 1)
        .select("from_address", "after_nonce", F.col("nonce").alias("next_nonce"))
    )
    ranges = nonces.groupBy("from_address", "_r").agg(F.min("nonce").alias("lo"), F.max("nonce").alias("hi"))
    across = (
        ranges.withColumn("after_nonce", F.lag("hi").over(Window.partitionBy("from_address").orderBy("_r")))
        .where(F.col("lo") - F.col("after_nonce") > 1)
        .select("from_address", "after_nonce", F.col("lo").alias("next_nonce"))
    )
    gaps = within.unionByName(across)
    return gaps.withColumn("missing", F.col("next_nonce") - F.col("after_nonce") - 1)


def sender_sessions(transactions: DataFrame, gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """Per sender (exact text): sessions of transactions with no pause longer than the gap.

    Sessions are first cut inside (sender, time bucket) groups, then partial sessions that
    touch across bucket borders are merged in a second, much smaller pass.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    t = (
        transactions.select("hash", "from_address", "block_timestamp")
        .withColumn("_b", F.date_trunc(bucket, "block_timestamp"))
        .repartition("from_address", "_b")
        .dropDuplicates(["from_address", "_b", "hash"])
        .withColumn("_us", F.unix_micros("block_timestamp"))
    )
    w = Window.partitionBy("from_address", "_b").orderBy("_us")
    new = F.when(F.lag("_us").over(w).isNull() | (F.col("_us") - F.lag("_us").over(w) > gap), 1).otherwise(0)
    cut = t.withColumn("_new", new).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    partial = cut.groupBy("from_address", "_b", "_sid").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    w2 = Window.partitionBy("from_address").orderBy("_s")
    prev_end = F.lag("_e").over(w2)
    new2 = F.when(prev_end.isNull() | (F.col("_s") - prev_end > gap), 1).otherwise(0)
    merged = partial.withColumn("_new", new2).withColumn(
        "_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    return merged.groupBy("from_address", "_sid").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("_n").cast("bigint").alias("transactions"),
    ).drop("_sid")


def _per_block_transactions(transactions: DataFrame, columns: list[str]) -> DataFrame:
    """Transactions, each hash once, hash-partitioned by ``block_hash``.

    A block holds a bounded number of transactions (its gas limit caps them), so grouping or
    windowing per block never meets an oversized group; de-duplicating inside that same
    partitioning costs no second shuffle.
    """
    keep = list(dict.fromkeys(["hash", "block_hash", *columns]))
    return transactions.select(*keep).repartition("block_hash").dropDuplicates(["block_hash", "hash"])


def cumulative_gas_check(transactions: DataFrame) -> DataFrame:
    """Each transaction's cumulative gas against the running gas total of its block."""
    t = _per_block_transactions(
        transactions, ["transaction_index", "receipt_cumulative_gas_used", "receipt_gas_used"]
    )
    w = Window.partitionBy("block_hash").orderBy("transaction_index").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    complete = F.count("receipt_gas_used").over(w) == F.count(F.lit(1)).over(w)
    expected = F.when(complete, F.sum("receipt_gas_used").over(w)).cast("bigint")
    out = t.withColumn("expected_cumulative", expected)
    return out.select(
        "hash", "block_hash", "transaction_index", "receipt_cumulative_gas_used", "expected_cumulative",
        F.coalesce(F.col("receipt_cumulative_gas_used") == F.col("expected_cumulative"), F.lit(False)).alias("matches"),
    )


def block_tx_count_check(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per block: header transaction count and gas used against the stored transactions."""
    per_block = _per_block_transactions(transactions, ["receipt_gas_used"]).groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("receipt_gas_used").alias("_gas")
    )
    blk = blocks.select("number", "hash", "transaction_count", "gas_used").dropDuplicates(["hash"])
    j = blk.join(per_block, blk.hash == per_block.block_hash, "left")
    tx_rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    tx_gas = F.coalesce(F.col("_gas"), F.lit(0)).cast("bigint")
    out = j.select("number", "hash", "transaction_count", "gas_used",
                   tx_rows.alias("tx_rows"), tx_gas.alias("tx_gas_used"))
    ok = (F.col("transaction_count") == F.col("tx_rows")) & (F.col("gas_used") == F.col("tx_gas_used"))
    return out.withColumn("matches", F.coalesce(ok, F.lit(False)))


def tx_block_consistency(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions whose block reference disagrees with the stored blocks.

    Issues, first that applies: ``no_block`` (no block at that height), ``hash_mismatch`` (no
    block at that height has that hash), ``time_mismatch`` (that block has another time).
    Transactions are joined to block rows by height, then reduced per transaction inside the
    join's partitioning, which also folds export copies.
    """
    t = transactions.select("hash", "block_number", "block_hash", "block_timestamp")
    b = blocks.select(
        F.col("number").alias("_n"), F.col("hash").alias("_bh"), F.col("timestamp").alias("_bt")
    ).where(F.col("_n").isNotNull())
    j = t.join(b, t.block_number == b._n, "left")
    same_hash = F.coalesce(F.col("_bh") == F.col("block_hash"), F.lit(False))
    per = j.groupBy("block_number", "hash", "block_hash", "block_timestamp").agg(
        F.max(F.col("_n").isNotNull()).alias("_has_height"),
        F.max(same_hash).alias("_has_hash"),
        F.max(same_hash & ~F.col("_bt").eqNullSafe(F.col("block_timestamp"))).alias("_other_time"),
    )
    issue = (
        F.when(~F.col("_has_height"), "no_block")
        .when(~F.col("_has_hash"), "hash_mismatch")
        .when(F.col("_other_time"), "time_mismatch")
    )
    return per.select("hash", "block_number", "block_hash", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


# Reference SQL (DuckDB) over views tx_export and block_export, used by the tests.

VALIDATE_TRANSACTIONS_SQL = r"""
SELECT hash, block_number, CASE
  WHEN hash IS NULL OR nonce IS NULL OR transaction_index IS NULL OR from_address IS NULL
       OR block_timestamp IS NULL OR block_number IS NULL OR block_hash IS NULL THEN 'required'
  WHEN NOT regexp_full_match(hash, '0x[0-9a-fA-F]{64}') OR NOT regexp_full_match(block_hash, '0x[0-9a-fA-F]{64}') THEN 'hash_format'
  WHEN NOT regexp_full_match(from_address, '0x[0-9a-fA-F]{40}')
       OR (to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-fA-F]{40}'))
       OR (receipt_contract_address IS NOT NULL AND NOT regexp_full_match(receipt_contract_address, '0x[0-9a-fA-F]{40}')) THEN 'address_format'
  WHEN receipt_status IS NOT NULL AND receipt_status NOT IN (0, 1) THEN 'status'
  WHEN coalesce(value < 0, false) OR coalesce(gas < 0, false) OR coalesce(gas_price < 0, false)
       OR coalesce(receipt_gas_used < 0, false) THEN 'negative'
  WHEN coalesce(receipt_gas_used > gas, false) THEN 'gas_exceeded' END AS rule
FROM tx_export WHERE rule IS NOT NULL
"""

VALIDATE_BLOCKS_SQL = r"""
SELECT hash, number, CASE
  WHEN "timestamp" IS NULL OR number IS NULL OR hash IS NULL OR nonce IS NULL THEN 'required'
  WHEN NOT regexp_full_match(hash, '0x[0-9a-fA-F]{64}')
       OR (parent_hash IS NOT NULL AND NOT regexp_full_match(parent_hash, '0x[0-9a-fA-F]{64}')) THEN 'hash_format'
  WHEN miner IS NOT NULL AND NOT regexp_full_match(miner, '0x[0-9a-fA-F]{40}') THEN 'address_format'
  WHEN coalesce(number < 0, false) OR coalesce(size < 0, false) OR coalesce(gas_limit < 0, false)
       OR coalesce(gas_used < 0, false) OR coalesce(transaction_count < 0, false)
       OR coalesce(base_fee_per_gas < 0, false) THEN 'negative'
  WHEN coalesce(gas_used > gas_limit, false) THEN 'gas_exceeded' END AS rule
FROM block_export WHERE rule IS NOT NULL
"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM tx_export"
DEDUPE_BLOCKS_SQL = "SELECT DISTINCT * FROM block_export"

BLOCK_GAPS_SQL = """
WITH n AS (SELECT DISTINCT number FROM block_export WHERE number IS NOT NULL),
l AS (SELECT number, lag(number) OVER (ORDER BY number) AS prev FROM n)
SELECT prev + 1 AS gap_start, number - 1 AS gap_end, number - prev - 1 AS missing
FROM l WHERE number - prev > 1
"""

NONCE_GAPS_SQL = """
WITH n AS (SELECT DISTINCT from_address, nonce FROM tx_export WHERE nonce IS NOT NULL),
l AS (SELECT from_address, nonce, lag(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS prev FROM n)
SELECT from_address, prev AS after_nonce, nonce AS next_nonce, nonce - prev - 1 AS missing
FROM l WHERE nonce - prev > 1
"""

SENDER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) hash, from_address, block_timestamp FROM tx_export),
l AS (SELECT *, CASE WHEN lag(block_timestamp) OVER w IS NULL
                      OR epoch_us(block_timestamp) - epoch_us(lag(block_timestamp) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS nw
      FROM t WINDOW w AS (PARTITION BY from_address ORDER BY block_timestamp, hash)),
s AS (SELECT *, SUM(nw) OVER (PARTITION BY from_address ORDER BY block_timestamp, hash
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT from_address, MIN(block_timestamp) AS session_start, MAX(block_timestamp) AS session_end,
       COUNT(*) AS transactions
FROM s GROUP BY from_address, sid
"""

CUMULATIVE_GAS_CHECK_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM tx_export),
c AS (SELECT hash, block_hash, transaction_index, receipt_cumulative_gas_used,
        CASE WHEN COUNT(receipt_gas_used) OVER w = COUNT(*) OVER w THEN SUM(receipt_gas_used) OVER w END AS e
      FROM t WINDOW w AS (PARTITION BY block_hash ORDER BY transaction_index
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT hash, block_hash, transaction_index, receipt_cumulative_gas_used,
       CAST(e AS BIGINT) AS expected_cumulative,
       coalesce(receipt_cumulative_gas_used = e, false) AS matches
FROM c
"""

BLOCK_TX_COUNT_CHECK_SQL = """
WITH b AS (SELECT DISTINCT ON (hash) number, hash, transaction_count, gas_used FROM block_export),
t AS (SELECT block_hash, COUNT(*) AS n, SUM(receipt_gas_used) AS g
      FROM (SELECT DISTINCT ON (hash) * FROM tx_export) GROUP BY block_hash)
SELECT b.number, b.hash, b.transaction_count, b.gas_used, coalesce(t.n, 0) AS tx_rows,
       CAST(coalesce(t.g, 0) AS BIGINT) AS tx_gas_used,
       coalesce(b.transaction_count = coalesce(t.n, 0) AND b.gas_used = coalesce(t.g, 0), false) AS matches
FROM b LEFT JOIN t ON t.block_hash = b.hash
"""

TX_BLOCK_CONSISTENCY_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) hash, block_number, block_hash, block_timestamp FROM tx_export),
c AS (SELECT t.*,
        EXISTS (SELECT 1 FROM block_export b WHERE b.number = t.block_number) AS has_n,
        EXISTS (SELECT 1 FROM block_export b WHERE b.number = t.block_number AND b.hash = t.block_hash) AS has_h,
        EXISTS (SELECT 1 FROM block_export b WHERE b.number = t.block_number AND b.hash = t.block_hash
                AND b."timestamp" IS DISTINCT FROM t.block_timestamp) AS other_t
      FROM t)
SELECT hash, block_number, block_hash,
       CASE WHEN NOT has_n THEN 'no_block' WHEN NOT has_h THEN 'hash_mismatch'
            WHEN other_t THEN 'time_mismatch' END AS issue
FROM c WHERE issue IS NOT NULL
"""
