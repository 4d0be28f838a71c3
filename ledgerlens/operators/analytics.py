"""Address, producer and fee reports over transactions and blocks.

Unless stated otherwise each transaction hash and each block hash counts once (export copies
are identical rows). Sums of wei are exact ``decimal(38,0)``. Hot keys (an exchange wallet
sending a tenth of all rows, a producer making a quarter of all blocks) are absorbed by the
partial aggregate on the map side before any shuffle, so no task receives a hot group whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import hour_of, utc_date
from ledgerlens.functions.units import fee_wei, wei_to_ether_double, wei_to_ether_exact
from ledgerlens.operators.common import distinct_by_hash, lower_address, top_k


def _wei_sum(c) -> F.Column:
    """Exact sum of wei; an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")


def daily_active_addresses(transactions: DataFrame) -> DataFrame:
    """Per UTC day: distinct senders, receivers, active addresses (either) and transactions.

    Addresses are compared lower-cased. Rather than several distinct counts in one aggregate
    (which Spark expands into one copy of every row per count), rows are stacked into
    ``(day, key)`` pairs with role flags, reduced per pair, then counted per day.
    """
    day = utc_date("block_timestamp")
    stacked = transactions.select(
        day.alias("tx_date"),
        F.explode(
            F.array(
                F.struct(lower_address("from_address").alias("key"), F.lit(1).alias("s"),
                         F.lit(0).alias("r"), F.lit(0).alias("t")),
                F.struct(lower_address("to_address").alias("key"), F.lit(0).alias("s"),
                         F.lit(1).alias("r"), F.lit(0).alias("t")),
                F.struct(F.concat(F.lit("#"), F.col("hash")).alias("key"), F.lit(0).alias("s"),
                         F.lit(0).alias("r"), F.lit(1).alias("t")),
            )
        ).alias("e"),
    ).where(F.col("e.key").isNotNull())
    per_key = stacked.groupBy("tx_date", F.col("e.key").alias("key")).agg(
        F.max("e.s").alias("s"), F.max("e.r").alias("r"), F.max("e.t").alias("t")
    )
    return per_key.groupBy("tx_date").agg(
        F.sum("s").cast("bigint").alias("senders"),
        F.sum("r").cast("bigint").alias("receivers"),
        F.sum(F.greatest("s", "r")).cast("bigint").alias("active"),
        F.sum("t").cast("bigint").alias("transactions"),
    )


def top_senders(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders (lower-cased) with most transactions, with the exact wei they moved."""
    txs = distinct_by_hash(transactions, ["from_address", "value"])
    per = txs.groupBy(lower_address("from_address").alias("from_address")).agg(
        F.count(F.lit(1)).alias("transactions"), _wei_sum("value").alias("value_wei")
    )
    return top_k(per, k, F.col("transactions").desc(), F.col("from_address").asc())


def top_receivers_by_volume(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` receivers (lower-cased) that got most wei through successful transactions."""
    txs = distinct_by_hash(transactions, ["to_address", "value", "receipt_status"]).where(
        (F.col("receipt_status") == 1) & F.col("to_address").isNotNull()
    )
    per = txs.groupBy(lower_address("to_address").alias("to_address")).agg(
        F.sum("value").cast("decimal(38,0)").alias("value_wei"),
        F.count(F.when(F.col("value") > 0, 1)).alias("transfers"),
    )
    return top_k(per, k, F.col("value_wei").desc(), F.col("to_address").asc())


def address_flows(transactions: DataFrame) -> DataFrame:
    """Per address (lower-cased): wei sent and received by successful transactions, fees paid
    by all its sent transactions, and ``net_wei = received - sent - fees``."""
    txs = distinct_by_hash(
        transactions,
        ["from_address", "to_address", "value", "receipt_status", "gas_price", "receipt_gas_used"],
    )
    ok = F.col("receipt_status") == 1
    sides = txs.select(
        F.explode(
            F.array(
                F.struct(
                    lower_address("from_address").alias("address"),
                    F.when(ok, F.col("value")).alias("sent"),
                    F.lit(None).cast("decimal(38,0)").alias("received"),
                    fee_wei("gas_price", "receipt_gas_used").alias("fee"),
                ),
                F.struct(
                    lower_address("to_address").alias("address"),
                    F.lit(None).cast("decimal(38,0)").alias("sent"),
                    F.when(ok, F.col("value")).alias("received"),
                    F.lit(None).cast("decimal(38,0)").alias("fee"),
                ),
            )
        ).alias("e")
    ).select("e.*").where(F.col("address").isNotNull())
    per = sides.groupBy("address").agg(
        _wei_sum("sent").alias("sent_wei"),
        _wei_sum("received").alias("received_wei"),
        _wei_sum("fee").alias("fees_wei"),
    )
    return per.withColumn(
        "net_wei", (F.col("received_wei") - F.col("sent_wei") - F.col("fees_wei")).cast("decimal(38,0)")
    )


def miner_daily_share(blocks: DataFrame) -> DataFrame:
    """Per UTC day and producer (exact text, NULL its own group): blocks and share of the day."""
    per = (
        distinct_by_hash(blocks, ["timestamp", "miner"])
        .groupBy(utc_date("timestamp").alias("block_date"), "miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
    day = Window.partitionBy("block_date")
    return per.withColumn("share", F.col("blocks") / F.sum("blocks").over(day))


def _blocks_by_hash(blocks: DataFrame, columns: list[str]) -> DataFrame:
    return distinct_by_hash(blocks, columns).withColumnRenamed("hash", "_block_hash")


def miner_fee_revenue(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per producer of the joined block: distinct joined blocks, tip income above the base fee
    and base fee burned, over transactions joined to their block by block hash.

    Transactions are first reduced to one row per block (fee total and gas total of the priced
    ones), since ``sum(used * (price - base)) = sum(used * price) - base * sum(used)`` within
    a block. The join then pairs one row per block on each side, and the de-duplication of
    transactions happens inside the same block-hash partitioning (a block holds a bounded
    number of transactions).
    """
    priced = F.col("gas_price").isNotNull() & F.col("receipt_gas_used").isNotNull()
    per_block = (
        transactions.select("hash", "block_hash", "gas_price", "receipt_gas_used")
        .repartition("block_hash")
        .dropDuplicates(["block_hash", "hash"])
        .groupBy("block_hash")
        .agg(
            F.sum(F.when(priced, fee_wei("gas_price", "receipt_gas_used"))).alias("_fees"),
            F.sum(F.when(priced, F.col("receipt_gas_used"))).alias("_gas"),
        )
    )
    blk = _blocks_by_hash(blocks, ["miner", "base_fee_per_gas"])
    joined = per_block.join(blk, per_block.block_hash == blk._block_hash, "inner")
    base = F.coalesce(F.col("base_fee_per_gas"), F.lit(0))
    tip = (F.col("_fees") - fee_wei(base, "_gas")).cast("decimal(38,0)")
    burned = F.when(F.col("base_fee_per_gas").isNotNull(), fee_wei("base_fee_per_gas", "_gas"))
    return joined.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"),
        _wei_sum(tip).alias("tip_wei"),
        _wei_sum(burned).alias("burned_wei"),
    )


def base_fee_burned_daily(blocks: DataFrame) -> DataFrame:
    """Per UTC day: blocks, base fee burned (base fee x gas used) in wei and ether."""
    per = (
        distinct_by_hash(blocks, ["timestamp", "base_fee_per_gas", "gas_used"])
        .groupBy(utc_date("timestamp").alias("block_date"))
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.sum(fee_wei("base_fee_per_gas", "gas_used")).cast("decimal(38,0)").alias("burned_wei"),
        )
    )
    return per.withColumn("burned_ether", wei_to_ether_double("burned_wei"))


def priority_fees(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per transaction joined to its block: the price above the base fee and the exact tip."""
    txs = distinct_by_hash(transactions, ["block_number", "block_hash", "gas_price", "receipt_gas_used"])
    blk = _blocks_by_hash(blocks, ["base_fee_per_gas"])
    joined = txs.join(blk, txs.block_hash == blk._block_hash, "inner")
    tip_per_gas = F.col("gas_price") - F.col("base_fee_per_gas")
    return joined.select(
        "hash", "block_number", "base_fee_per_gas",
        tip_per_gas.alias("tip_per_gas"),
        fee_wei(tip_per_gas, "receipt_gas_used").alias("tip_wei"),
    )


def block_utilization_daily(blocks: DataFrame) -> DataFrame:
    """Per UTC day: blocks with a positive gas limit, their mean fill ratio and full blocks."""
    b = distinct_by_hash(blocks, ["timestamp", "gas_used", "gas_limit"]).where(
        (F.col("gas_limit") > 0) & F.col("gas_used").isNotNull()
    )
    return b.groupBy(utc_date("timestamp").alias("block_date")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg(F.col("gas_used").cast("double") / F.col("gas_limit").cast("double")).alias("mean_utilization"),
        F.count(F.when(F.col("gas_used") >= F.col("gas_limit"), 1)).alias("full_blocks"),
    )


def failure_rate_by_contract(transactions: DataFrame, min_transactions: int = 100) -> DataFrame:
    """Per receiver (lower-cased) with at least ``min_transactions``: count, failures and rate."""
    txs = distinct_by_hash(transactions, ["to_address", "receipt_status"]).where(
        F.col("to_address").isNotNull() & F.col("receipt_status").isNotNull()
    )
    per = txs.groupBy(lower_address("to_address").alias("to_address")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("receipt_status") == 0, 1)).alias("failed"),
    )
    return per.where(F.col("transactions") >= min_transactions).withColumn(
        "failure_rate", F.col("failed") / F.col("transactions")
    )


def method_selector(input_col: str = "input") -> F.Column:
    """The 4-byte method selector (``0x`` + 8 hex digits, lower-cased) of call data, else NULL."""
    c = F.col(input_col)
    return F.when(c.startswith("0x") & (F.length(c) >= 10), F.lower(F.substring(c, 1, 10)))


def method_selector_counts(transactions: DataFrame) -> DataFrame:
    """Per UTC day and method selector (NULL for plain transfers): calls and failures."""
    # Only the selector of the call data goes through the shuffle.
    called = transactions.withColumn("input", method_selector())
    txs = distinct_by_hash(called, ["block_timestamp", "input", "receipt_status"])
    return txs.groupBy(
        utc_date("block_timestamp").alias("tx_date"), F.col("input").alias("selector")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("receipt_status") == 0, 1)).alias("failed"),
    )


def contract_creations_daily(transactions: DataFrame) -> DataFrame:
    """Per UTC day: successful contract creations, distinct creators and mean code size in bytes."""
    sized = transactions.withColumn("input_length", F.length("input"))
    txs = distinct_by_hash(
        sized, ["block_timestamp", "receipt_contract_address", "receipt_status", "from_address", "input_length"]
    ).where(F.col("receipt_contract_address").isNotNull() & (F.col("receipt_status") == 1))
    return txs.groupBy(utc_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("creations"),
        F.countDistinct(lower_address("from_address")).alias("creators"),
        F.avg((F.col("input_length") - 2) / 2.0).alias("mean_input_bytes"),
    )


def whale_transfers(transactions: DataFrame, blocks: DataFrame, threshold_wei: int = 10**21) -> DataFrame:
    """Successful transactions moving at least ``threshold_wei``, with their block's producer."""
    txs = distinct_by_hash(
        transactions, ["block_timestamp", "from_address", "to_address", "value", "receipt_status", "block_hash"]
    ).where((F.col("receipt_status") == 1) & (F.col("value") >= F.lit(Decimal(threshold_wei)).cast("decimal(38,0)")))
    blk = _blocks_by_hash(blocks, ["miner"])
    joined = txs.join(blk, txs.block_hash == blk._block_hash, "left")
    return joined.select(
        "hash", "block_timestamp", "from_address", "to_address",
        wei_to_ether_exact("value").alias("value_ether"), "miner",
    )


def rolling_7day_volume(transactions: DataFrame) -> DataFrame:
    """Per UTC day with successful transfers: the day's wei and the wei of the 7 days ending it.

    Days are reduced first, so the calendar window runs over one row per day.
    """
    txs = distinct_by_hash(transactions, ["block_timestamp", "value", "receipt_status"]).where(
        (F.col("receipt_status") == 1) & (F.col("value") > 0)
    )
    daily = txs.groupBy(utc_date("block_timestamp").alias("tx_date")).agg(
        F.sum("value").cast("decimal(38,0)").alias("volume_wei")
    )
    days = Window.orderBy(F.unix_date("tx_date")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d_wei", F.sum("volume_wei").over(days).cast("decimal(38,0)"))


def miner_rank_by_day(blocks: DataFrame, top: int = 3) -> DataFrame:
    """Per UTC day, producers in the top ``top`` dense ranks by blocks (ties share a rank)."""
    per = (
        distinct_by_hash(blocks, ["timestamp", "miner"])
        .where(F.col("miner").isNotNull())
        .groupBy(utc_date("timestamp").alias("block_date"), "miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
    rank = F.dense_rank().over(Window.partitionBy("block_date").orderBy(F.col("blocks").desc()))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def hourly_activity_rollup(transactions: DataFrame) -> DataFrame:
    """Transactions and wei per UTC day and hour, with day subtotals (hour NULL) and a grand
    total (day and hour NULL)."""
    txs = distinct_by_hash(transactions, ["block_timestamp", "value"])
    return (
        txs.rollup(utc_date("block_timestamp").alias("tx_date"), hour_of("block_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"), _wei_sum("value").alias("value_wei"))
    )


def new_addresses_daily(transactions: DataFrame) -> DataFrame:
    """Per UTC day, addresses (sender, receiver or created contract, lower-cased) seen first."""
    txs = distinct_by_hash(
        transactions, ["block_timestamp", "from_address", "to_address", "receipt_contract_address"]
    )
    seen = txs.select(
        utc_date("block_timestamp").alias("tx_date"),
        F.explode(F.array(lower_address("from_address"), lower_address("to_address"),
                          lower_address("receipt_contract_address"))).alias("address"),
    ).where(F.col("address").isNotNull())
    first = seen.groupBy("address").agg(F.min("tx_date").alias("tx_date"))
    return first.groupBy("tx_date").agg(F.count(F.lit(1)).alias("new_addresses"))


def sender_retention(transactions: DataFrame) -> DataFrame:
    """Per week of first sending and week after it: how many of these addresses send again.

    Weeks are Monday to Sunday in UTC. An address is reduced to the set of its active weeks, so
    what is grouped grows with the calendar and not with an address's transactions.
    """
    txs = distinct_by_hash(transactions, ["block_timestamp", "from_address"])
    week = F.date_trunc("week", "block_timestamp").cast("date")
    senders = txs.groupBy(lower_address("from_address").alias("sender")).agg(F.collect_set(week).alias("weeks"))
    seen = senders.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("cohort_size"))
    last = active.agg(F.max("week").alias("last"))
    weeks = cohorts.crossJoin(F.broadcast(last)).select(
        "cohort_week", "cohort_size", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week"))
    out = weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", F.expr("int(datediff(week, cohort_week) / 7)").alias("week_no"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"))
    return out.withColumn("retention", F.col("active") / F.col("cohort_size"))


def gas_price_percentiles_daily(transactions: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank gas price percentiles per UTC day.

    The p-th percentile is the smallest price v with at least ceil(p/100 * n) of the day's prices
    <= v. It is found by selection: prices are counted by their highest 16 bits, then, inside the
    range that holds the wanted rank, by the next 16, until the price itself is left. So no task
    ranks a whole day, only the at most 65,536 ranges of one step.
    """
    txs = distinct_by_hash(transactions, ["block_timestamp", "gas_price"]).where(
        F.col("gas_price").isNotNull()
    )
    counts = txs.groupBy(utc_date("block_timestamp").alias("tx_date"), "gas_price").agg(
        F.count(F.lit(1)).alias("c")
    )
    days = counts.groupBy("tx_date").agg(
        F.sum("c").alias("transactions"), F.min("gas_price").alias("min_gas_price"), F.max("gas_price").alias("max_gas_price")
    )
    wanted = days.select("tx_date", "transactions", F.explode(F.array(*map(F.lit, percents))).alias("p")).select(
        "tx_date", "p", F.expr("(transactions * p + 99) div 100").alias("rank"), F.lit(0).cast("bigint").alias("within")
    )
    order = Window.partitionBy("tx_date", "p").orderBy("range")
    for bits in (48, 32, 16, 0):
        here = F.shiftright("gas_price", bits)
        within = F.lit(0).cast("bigint") if bits == 48 else F.shiftright("gas_price", bits + 16)
        ranges = counts.groupBy("tx_date", within.alias("within"), here.alias("range")).agg(F.sum("c").alias("c"))
        upto = wanted.join(ranges, ["tx_date", "within"]).withColumn("upto", F.sum("c").over(order))
        wanted = upto.where("upto >= rank AND upto - c < rank").select(
            "tx_date", "p", (F.col("rank") - F.col("upto") + F.col("c")).alias("rank"), F.col("range").alias("within")
        )
    found = wanted.groupBy("tx_date").agg(*[F.max(F.when(F.col("p") == p, F.col("within"))).alias(f"p{p}") for p in percents])
    return days.join(found, "tx_date").select("tx_date", "transactions", "min_gas_price", *[f"p{p}" for p in percents], "max_gas_price")


def value_histogram(transactions: DataFrame) -> DataFrame:
    """Transfers by power of ten of ether: ``digits(value) - 19``, with counts and exact wei."""
    txs = distinct_by_hash(transactions, ["value"]).where(F.col("value") > 0)
    exponent = (F.length(F.col("value").cast("string")) - 19).cast("int")
    return txs.groupBy(exponent.alias("ether_exponent")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("value").cast("decimal(38,0)").alias("value_wei")
    )


# Reference SQL (DuckDB) over views tx_export and block_export, used by the tests.

_TX = "(SELECT DISTINCT ON (hash) * FROM tx_export)"
_BLK = "(SELECT DISTINCT ON (hash) * FROM block_export)"
_TX_DATE = "CAST(timezone('UTC', block_timestamp) AS DATE)"
_BLOCK_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_FEE = "CAST(gas_price AS HUGEINT) * receipt_gas_used"

DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH t AS (SELECT *, {_TX_DATE} AS d FROM {_TX}),
a AS (SELECT d, lower(from_address) AS a FROM t UNION ALL SELECT d, lower(to_address) FROM t),
act AS (SELECT d, COUNT(DISTINCT a) AS active FROM a GROUP BY d),
per AS (SELECT d, COUNT(DISTINCT lower(from_address)) AS senders,
               COUNT(DISTINCT lower(to_address)) AS receivers, COUNT(*) AS transactions
        FROM t GROUP BY d)
SELECT per.d AS tx_date, senders, receivers, active, transactions FROM per JOIN act USING (d)
"""

TOP_SENDERS_SQL = f"""
SELECT lower(from_address) AS from_address, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS value_wei
FROM {_TX} GROUP BY 1 ORDER BY transactions DESC, from_address LIMIT 10
"""

TOP_RECEIVERS_BY_VOLUME_SQL = f"""
SELECT lower(to_address) AS to_address, CAST(SUM(value) AS DECIMAL(38,0)) AS value_wei,
       COUNT(*) FILTER (WHERE value > 0) AS transfers
FROM {_TX} WHERE receipt_status = 1 AND to_address IS NOT NULL
GROUP BY 1 ORDER BY value_wei DESC NULLS LAST, to_address LIMIT 10
"""

ADDRESS_FLOWS_SQL = f"""
WITH t AS {_TX},
s AS (
  SELECT lower(from_address) AS address, CASE WHEN receipt_status = 1 THEN value END AS sent,
         NULL::DECIMAL(38,0) AS received, {_FEE} AS fee FROM t
  UNION ALL
  SELECT lower(to_address), NULL, CASE WHEN receipt_status = 1 THEN value END, NULL FROM t
  WHERE to_address IS NOT NULL)
SELECT address,
       CAST(COALESCE(SUM(sent), 0) AS DECIMAL(38,0)) AS sent_wei,
       CAST(COALESCE(SUM(received), 0) AS DECIMAL(38,0)) AS received_wei,
       CAST(COALESCE(SUM(fee), 0) AS DECIMAL(38,0)) AS fees_wei,
       CAST(COALESCE(SUM(received), 0) - COALESCE(SUM(sent), 0) - COALESCE(SUM(fee), 0) AS DECIMAL(38,0)) AS net_wei
FROM s GROUP BY address
"""

MINER_DAILY_SHARE_SQL = f"""
SELECT {_BLOCK_DATE} AS block_date, miner, COUNT(*) AS blocks,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY {_BLOCK_DATE}) AS share
FROM {_BLK} GROUP BY 1, 2
"""

MINER_FEE_REVENUE_SQL = f"""
WITH j AS (SELECT t.*, b.miner, b.base_fee_per_gas, b.hash AS bh FROM {_TX} t JOIN {_BLK} b ON t.block_hash = b.hash)
SELECT miner, COUNT(DISTINCT bh) AS blocks,
  CAST(COALESCE(SUM(CASE WHEN gas_price IS NOT NULL AND receipt_gas_used IS NOT NULL
       THEN (CAST(gas_price AS HUGEINT) - COALESCE(base_fee_per_gas, 0)) * receipt_gas_used END), 0) AS DECIMAL(38,0)) AS tip_wei,
  CAST(COALESCE(SUM(CASE WHEN gas_price IS NOT NULL AND receipt_gas_used IS NOT NULL AND base_fee_per_gas IS NOT NULL
       THEN CAST(base_fee_per_gas AS HUGEINT) * receipt_gas_used END), 0) AS DECIMAL(38,0)) AS burned_wei
FROM j GROUP BY miner
"""

BASE_FEE_BURNED_DAILY_SQL = f"""
SELECT {_BLOCK_DATE} AS block_date, COUNT(*) AS blocks,
       CAST(SUM(CAST(base_fee_per_gas AS HUGEINT) * gas_used) AS DECIMAL(38,0)) AS burned_wei,
       CAST(SUM(CAST(base_fee_per_gas AS HUGEINT) * gas_used) AS DOUBLE) / 1e18 AS burned_ether
FROM {_BLK} GROUP BY 1
"""

PRIORITY_FEES_SQL = f"""
SELECT t.hash, t.block_number, b.base_fee_per_gas, t.gas_price - b.base_fee_per_gas AS tip_per_gas,
       CAST(CAST(t.gas_price - b.base_fee_per_gas AS HUGEINT) * t.receipt_gas_used AS DECIMAL(38,0)) AS tip_wei
FROM {_TX} t JOIN {_BLK} b ON t.block_hash = b.hash
"""

BLOCK_UTILIZATION_DAILY_SQL = f"""
SELECT {_BLOCK_DATE} AS block_date, COUNT(*) AS blocks,
       AVG(CAST(gas_used AS DOUBLE) / CAST(gas_limit AS DOUBLE)) AS mean_utilization,
       COUNT(*) FILTER (WHERE gas_used >= gas_limit) AS full_blocks
FROM {_BLK} WHERE gas_limit > 0 AND gas_used IS NOT NULL GROUP BY 1
"""

FAILURE_RATE_BY_CONTRACT_SQL = f"""
SELECT lower(to_address) AS to_address, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE receipt_status = 0) AS failed,
       COUNT(*) FILTER (WHERE receipt_status = 0) / COUNT(*) AS failure_rate
FROM {_TX} WHERE to_address IS NOT NULL AND receipt_status IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 100
"""

METHOD_SELECTOR_COUNTS_SQL = f"""
SELECT {_TX_DATE} AS tx_date,
       CASE WHEN starts_with(input, '0x') AND length(input) >= 10 THEN lower(substr(input, 1, 10)) END AS selector,
       COUNT(*) AS transactions, COUNT(*) FILTER (WHERE receipt_status = 0) AS failed
FROM {_TX} GROUP BY 1, 2
"""

CONTRACT_CREATIONS_DAILY_SQL = f"""
SELECT {_TX_DATE} AS tx_date, COUNT(*) AS creations, COUNT(DISTINCT lower(from_address)) AS creators,
       AVG((length(input) - 2) / 2.0) AS mean_input_bytes
FROM {_TX} WHERE receipt_contract_address IS NOT NULL AND receipt_status = 1 GROUP BY 1
"""

WHALE_TRANSFERS_SQL = f"""
SELECT t.hash, t.block_timestamp, t.from_address, t.to_address,
       CAST(CAST(CAST(t.value AS HUGEINT) // CAST(1000000000000000000 AS HUGEINT) AS VARCHAR) || '.' ||
            lpad(CAST(CAST(t.value AS HUGEINT) % CAST(1000000000000000000 AS HUGEINT) AS VARCHAR), 18, '0')
            AS DECIMAL(38,18)) AS value_ether,
       b.miner
FROM {_TX} t LEFT JOIN {_BLK} b ON t.block_hash = b.hash
WHERE t.receipt_status = 1 AND t.value >= 1000000000000000000000
"""

ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (SELECT {_TX_DATE} AS tx_date, SUM(value) AS v FROM {_TX}
           WHERE receipt_status = 1 AND value > 0 GROUP BY 1)
SELECT a.tx_date, CAST(a.v AS DECIMAL(38,0)) AS volume_wei,
       CAST((SELECT SUM(b.v) FROM d b WHERE b.tx_date BETWEEN a.tx_date - 6 AND a.tx_date) AS DECIMAL(38,0)) AS rolling_7d_wei
FROM d a
"""

MINER_RANK_BY_DAY_SQL = f"""
WITH c AS (SELECT {_BLOCK_DATE} AS block_date, miner, COUNT(*) AS blocks FROM {_BLK}
           WHERE miner IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY block_date ORDER BY blocks DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

HOURLY_ACTIVITY_ROLLUP_SQL = f"""
SELECT {_TX_DATE} AS tx_date, CAST(hour(timezone('UTC', block_timestamp)) AS INTEGER) AS hour,
       COUNT(*) AS transactions, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,0)) AS value_wei
FROM {_TX} GROUP BY ROLLUP (1, 2)
"""

NEW_ADDRESSES_DAILY_SQL = f"""
WITH t AS {_TX},
a AS (SELECT lower(from_address) a, {_TX_DATE} d FROM t UNION ALL
      SELECT lower(to_address), {_TX_DATE} FROM t UNION ALL
      SELECT lower(receipt_contract_address), {_TX_DATE} FROM t),
f AS (SELECT a, MIN(d) AS d FROM a WHERE a IS NOT NULL GROUP BY a)
SELECT d AS tx_date, COUNT(*) AS new_addresses FROM f GROUP BY d
"""

GAS_PRICE_PERCENTILES_DAILY_SQL = f"""
SELECT {_TX_DATE} AS tx_date, COUNT(*) AS transactions, MIN(gas_price) AS min_gas_price,
       quantile_disc(gas_price, 0.5) AS p50, quantile_disc(gas_price, 0.9) AS p90,
       quantile_disc(gas_price, 0.99) AS p99, MAX(gas_price) AS max_gas_price
FROM {_TX} WHERE gas_price IS NOT NULL GROUP BY 1
"""

VALUE_HISTOGRAM_SQL = f"""
SELECT CAST(length(CAST(CAST(value AS HUGEINT) AS VARCHAR)) - 19 AS INTEGER) AS ether_exponent,
       COUNT(*) AS transfers, CAST(SUM(value) AS DECIMAL(38,0)) AS value_wei
FROM {_TX} WHERE value > 0 GROUP BY 1
"""

SENDER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT lower(from_address) AS s, CAST(date_trunc('week', timezone('UTC', block_timestamp)) AS DATE) AS w FROM {_TX}),
c AS (SELECT s, MIN(w) AS cohort FROM a GROUP BY s),
n AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY cohort),
k AS (SELECT cohort, size, unnest(range(0, (SELECT MAX(w) FROM a) - cohort + 1, 7)) AS days FROM n)
SELECT k.cohort AS cohort_week, CAST(days // 7 AS INT) AS week_no, size AS cohort_size,
       COUNT(a.s) AS active, COUNT(a.s) / size AS retention
FROM k JOIN c ON c.cohort = k.cohort LEFT JOIN a ON a.s = c.s AND a.w = k.cohort + CAST(days AS INT)
GROUP BY k.cohort, days, size
"""
