"""What each transaction moved: account statements, token transfers, and kinds of senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.numbers import uint256_text
from ledgerlens.functions.units import fee_wei
from ledgerlens.operators.analytics import method_selector
from ledgerlens.operators.common import distinct_by_hash, lower_address

#: Block heights in a page of a statement; the protocol bounds how much a page can hold.
PAGE_HEIGHTS = 256


def account_entries(transactions: DataFrame) -> DataFrame:
    """One row per amount that changed an address: ``fee``, ``out`` and ``in`` of each transaction."""
    txs = distinct_by_hash(transactions, [
        "from_address", "to_address", "value", "receipt_status", "gas_price", "receipt_gas_used", "block_timestamp", "block_number", "transaction_index"])
    moved = F.when((F.col("receipt_status") == 1) & (F.col("value") != 0), F.col("value"))
    entries = [("fee", "from_address", -fee_wei("gas_price", "receipt_gas_used")), ("out", "from_address", -moved), ("in", "to_address", moved)]
    structs = [F.struct(F.lit(name).alias("entry"), lower_address(who).alias("address"), amount.cast("decimal(38,0)").alias("amount_wei")) for name, who, amount in entries]
    exploded = txs.select("hash", "block_timestamp", "block_number", "transaction_index", F.explode(F.array(*structs)).alias("e"))
    return exploded.select("*", "e.*").drop("e").where("address IS NOT NULL AND amount_wei IS NOT NULL")


def account_statements(transactions: DataFrame) -> DataFrame:
    """Every address's entries with the exact running sum of its amounts.

    Entries are in order of block, place in the block, hash and kind. A statement is cut into
    pages of PAGE_HEIGHTS heights: each page adds its own running sum to what the pages before it
    came to, so an address with a large share of all transactions is worked on by many tasks.
    """
    entries = account_entries(transactions).withColumn("page", F.floor(F.col("block_number") / PAGE_HEIGHTS))
    sums = entries.groupBy("address", "page").agg(F.sum("amount_wei").alias("page_wei"))
    earlier = Window.partitionBy("address").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("address", "page", F.coalesce(F.sum("page_wei").over(earlier), F.lit(0)).cast("decimal(38,0)").alias("before_wei"))
    so_far = Window.partitionBy("address", "page").orderBy("block_number", "transaction_index", "hash", "entry").rowsBetween(Window.unboundedPreceding, 0)
    running = entries.withColumn("within_wei", F.sum("amount_wei").over(so_far)).join(before, ["address", "page"])
    return running.select("address", "hash", "entry", "block_timestamp", "amount_wei", (F.col("before_wei") + F.col("within_wei")).cast("decimal(38,0)").alias("running_wei"))


def busiest_selector(transactions: DataFrame) -> str | None:
    """The method selector that most successful calls have, ties by the smallest."""
    calls = distinct_by_hash(transactions.withColumn("input", method_selector()), ["input", "receipt_status", "to_address"])
    calls = calls.where("receipt_status = 1 AND to_address IS NOT NULL AND input IS NOT NULL")
    first = calls.groupBy("input").count().orderBy(F.desc("count"), "input").first()
    return first and first.input


def token_transfers(transactions: DataFrame, selector: str = "0xa9059cbb") -> DataFrame:
    """Token transfers in the call data of successful transactions.

    Call data is ``selector``, the recipient padded to 64 hexadecimal digits, and 64 digits of the
    amount, in either case; more may follow. The amount can have 78 decimal digits and is
    returned as text. Only those parts of the call data go through the shuffle.
    """
    data = transactions.withColumn("input", F.lower(F.substring("input", 1, len(selector) + 128)))
    data = data.where(F.col("input").startswith(selector.lower()) & F.col("input").rlike(f"^.{{{len(selector)}}}0{{24}}[0-9a-f]{{104}}$"))
    calls = distinct_by_hash(data, ["block_timestamp", "to_address", "from_address", "input", "receipt_status"])
    calls = calls.where("receipt_status = 1 AND to_address IS NOT NULL")
    start = len(selector) + 1
    return calls.select(
        "hash", "block_timestamp", lower_address("to_address").alias("token"), lower_address("from_address").alias("sender"),
        F.concat(F.lit("0x"), F.substring("input", start + 24, 40)).alias("recipient"), uint256_text(F.substring("input", start + 64, 64)).alias("amount"))


def address_labels_daily(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC day and label of the sender: transactions, failures, and wei that successful ones moved.

    Addresses compare without case, the smallest of several labels applies, and senders without
    one share the null label. Each sender's days are summed before the join, so a busy sender is one row a day.
    """
    txs = distinct_by_hash(transactions, ["from_address", "block_timestamp", "receipt_status", "value"])
    daily = txs.groupBy(utc_date("block_timestamp").alias("tx_date"), lower_address("from_address").alias("sender")).agg(
        F.count("*").alias("transactions"), F.count_if(F.col("receipt_status") == 0).alias("failed"),
        F.sum(F.when(F.col("receipt_status") == 1, F.col("value"))).alias("sent_wei"))
    named = labels.groupBy(lower_address("address").alias("sender")).agg(F.min("label").alias("label"))
    return daily.join(named, "sender", "left").groupBy("tx_date", "label").agg(
        F.sum("transactions").alias("transactions"), F.sum("failed").alias("failed"),
        F.coalesce(F.sum("sent_wei"), F.lit(0)).cast("decimal(38,0)").alias("sent_wei"))


# Reference SQL (DuckDB) over views named after the tables, used by the tests.
ACCOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM tx_export),
e AS (
  SELECT lower(from_address) AS address, hash, 'fee' AS entry, block_timestamp, block_number, transaction_index,
         -(CAST(gas_price AS DECIMAL(38,0)) * receipt_gas_used) AS amount_wei FROM t
  UNION ALL SELECT lower(from_address), hash, 'out', block_timestamp, block_number, transaction_index, -value
  FROM t WHERE receipt_status = 1 AND value <> 0
  UNION ALL SELECT lower(to_address), hash, 'in', block_timestamp, block_number, transaction_index, value
  FROM t WHERE receipt_status = 1 AND value <> 0)
SELECT address, hash, entry, block_timestamp, amount_wei, CAST(sum(amount_wei) OVER (
  PARTITION BY address ORDER BY block_number, transaction_index, hash, entry ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,0)) AS running_wei
FROM e WHERE address IS NOT NULL AND amount_wei IS NOT NULL
"""

ADDRESS_LABELS_DAILY_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM tx_export),
l AS (SELECT lower(address) AS a, min(label) AS label FROM address_labels GROUP BY 1)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS tx_date, label, count(*) AS transactions,
       count(*) FILTER (receipt_status = 0) AS failed,
       CAST(coalesce(sum(value) FILTER (receipt_status = 1), 0) AS DECIMAL(38,0)) AS sent_wei
FROM t LEFT JOIN l ON lower(from_address) = a GROUP BY 1, 2
"""
