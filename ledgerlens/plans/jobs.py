"""Report jobs over a folder of chain tables.

Each job takes ``(spark, folder)``, where ``folder`` holds ``tx_export.parquet``,
``block_export.parquet``, ``export_lines.parquet`` and ``topic_messages.parquet``, and returns
a lazy DataFrame. Jobs pin the session to UTC so that days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ledgerlens.operators import analytics, forks, ledger, quality, reports
from ledgerlens.session import checkpoint_root, ensure_utc, run_folder
from ledgerlens.sources.messages import decode_topic
from ledgerlens.sources.tables import read_blocks, read_messages, read_parquet_table, read_transactions

# The last day of the typed exports; trailing-window reports are anchored here.
REPORT_AS_OF = "2021-09-08"


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_transactions(ensure_utc(spark), folder)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_blocks(ensure_utc(spark), folder)


def daily_transaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ether moved and mean fee per UTC day over successful positive transfers."""
    return reports.daily_transaction_stats(_tx(spark, folder))


def top_miners(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The ten producers with most blocks in the 30 days up to ``as_of``."""
    return reports.top_miners(_blocks(spark, folder), as_of=as_of, days=30, k=10)


def successful_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Successful transactions that moved a positive amount."""
    return reports.successful_transfers(_tx(spark, folder))


def transaction_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fee and value of every transaction, in wei and ether."""
    return reports.transaction_fees(_tx(spark, folder))


def recent_mined_blocks(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Producer and day of each block in the 30 days up to ``as_of``."""
    return reports.recent_mined_blocks(_blocks(spark, folder), as_of=as_of, days=30)


def table_difference(
    spark: SparkSession, folder: str, cut: str = "2021-08-31", start: str = "2021-08-20"
) -> DataFrame:
    """Distinct rows of the slice up to ``cut`` absent from the slice from ``start``."""
    return reports.table_difference(_tx(spark, folder), cut=cut, start=start)


def block_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly block dashboard metrics."""
    return reports.block_metrics(_blocks(spark, folder), bucket="1 hour")


def block_intervals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest time between consecutive block heights per UTC day."""
    return reports.block_intervals_daily(_blocks(spark, folder))


def daily_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct senders, receivers and active addresses per UTC day."""
    return analytics.daily_active_addresses(_tx(spark, folder))


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten addresses sending most transactions."""
    return analytics.top_senders(_tx(spark, folder), k=10)


def top_receivers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten addresses receiving most wei."""
    return analytics.top_receivers_by_volume(_tx(spark, folder), k=10)


def address_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Wei sent, received and paid in fees per address."""
    return analytics.address_flows(_tx(spark, folder))


def miner_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks per producer and day with the day's share."""
    return analytics.miner_daily_share(_blocks(spark, folder))


def miner_fee_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Tip income and burned base fee per producer."""
    return analytics.miner_fee_revenue(_tx(spark, folder), _blocks(spark, folder))


def base_fee_burned_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Base fee burned per UTC day."""
    return analytics.base_fee_burned_daily(_blocks(spark, folder))


def priority_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Price above base fee and tip per transaction."""
    return analytics.priority_fees(_tx(spark, folder), _blocks(spark, folder))


def block_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean block fill and full blocks per UTC day."""
    return analytics.block_utilization_daily(_blocks(spark, folder))


def failure_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per receiver with at least 100 transactions."""
    return analytics.failure_rate_by_contract(_tx(spark, folder), min_transactions=100)


def sender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the addresses first seen sending in a week, how many send in each later week."""
    return analytics.sender_retention(_tx(spark, folder))


def method_selector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and failures per UTC day and method selector."""
    return analytics.method_selector_counts(_tx(spark, folder))


def contract_creations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Contract creations, creators and mean code size per UTC day."""
    return analytics.contract_creations_daily(_tx(spark, folder))


def whale_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Successful transfers of at least 1000 ether, with their block's producer."""
    return analytics.whale_transfers(_tx(spark, folder), _blocks(spark, folder), threshold_wei=10**21)


def rolling_7day_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing 7-day successful transfer volume."""
    return analytics.rolling_7day_volume(_tx(spark, folder))


def miner_rank_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Top-three producers per UTC day with shared ranks."""
    return analytics.miner_rank_by_day(_blocks(spark, folder), top=3)


def hourly_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and wei per day and hour with subtotals and a total."""
    return analytics.hourly_activity_rollup(_tx(spark, folder))


def new_addresses_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses seen for the first time per UTC day."""
    return analytics.new_addresses_daily(_tx(spark, folder))


def gas_price_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact gas price percentiles per UTC day."""
    return analytics.gas_price_percentiles_daily(_tx(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and wei per power of ten of ether."""
    return analytics.value_histogram(_tx(spark, folder))


def _split_and_store(spark: SparkSession, name: str, classified: DataFrame, failing_cols: list[str]) -> DataFrame:
    """Write valid and failing rows in one pass, partitioned by outcome; return the failing rows."""
    folder = run_folder(spark, name)
    outcome = F.coalesce(F.col("rule"), F.lit("valid"))
    classified.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.where(F.col("outcome") != "valid").select(*failing_cols)


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid transactions and quarantine failing ones with their first broken rule."""
    classified = quality.classify(_tx(spark, folder), quality.transaction_rule())
    return _split_and_store(spark, "validate_transactions", classified, ["hash", "block_number", "rule"])


def validate_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid blocks and quarantine failing ones with their first broken rule."""
    classified = quality.classify(_blocks(spark, folder), quality.block_rule())
    return _split_and_store(spark, "validate_blocks", classified, ["hash", "number", "rule"])


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction hash."""
    return quality.dedupe_by_hash(_tx(spark, folder))


def dedupe_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per block hash."""
    return quality.dedupe_by_hash(_blocks(spark, folder))


def block_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing block heights."""
    return quality.block_gaps(_blocks(spark, folder))


def nonce_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing nonces per sender."""
    return quality.nonce_gaps(_tx(spark, folder))


def sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per sender split by pauses over 30 minutes."""
    return quality.sender_sessions(_tx(spark, folder), gap_seconds=1800)


def cumulative_gas_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative gas of each transaction against its block's running total."""
    return quality.cumulative_gas_check(_tx(spark, folder))


def block_tx_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header transaction count and gas against the stored transactions, per block."""
    return quality.block_tx_count_check(_tx(spark, folder), _blocks(spark, folder))


def tx_block_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose block reference disagrees with the stored blocks."""
    return quality.tx_block_consistency(_tx(spark, folder), _blocks(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every address's amounts in order, with their running sum."""
    return ledger.account_statements(_tx(spark, folder))


def token_transfers(spark: SparkSession, folder: str, selector: str | None = None) -> DataFrame:
    """Token transfers decoded from call data; by default those of the selector that most calls have."""
    txs = _tx(spark, folder)
    selector = selector or ledger.busiest_selector(txs)
    return ledger.token_transfers(txs, selector) if selector else ledger.token_transfers(txs)


def address_labels_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, failures and wei sent per UTC day and kind of sender."""
    return ledger.address_labels_daily(_tx(spark, folder), read_parquet_table(spark, folder, "address_labels"))


def reorg_depth(spark: SparkSession, folder: str) -> DataFrame:
    """The block that stays at each contested height, and how many blocks were replaced."""
    checkpoint_root(ensure_utc(spark))
    return forks.reorg_depth(read_parquet_table(spark, folder, "header_log"))


def transaction_finality(spark: SparkSession, folder: str, settled_at: int = 12) -> DataFrame:
    """Whether each exported or streamed transaction's block is settled, recent, or off the main chain."""
    checkpoint_root(ensure_utc(spark))
    named = _tx(spark, folder).select("hash", "block_hash").unionByName(
        decode_topic(read_messages(spark, folder), "transaction").select("hash", "block_hash"))
    return forks.transaction_finality(named, read_parquet_table(spark, folder, "header_log"), settled_at)
