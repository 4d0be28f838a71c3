"""Graph, sketch and model jobs over a folder of chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx, graph, modeling
from ledgerlens.session import checkpoint_root, ensure_utc, run_folder
from ledgerlens.sources.tables import read_blocks, read_transactions

# First day scored by the failure model; earlier days train it.
FAILURE_SPLIT = "2021-08-26"


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    checkpoint_root(spark)
    return read_transactions(spark, folder)


def approx_daily_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per UTC day."""
    return approx.approx_daily_active_senders(_tx(spark, folder))


def approx_gas_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily gas price quantiles."""
    return approx.approx_gas_price_quantiles(_tx(spark, folder))


def approx_top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Receivers with at least one percent of transactions, from bounded summaries."""
    return approx.approx_top_receivers(_tx(spark, folder))


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of addresses over successful transfers."""
    return graph.pagerank(_tx(spark, folder))


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected transfer graph."""
    return graph.connected_components(_tx(spark, folder))


def fund_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses reached from the busiest sender within three time-respecting hops."""
    return graph.fund_trace(_tx(spark, folder), seed=None, max_hops=3)


def tx_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of later transactions from a model trained on earlier ones."""
    tx = _tx(spark, folder)
    path = f"{run_folder(spark, 'tx_failure_model')}/model"
    return modeling.tx_failure_model(tx, FAILURE_SPLIT, model_path=path)


def base_fee_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly base fee with a one-hour-ahead forecast."""
    ensure_utc(spark)
    checkpoint_root(spark)
    return modeling.base_fee_forecast(read_blocks(spark, folder))


def gas_price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with unusual gas prices for their block."""
    return modeling.gas_price_anomalies(_tx(spark, folder))
