"""Learned and statistical models: failure prediction, base fee forecast, gas price anomalies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_date, utc_date, utc_midnight
from ledgerlens.operators.analytics import method_selector
from ledgerlens.operators.common import distinct_by_hash, lower_address

# Columns a transaction carries before it executes; the failure model may use only these.
PRE_EXECUTION = ["from_address", "to_address", "value", "gas", "gas_price", "input", "nonce"]


def pre_execution_features(transactions: DataFrame, *keep: str | Column) -> DataFrame:
    """Features from fields known before execution, none of them null, beside the columns ``keep``."""
    return transactions.select(
        *keep,
        F.coalesce(lower_address("to_address"), F.lit("none")).alias("to_key"),
        F.coalesce(lower_address("from_address"), F.lit("none")).alias("from_key"),
        F.coalesce(method_selector(), F.lit("none")).alias("selector_key"),
        F.col("to_address").isNull().cast("double").alias("is_creation"),
        F.log1p(F.coalesce(F.col("value").cast("double"), F.lit(0.0)) / 1e18).alias("log_value"),
        F.log1p(F.coalesce(F.col("gas").cast("double"), F.lit(0.0))).alias("log_gas"),
        F.log1p(F.coalesce(F.col("gas_price").cast("double"), F.lit(0.0))).alias("log_gas_price"),
        F.log1p(F.coalesce(F.length("input").cast("double"), F.lit(0.0))).alias("log_input_len"),
        F.log1p(F.coalesce(F.col("nonce").cast("double"), F.lit(0.0))).alias("log_nonce"),
    )


ENCODED = ["to_key", "from_key", "selector_key"]
NUMERIC = ["is_creation", "log_value", "log_gas", "log_gas_price", "log_input_len", "log_nonce"]


#: Rows that the failure rate of all transactions counts for in each key's rate.
PRIOR_ROWS = 20.0
#: Parts that the training days are dealt to.
FOLDS = 5


def add_rates(rows: DataFrame, stats: DataFrame, key: str, prior: float, *on: str) -> DataFrame:
    """Smoothed failure rate and log volume of each row's ``key``, from ``stats`` (``key, fails, rows``)."""
    fails, count = (F.coalesce(x, F.lit(0.0)) for x in ("fails", "rows"))
    return rows.join(stats, [key, *on], "left").withColumns({
        f"{key}_rate": (fails + prior * PRIOR_ROWS) / (count + PRIOR_ROWS), f"{key}_volume": F.log1p(count)}).drop("fails", "rows")


@dataclass
class FailureModel:
    """A fitted model with what it needs to score a row: the rates per address and selector, and their mean."""

    pipeline: PipelineModel
    rates: dict[str, DataFrame]
    prior: float

    def score(self, transactions: DataFrame, *keep: str | Column) -> DataFrame:
        """The columns ``keep`` and ``p_fail``; unseen addresses get the mean rate."""
        rows = pre_execution_features(transactions, *keep)
        kept = rows.columns[: len(keep)]
        for key, stats in self.rates.items():
            rows = add_rates(rows, stats, key, self.prior)
        return self.pipeline.transform(rows).select(*kept, vector_to_array("probability")[1].alias("p_fail"))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Store all parts below ``path``, which must be new unless ``overwrite``."""
        writer = self.pipeline.write()
        (writer.overwrite() if overwrite else writer).save(f"{path}/pipeline")
        mode = "overwrite" if overwrite else "errorifexists"
        for key, stats in self.rates.items():
            stats.write.mode(mode).parquet(f"{path}/rates/{key}")
        prior = next(iter(self.rates.values())).sparkSession.createDataFrame([(self.prior,)], "prior double")
        prior.write.mode(mode).parquet(f"{path}/prior")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FailureModel:
        """A model stored by ``save``; it scores a row as before."""
        rates = {key: spark.read.parquet(f"{path}/rates/{key}") for key in ENCODED}
        return FailureModel(PipelineModel.load(f"{path}/pipeline"), rates, spark.read.parquet(f"{path}/prior").first().prior)


def train_failure_model(transactions: DataFrame) -> FailureModel:
    """Learn to predict failure from fields known before execution.

    Receivers, senders and method selectors enter as failure rates and volumes. Days are dealt to
    FOLDS parts, and a training row takes the rates of the other parts, so its own outcome is never
    among them. A regularised logistic model is fitted on the rates and the numeric fields; it
    holds up on days with few failures, where an ensemble of trees follows single rows.
    """
    txs = distinct_by_hash(transactions, [*PRE_EXECUTION, "receipt_status", "block_timestamp"]).where("receipt_status IS NOT NULL")
    label = (F.col("receipt_status") == 0).cast("double").alias("label")
    part = F.pmod(F.unix_date(utc_date("block_timestamp")), F.lit(FOLDS)).alias("part")
    rows = pre_execution_features(txs, label, part).checkpoint()
    prior = rows.agg(F.avg("label")).first()[0] or 0.0
    rates, train = {}, rows
    for key in ENCODED:
        parts = rows.groupBy(key, "part").agg(F.sum("label").alias("fails"), F.count("*").cast("double").alias("rows")).checkpoint()
        rates[key] = parts.groupBy(key).agg(F.sum("fails").alias("fails"), F.sum("rows").alias("rows")).checkpoint()
        whole = rates[key].toDF(key, "all_fails", "all_rows")
        others = parts.join(whole, key).select(key, "part", (F.col("all_fails") - F.col("fails")).alias("fails"), (F.col("all_rows") - F.col("rows")).alias("rows"))
        train = add_rates(train, others, key, prior, "part")
    features = [*[f"{k}_rate" for k in ENCODED], *[f"{k}_volume" for k in ENCODED], *NUMERIC]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    logistic = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01)
    return FailureModel(Pipeline(stages=[assembler, logistic]).fit(train), rates, prior)


def tx_failure_model(transactions: DataFrame, split: dt.date | str, model_path: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Train on transactions dated before ``split``; score every distinct one dated on or after it
    as ``(hash, p_fail)``.

    The fitted model is saved to ``model_path`` when given (replacing an existing one only with
    ``overwrite``), for ``FailureModel.load``.
    """
    cut = utc_midnight(as_date(split))
    model = train_failure_model(transactions.where(F.col("block_timestamp") < cut))
    if model_path:
        model.save(model_path, overwrite)
    later = transactions.where((F.col("block_timestamp") >= cut) & F.col("receipt_status").isNotNull())
    return model.score(distinct_by_hash(later, PRE_EXECUTION), "hash")


def hourly_base_fee(blocks: DataFrame) -> DataFrame:
    """Mean base fee per gas per UTC hour over distinct blocks that carry a base fee."""
    b = distinct_by_hash(blocks, ["timestamp", "base_fee_per_gas"]).where(F.col("base_fee_per_gas").isNotNull())
    return b.groupBy(F.window("timestamp", "1 hour").start.alias("hour_start")).agg(
        F.avg(F.col("base_fee_per_gas").cast("double")).alias("mean_base_fee_per_gas"),
        F.count(F.lit(1)).alias("blocks"),
    )


def base_fee_forecast(blocks: DataFrame, lags: int = 3) -> DataFrame:
    """Forecast each hour's mean base fee per gas from earlier hours, and the hour after the
    last one seen.

    Features are the logs of the last ``lags`` observed hourly means and the hours elapsed
    since each; a linear model on the log scale is fitted on every hour that has them. Where
    too few hours exist to fit, the forecast is the last observed mean (persistence). The
    hourly series has one row per hour, so its lag window runs over a calendar-bounded table.
    """
    hourly = hourly_base_fee(blocks)
    last = hourly.agg(F.max("hour_start").alias("hour_start"))
    nxt = last.where(F.col("hour_start").isNotNull()).select(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.lit(None).cast("double").alias("mean_base_fee_per_gas"), F.lit(0).cast("bigint").alias("blocks"))
    series = hourly.unionByName(nxt).withColumn("_h", F.unix_seconds("hour_start") / 3600.0)
    w = Window.orderBy("_h")
    lagged = series.withColumn("y", F.log(F.col("mean_base_fee_per_gas")))
    names = []
    for i in range(1, lags + 1):
        lagged = lagged.withColumn(f"lag_{i}", F.lag("y", i).over(w)).withColumn(
            f"age_{i}", F.col("_h") - F.lag("_h", i).over(w))
        names += [f"lag_{i}", f"age_{i}"]
    lagged = lagged.checkpoint()
    complete = F.lit(True)
    for c in names:
        complete = complete & F.col(c).isNotNull()
    train = lagged.where(complete & F.col("y").isNotNull())
    persistence = F.exp(F.col("lag_1"))
    if train.limit(len(names) + 2).count() > len(names) + 1:
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        lr = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01)
        model = Pipeline(stages=[assembler, lr]).fit(train)
        scored = model.transform(lagged.where(complete))
        forecast = F.exp("prediction")
        rest = lagged.where(~complete).withColumn("prediction", F.lit(None).cast("double"))
        scored = scored.drop("features").unionByName(rest)
    else:
        scored, forecast = lagged, persistence
    return scored.select(
        "hour_start", "mean_base_fee_per_gas",
        F.coalesce(forecast, persistence).alias("forecast_base_fee_per_gas"),
    )


def gas_price_anomalies(transactions: DataFrame, threshold: float = 3.5, min_block: int = 5) -> DataFrame:
    """Transactions whose gas price is far from the usual price of their block and of their
    hour, without labels.

    Each score is a robust z-score of log gas price: distance from the median over 1.4826
    times the median absolute deviation (floored so identical prices do not divide by zero).
    Within a block (a bounded group) the medians are exact; within an hour they come from
    mergeable quantile summaries, since an hour can hold very many transactions. A transaction
    is flagged when its block score exceeds ``threshold`` (blocks of at least ``min_block``
    priced transactions) or its hour score does.
    """
    txs = distinct_by_hash(transactions, ["block_hash", "block_number", "block_timestamp", "gas_price"]).where(
        F.col("gas_price") > 0
    ).withColumn("_lg", F.log(F.col("gas_price").cast("double"))).withColumn(
        "_hour", F.date_trunc("hour", "block_timestamp"))
    floor = F.lit(0.05)
    block_med = txs.groupBy("block_hash").agg(F.median("_lg").alias("_bmed"), F.count(F.lit(1)).alias("_n"))
    hour_med = txs.groupBy("_hour").agg(F.percentile_approx("_lg", 0.5, 10000).alias("_hmed"))
    dev = txs.join(block_med, "block_hash").join(hour_med, "_hour").withColumn(
        "_bad", F.abs(F.col("_lg") - F.col("_bmed"))).withColumn("_had", F.abs(F.col("_lg") - F.col("_hmed")))
    block_mad = dev.groupBy("block_hash").agg(F.median("_bad").alias("_bmad"))
    hour_mad = dev.groupBy("_hour").agg(F.percentile_approx("_had", 0.5, 10000).alias("_hmad"))
    scored = dev.join(block_mad, "block_hash").join(hour_mad, "_hour").select(
        "hash", "block_number", "block_timestamp", "gas_price",
        F.exp("_bmed").alias("block_median_gas_price"),
        F.when(F.col("_n") >= min_block, F.col("_bad") / (F.lit(1.4826) * F.greatest("_bmad", floor))).alias("robust_z"),
        (F.col("_had") / (F.lit(1.4826) * F.greatest("_hmad", floor))).alias("hour_z"),
    )
    return scored.where((F.col("robust_z") > threshold) | (F.col("hour_z") > threshold))
