"""What was known when: transactions by day of arrival, and how figures changed with later ones.

A day of arrival holds the latest message of each hash that came on that day. The table as known
at the end of a day is the latest of these rows per hash, up to that day, so no day is stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import utc_date
from ledgerlens.operators.chain import DELIVERY_ORDER, DELIVERY_TYPES, latest_per_key
from ledgerlens.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources.messages import decode_topic, decoded_topic_sql

ARRIVAL_KEY = ["known_date", "hash"]
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("known_date", T.DateType()), *TRANSACTION_SCHEMA.fields,
    *[T.StructField(name, kind) for name, kind in DELIVERY_TYPES.items()],
])


def arrivals(messages: DataFrame) -> DataFrame:
    """Decoded transactions with their day of arrival; those without hash or block time are left out."""
    decoded = decode_topic(messages.withColumnRenamed("timestamp", "broker_time"), "transaction", keep=DELIVERY_ORDER)
    named = decoded.where(F.col("hash").isNotNull() & F.col("block_timestamp").isNotNull())
    return named.select(utc_date("broker_time").alias("known_date"), *TRANSACTION_COLUMNS, *DELIVERY_ORDER)


def known_by(stored: DataFrame, day: dt.date) -> DataFrame:
    """The transaction table as it was known at the end of ``day``: one row per hash."""
    return latest_per_key(stored.where(F.col("known_date") <= F.lit(day)), "hash", TRANSACTION_COLUMNS)


def revised_figures(stored: DataFrame) -> DataFrame:
    """Per day of block time and day of arrival on which they changed: transactions and wei moved.

    Each arrival adds its row to the figures and takes away the one it replaces, so days of arrival
    are never compared as whole tables.
    """
    before = Window.partitionBy("hash").orderBy("known_date")
    row = F.struct(
        utc_date("block_timestamp").alias("tx_date"),
        F.when(F.col("receipt_status") == 1, F.col("value")).alias("moved"),
    )
    rows = stored.select("known_date", "hash", row.alias("row"))
    steps = rows.withColumn("replaced", F.lag("row").over(before)).select("known_date", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("row")), F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("row")),
    )).alias("step")).where("step.row IS NOT NULL")
    moved = F.coalesce(F.col("step.row.moved"), F.lit(0).cast("decimal(38,0)"))
    changes = steps.groupBy(F.col("step.row.tx_date").alias("tx_date"), "known_date").agg(
        F.sum("step.sign").alias("more"),
        F.sum(F.when(F.col("step.sign") > 0, moved).otherwise(-moved)).cast("decimal(38,0)").alias("more_wei"),
    )
    so_far = Window.partitionBy("tx_date").orderBy("known_date")
    return changes.where("more != 0 OR more_wei != 0").select(
        "tx_date", "known_date", F.sum("more").over(so_far).alias("transactions"),
        F.sum("more_wei").over(so_far).cast("decimal(38,0)").alias("moved_wei"),
    )


def report_revisions_sql() -> str:
    """Reference SQL: every day of arrival as a whole table, compared with the one before."""
    return f"""
WITH m AS (SELECT *, CAST(timezone('UTC', broker_time) AS DATE) AS arrived,
                  CAST(timezone('UTC', block_timestamp) AS DATE) AS tx_date
           FROM {decoded_topic_sql("transaction")} WHERE hash IS NOT NULL AND block_timestamp IS NOT NULL),
days AS (SELECT DISTINCT arrived AS known_date FROM m),
versions AS (SELECT known_date, m.* FROM days JOIN m ON arrived <= known_date
             QUALIFY row_number() OVER (PARTITION BY known_date, hash ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) = 1),
figures AS (SELECT d.tx_date, days.known_date, COUNT(v.hash) AS transactions,
                   CAST(COALESCE(SUM(v.value) FILTER (WHERE v.receipt_status = 1), 0) AS DECIMAL(38,0)) AS moved_wei
            FROM (SELECT DISTINCT tx_date FROM m) d CROSS JOIN days
            LEFT JOIN versions v ON v.tx_date = d.tx_date AND v.known_date = days.known_date GROUP BY 1, 2)
SELECT * FROM figures WINDOW w AS (PARTITION BY tx_date ORDER BY known_date)
QUALIFY transactions != COALESCE(lag(transactions) OVER w, 0) OR moved_wei != COALESCE(lag(moved_wei) OVER w, 0)
"""
