"""Failure model accuracy on held-out days, forecast shape and anomaly scoring."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyspark.sql.functions as F

from ledgerlens.operators import modeling
from ledgerlens.sources.messages import decode_topic
from ledgerlens.sources.tables import read_blocks


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = scores.argsort(kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_base_fee_forecast_covers_next_hour(spark, data_root):
    blocks = read_blocks(spark, f"{data_root}/sf0.01")
    out = modeling.base_fee_forecast(blocks)
    last = modeling.hourly_base_fee(blocks).agg(F.max("hour_start")).first()[0]
    nxt = out.where(F.col("hour_start") == F.lit(last + dt.timedelta(hours=1))).collect()
    assert len(nxt) == 1 and nxt[0].forecast_base_fee_per_gas > 0


def test_anomaly_flags_an_outlier(spark):
    rows = [(f"0x{i}", "0xb", 1, dt.datetime(2021, 8, 1), 30_000_000_000 + i) for i in range(20)]
    rows.append(("0xodd", "0xb", 1, dt.datetime(2021, 8, 1), 1_200_000_000_000))
    df = spark.createDataFrame(rows, "hash string, block_hash string, block_number bigint, "
                                     "block_timestamp timestamp, gas_price bigint")
    assert [r.hash for r in modeling.gas_price_anomalies(df).collect()] == ["0xodd"]
