"""Approximate reports against their exact counterparts and stated error bounds."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from ledgerlens.operators import analytics, approx
from ledgerlens.operators.common import distinct_by_hash
from ledgerlens.sources.tables import read_transactions


def test_approx_senders_within_five_percent(spark, data_root):
    tx = read_transactions(spark, f"{data_root}/sf0.01")
    est = approx.approx_daily_active_senders(tx)
    exact = analytics.daily_active_addresses(tx)
    j = est.join(exact, "tx_date")
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("est_senders") - F.col("senders")) > 0.05 * F.col("senders")).count() == 0
    assert j.where(est.transactions != exact.transactions).count() == 0


def test_approx_quantiles_rank_error(spark, data_root):
    tx = read_transactions(spark, f"{data_root}/sf0.01")
    q = approx.approx_gas_price_quantiles(tx).collect()
    rows = distinct_by_hash(tx, ["block_timestamp", "gas_price"]).where(F.col("gas_price").isNotNull()) \
        .select(F.to_date("block_timestamp").alias("d"), "gas_price").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.d, []).append(r.gas_price)
    for r in q:
        values = by_day[r.tx_date]
        n = len(values)
        assert r.transactions == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_heavy_hitters_guarantee(spark, data_root):
    tx = read_transactions(spark, f"{data_root}/sf0.01").repartition(4)
    got = {r.to_address: r.est_transactions for r in approx.approx_top_receivers(tx, counters=401).collect()}
    keys = distinct_by_hash(tx, ["to_address"]).where(F.col("to_address").isNotNull())
    exact = {r.a: r["count"] for r in keys.groupBy(F.lower("to_address").alias("a")).count().collect()}
    n = sum(exact.values())
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
        if a in got:
            assert c >= 0.005 * n
            assert abs(got[a] - c) <= 0.005 * n


def test_heavy_hitters_refuse_too_few_counters(spark, small):
    with pytest.raises(ValueError):
        approx.approx_top_receivers(read_transactions(spark, small), counters=50)
