"""Physical plans: filters reach the scan, only needed columns are read, no Python in reports."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import jobs


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schema(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_daily_stats_prunes_and_pushes(spark, small):
    plan = plan_text(jobs.daily_transaction_stats(spark, small))
    assert "EqualTo(receipt_status,1)" in plan and "GreaterThan(value,0)" in plan
    cols = set(re.findall(r"(?:^|,)(\w+):", read_schema(plan)[0]))
    assert cols == {"value", "gas_price", "receipt_gas_used", "receipt_status", "block_timestamp"}


def test_top_miners_window_is_pushed_and_merged_without_full_sort(spark, small):
    plan = plan_text(jobs.top_miners(spark, small))
    assert "GreaterThanOrEqual(timestamp," in plan
    assert "TakeOrderedAndProject" in plan
    assert read_schema(plan) == ["timestamp:timestamp,miner:string"]


def test_table_difference_needs_no_join(spark, small):
    plan = plan_text(jobs.table_difference(spark, small))
    assert "Join" not in plan


@pytest.mark.parametrize("job", [jobs.daily_transaction_stats, jobs.top_miners, jobs.address_flows,
                                 jobs.block_metrics, jobs.sender_sessions])
def test_no_python_evaluation(spark, small, job):
    plan = plan_text(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
