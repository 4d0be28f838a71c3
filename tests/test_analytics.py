"""Address, producer and fee reports against reference SQL on the odd and smallest tables."""

from __future__ import annotations

import pytest

from ledgerlens.operators import analytics
from ledgerlens.plans import jobs
from tests.helpers import assert_same_rows

NAMES = [
    "daily_active_addresses", "top_senders", "top_receivers_by_volume", "address_flows",
    "miner_daily_share", "miner_fee_revenue", "base_fee_burned_daily", "priority_fees",
    "block_utilization_daily", "failure_rate_by_contract", "method_selector_counts",
    "contract_creations_daily", "whale_transfers", "rolling_7day_volume", "miner_rank_by_day",
    "hourly_activity_rollup", "new_addresses_daily", "gas_price_percentiles_daily", "value_histogram",
    "sender_retention",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(analytics, f"{name.upper()}_SQL"), folder)
