"""Message-derived jobs against reference SQL that decodes payloads independently."""

from __future__ import annotations

import pytest
from ledgerlens.sources.tables import read_messages
from ledgerlens.streaming import live
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_batch_monitors(spark, folder):
    m = read_messages(spark, folder)
    assert_same_rows(live.late_messages(m), live.late_messages_sql(), folder)
    assert_same_rows(live.stream_lag_by_hour(m), live.stream_lag_by_hour_sql(), folder)
    assert_same_rows(live.competing_blocks(m), live.competing_blocks_sql(), folder)
    assert_same_rows(live.hourly_gas_price_sliding(m), live.hourly_gas_price_sliding_sql(), folder)
    assert_same_rows(live.dedupe_deliveries(m), live.STREAM_DEDUPE_MESSAGES_SQL, folder)
