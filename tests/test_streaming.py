"""Streaming jobs against batch computations over the same messages."""

from __future__ import annotations

import datetime as dt

import pyspark.sql.functions as F
import pytest
from pyspark.sql import types as T
from ledgerlens.schemas import TRANSACTION_COLUMNS
from ledgerlens.sources.messages import decode_topic
from ledgerlens.sources.tables import read_messages
from tests.helpers import normalized


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def messages(spark, folder):
    return read_messages(spark, folder)


def same(a, b):
    got, want = normalized(a.collect()), normalized(b.collect())
    assert got == want, (len(got), len(want))
    return len(got)


def test_table_as_known_on_a_day(spark, folder, messages):
    from ledgerlens.operators import revisions

    stored = revisions.arrivals(messages)
    days = sorted(r[0] for r in stored.select("known_date").distinct().collect())
    for day in (days[0], days[-1]):
        rows = revisions.known_by(stored, day)
        seen = stored.where(F.col("known_date") <= F.lit(day))
        assert rows.count() == seen.select("hash").distinct().count() and rows.columns == TRANSACTION_COLUMNS
