"""One transaction table from the export, CSV shards and messages; stored versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.consolidate import consolidated_transactions_sql
from ledgerlens.plans import consolidation
from ledgerlens.schemas import EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA, TRANSACTION_TOPIC
from ledgerlens.sources.versions import VersionedTable
from tests.helpers import assert_same_rows, normalized

DAY = dt.datetime(2021, 9, 1)
COLUMNS = TRANSACTION_SCHEMA.fieldNames()


def row(hash_: str, nonce: int, **other) -> tuple:
    """A transaction made up for the test; ``nonce`` tells which source a row comes from."""
    values = {"hash": hash_, "nonce": nonce, "transaction_index": 0, "from_address": "0xa", "gas": 1, "block_timestamp": DAY,
              "block_number": 5, "block_hash": "0xb", "receipt_status": 1, **other}
    return tuple(values.get(x) for x in COLUMNS)


def line(hash_: str, nonce: int) -> str:
    values = {"block_timestamp": "2021-09-01 00:00:00 UTC", "receipt_status": 1}
    return ",".join("" if x is None else str(values.get(c, x)) for c, x in zip(COLUMNS, row(hash_, nonce), strict=True))


def message(hash_: str, nonce: int, seconds: int, partition: int, offset: int, **other) -> tuple:
    body = {k: v for k, v in zip(COLUMNS, row(hash_, nonce, **other), strict=True) if v is not None} | {"block_timestamp": "2021-09-01T00:00:00.000Z"}
    return (hash_.encode(), json.dumps(body).encode(), TRANSACTION_TOPIC, partition, offset, DAY + dt.timedelta(seconds=seconds), 0)


def test_precedence_of_sources_and_reruns(spark, tmp_path):
    exported = spark.createDataFrame([row("0x1", 1), row("0x2", 2), row("0X3", 3), row("0x3", 30), row("0x4", 4), row("0x5", 5)], TRANSACTION_SCHEMA)
    lines = spark.createDataFrame([
        ("transactions/b.csv", 1, line("0x2", 20)), ("transactions/a.csv", 9, line("0x2", 21)), ("transactions/a.csv", 7, line(" 0X2 ", 22)),
        ("transactions/a.csv", 3, line("0x4", 40)), ("transactions/a.csv", 2, "cut,off"),
    ], EXPORT_LINE_SCHEMA)
    messages = spark.createDataFrame([
        message("0x4", 41, 5, 0, 1), message("0x4", 42, 6, 0, 2), message("0x4", 43, 6, 1, 0, gas_price=7), message("0x4", 44, 6, 1, 1),
        message("0x6", 60, 1, 0, 3), (b"0x5", b"not json", TRANSACTION_TOPIC, 0, 4, DAY, 0),
    ], MESSAGE_SCHEMA)
    runs = [consolidation.consolidate_sources(exported, lines, messages, str(tmp_path)) for _ in range(2)]
    got = {x.hash: x for x in runs[1].collect()}
    # 0X3 is before 0x3 as text. All columns are the winner's, so the gas price of an older message is gone.
    assert {k: x.nonce for k, x in got.items()} == {"0x1": 1, "0x2": 22, "0x3": 3, "0x4": 44, "0x5": 5, "0x6": 60}
    assert got["0x4"].gas_price is None
    assert normalized(runs[0].collect()) == normalized(runs[1].collect())
    refused = [VersionedTable(f"{tmp_path}/{x}").read(spark).collect() for x in (consolidation.BAD_LINES, consolidation.BAD_MESSAGES)]
    assert [[x.reason for x in y] for y in refused] == [["field_count"], ["not_json_object"]]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_consolidated_tables_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert assert_same_rows(consolidation.consolidate_transactions(spark, folder), consolidated_transactions_sql(), folder) > 100


def test_readers_see_complete_versions_only(spark, tmp_path):
    table = VersionedTable(f"{tmp_path}/table")
    with pytest.raises(LookupError):
        table.read(spark)
    table.commit(spark.range(10).repartition(5), "first")
    before = table.read(spark)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped halfway")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        table.commit(broken, "second")
    assert table.read(spark).count() == 10
    table.commit(spark.range(3), "second")
    assert (before.count(), table.read(spark).count(), table.read(spark, "first").count()) == (10, 3, 10)
    table.compact(spark, "first", 1)
    assert table.read(spark, "first").count() == 10 and len(table.read(spark, "first").inputFiles()) == 1
    assert before.count() == 10
