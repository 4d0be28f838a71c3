"""CSV shard parsing against a plain-Python reading of the same rules, plus round trips."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import Row

INT = re.compile(r"^-?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = [re.compile(r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}) UTC$"), re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$")]


def convert(text, data_type):
    """One field by the shard rules; raises ValueError when it does not parse."""
    name = data_type.simpleString()
    if name == "string":
        return text
    if name == "bigint":
        if not INT.match(text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if name.startswith("decimal"):
        if not NUM.match(text):
            raise ValueError(text)
        try:
            v = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        except InvalidOperation as err:
            raise ValueError(text) from err
        if len(str(abs(v))) > 38:
            raise ValueError(text)
        return v
    if name == "timestamp":
        for pattern in TS:
            m = pattern.match(text)
            if m:
                return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}+00:00")
        raise ValueError(text)
    raise TypeError(name)


def _lines(spark, items):
    return spark.createDataFrame([Row(file_name=f, line_no=n, line=t) for f, n, t in items],
                                 "file_name string, line_no bigint, line string")


def test_command_line_runs_a_job(spark, small, tmp_path):
    from ledgerlens.__main__ import main
    main(["jobs.top_miners", small, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["miner", "total_block_reward"]
