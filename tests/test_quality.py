"""Shape rules, gap and session detection against brute force, and reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from ledgerlens.operators import quality
from ledgerlens.plans import jobs
from ledgerlens.schemas import BLOCK_SCHEMA, TRANSACTION_SCHEMA
from tests.helpers import assert_same_rows, normalized

H = "0x" + "ab" * 32
A = "0x" + "cd" * 20


def tx(**kw):
    base = {c: None for c in TRANSACTION_SCHEMA.fieldNames()}
    base.update(hash=H, nonce=0, transaction_index=0, from_address=A, block_number=1, block_hash=H,
                block_timestamp=dt.datetime(2021, 8, 1), gas=21000, receipt_gas_used=21000)
    base.update(kw)
    return base


def test_transaction_rules(spark):
    # Made-up rows for the test, each breaking one rule on purpose.
    cases = [
        (tx(), None),
        (tx(hash=None), "required"),
        (tx(hash=" " + H), "hash_format"),
        (tx(hash=H.upper().replace("0X", "0x")), None),
        (tx(to_address="0x12"), "address_format"),
        (tx(receipt_status=2), "status"),
        (tx(gas_price=-1), "negative"),
        (tx(receipt_gas_used=21001), "gas_exceeded"),
    ]
    df = spark.createDataFrame([Row(**r, ) for r, _ in cases], TRANSACTION_SCHEMA)
    got = [r.rule for r in quality.classify(df, quality.transaction_rule()).collect()]
    assert got == [want for _, want in cases]


def test_block_rules(spark):
    def block(**kw):
        base = {c: None for c in BLOCK_SCHEMA.fieldNames()}
        base.update(timestamp=dt.datetime(2021, 8, 1), number=1, hash=H, nonce="0x0", gas_limit=10, gas_used=5)
        base.update(kw)
        return base
    cases = [(block(), None), (block(nonce=None), "required"), (block(parent_hash="x"), "hash_format"),
             (block(miner="0xZZ"), "address_format"), (block(size=-5), "negative"),
             (block(gas_used=11), "gas_exceeded")]
    df = spark.createDataFrame([Row(**r) for r, _ in cases], BLOCK_SCHEMA)
    assert [r.rule for r in quality.classify(df, quality.block_rule()).collect()] == [w for _, w in cases]


def brute_gaps(values):
    vals = sorted(set(values))
    return [(a + 1, b - 1, b - a - 1) for a, b in zip(vals, vals[1:]) if b - a > 1]


def test_block_gaps_across_ranges(spark):
    rng = random.Random(3)
    numbers = [n for n in range(100, 400) if rng.random() < 0.6] + [100, 100]
    df = spark.createDataFrame([(n,) for n in numbers], "number bigint")
    got = quality.block_gaps(df, range_size=8).select("gap_start", "gap_end", "missing")
    assert normalized(got.collect()) == normalized(brute_gaps(numbers))


def test_nonce_gaps_across_ranges(spark):
    rng = random.Random(5)
    rows = [(s, n) for s in ("0xA", "0xa", "0xb") for n in range(0, 120) if rng.random() < 0.5]
    df = spark.createDataFrame(rows + rows[:5], "from_address string, nonce bigint")
    want = [(s, a, b, m) for s in ("0xA", "0xa", "0xb")
            for a, b, m in [(x - 1, y + 1, y - x + 1) for x, y, _ in brute_gaps([n for t, n in rows if t == s])]]
    got = quality.nonce_gaps(df, range_size=16).select("from_address", "after_nonce", "next_nonce", "missing")
    assert normalized(got.collect()) == normalized(want)


def brute_sessions(rows, gap):
    out = []
    for sender in {s for s, _, _ in rows}:
        times = sorted({h: t for s, h, t in rows if s == sender}.values())
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((sender, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((sender, start, prev, n))
    return out


def test_sender_sessions_cross_bucket_borders(spark):
    rng = random.Random(7)
    base = dt.datetime(2021, 8, 1)
    rows = []
    for i in range(400):
        sender = rng.choice(["0xhot", "0xhot", "0xhot", "0xa", "0xb"])
        rows.append((sender, f"0x{i:04x}", base + dt.timedelta(minutes=rng.randint(0, 3000))))
    rows += rows[:10]  # export copies
    df = spark.createDataFrame(rows, "from_address string, hash string, block_timestamp timestamp")
    got = quality.sender_sessions(df, gap_seconds=1800)
    assert normalized(got.collect()) == normalized(brute_sessions(rows, 1800))


def test_consistency_issues(spark):
    blocks = spark.createDataFrame(
        [Row(number=1, hash="0xb1", timestamp=dt.datetime(2021, 8, 1)),
         Row(number=2, hash="0xb2", timestamp=dt.datetime(2021, 8, 2))],
        "number bigint, hash string, timestamp timestamp")
    txs = spark.createDataFrame(
        [Row(hash="0x1", block_number=1, block_hash="0xb1", block_timestamp=dt.datetime(2021, 8, 1)),
         Row(hash="0x1", block_number=1, block_hash="0xb1", block_timestamp=dt.datetime(2021, 8, 1)),
         Row(hash="0x2", block_number=3, block_hash="0xb3", block_timestamp=dt.datetime(2021, 8, 3)),
         Row(hash="0x3", block_number=2, block_hash="0xbX", block_timestamp=dt.datetime(2021, 8, 2)),
         Row(hash="0x4", block_number=2, block_hash="0xb2", block_timestamp=dt.datetime(2021, 8, 5))],
        "hash string, block_number bigint, block_hash string, block_timestamp timestamp")
    got = {r.hash: r.issue for r in quality.tx_block_consistency(txs, blocks).collect()}
    assert got == {"0x2": "no_block", "0x3": "hash_mismatch", "0x4": "time_mismatch"}


SQL_CHECKS = [
    ("validate_transactions", quality.VALIDATE_TRANSACTIONS_SQL),
    ("validate_blocks", quality.VALIDATE_BLOCKS_SQL),
    ("dedupe_transactions", quality.DEDUPE_TRANSACTIONS_SQL),
    ("dedupe_blocks", quality.DEDUPE_BLOCKS_SQL),
    ("block_gaps", quality.BLOCK_GAPS_SQL),
    ("nonce_gaps", quality.NONCE_GAPS_SQL),
    ("sender_sessions", quality.SENDER_SESSIONS_SQL),
    ("cumulative_gas_check", quality.CUMULATIVE_GAS_CHECK_SQL),
    ("block_tx_count_check", quality.BLOCK_TX_COUNT_CHECK_SQL),
    ("tx_block_consistency", quality.TX_BLOCK_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKS)
def test_quality_matches_reference_sql(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)
