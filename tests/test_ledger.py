"""Statements, token transfers, labels, and branches of the chain."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.functions.numbers import uint256_text
from ledgerlens.operators import analytics, forks, ledger
from ledgerlens.plans import jobs
from ledgerlens.sources.messages import decode_topic
from ledgerlens.sources.tables import read_messages, read_transactions
from tests.helpers import assert_same_rows

SEEN = dt.datetime(2021, 7, 1)
HEADERS = "hash string, number long, parent_hash string, seen_at timestamp"


def test_statements_equal_sql_and_end_at_the_net_flow(spark, small, odd, monkeypatch):
    monkeypatch.setattr(ledger, "PAGE_HEIGHTS", 3)
    for folder in (small, odd):
        assert_same_rows(jobs.account_statements(spark, folder), ledger.ACCOUNT_STATEMENTS_SQL, folder)
    txs = read_transactions(spark, small)
    net = {x.address: x.net_wei for x in analytics.address_flows(txs).collect()}
    total = {x.address: x.wei for x in ledger.account_statements(txs).groupBy("address").agg(F.sum("amount_wei").alias("wei")).collect()}
    assert all(net[x] == total.get(x, 0) for x in net)


def test_labels_equal_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(jobs.address_labels_daily(spark, folder), ledger.ADDRESS_LABELS_DAILY_SQL, folder)


def test_256_bit_integers_are_exact(spark):
    random.seed(1)
    values = [0, 1, 10**26 - 1, 10**26, 10**52 - 1, 10**52, 10**77, 2**256 - 1] + [random.getrandbits(random.randrange(1, 257)) for _ in range(500)]
    table = spark.createDataFrame([(f"{x:064x}", str(x)) for x in values], "digits string, want string")
    assert table.where(~uint256_text(F.col("digits")).eqNullSafe(F.col("want"))).count() == 0


def test_token_transfers_equal_plain_python(spark, small):
    txs = read_transactions(spark, small)
    selector = ledger.busiest_selector(txs)
    # Amounts and calls made up for the test: the largest amount, upper case, more data, and calls that don't fit.
    word = "0" * 24 + "AB" * 20
    made = {"m1": "ff" * 32, "m2": "FF" * 32 + "77", "m3": "0" * 64, "m4": "g" * 64, "m5": "1" * 63}
    extra = txs.limit(1).withColumns({"receipt_status": F.lit(1).cast("long"), "to_address": F.lit("0xT"), "from_address": F.lit("0xS")})
    for name, amount in made.items():
        txs = txs.unionByName(extra.withColumns({"hash": F.lit(name), "input": F.lit(selector.upper().replace("X", "x") + word + amount)}))
    want = set()
    for x in txs.where("receipt_status = 1 AND to_address IS NOT NULL AND input IS NOT NULL").collect():
        data = x.input.lower()
        digits = data[len(selector) :][:128]
        if data.startswith(selector) and digits.startswith("0" * 24) and len(digits) == 128 and not set(digits) - set("0123456789abcdef"):
            want.add((x.hash, x.to_address.lower(), x.from_address.lower(), "0x" + digits[24:64], str(int(digits[64:], 16))))
    got = ledger.token_transfers(txs, selector).select("hash", "token", "sender", "recipient", "amount").collect()
    assert len(got) == len(want) > 3 and set(map(tuple, got)) == want
    assert {"m1", "m2", "m3"} == {x.hash for x in got if x.hash in made}


def test_long_and_split_branches(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(jobs.reorg_depth(spark, folder), forks.REORG_DEPTH_SQL, folder)
    # Branches made up for the test: one of 40 blocks that splits, another that ends at the newest height.
    line = lambda name, start, end, parent, late: [
        (f"{name}{n}", n, f"{name}{n - 1}" if n > start else parent, SEEN + dt.timedelta(seconds=n + late)) for n in range(start, end)]
    headers = line("a", 0, 101, "?", 9) + line("b", 20, 60, "a19", 0) + line("c", 50, 53, "b49", 0) + line("d", 100, 101, "a99", 99)
    headers += [headers[0], ("loop", 70, "loop", SEEN), ("gap", 80, "a78", SEEN)]
    table = spark.createDataFrame(headers, HEADERS)
    got = {x.number: (x.winner, x.depth) for x in forks.reorg_depth(table).collect()}
    want = {n: (f"a{n}", 40) for n in range(20, 60)} | {100: ("a100", 1), 70: ("a70", 1), 80: ("a80", 1)}
    assert got == want
    assert {x.hash for x in forks.main_chain(table).collect()} == {f"a{n}" for n in range(101)}
    named = spark.createDataFrame([("t1", "b30"), ("t1", "a30"), ("t1", "a31"), ("t2", "b30"), ("t3", "a90"), ("t4", "a89"), ("t4", "a89"), (None, "a1")], "hash string, block_hash string")
    assert sorted(map(tuple, forks.transaction_finality(named, table).collect())) == [
        ("t1", "a30", 71, "settled"), ("t2", None, None, "off_chain"), ("t3", "a90", 11, "pending"), ("t4", "a89", 12, "settled")]
    assert forks.reorg_depth(table.limit(0)).count() == 0


def test_finality_follows_parents_in_plain_python(spark, small, odd):
    for folder in (small, odd):
        blocks = {x.hash: x for x in spark.read.parquet(f"{folder}/header_log.parquet").collect()}
        at = min(blocks.values(), key=lambda x: (-x.number, x.seen_at, x.hash))
        head, chain = at.number, {}
        while at:
            chain[at.hash] = at.number
            parent = blocks.get(at.parent_hash)
            at = parent if parent and parent.number == at.number - 1 else None
        txs = read_transactions(spark, folder).select("hash", "block_hash").unionByName(
            decode_topic(read_messages(spark, folder), "transaction").select("hash", "block_hash"))
        want = {x.hash: None for x in txs.collect() if x.hash is not None}
        for x in txs.collect():
            if x.hash is not None and x.block_hash in chain:
                want[x.hash] = min(want[x.hash] or (head + 1, ""), (chain[x.block_hash], x.block_hash))
        got = {x.hash: x for x in jobs.transaction_finality(spark, folder).collect()}
        assert got.keys() == want.keys()
        for name, best in want.items():
            row = got[name]
            assert (row.block_hash, row.confirmations) == ((best[1], head - best[0] + 1) if best else (None, None))
            assert row.state == ("off_chain" if not best else "settled" if row.confirmations >= 12 else "pending")
