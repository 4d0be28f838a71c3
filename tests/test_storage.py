"""Database round trips, date-partitioned landing, merges, the main chain and reconciliation."""

from __future__ import annotations

import datetime as dt

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Row

from ledgerlens.operators import chain
from ledgerlens.operators.quality import dedupe_by_hash
from ledgerlens.sources.messages import decode_topic
from ledgerlens.sources.tables import  read_transactions
from ledgerlens.sources.versions import BUCKET
from tests.helpers import normalized


def test_upsert_latest_message_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame([("0x1", "old"), ("0x2", "keep")], "hash string, block_hash string")
    t = dt.datetime(2021, 9, 1)
    updates = spark.createDataFrame(
        [("0x1", "sibling", t, 0, 5), ("0x1", "winner", t + dt.timedelta(seconds=1), 0, 6),
         ("0x3", "new", t, 1, 1), ("0x3", "new-later-offset", t, 1, 2)],
        "hash string, block_hash string, broker_time timestamp, partition int, offset bigint")
    once = chain.upsert_transactions(stored, updates)
    twice = chain.upsert_transactions(once, updates)
    assert {r.hash: r.block_hash for r in once.collect()} == {"0x1": "winner", "0x2": "keep", "0x3": "new-later-offset"}
    assert normalized(once.collect()) == normalized(twice.collect())


def test_canonical_chain_walks_parents(spark):
    t = dt.datetime(2021, 9, 1)
    blocks = [("h1", 1, "h0"), ("h2", 2, "h1"), ("h3", 3, "h2"), ("s3", 3, "h2"), ("h4", 4, "h3"),
              ("h5", 5, "h4"), ("h6", 6, "h5"), ("g9", 9, "gone"), ("h7", 7, "h6")]
    rows = [Row(hash=h, number=n, parent_hash=p, broker_time=t + dt.timedelta(seconds=i), partition=0, offset=i)
            for i, (h, n, p) in enumerate(blocks)]
    # the tip is the highest block (g9), whose parent is absent: the chain is that block alone
    df = spark.createDataFrame(rows)
    assert [(r.hash, r.depth) for r in chain.canonical_chain(df).collect()] == [("g9", 0)]
    df2 = spark.createDataFrame([r for r in rows if r.hash != "g9"])
    got = {r.hash: r.depth for r in chain.canonical_chain(df2).collect()}
    assert got == {"h7": 0, "h6": 1, "h5": 2, "h4": 3, "h3": 4, "h2": 5, "h1": 6}
    # a block that names itself, or a circle of blocks, ends the chain
    for block, parent in (("h1", "h1"), ("h1", "h5"), ("h7", "h7")):
        circular = df2.withColumn("parent_hash", F.when(F.col("hash") == block, parent).otherwise(F.col("parent_hash")))
        want = {"h7": 0} if block == "h7" else got
        assert {r.hash: r.depth for r in chain.canonical_chain(circular).collect()} == want


def test_merge_into_table_keeps_the_latest_delivery(spark, tmp_path):
    rows = spark.createDataFrame([(n, f"v{n}") for n in range(0, 50)], "number bigint, v string")
    bucket = chain.height_bucket("number", 10)
    table = chain.create_keyed_table(rows, f"{tmp_path}/t", bucket)

    def update(*rows):
        at = dt.datetime(2021, 9, 1)
        rows = [(n, v, at + dt.timedelta(minutes=minute), 0, minute) for n, v, minute in rows]
        return spark.createDataFrame(rows, "number bigint, v string, broker_time timestamp, partition int, offset bigint")

    for _ in range(2):  # merging the same updates again changes nothing
        chain.merge_into_table(table, update((5, "new5", 3), (55, "new55", 3)), "number", bucket)
        got = {r.number: r.v for r in table.read(spark).collect()}
        assert len(got) == 51 and got[5] == "new5" and got[55] == "new55" and got[7] == "v7"
    chain.merge_into_table(table, update((5, "older", 2), (7, "new7", 2)), "number", bucket)
    got = {r.number: r.v for r in table.read(spark).collect()}
    assert got[5] == "new5" and got[7] == "new7"


def test_stopped_merge_loses_no_row(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("number"))
    bucket = chain.height_bucket("number", 10)
    table = chain.create_keyed_table(rows, f"{tmp_path}/t", bucket)
    before = table.read(spark)
    broken = table.read(spark, ["1", "2"]).withColumn("number", F.when(F.col("number") == 25, F.raise_error(F.lit("stopped halfway"))).otherwise(F.col("number")))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(broken, bucket)
    assert table.read(spark).count() == 100
    table.replace(before.where("number = 11"), bucket, ["1", "2"])  # bucket 2 is left without rows
    assert table.read(spark).count() == 81 and table.read(spark, ["2"]).count() == 0
    assert before.count() == 100


def test_stored_table_removes_only_what_it_replaced(spark, tmp_path):
    table = chain.create_keyed_table(spark.range(20).toDF("number"), f"{tmp_path}/t", chain.height_bucket("number", 10))
    table.keep_seconds = -1
    for _ in range(4):
        table.replace(table.read(spark, ["0"]), chain.height_bucket("number", 10))
    assert table.read(spark).count() == 20
    assert len(list((tmp_path / "t" / "parts").iterdir())) <= 4


def test_gathered_rows_are_shuffled_once(spark, small, capsys):
    gathered = chain.gather(read_transactions(spark, small), chain.hash_bucket("hash", 4), "hash")
    stored = dedupe_by_hash(gathered, BUCKET)
    stored.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert stored.count() == dedupe_by_hash(read_transactions(spark, small)).count()
