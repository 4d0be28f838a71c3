"""Branches of the chain: which of several blocks at a height stays, and what was replaced.

A block's parent is the block that its ``parent_hash`` names, if that is there and one lower.
Blocks rank by larger number, then earlier ``seen_at``, then smaller hash, and a block's tip is the
first-ranked of itself and its descendants. Of several blocks at a height, the one with the
first-ranked tip stays. Where a height has one block only, all branches that go on run through
it. So only contested heights and the block above them need to be searched for tips, however long
the chain is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import distinct_by_hash


def lift_parents(links: DataFrame) -> DataFrame:
    """Each ``hash`` with an ancestor twice as far up as ``up``, or null beyond the last."""
    return links.select("hash", "up").join(links.select(F.col("hash").alias("up"), F.col("up").alias("next")), "up", "left").select("hash", F.col("next").alias("up"))


def branch_tips(headers: DataFrame) -> DataFrame:
    """``number, hash, parent, tip, blocks``: each header once, with its tip within its run of contested heights.

    ``parent`` is the parent's hash if that block is there, ``tip`` a struct that orders tips by
    rank (``height, seen_at, hash``, height negated), and ``blocks`` how many blocks the number has.
    Every round doubles the distance over which tips are known, so a run of n heights takes about log2(n).
    """
    blocks = distinct_by_hash(headers, ["number", "parent_hash", "seen_at"])
    sizes = blocks.groupBy("number").agg(F.count("*").alias("blocks"))
    lower = sizes.select((F.col("number") + 1).alias("number"), F.col("blocks").alias("below"))
    parents = blocks.select((F.col("number") + 1).alias("number"), F.col("hash").alias("parent_hash"), F.col("hash").alias("parent"))
    placed = blocks.join(sizes, "number").join(lower, "number", "left").join(parents, ["number", "parent_hash"], "left")
    placed = placed.withColumn("tip", F.struct((-F.col("number")).alias("height"), "seen_at", "hash")).drop("parent_hash", "seen_at").checkpoint()

    searched = placed.where("blocks > 1 OR below > 1")
    # A block on an uncontested height ends the search: what is above it can't change the order below.
    tips = searched.select("hash", "tip", F.when(F.col("below") > 1, F.col("parent")).alias("up")).checkpoint()
    while not tips.where("up IS NOT NULL").isEmpty():
        above = tips.where("up IS NOT NULL").groupBy(F.col("up").alias("hash")).agg(F.min("tip").alias("higher"))
        tips = tips.join(lift_parents(tips).withColumnRenamed("up", "next"), "hash").join(above, "hash", "left").select(
            "hash", F.least("tip", "higher").alias("tip"), F.col("next").alias("up")).checkpoint()
    found = tips.select("hash", F.col("tip").alias("found"))
    return placed.join(found, "hash", "left").select("number", "hash", "parent", F.coalesce("found", "tip").alias("tip"), "blocks")


def reorg_depth(headers: DataFrame) -> DataFrame:
    """Per number that several blocks share: ``winner``, the hash that stays, and ``depth``, the
    number of blocks in the longest line of replaced blocks, parent to child, through this number.

    All descendants of a replaced block are replaced as well, so a line ends at its blocks' tip.
    """
    contested = branch_tips(headers).where("blocks > 1").checkpoint()
    winners = contested.groupBy("number").agg(F.min_by("hash", "tip").alias("winner"))
    replaced = contested.join(winners, "number").where("hash != winner").select("number", "hash", "parent", (-F.col("tip.height")).alias("last"))
    known = replaced.select(F.col("hash").alias("up"))
    tops = replaced.join(known, replaced["parent"] == known["up"], "left").select("hash", "up", F.col("number").alias("top")).checkpoint()
    while not tops.where("up IS NOT NULL").isEmpty():
        above = tops.select(F.col("hash").alias("up"), F.col("up").alias("next"), F.col("top").alias("higher"))
        tops = tops.join(above, "up", "left").select("hash", F.col("next").alias("up"), F.coalesce("higher", "top").alias("top")).checkpoint()
    lines = replaced.join(tops, "hash").groupBy("number").agg(F.max(F.col("last") - F.col("top") + 1).alias("depth"))
    return winners.join(lines, "number").select("number", "winner", "depth")


def main_chain(headers: DataFrame) -> DataFrame:
    """``number, hash, head``: the first-ranked block, whose number is ``head``, and its ancestors.

    At every height down to the first missing parent, the ancestor is the block that stays.
    """
    stays = branch_tips(headers).groupBy("number").agg(F.min_by(F.struct("hash", "parent"), "tip").alias("best")).select("number", "best.*")
    stays = stays.checkpoint()
    ends = stays.agg(F.max("number").alias("head"), F.max(F.when(F.col("parent").isNull(), F.col("number"))).alias("first"))
    return stays.join(F.broadcast(ends), F.col("number") >= F.col("first")).select("number", "hash", "head")


def transaction_finality(named: DataFrame, headers: DataFrame, settled_at: int = 12) -> DataFrame:
    """Per transaction of ``named`` (``hash, block_hash``; repeats allowed), how settled its block is.

    ``state`` is ``settled`` from ``settled_at`` confirmations on, before that ``pending``, and
    ``off_chain`` if no block that its rows name is on the main chain. Of several that are, the
    lowest counts.
    """
    chain = main_chain(headers).select(F.col("hash").alias("on_chain"), "number", (F.col("head") - F.col("number") + 1).alias("confirmations"))
    found = named.where("hash IS NOT NULL").distinct().join(chain, F.col("block_hash") == F.col("on_chain"), "left")
    best = found.groupBy("hash").agg(F.min(F.when(F.col("number").isNotNull(), F.struct("number", "on_chain", "confirmations"))).alias("best"))
    state = F.when(F.col("best").isNull(), "off_chain").when(F.col("best.confirmations") >= settled_at, "settled").otherwise("pending")
    return best.select("hash", F.col("best.on_chain").alias("block_hash"), F.col("best.confirmations").alias("confirmations"), state.alias("state"))


# Reference SQL (DuckDB) over view header_log, used by the tests: all descendants of contested blocks.
REORG_DEPTH_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT ON (hash) * FROM header_log),
links AS (SELECT c.hash, p.hash AS parent FROM b AS c JOIN b AS p ON p.hash = c.parent_hash AND p.number = c.number - 1),
busy AS (SELECT number FROM b GROUP BY 1 HAVING count(*) > 1),
below(root, hash) AS (
  SELECT hash, hash FROM b WHERE number IN (FROM busy)
  UNION ALL SELECT root, links.hash FROM below JOIN links ON parent = below.hash),
tips AS (SELECT root, b.number, b.seen_at, b.hash AS tip FROM below JOIN b USING (hash)
         QUALIFY row_number() OVER (PARTITION BY root ORDER BY b.number DESC, b.seen_at, b.hash) = 1),
ranked AS (SELECT b.number, b.hash, row_number() OVER (
             PARTITION BY b.number ORDER BY tips.number DESC, tips.seen_at, tips.tip) AS place FROM tips JOIN b ON b.hash = root),
gone AS (SELECT number, hash FROM ranked WHERE place > 1),
lines(first, hash, length) AS (
  SELECT hash, hash, 1 FROM gone
  UNION ALL SELECT first, links.hash, length + 1 FROM lines JOIN links ON parent = lines.hash JOIN gone ON gone.hash = links.hash),
paths AS (SELECT l.first, l.hash AS last, l.length, f.number AS start FROM lines AS l JOIN gone AS f ON f.hash = l.first)
SELECT r.number, r.hash AS winner, (SELECT max(length) FROM paths WHERE r.number BETWEEN start AND start + length - 1) AS depth
FROM ranked AS r WHERE place = 1
"""
