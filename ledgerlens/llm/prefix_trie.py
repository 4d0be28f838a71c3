"""The trie of conversation openings: what conversations have in common from their first turn on.

A node stands for a sequence of first turns, and its members are the conversations that begin with
it. Turns are grouped by blocks of fixed length first, each named by a digest of everything up to
its end. Only where different blocks follow the same opening are their turns compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import store, text_or_empty

#: Turns in a block.
BLOCK = 4
#: Conversation ids that are joined to one text before hashing span at most this range.
ID_RANGE = 10_000

#: The digest of no turns.
START = "struct(0L AS a, 0L AS b)"


def prefix_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, at, here, chars``: each turn's place from 1, the digest of all turns up to it, its length.

    Turns go by number, those without one first; equal numbers go by role, then by a hash of the
    text. A digest is the XOR of 128-bit hashes of the turns with their places.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = hashed.withColumn("at", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    here = F.struct(*[F.bit_xor(F.xxhash64("at", x)).over(so_far).alias(x) for x in "ab"])
    return placed.select("conv_id", "at", here.alias("here"), "chars")


def conversation_blocks(digests: DataFrame) -> DataFrame:
    """``conv_id, before, after, turns``: a conversation's blocks, with the digests before and after each."""
    block = F.floor((F.col("at") - 1) / BLOCK).alias("block")
    gathered = digests.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("at", "here", "chars"))).alias("turns"))
    after = F.element_at("turns", -1)["here"]
    before = F.lag(after).over(Window.partitionBy("conv_id").orderBy("block"))
    return gathered.select("conv_id", F.coalesce(before, F.expr(START)).alias("before"), after.alias("after"), "turns")


def turn_totals(blocks: DataFrame, **totals: Column) -> DataFrame:
    """Totals over the members of each node, from those of blocks ``before, after, turns, alone``.

    A block that alone follows its opening has its members at each of its turns. Others are
    refined: their turns are grouped, as blocks that differ may begin alike.
    """
    turns = blocks.select("*", F.posexplode("turns").alias("i", "turn")).select(
        "alone", *totals,
        F.col("turn.at").alias("depth"), F.col("turn.here").alias("here"), F.col("turn.chars").alias("chars"),
        F.when(F.col("i") > 0, F.expr("turns[i - 1].here")).otherwise(F.col("before")).alias("parent"),
    )
    node = ["depth", "here", "parent", "chars"]
    refined = turns.where("NOT alone").groupBy(*node).agg(*[x.alias(name) for name, x in totals.items()])
    return refined.unionByName(turns.where("alone").select(*node, *totals))


def digest_members(ends: DataFrame) -> DataFrame:
    """``here, ends_sha256``: the hash of the ids of the conversations that end at a node, in order, joined by commas.

    Ranges of ids are joined to texts first; one task then hashes a node's texts in their order
    and holds one of them at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hashed = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids")), strict=True):
                if last == (a, b):
                    hashed.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, hashed.hexdigest()))
                last, hashed = (a, b), hashlib.sha256(ids.encode())
            yield as_batch(done)
        if last:
            yield as_batch([(*last, hashed.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["a", "b", "ends_sha256"])

    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    texts = ends.groupBy(F.col("here.a").alias("a"), F.col("here.b").alias("b"), F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids)
    ordered = texts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    hashed = ordered.select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("here"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further conversations that have no turns (``conv_id``); they are
    members of the root. Null roles and texts count as empty, rows without ``conv_id`` and other
    columns are ignored, and no conversations give no nodes. Columns:

    * ``conv_id`` (the smallest member) and ``depth``, which name the node together
    * ``parent_conv_id``, null at the root; the parent's depth is one less
    * ``n_convs``, ``n_children``, and ``n_leaves``, the nodes without children from here down
    * ``saved_tokens``: characters that a cache of openings saves from here down, that is each
      node's last text once for every member but one
    * ``ends_sha256``: the hash of the ids of the conversations that end here
    """
    digests = store(prefix_digests(turns), "trie-turns")
    blocks = store(conversation_blocks(digests), "trie-blocks")
    everyone = digests.select("conv_id")
    everyone = (everyone if conversations is None else everyone.unionByName(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    last = digests.groupBy("conv_id").agg(F.max_by("here", "at").alias("here"))
    ends = store(everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("here", F.expr(START)).alias("here")), "trie-ends")

    groups = blocks.groupBy("before", "after").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns"))
    siblings = groups.groupBy("before").agg((F.count("*") == 1).alias("alone"))
    groups = store(store(groups, "trie-groups").join(siblings, "before"), "trie-siblings")
    below = turn_totals(groups, n_convs=F.sum("n_convs"), conv_id=F.min("conv_id"))
    root = ends.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.expr(START).alias("here"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"),
        F.lit(0).cast("long").alias("chars"), "n_convs", "conv_id")
    nodes = below.unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("here")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "here", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    # The nodes whose smallest member is one conversation lie in a row on its way down, so what
    # lies below a node is all that its members own, less what its own conversation owns above it.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = store(nodes.withColumn("above", F.coalesce(F.sum(saved).over(above), F.lit(0).cast("long"))).withColumn("saved", saved), "trie-nodes")

    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    owned = blocks.join(owners, "conv_id").groupBy("before", "after").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    owned = turn_totals(groups.select("before", "after", "turns", "alone").join(owned, ["before", "after"]), saved=F.sum("saved"), leaves=F.sum("leaves"))
    whole = owners.agg(F.expr(START).alias("here"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    owned = owned.select("here", "saved", "leaves").unionByName(whole)
    parents = nodes.select(F.col("here").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.drop("saved").join(owned, "here").join(parents, "parent", "left").join(digest_members(ends), "here", "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
