"""Near copies among documents, by the coordinates that their MinHash signatures have in common.

A signature has a fixed number of coordinates, and two sets agree in each with a probability equal
to their Jaccard similarity. Every set is posted under the values of its coordinates, the rare ones
first. Sets that agree in at least ``MATCHES`` coordinates meet under one of the first ``POSTED``,
so the rest need no posting. Sets that meet are kept if enough coordinates collide and a sketch of
their elements allows it, and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import mark_filter, read_documents, store, text_or_empty
from ledgerlens.llm.hashing import mix_bits, run_hashes, word_hashes
from ledgerlens.llm.similarity_join import row_mark, set_key
from ledgerlens.operators.graph import link_components

#: Words in a shingle.
SHINGLE = 4
#: Coordinates of a signature, and how many must collide. Sets of similarity 0.8 collide in fewer
#: with a probability under one in a million, and in 51 on average.
COORDINATES, MATCHES = 64, 34
#: Of two sets with that many collisions, one is among so many coordinates in any common order.
POSTED = COORDINATES - MATCHES + 1
#: Values that more than one in so many sets has are posted last; there are at most COORDINATES times as many.
RARE = 1000
#: Long values with a bit for each coordinate, and with the parity of how many elements fall to each bit.
PLANES, PARITY = 4, 16
#: Elements that are hashed at a time.
CHUNK = 4096

_FACTORS = mix_bits(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix_bits(np.arange(100, COORDINATES + 100, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text with fewer words is one shingle."""
    _, words = word_hashes(_LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)])
    return np.unique(run_hashes(words, max(1, min(SHINGLE, len(words)))))


def signature(elements: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest of the elements' hashes, marked with its place."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), CHUNK):
        np.minimum(lowest, np.multiply.outer(elements[at : at + CHUNK], _FACTORS).min(axis=0), out=lowest)
    return mix_bits(lowest + _PLACES)


def sketch(elements: np.ndarray, values: np.ndarray) -> np.ndarray:
    """PLANES longs with a bit of each of the signature's values, then PARITY longs on the elements."""
    planes = values >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    parity = np.bincount((elements % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(np.append(planes, parity).astype(np.uint8)).view(np.uint64)


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of unsigned values as lists of signed ones."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1).view(np.int64))


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, n_shingles, key, values, sketch`` for each row.

    ``key`` names the set of shingles, and ``values`` are its signature.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x) for x in batch.column(2).to_pylist()]
            values = np.stack([signature(x) for x in sets]) if sets else np.zeros((0, COORDINATES), np.uint64)
            sketches = np.stack([sketch(*x) for x in zip(sets, values, strict=True)]) if sets else np.zeros((0, PLANES + PARITY), np.uint64)
            sizes, keys = pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64())
            yield pa.record_batch([*batch.columns[:2], sizes, keys, as_lists(values), as_lists(sketches)], ["doc_id", "mark", "n_shingles", "key", "values", "sketch"])

    rows = docs.select("doc_id", row_mark().alias("mark"), text_or_empty().alias("text"))
    return rows.mapInArrow(sign, "doc_id long, mark long, n_shingles long, key long, values array<long>, sketch array<long>")


def often_in_batches(sets: DataFrame) -> DataFrame:
    """``value, n``: how many sets of a batch have a value, if these are more than a few.

    Most values are in one set only, so this leaves little to shuffle. The values found are only
    posted last, so that one that is missed costs time but no link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            many = counts > 1 + batch.num_rows // (2 * RARE)
            yield pa.record_batch([pa.array(values[many]), pa.array(counts[many])], ["value", "n"])

    return sets.select("values").mapInArrow(count, "value long, n long")


def post(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """``value, key``: every set under the values it is posted by; those in ``common`` (sorted) come last."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
            at = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
            late = common[at] == values if len(common) else np.zeros(values.shape, bool)
            first = np.take_along_axis(values, np.argsort(late, axis=1, kind="stable")[:, :POSTED], axis=1)
            yield pa.record_batch([pa.array(first.reshape(-1)), pa.array(np.repeat(batch.column(0).to_numpy(), POSTED))], ["value", "key"])

    return sets.select("key", "values").mapInArrow(choose, "value long, key long")


def sketches_of(sets: DataFrame, side: str) -> DataFrame:
    """The sets' keys as ``side``, with their size and sketch in columns named after it."""
    parts = [F.col("sketch")[i].alias(f"{side}{i}") for i in range(PLANES + PARITY)]
    return sets.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), *parts)


def unlike() -> Column:
    """In how many coordinates the sets ``a`` and ``b`` differ for certain, from their sketches."""
    return F.expr("bit_count(" + " | ".join(f"(a{i} ^ b{i})" for i in range(PLANES)) + ")")


def may_be_near() -> Column:
    """Whether the sets ``a`` and ``b`` of one row can be near copies, by their sizes and sketches.

    Sets of similarity 0.8 differ in at most a ninth of their summed sizes, and every unequal
    parity takes an element that only one of them has.
    """
    parity = " + ".join(f"bit_count(a{i} ^ b{i})" for i in range(PLANES, PLANES + PARITY))
    sizes = F.expr("100 * least(size_a, size_b) >= 80 * greatest(size_a, size_b)")
    return sizes & (unlike() <= COORDINATES - MATCHES) & F.expr(f"9 * ({parity}) <= size_a + size_b")


def confirm(pairs: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets whose similarity is at least 0.8, compared in full.

    Only the sets in pairs are sent on, each from one document. A bitmap tells the tasks which
    these are; the join drops the few that it lets through besides.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = store(members.join(wanted, "key").groupBy("key").agg(F.min("mark").alias("mark")), "near-wanted")
    shared = docs.sparkSession.sparkContext.broadcast(mark_filter(wanted))

    def list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            slots = batch.column(0).to_numpy() % (8 * len(bits))
            batch = batch.filter(pa.array(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1))
            found = pa.array([shingles(x).view(np.int64) for x in batch.column(1).to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), found], ["mark", "elements"])

    texts = docs.select(row_mark().alias("mark"), text_or_empty().alias("text"))
    sets = texts.mapInArrow(list_elements, "mark long, elements array<long>").join(wanted, "mark").select("key", "elements")
    sets = store(sets.dropDuplicates(["key"]), "near-sets")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of four-word shingles have a Jaccard similarity of at
    least 0.8. ``component_id`` is the smallest doc_id that links lead to, and that document is
    kept. Null texts count as empty, and documents without words are linked with nothing. Null ids
    are never the smallest unless all are null; rows with the same id as the kept one are kept too.
    No documents give no rows.
    """
    signed = store(sign_documents(docs), "near-signatures")
    members = signed.select("doc_id", "mark", "n_shingles", "key")
    sets = signed.where("key != 0").select("key", "values", F.col("n_shingles").alias("size"), "sketch")
    sets = store(sets.dropDuplicates(["key"]), "near-signed-sets")
    limit = 10 + sets.count() / RARE
    frequent = often_in_batches(sets).groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    common = np.sort(np.array([x.value for x in frequent.collect()], np.int64))
    sketches = {side: sketches_of(sets, side) for side in "ab"}

    by_value = Window.partitionBy("value").orderBy("key")
    posted = post(sets, common).withColumns({"before": F.lag("key").over(by_value), "after": F.lead("key").over(by_value)})
    met = store(posted.where("before IS NOT NULL OR after IS NOT NULL").drop("before"), "near-postings")
    # A text has more in common with its edited copies than they have with each other. So compare
    # each set with the one under each value that meets others most often, and with the next under
    # it in the order of keys, which is random. Of either kind, confirm the likest.
    busiest = F.max(F.struct("count", "key")).over(Window.partitionBy("value"))["key"]
    others = met.join(met.groupBy("key").count(), "key").select("key", "after", busiest.alias("centre"))
    others = others.select(F.col("key").alias("a"), F.posexplode(F.array("centre", "after")).alias("kind", "b")).where("a != b").distinct()
    near = others.join(sketches["a"], "a").join(sketches["b"], "b").where(may_be_near())
    likest = near.groupBy("a", "kind").agg(F.min(F.struct(unlike(), "b"))["b"].alias("b"))
    pairs = store(likest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-pairs")
    links = store(confirm(pairs, docs, members), "near-links")
    roots = link_components(links)

    # Then all that meet and aren't in one component yet. Sets within a fifth of each other's size
    # are in the same class of sizes or in the next.
    whole = Window.partitionBy("value")
    placed = met.join(roots, met["key"] == roots["node"], "left").select("value", "key", F.coalesce("component", "key").alias("root"))
    apart = placed.withColumns({"low": F.min("root").over(whole), "high": F.max("root").over(whole)})
    apart = store(apart.where("low < high").select("value", "key", "root"), "near-apart")
    one, other = (apart.withColumnsRenamed({"key": side, "root": f"root_{side}"}).join(sketches[side], side) for side in "ab")
    one = one.withColumn("class", F.floor(F.log("size_a") / np.log(1.25)))
    upper = F.floor(F.log("size_b") / np.log(1.25))
    other = other.withColumn("class", F.explode(F.array(upper, upper - 1)))
    order = "root_a != root_b AND (size_a < size_b OR size_a = size_b AND a < b)"
    rest = one.join(other, ["value", "class"]).where(order).where(may_be_near())
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = store(rest.join(pairs, ["a", "b"], "left_anti"), "near-rest")
    if not rest.isEmpty():
        roots = link_components(links.unionByName(store(confirm(rest, docs, members), "near-more-links")))

    placed = members.join(roots, members["key"] == roots["node"], "left").withColumn("root", F.coalesce("component", "key"))
    names = placed.where("root != 0").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, F.col("root") == F.col("of"), "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of shingles, its group of near copies, and whether it stays."""
    return link_near_copies(read_documents(spark, folder, "doc_id", "text"))
