"""Join documents whose sets of word runs are similar, by the first elements of each set.

All sets list their elements in one common order, the rare ones first. Sets of Jaccard similarity
3/4 have at least three quarters of the larger one in common, so that the first of these elements
is among the first quarter of each set, or the next after it. Every set is posted under those only.
The elements before the first common one are in one of the two sets only, and the numbers of those
after it differ by as many at least, which bounds the difference. Parity sketches bound it again:
every element that only one of two sets has changes one bit. Sets that stay within these bounds are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, store, text_or_empty
from ledgerlens.llm.hashing import mix_bits, run_hashes, word_hashes
from ledgerlens.operators.graph import link_components

#: Words in a shingle.
SHINGLE = 5
#: An element that more than one in so many documents has counts as common, and comes last.
RARE = 1000
#: Sets up to this size have the shortest bit sketch.
SMALL = 16
#: Long values in a brief sketch.
BRIEF = 16
#: Bits of the filter that picks the sets to compare.
FILTER_BITS = 1 << 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text with fewer words is one shingle."""
    _, words = word_hashes(_LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)])
    return np.unique(run_hashes(words, max(1, min(SHINGLE, len(words)))))


def set_key(elements: np.ndarray) -> int:
    """A 64-bit name for a set, 0 for the empty one."""
    if not len(elements):
        return 0
    return int(mix_bits(mix_bits(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def band(size: int) -> int:
    """Sizes up to SMALL are band 0, and each further band reaches to four times as much."""
    return 0 if size <= SMALL else 1 + ((size - 1) // SMALL).bit_length() - 1 >> 1


def bit_sketch(elements: np.ndarray) -> bytes:
    """The parity of how many elements fall to each bit, with at least four bits for an element."""
    bits = max(64 * BRIEF, SMALL << 2 * band(len(elements)) + 2)
    return np.packbits(np.bincount((mix_bits(elements) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def brief_sketch(sketch: bytes) -> np.ndarray:
    """A bit sketch folded to BRIEF long values, the same number for sets of all sizes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.int64).reshape(-1, BRIEF))


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound for the size of two sets' symmetric difference, from their bit sketches.

    Sketches of different bands are compared at the length of the shorter.
    """
    size = min(len(one), len(other))
    folded = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, size)) for x in (one, other)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def first_elements(elements: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Those elements, in the common order, of which every set that is similar to this one has at least one.

    ``common`` holds the frequent elements, sorted; they come last, as many sets share them.
    """
    if len(common):
        late = common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] == elements
        elements = np.concatenate([elements[~late], elements[late]])
    return elements[: len(elements) // 4 + 1]


def may_be_similar(one: str, other: str, earlier: str = "0") -> Column:
    """Whether two sets' sizes and the places of an element that both have allow a similarity of 3/4.

    ``one`` and ``other`` are structs with ``before, size``. If both sets have at most ``earlier``
    elements before this one in common, the others before it are in one set only, and so are as many
    after it as one set has more of them than the other. That is a seventh of the summed sizes at most.
    """
    return F.expr(
        f"3 * greatest({one}.size, {other}.size) <= 4 * least({one}.size, {other}.size) AND 7 * ({one}.before + {other}.before"
        f" + abs({one}.size - {one}.before - {other}.size + {other}.before) - 2 * ({earlier})) <= {one}.size + {other}.size"
    )


SURVEY = "doc_id long, mark long, n_shingles long, key long, n long, sketch binary, brief array<long>"


def row_mark(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit mark of a row's id and text; only repeated rows share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def survey(docs: DataFrame) -> DataFrame:
    """Name each document's set, and count elements that many documents share.

    A row has either a document's ``doc_id, mark, n_shingles, key`` and sketches, or in ``key, n`` an element
    and how many different sets of one batch have it, where these are more than a few.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "mark", "n_shingles", "key", "n", "sketch", "brief"]
        for batch in batches:
            sets = [shingle_set(x) for x in batch.column(2).to_pylist()]
            keys = [set_key(x) for x in sets]
            sizes = pa.array(map(len, sets), pa.int64())
            sketches = [bit_sketch(x) for x in sets]
            briefs = pa.array(map(brief_sketch, sketches), pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns[:2], sizes, pa.array(keys, pa.int64()), pa.nulls(len(sets), pa.int64()), pa.array(sketches, pa.binary()), briefs], names)
            different = [x for key, x in dict(zip(keys, sets, strict=True)).items() if key]
            if different:
                values, counts = np.unique(np.concatenate(different), return_counts=True)
                many = counts > 1 + len(different) // (2 * RARE)
                blank = pa.nulls(int(many.sum()), pa.int64())
                yield pa.record_batch([blank, blank, blank, pa.array(values[many].view(np.int64)), pa.array(counts[many]), pa.nulls(len(blank), pa.binary()), pa.nulls(len(blank), pa.list_(pa.int64()))], names)

    rows = docs.select("doc_id", row_mark().alias("mark"), text_or_empty().alias("text"))
    return rows.mapInArrow(measure, SURVEY)


def near_in_brief(one: str, other: str, sizes: str) -> Column:
    """Whether two brief sketches differ in no more bits than sets of a similarity of 3/4 can, by their summed sizes."""
    unequal = " + ".join(f"bit_count({one}[{i}] ^ {other}[{i}])" for i in range(BRIEF))
    return F.expr(f"7 * ({unequal}) <= {sizes}")


def meetings(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``element, of, first``: the first elements that different sets share, with these sets.

    ``of`` has how many elements a set has before this one, its size and its key. ``first`` is the
    same of the set that has the fewest before it. Copies of a set were merged in each batch, and
    of the rest only one stays.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_key(x): x for x in map(shingle_set, batch.column(0).to_pylist())}
            sets.pop(0, None)
            found = [first_elements(x, common) for x in sets.values()]
            counts = [len(x) for x in found]
            # Size and place in one number, as most of what is shuffled are these rows.
            places = [(np.arange(n) << 32) + len(x) for n, x in zip(counts, sets.values(), strict=True)]
            elements = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            keys = np.repeat(np.fromiter(sets, np.int64, len(sets)), counts)
            yield pa.record_batch([pa.array(elements), pa.array(keys), pa.array(np.concatenate([np.zeros(0, np.int64), *places]))], ["element", "key", "place"])

    posted = docs.select(text_or_empty().alias("text")).mapInArrow(post, "element long, key long, place long")
    order = Window.partitionBy("element").orderBy("place", "key")
    whole = Window.partitionBy("element")
    beside = posted.withColumns({
        "previous": F.lag("key").over(order), "first_place": F.first("place").over(order), "first_key": F.first("key").over(order),
        "low": F.min("key").over(whole), "high": F.max("key").over(whole),
    })

    def unpacked(place: str, key: str) -> Column:
        return F.struct(F.shiftright(place, 32).cast("int").alias("before"), F.col(place).bitwiseAND(0xFFFFFFFF).cast("int").alias("size"), F.col(key).alias("key"))

    shared = beside.where("low < high AND (previous IS NULL OR previous != key)")
    return shared.select("element", unpacked("place", "key").alias("of"), unpacked("first_place", "first_key").alias("first"))


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose bit sketches don't rule out a similarity of 3/4.

    Sets that similar differ in at most a seventh of their summed sizes.
    """

    @F.pandas_udf("boolean")
    def close(of_a: pd.Series, of_b: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([7 * least_difference(a, b) <= n for a, b, n in zip(of_a, of_b, size, strict=True)], dtype=bool)

    one, other = (sketches.toDF(x, f"size_{x}", f"of_{x}") for x in "ab")
    both = pairs.join(one, "a").join(other, "b")
    return both.where(close("of_a", "of_b", F.col("size_a") + F.col("size_b"))).select("a", "b")


def pairs_apart(apart: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets in different components that share enough elements to be similar.

    ``apart`` has ``element, of, root, brief``. It is shuffled once for both sides of the join, as they
    read the same columns under the same names.

    Large sets often meet by chance under one element, but similar ones meet under many. Take sets of
    x and y elements, x >= y, of similarity 3/4. An element before which they have n in common has at
    most 2n + (x + y)/7 elements before it in both sets together. While n <= (4y - 3x)/42, that is no more
    than y/3, which ``apart`` holds for either set. So they meet there more than (4y - 3x) div 42 times.
    """
    both = apart.alias("x").join(apart.alias("y"), F.col("x.element") == F.col("y.element")).where("x.root < y.root")
    more = "(4 * least(x.of.size, y.of.size) - 3 * greatest(x.of.size, y.of.size)) div 42"
    both = both.where(may_be_similar("x.of", "y.of", more)).where(near_in_brief("x.brief", "y.brief", "(x.of.size + y.of.size)"))
    met = both.select(F.least("x.of.key", "y.of.key").alias("a"), F.greatest("x.of.key", "y.of.key").alias("b"), F.expr(more).alias("more"))
    return met.groupBy("a", "b", "more").count().where("count > more").select("a", "b")


def wanted_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, elements``, once for each set in ``pairs`` and for a few more.

    A bitmap of fixed size tells the tasks which sets to send; the joins drop what is too much.
    """
    slots = pairs.select(F.explode(F.array("a", "b")).alias("key")).select(F.pmod("key", F.lit(FILTER_BITS)).alias("slot"))
    pages = slots.groupBy(F.floor(F.col("slot") / 32768).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for row in pages.collect():
        bits[row.page * 4096 : (row.page + 1) * 4096] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(bytes(bits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            sets = {set_key(x): x for x in map(shingle_set, batch.column(0).to_pylist())}
            sets = {key: x for key, x in sets.items() if key and wanted[(at := key % FILTER_BITS) >> 3] >> (at & 7) & 1}
            elements = pa.array([x.view(np.int64) for x in sets.values()], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(sets, pa.int64()), elements], ["key", "elements"])

    sets = docs.select(text_or_empty().alias("text")).mapInArrow(send, "key long, elements array<long>")
    return sets.dropDuplicates(["key"])


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets whose exact similarity is at least 3/4."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("elements").alias("of_a")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("elements").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= 75 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, n_shingles, root, component_id`` for each row of ``docs``.

    Rows are linked when their sets of shingles have a Jaccard similarity of at least 3/4, and a
    component is named after its smallest doc_id. Copies are one set from the start. Rows
    without words are linked with nothing; null ids are never the smallest unless all are null.
    As ids can be null or repeated, only ``root``, the key of one of its sets, tells components
    apart. It is 0 for all rows without words.
    """
    surveyed = store(survey(docs), "similar-survey")
    members = surveyed.where("n IS NULL").drop("n", "sketch", "brief")
    sketched = surveyed.where("n IS NULL AND key != 0").select("key", "n_shingles", "sketch", "brief")
    sketched = store(sketched.dropDuplicates(["key"]), "similar-sketches")
    sketches, briefs = sketched.drop("brief"), sketched.select("key", "brief")
    # At most RARE times the mean size of a set can be this frequent.
    frequent = surveyed.where("n IS NOT NULL").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > members.count() / RARE)
    common = np.sort(np.array([x.key for x in frequent.collect()], np.int64).view(np.uint64))

    met = store(meetings(docs, common), "similar-meetings")
    # Compare each set with the first under each element. Of sets that have a passage in common, or are
    # edited copies of one text, that has the least besides, so this joins most groups.
    pairs = met.where("first.key != of.key").where(may_be_similar("first", "of"))
    pairs = pairs.select(F.least("first.key", "of.key").alias("a"), F.greatest("first.key", "of.key").alias("b")).distinct()
    pairs = store(plausible(pairs, sketches), "similar-pairs")
    links = store(verify(pairs, wanted_sets(docs, pairs)), "similar-links")
    # Then compare all that share an element and aren't in one component yet, but for sets that have
    # too much of their own to be similar to any under it.
    roots = link_components(links)
    placed = met.where("3 * (first.before + of.before) <= of.size").drop("first")
    placed = placed.join(roots, F.col("of.key") == roots["node"], "left").withColumn("root", F.coalesce("component", "of.key"))
    element = Window.partitionBy("element")
    apart = placed.withColumns({"low": F.min("root").over(element), "high": F.max("root").over(element)}).where("low < high")
    apart = apart.join(briefs, F.col("of.key") == briefs["key"]).select("element", "of", "root", "brief")
    apart = store(apart, "similar-apart")
    rest = store(plausible(pairs_apart(apart).join(pairs, ["a", "b"], "left_anti"), sketches), "similar-rest")
    if not rest.isEmpty():
        links = links.unionByName(store(verify(rest, wanted_sets(docs, rest)), "similar-more-links"))
        roots = link_components(links)

    placed = members.join(roots, members["key"] == roots["node"], "left").withColumn("root", F.coalesce("component", "key"))
    placed = placed.drop("node", "component", "key")
    names = placed.where("root != 0").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, F.col("root") == F.col("of"), "left")
    return named.select("doc_id", "mark", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar ones: that with the smallest doc_id.

    Rows without words all stay, but for exact copies of a row. A group whose ids are all null
    keeps the row with the smallest mark.
    """
    linked = store(link_similar(docs).withColumn("wordless", F.col("n_shingles") == 0), "similar-components")
    # Ids and marks name the rows; only repeated rows have both in common.
    own = F.when(F.col("wordless"), F.col("mark")).alias("own")
    best = linked.groupBy("root", own).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark"))["mark"].alias("keep"))
    keep = store(best.select("keep").distinct(), "similar-kept")
    repeated = linked.groupBy("mark").count().where("count > 1").join(keep, F.col("mark") == F.col("keep"))
    repeated = store(repeated.select("keep"), "similar-repeated")
    rows = docs.select(F.struct("*").alias("row"), row_mark().alias("mark")).join(keep, F.col("mark") == F.col("keep"), "left_semi")
    if repeated.isEmpty():
        return rows.select("row.*")
    again = F.col("mark") == F.col("keep")
    once = rows.join(repeated, again, "left_semi").dropDuplicates(["mark"])
    return rows.join(repeated, again, "left_anti").unionByName(once).select("row.*")


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and the smallest doc_id that links lead to."""
    return link_similar(read_documents(spark, folder, "doc_id", "text")).drop("mark", "root")
