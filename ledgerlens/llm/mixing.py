"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target. Taking documents of
all sources in the order of finish time until the budget is used gives every source its share.
A source that is smaller than its target stands in the queue several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import keep_row, read_documents, store, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be used.
MAX_COPIES = 3
#: Rows that one step of a running total orders at a time, on average.
CELL_ROWS = 10_000


def count_words(text: Column) -> Column:
    """Runs of characters other than the six ASCII spaces."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for ``sources`` in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % 3 + 1).cast("double").alias("weight"))


def set_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target``: shares of all words by weight, within what sources can give.

    ``sizes`` has ``source, source_size``. A target ends at ``max_copies`` times the source's
    size; the excess goes to the others by weight. With L words for each unit of weight, the
    sources at their limit are those with the smallest limit for their weight, so L follows from
    running sums in that order. The windows hold one row for each source.
    """
    joined = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"])
    limit = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        joined.withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("level", level)
        # The first source whose limit isn't reached sets the level; if none, all give their limit.
        .withColumn("level", F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))
    )


def _running_total(df: DataFrame, group: list[str], position: str, amount: str, cells: int) -> DataFrame:
    """Adds ``upto``: the sum of ``amount`` in the group up to and with this ``position``.

    ``position`` is spread evenly over [0, 1). Each group is cut into ``cells`` equal ranges,
    which are summed first, so that no window holds a whole group.
    """
    df = df.withColumn("cell", F.floor(F.col(position) * cells).cast("int"))
    sums = df.groupBy(*group, "cell").agg(F.sum(amount).alias("in_cell"))
    earlier = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(name).alias(f"start_{name}") for name in [*group, "cell"]],
        F.coalesce(F.sum("in_cell").over(earlier), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy(*group, "cell").orderBy(position).rangeBetween(Window.unboundedPreceding, 0)
    inside = df.withColumn("inside", F.sum(amount).over(within))
    same = F.lit(True)
    for name in [*group, "cell"]:
        same = same & F.col(name).eqNullSafe(F.col(f"start_{name}"))
    return inside.join(starts, same).withColumn("upto", F.col("start") + F.col("inside")).drop("cell", "inside", "start", *starts.columns)


def queue_key(seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's place in its source's shuffled queue, evenly spread over [0, 1).

    It depends on the row's id and text alone, so reruns agree; rows equal in both share a place.
    """
    bits = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    return (F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))).alias("place")


def draw(sizes: DataFrame, weights: DataFrame | None = None, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each document is taken: ``sizes`` with ``source_size, target, copies``.

    ``sizes`` has ``source, place, size`` and any other columns, and should be a stored table,
    as it is read several times. The budget is the size of all documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    totals = store(totals, "source-sizes")
    targets = set_targets(totals.drop("n"), weights if weights is not None else rotating_weights(totals), max_copies)
    targets = store(targets.withColumnRenamed("source", "of"), "source-targets")
    rows = totals.agg(F.sum("n"), F.sum("source_size")).first()
    cells, budget = max(1, (rows[0] or 0) // CELL_ROWS), rows[1] or 0

    queued = _running_total(sizes, ["source"], "place", "size", cells)
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Finish time of each use of a document, from the first to the last that is allowed.
    uses = F.sequence(F.lit(0), F.lit(max_copies - 1))
    finish = F.transform(uses, lambda k: (k * F.col("source_size") + F.col("upto")) / F.col("target"))
    queued = store(queued.withColumn("finish", F.when(F.col("target") > 0, finish)), "queue")

    # Find the finish time at which the budget is used up: first the range of time, then the row.
    # Every source has ended or has used its target at time 1, so ranges past 2 can't be needed.
    times = queued.select("size", F.explode("finish").alias("time")).where("time < 2")
    slots = times.groupBy(F.floor(F.col("time") * cells).alias("slot")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.orderBy("slot"))
    full = slots.withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slot").first()
    if full is None:
        last = 2.0
    else:
        inside = times.where(F.floor(F.col("time") * cells) == full.slot)
        upto = F.sum("size").over(Window.orderBy("time").rangeBetween(Window.unboundedPreceding, 0)) + (full.upto - full.size)
        last = inside.select("time", upto.alias("upto")).where(F.col("upto") <= budget).agg(F.max("time")).first()[0]
        last = full.slot / cells - 1e-12 if last is None else last
    copies = F.coalesce(F.size(F.filter("finish", lambda t: t <= F.lit(last))), F.lit(0))
    return queued.withColumn("copies", F.greatest(copies, F.lit(0))).drop("finish", "upto")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as many rows as the mix takes it, in the columns of ``docs``.

    ``weights`` has ``source, weight``; by default sources weigh 1, 2, 3, repeating. Null texts
    have no words and, like empty ones, come along as often as their place in the queue says. A
    null source is a source of its own. Rows equal in id and text are taken or left together.
    An empty table gives an empty mix.
    """
    rows = keep_row(docs).withColumns({
        "source": F.col("row.source"), "place": queue_key(seed, "row.doc_id", "row.text"),
    })
    sizes = rows.select("source", "place", count_words(text_or_empty(F.col("row.text"))).alias("size"))
    drawn = draw(store(sizes, "document-sizes"), weights, max_copies)
    # In a queue, places up to some point are taken once more than those behind it.
    most = drawn.groupBy("source").agg(F.max("copies").alias("most"), F.max(F.struct("copies", "place"))["place"].alias("last"))
    most = store(most.withColumnRenamed("source", "of"), "mix-ends")
    copies = F.col("most") - (F.col("place") > F.col("last")).cast("int")
    taken = rows.join(most, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_documents(spark, folder, "doc_id", "text", "source")
    sizes = docs.select("doc_id", "source", queue_key(), count_words(text_or_empty()).alias("size"))
    drawn = draw(store(sizes, "document-sizes"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "source")
