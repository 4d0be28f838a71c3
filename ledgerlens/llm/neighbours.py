"""Nearest vectors by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put in one of its leaves. A query
walks the tree best bin first: a priority queue holds the nodes met so far, and the one whose
centre has the largest inner product with the query is opened next. How many leaves a query
visits is calibrated: it is widened until queries with known neighbours find enough of them.

Leaves that lie side by side are gathered in cells. A query is sent once to each cell that has some
of its leaves, where all queries of the cell are compared with each leaf at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import store
from ledgerlens.sources.tables import read_parquet_table

#: Distinct vectors that the tree is fitted on, at most.
SAMPLE = 20_000
#: Children of a node, and sampled vectors below which a node is a leaf.
BRANCHES, LEAF = 8, 100
#: Queries with exact neighbours for the calibration, and the share of these to be found.
CALIBRATION, RECALL = 400, 0.97
#: Vectors in a cell, and queries that meet them in one task, at most.
CELL, ASKING = 50_000, 50_000
#: Scores that a task holds at once.
HELD = 4_000_000


@dataclass
class Tree:
    """Centres of all nodes, and the children of those that aren't leaves; node 0 is the root."""

    centres: np.ndarray
    children: dict[int, list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray) -> Tree:
        """Split the sample by k-means until few vectors are left or all are equal."""
        centres, children, waiting = [sample.mean(0)], {}, [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= LEAF:
                continue
            means = rows[np.linspace(0, len(rows) - 1, BRANCHES).astype(int)]
            for _ in range(12):
                nearest = _nearest(rows, means)
                means = np.array([rows[nearest == k].mean(0) if (nearest == k).any() else means[k] for k in range(len(means))])
            nearest = _nearest(rows, means)
            used = np.unique(nearest)
            if len(used) > 1:
                children[node] = [len(centres) + k for k in range(len(used))]
                waiting += [(len(centres) + k, rows[nearest == x]) for k, x in enumerate(used)]
                centres += [means[x] for x in used]
        return cls(np.array(centres), children)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root, always the child with the nearest centre."""
        leaves, waiting = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while waiting:
            node, here = waiting.pop()
            if node not in self.children:
                leaves[here] = node
            elif len(here):
                below = np.array(self.children[node])
                nearest = _nearest(rows[here], self.centres[below])
                waiting += [(int(child), here[nearest == k]) for k, child in enumerate(below)]
        return leaves

    def visit(self, query: np.ndarray, leaves: int | None = None) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, or all."""
        scores = self.centres @ query
        queue, found = [(-scores[0], 0)], []
        while queue and (leaves is None or len(found) < leaves):
            _, node = heappop(queue)
            if node in self.children:
                for child in self.children[node]:
                    heappush(queue, (-scores[child], child))
            else:
                found.append(node)
        return found


def _nearest(rows: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.argmin((means**2).sum(1) - 2 * rows @ means.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components there and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """``vector, ids``: each different vector once, with the ``k + 1`` smallest ids that have it.

    More copies can't be among the ``k`` nearest of anything. Each task first cuts its own copies
    down, so a vector that many rows share doesn't gather in one task.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            order = np.lexsort([ids, keys])
            firsts = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] - 1)) if len(order) else order
            place = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
            yield batch.take(pa.array(order[place <= k]))

    rows = vectors.select("vec_id", F.xxhash64("vector").alias("key"), "vector")
    few = rows.mapInArrow(shorten, rows.schema)
    place = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    kept = few.withColumn("place", place).where(F.col("place") <= k + 1)
    return kept.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _best(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, row index and inner product of the ``k`` best rows for each query, and ties.

    ``scores`` has the inner product of each query and row, or minus infinity for those that don't meet.
    """
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(scores), 1), -np.inf)
    at, of = np.nonzero((scores >= least - 1e-9 * np.abs(least)) & (scores > -np.inf))
    # One fixed order of addition, so that a pair has the same score wherever it is met.
    return at, of, (queries[at] * rows[of]).sum(1)


def gather_leaves(sizes: dict[int, int], most: int) -> list[tuple[int, int, int]]:
    """Leaf, first cell and number of cells, for leaves of these sizes and cells of ``most`` vectors.

    A cell has several leaves, in their order, unless one fills it; a larger leaf has cells of its own.
    """
    out, cell, filled = [], 0, 0
    for leaf, size in sorted(sizes.items()):
        if filled and filled + size > most:
            cell, filled = cell + 1, 0
        parts = -(-size // most)
        out.append((leaf, cell, parts))
        cell, filled = (cell + parts, 0) if parts > 1 else (cell, filled + size)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, its ``k`` nearest vectors but itself.

    ``vectors`` has ``vec_id, embedding``, and ``queries`` has ``vec_id`` of some of them. Nearest
    is the largest inner product; ties go to the smaller id. Vectors that are null, zero or have
    null or non-finite components take no part, nor do those of another length than most. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL").where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths.length)
    different = store(distinct_vectors(rows, k), "vectors")
    sample = different.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toPandas()["vector"]
    tree = Tree.fit(np.array(sample.tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(tree.place(_matrix(batch.column(1))))
            yield pa.record_batch([leaves, *batch.columns], ["leaf", "key", "vector"])

    indexed = store(different.select("key", "vector").mapInArrow(place, "leaf int, key long, vector array<double>"), "vector-leaves")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", F.xxhash64("vector").alias("key"))
    asked = store(asked, "queries")
    asking = different.join(asked, "key", "left_semi").select("key", "vector")

    # Calibrate: some queries meet all vectors, and the leaves of their true neighbours tell how
    # far the others must go.
    known = asking.orderBy(F.xxhash64("key"), "key").limit(CALIBRATION).toPandas()
    if not len(known):
        return spark.createDataFrame([], schema)
    tried = np.array(known["vector"].tolist())

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            at, of, scores = _best(tried @ vectors.T, tried, vectors, k + 1)
            yield pa.record_batch([pa.array(at), batch.column(0).take(pa.array(of)), pa.array(scores)], ["query", "leaf", "score"])

    truth = indexed.select("leaf", "vector").mapInArrow(compare_all, "query long, leaf int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    truth = truth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).select("query", "leaf").toPandas()
    orders = [{leaf: place for place, leaf in enumerate(tree.visit(x), 1)} for x in tried]
    needed = np.sort([orders[query][leaf] for query, leaf in zip(truth["query"], truth["leaf"], strict=True)])
    leaves = int(needed[int(np.ceil(recall * len(needed))) - 1])

    sizes = {row.leaf: row["count"] for row in indexed.groupBy("leaf").count().collect()}
    most = min(CELL, max(1000, sum(sizes.values()) // (2 * spark.sparkContext.defaultParallelism)))
    gathered = gather_leaves(sizes, most)
    cells: dict[int, list[int]] = {}
    for leaf, first, parts in gathered:
        for cell in range(first, first + parts):
            cells.setdefault(cell, []).append(leaf)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the leaves that it visits, once for every cell that has some of them."""
        for batch in batches:
            visits = np.zeros((len(batch), len(tree.centres)), bool)
            for visited, query in zip(visits, _matrix(batch.column(1)), strict=True):
                visited[tree.visit(query, leaves)] = True
            routed = batch.append_column("visits", pa.array([x.tobytes() for x in np.packbits(visits, axis=1)], pa.binary()))
            for cell, own in cells.items():
                sent = routed.take(pa.array(np.flatnonzero(visits[:, own].any(1))))
                yield pa.record_batch([pa.array(np.full(len(sent), cell, np.int32)), *sent.columns], ["cell", "query", "point", "visits"])

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        """The best vectors of a cell for each query, among the leaves that it visits."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(asking):
            own = own.sort_by("leaf")
            leaf, keys, queries = own["leaf"].to_numpy(), own["key"].to_numpy(), asking["query"].to_numpy()
            vectors, points = (_matrix(x.combine_chunks()) for x in (own["vector"], asking["point"]))
            visits = np.array([np.frombuffer(x, np.uint8) for x in asking["visits"].to_pylist()])
            firsts = np.flatnonzero(np.diff(leaf, prepend=-1))
            step = HELD // max(1000, len(own)) + 1
            for begin in range(0, len(points), step):
                some, visited = points[begin : begin + step], np.unpackbits(visits[begin : begin + step], axis=1)
                scores = np.full((len(some), len(own)), -np.inf)
                for first, end in zip(firsts, [*firsts[1:], len(own)], strict=True):
                    here = np.flatnonzero(visited[:, leaf[first]])
                    scores[here, first:end] = some[here] @ vectors[first:end].T
                at, of, exact = _best(scores, some, vectors, k + 1)
                found.append((queries[begin + at], keys[of], exact))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["query", "key", "score"])

    # Many queries are split, and each part meets all vectors of its cells.
    parts = -(-asked.count() // ASKING)
    routed = asking.mapInArrow(route, "cell int, query long, point array<double>, visits binary")
    routed = routed.withColumn("part", F.pmod("query", F.lit(parts)).cast("int"))
    places = F.broadcast(spark.createDataFrame(gathered, "leaf int, first int, cells int"))
    celled = indexed.join(places, "leaf").select((F.col("first") + F.pmod("key", "cells")).cast("int").alias("cell"), "leaf", "key", "vector")
    celled = celled.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = celled.groupBy("cell", "part").cogroup(routed.groupBy("cell", "part")).applyInArrow(compare, "query long, key long, score double")
    best = met.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= k + 1).drop("place")
    # From different vectors back to ids: the copies of a vector have its score.
    named = best.join(different.select("key", F.explode("ids").alias("vec_id")), "key").drop("key")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    named = named.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    found = asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(named, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_parquet_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
