"""Graph analytics over successful transfers between addresses (lower-cased).

Every algorithm is an iteration of joins and aggregates over edge and node tables; state is
checkpointed to the shared checkpoint folder every few rounds, which keeps lineage short and
lets a lost executor recompute at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import distinct_by_hash, lower_address


def transfer_edges(transactions: DataFrame) -> DataFrame:
    """``(src, dst, hash, block_timestamp, value)`` per distinct successful transaction with a
    receiver."""
    txs = distinct_by_hash(
        transactions, ["from_address", "to_address", "receipt_status", "block_timestamp", "value"]
    ).where((F.col("receipt_status") == 1) & F.col("to_address").isNotNull())
    return txs.select(
        lower_address("from_address").alias("src"), lower_address("to_address").alias("dst"),
        "hash", "block_timestamp", "value",
    )


def pagerank(transactions: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 1000, check_every: int = 5) -> DataFrame:
    """PageRank with the given damping over the directed transfer graph (parallel edges
    counted, self-loops kept); rank lost at nodes without out-edges is spread evenly.

    Parallel edges are first folded into weights, so an iteration joins each weighted edge with
    its source's rank and sums contributions per destination (hot receivers are pre-summed on
    the map side). Each iteration reads its input three times (ranks, contributions and the
    dangling mass), so every iteration is checkpointed: the plan stays one iteration deep and
    a lost executor recomputes one iteration only. Every ``check_every`` iterations the
    largest relative change of any rank is measured, and iteration stops once it is below
    ``tol`` times (1 - d) / d for damping d, so that the changes still to come add up to about
    ``tol`` of each rank. Ranks that haven't settled after ``max_iter`` iterations are an error.
    """
    edges = transfer_edges(transactions)
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    out_deg = weighted.groupBy("src").agg(F.sum("w").alias("deg"))
    links = weighted.join(out_deg, "src").select("src", "dst", (F.col("w") / F.col("deg")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left") \
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1).alias("_one")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("address"), F.lit(None).cast("double").alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d")) \
            .withColumn("_one", F.lit(1))
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        new = (
            ranks.select("node", "has_out", "_one", F.col("rank").alias("old"))
            .join(contrib.withColumnRenamed("dst", "node"), "node", "left")
            .join(F.broadcast(dangling), "_one", "left")
            .select("node", "has_out", "_one", "old",
                    (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("d") / n)).alias("rank"))
        )
        new = new.checkpoint()
        ranks = new.drop("old")
        if i % check_every == 0:
            change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            if change * damping / (1 - damping) <= tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return ranks.select(F.col("node").alias("address"), "rank")


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b``: the smallest node
    that a path of links joins it to.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    among its neighbours and itself. Both steps keep components as they are; once a round changes
    nothing, every node hangs on its component's smallest node. Links to a component's centre are
    many, but each step only joins them with that centre's one minimum, and adaptive execution
    splits such a join.
    """

    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = edges.join(lowest, "a")
        if larger:
            found = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            found = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return found.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(down)
    while now != before:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = hung(hung(both, larger=True), larger=False).checkpoint()
        before, now = now, state(down)
    return nodes.join(down.withColumnsRenamed({"a": "node", "b": "root"}), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))


def connected_components(transactions: DataFrame) -> DataFrame:
    """Per address, the smallest address of its component in the undirected transfer graph."""
    links = transfer_edges(transactions).select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    return link_components(links).withColumnRenamed("node", "address")


def top_sender(transactions: DataFrame) -> DataFrame:
    """The address (lower-cased) sending the most distinct transactions, ties by smallest."""
    txs = distinct_by_hash(transactions, ["from_address"])
    return txs.groupBy(lower_address("from_address").alias("seed")).count() \
        .orderBy(F.col("count").desc(), F.col("seed").asc()).limit(1).select("seed")


def fund_trace(transactions: DataFrame, seed: str | None = None, max_hops: int = 3) -> DataFrame:
    """Addresses reachable from ``seed`` by time-respecting paths of successful positive
    transfers: the fewest hops and the earliest arrival over paths of at most ``max_hops``.

    Arriving earlier at an address never allows fewer onward transfers, so per hop only the
    earliest arrival of each address is kept: hop h joins the frontier's earliest times with
    the transfers sent at or after them.
    """
    edges = transfer_edges(transactions).where(F.col("value") > 0).select("src", "dst", "block_timestamp").checkpoint()
    seed_df = F.broadcast(top_sender(transactions)) if seed is None else None
    if seed_df is None:
        frontier = edges.sparkSession.createDataFrame([(seed.lower(),)], "seed string")
    else:
        frontier = seed_df
    seed_row = frontier.select(F.col("seed").alias("addr"))
    best = seed_row.select("addr", F.lit(0).alias("hops"), F.lit(None).cast("timestamp").alias("t")).checkpoint()
    arrival = best
    for hop in range(1, max_hops + 1):
        step = edges.join(arrival.select(F.col("addr").alias("src"), F.col("t").alias("since")), "src").where(
            F.col("since").isNull() | (F.col("block_timestamp") >= F.col("since"))
        ).groupBy(F.col("dst").alias("addr")).agg(F.min("block_timestamp").alias("t"))
        arrival = step.checkpoint()
        best = best.unionByName(arrival.select("addr", F.lit(hop).alias("hops"), "t")).checkpoint()
    reached = best.join(seed_row.withColumnRenamed("addr", "_seed"), F.col("addr") == F.col("_seed"), "left_anti")
    return reached.where(F.col("hops") > 0).groupBy("addr").agg(
        F.min("hops").cast("int").alias("hops"), F.min("t").alias("first_arrival")
    ).withColumnRenamed("addr", "address")


# Reference SQL (DuckDB) over view tx_export, used by the tests: three explicit hops.
FUND_TRACE_SQL = """
WITH e AS (
  SELECT lower(from_address) AS src, lower(to_address) AS dst, block_timestamp AS t
  FROM (SELECT DISTINCT ON (hash) * FROM tx_export)
  WHERE receipt_status = 1 AND value > 0 AND to_address IS NOT NULL),
seed AS (
  SELECT lower(from_address) AS a FROM (SELECT DISTINCT ON (hash) * FROM tx_export)
  GROUP BY 1 ORDER BY COUNT(*) DESC, a LIMIT 1),
h1 AS (SELECT e.dst AS a, MIN(e.t) AS t FROM e JOIN seed ON e.src = seed.a GROUP BY 1),
h2 AS (SELECT e.dst AS a, MIN(e.t) AS t FROM e JOIN h1 ON e.src = h1.a AND e.t >= h1.t GROUP BY 1),
h3 AS (SELECT e.dst AS a, MIN(e.t) AS t FROM e JOIN h2 ON e.src = h2.a AND e.t >= h2.t GROUP BY 1),
allh AS (SELECT a, 1 AS hops, t FROM h1 UNION ALL SELECT a, 2, t FROM h2 UNION ALL SELECT a, 3, t FROM h3)
SELECT a AS address, CAST(MIN(hops) AS INTEGER) AS hops, MIN(t) AS first_arrival
FROM allh WHERE a NOT IN (SELECT a FROM seed) GROUP BY a
"""

# Reference SQL (DuckDB) over view tx_export, used by the tests on small tables: a recursive
# query that spreads every label through the undirected graph (it enumerates node-label pairs,
# so it suits test-sized tables only), keeping the smallest label per node.
ADDRESS_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT lower(from_address) AS a, lower(to_address) AS b
  FROM (SELECT DISTINCT ON (hash) * FROM tx_export) WHERE receipt_status = 1 AND to_address IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, label) AS (SELECT a, a FROM u UNION SELECT u.b, r.label FROM r JOIN u ON u.a = r.node)
SELECT node AS address, MIN(label) AS component FROM r GROUP BY node
"""
