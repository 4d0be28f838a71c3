"""Chain structure from decoded messages: latest versions, merges and the main chain.

Message order is broker time, then partition, then offset: the latest message of a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import BLOCK_COLUMNS
from ledgerlens.sources.versions import BUCKET, BucketedTable

# Delivery order of a message: broker time, then partition, then offset.
DELIVERY_TYPES = {"broker_time": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType()}
DELIVERY_ORDER = list(DELIVERY_TYPES)


def latest_per_key(rows: DataFrame, key: str | list[str], columns: list[str], order: list[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per ``key``: the ``columns`` of the row that is last in ``order``.

    ``max_by`` is a plain aggregate, so the choice is made partially on each partition before
    the shuffle and a key with many versions never gathers them in one place.
    """
    best = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Target rows whose key has no update, plus every update (an upsert).

    Merging the same updates again returns the same table.
    """
    kept = target.join(updates.select(key), on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


def one_block_per_height(blocks: DataFrame) -> DataFrame:
    """Per height, the stored block with the smallest hash."""
    best = blocks.groupBy("number").agg(
        F.min_by(F.struct(*[F.col(c) for c in BLOCK_COLUMNS]), F.col("hash")).alias("_r")
    )
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in BLOCK_COLUMNS])


def upsert_transactions(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Merge decoded transaction messages (with delivery order columns) into the stored table
    keyed by hash, the latest message of a hash winning."""
    cols = stored.columns
    updates = latest_per_key(decoded.where(F.col("hash").isNotNull()), "hash", cols)
    return merge_by_key(stored, updates, "hash")


def upsert_blocks_by_height(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Merge decoded block messages into the stored one-per-height table keyed by number."""
    cols = stored.columns
    fresh = decoded.where(F.col("number").isNotNull() & F.col("hash").isNotNull())
    updates = latest_per_key(fresh, "number", cols)
    return merge_by_key(stored, updates, "number")


def canonical_chain(decoded_blocks: DataFrame) -> DataFrame:
    """The main chain: the tip (highest block, latest message on ties) and its ancestors by
    parent hash, until a parent is absent; ``depth`` is 0 for the tip.

    Binary lifting: level k links each block to its 2^k-th ancestor (a self-join of level
    k-1), and the path from the tip doubles its covered depth with each level. A chain of
    length L takes about log2(L) levels; each level is checkpointed to the shared checkpoint
    folder so lineage stays short and a lost executor recomputes one level only. Should parent
    links form a circle, each block in it counts once and the chain ends there.
    """
    fresh = decoded_blocks.where(F.col("number").isNotNull() & F.col("hash").isNotNull())
    blocks = latest_per_key(fresh, "hash", ["hash", "number", "parent_hash", *DELIVERY_ORDER])
    blocks = blocks.withColumn("_seen", F.struct(*DELIVERY_ORDER)).drop(*DELIVERY_ORDER).checkpoint()
    tip = blocks.orderBy(F.col("number").desc(), F.col("_seen").desc()).limit(1).select(
        "hash", F.lit(0).cast("bigint").alias("depth")
    )
    parents = blocks.select(F.col("hash").alias("_p"))
    jump = blocks.join(parents, blocks.parent_hash == parents._p, "inner").select(
        "hash", F.col("_p").alias("anc")
    ).checkpoint()
    path = tip.checkpoint()
    step = 1
    while True:
        reached = path.join(jump, "hash").groupBy(F.col("anc").alias("hash")).agg(
            (F.min("depth") + step).alias("depth")
        ).join(path.select("hash"), "hash", "left_anti").checkpoint()
        if reached.isEmpty():
            break
        path = path.unionByName(reached).checkpoint()
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.anc") == F.col("b.hash")).select(
            F.col("a.hash").alias("hash"), F.col("b.anc").alias("anc")
        )
        jump = nxt.checkpoint()
        step *= 2
    return path.join(blocks.select("hash", "number"), "hash").select("number", "hash", "depth")


# Reference SQL (DuckDB) over views tx_export, block_export and topic_messages, used by tests.

def _decoded(kind: str) -> str:
    from ledgerlens.sources.messages import decoded_topic_sql
    return decoded_topic_sql(kind)


def _cols(columns: list[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{c}"' for c in columns)


def upsert_transactions_sql() -> str:
    from ledgerlens.schemas import TRANSACTION_COLUMNS
    cols = _cols(TRANSACTION_COLUMNS)
    return f"""
WITH t AS (SELECT DISTINCT ON (hash) * FROM tx_export),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY broker_time DESC, "partition" DESC,
                                                  "offset" DESC) AS rn
                     FROM {_decoded("transaction")} WHERE hash IS NOT NULL) WHERE rn = 1)
SELECT {cols} FROM t WHERE hash NOT IN (SELECT hash FROM w)
UNION ALL SELECT {cols} FROM w
"""


def upsert_blocks_by_height_sql() -> str:
    cols = _cols(BLOCK_COLUMNS)
    return f"""
WITH t AS (SELECT DISTINCT ON (number) * FROM block_export ORDER BY number, hash),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY broker_time DESC, "partition" DESC,
                                                  "offset" DESC) AS rn
                     FROM {_decoded("block")} WHERE number IS NOT NULL AND hash IS NOT NULL) WHERE rn = 1)
SELECT {cols} FROM t WHERE number NOT IN (SELECT number FROM w)
UNION ALL SELECT {cols} FROM w
"""


def canonical_chain_sql() -> str:
    return f"""
WITH RECURSIVE b AS (
  SELECT hash, number, parent_hash, broker_time, "partition", "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM {_decoded("block")} WHERE number IS NOT NULL AND hash IS NOT NULL) WHERE rn = 1),
tip AS (SELECT hash, number, parent_hash FROM b
        ORDER BY number DESC, broker_time DESC, "partition" DESC, "offset" DESC LIMIT 1),
c(hash, number, parent_hash, depth) AS (
  SELECT hash, number, parent_hash, 0 FROM tip
  UNION ALL
  SELECT b.hash, b.number, b.parent_hash, c.depth + 1 FROM c JOIN b ON b.hash = c.parent_hash)
SELECT number, hash, CAST(depth AS BIGINT) AS depth FROM c
"""


def hash_bucket(key: str, buckets: int = 64) -> Column:
    """Bucket of a text key: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))


def height_bucket(key: str = "number", heights: int = 10_000) -> Column:
    """Bucket of a block height: consecutive ranges of ``heights`` heights, so new blocks touch
    only the newest buckets."""
    return F.floor(F.col(key) / F.lit(heights)).cast("bigint")


def gather(rows: DataFrame, bucket: Column, *keys: str) -> DataFrame:
    """``rows`` with their bucket in a column BUCKET, dealt by ranges of buckets and keys.

    What is then grouped by BUCKET and ``keys`` needs no other shuffle, neither for that nor to be stored.
    """
    return rows.withColumn(BUCKET, bucket.cast("string")).repartitionByRange(BUCKET, *keys)


def create_keyed_table(rows: DataFrame, path: str, bucket: Column, gathered: bool = False) -> BucketedTable:
    """Store ``rows`` in the buckets of their keys, ready for ``merge_into_table``.

    Rows without the columns of a delivery count as older than any message. ``gathered`` says that
    the rows come from ``gather``, so they are stored as they are dealt.
    """
    for name, kind in DELIVERY_TYPES.items():
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    table = BucketedTable(path, rows.schema)
    table.replace(rows, bucket, gathered=gathered)
    return table


def merge_into_table(table: BucketedTable, updates: DataFrame, key: str | list[str], bucket: Column) -> None:
    """Merge ``updates`` into a stored table; of each key, the latest delivery stays.

    Only buckets that receive an update are read and written. The stored rows keep their place in
    the delivery order, so a late, older message doesn't replace a newer one, and merging the same
    updates again changes nothing. Readers see all of a merge or nothing of it.
    """
    spark = updates.sparkSession
    touched = [row[0] for row in updates.select(bucket.cast("string")).distinct().collect()]
    if touched:
        columns, keys = table.schema.fieldNames(), [key] if isinstance(key, str) else key
        # Of a key with many updates only the latest is shuffled with the stored rows. These are
        # shuffled once: ranges of buckets and keys serve both the choice of rows and the writing.
        both = table.read(spark, touched).unionByName(latest_per_key(updates, keys, columns))
        table.replace(latest_per_key(gather(both, bucket, *keys), [BUCKET, *keys], columns), bucket, gathered=True)
