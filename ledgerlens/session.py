"""Session settings and the shared work folder.

Checkpoints, landed topic files and stored tables of a run live under the folder that the
cluster names in ``spark.checkpoint.dir``; on a cluster it is a shared file system, so any
executor that replaces a lost one can read what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, so that dates and hours are UTC dates and hours."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: writing checkpoints to a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and stored tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a large cluster reading about ``input_bytes`` of tables.

    Shuffles start with enough partitions for the widest exchange (a de-duplication of the
    whole transaction table) at ``target_partition_bytes`` each; adaptive execution then
    coalesces small partitions, splits skewed join partitions and turns a join into a broadcast
    only when a side measures under the threshold at runtime.
    """
    partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Set every runtime setting in ``settings`` on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark
