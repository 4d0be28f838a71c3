"""Stored tables whose readers always see a complete version.

Every version is written to a folder of its own, and an entry in the table's log then names it.
A reader takes the folder from the log, so it never meets a half-written table, and a version
whose writing stopped halfway is never named. ``VersionedTable`` replaces a table as a whole,
``BucketedTable`` any of its buckets. Each table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DDL = "version string, at timestamp, part string"
BUCKET_LOG_DDL = "number long, bucket string, part string"
BUCKET = "_bucket"


def _read_log(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The entries of a log; none before the first commit."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def _delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass
class VersionedTable:
    """A Parquet table kept as named versions below ``path``."""

    path: str
    #: Versions that this object has written, oldest first: when, and in which folder.
    written: list[tuple[float, str]] = field(default_factory=list, init=False, repr=False)

    def log(self, spark: SparkSession) -> DataFrame:
        """``version, at, part``: the folder of each version and when it was completed."""
        return _read_log(spark, f"{self.path}/log", LOG_DDL)

    def commit(self, df: DataFrame, version: str) -> None:
        """Store ``df`` as ``version``; storing a version again replaces it for later readers."""
        part = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/parts/{part}")
        entry = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("at"))
        entry.coalesce(1).write.parquet(f"{self.path}/log/part={part}")
        self.written.append((time.monotonic(), part))

    def read(self, spark: SparkSession, version: str | None = None) -> DataFrame:
        """The version completed last, or the one named."""
        log = self.log(spark) if version is None else self.log(spark).where(F.col("version") == version)
        last = log.orderBy(F.desc("at"), "part").first()
        if last is None:
            raise LookupError(f"{self.path} has no complete version{'' if version is None else ' ' + version}")
        return spark.read.parquet(f"{self.path}/parts/{last.part}")

    def compact(self, spark: SparkSession, version: str, files: int) -> None:
        """Store a version again in at most ``files`` files, with the same rows."""
        self.commit(self.read(spark, version).coalesce(files), version)

    def forget(self, spark: SparkSession, seconds: float) -> None:
        """Remove the versions of this object that another one replaced over ``seconds`` ago.

        Readers have that long to finish. Versions of other runs stay.
        """
        while len(self.written) > 1 and self.written[1][0] < time.monotonic() - seconds:
            part = self.written.pop(0)[1]
            _delete_folder(spark, f"{self.path}/log/part={part}")
            _delete_folder(spark, f"{self.path}/parts/{part}")


@dataclass
class BucketedTable:
    """A Parquet table in buckets below ``path``; a commit replaces some of them, all at once.

    A commit is one entry of the log, which names the folder of each bucket it replaces. If a job
    stops before that, readers keep the buckets they had, and running it again is safe. Every
    hundredth entry names the folders of all buckets. Folders and entries that a job wrote and then
    replaced itself are removed once readers have had ``keep_seconds`` to finish.
    """

    path: str
    schema: T.StructType
    keep_seconds: float = 3600.0
    #: Folders and log entries of this object, and since when nothing needs them.
    written: dict[str, float | None] = field(default_factory=dict, init=False, repr=False)

    def places(self, spark: SparkSession) -> tuple[int, dict[str, str | None]]:
        """The number of the last commit, and the folder of each bucket; None for one left empty."""
        log = _read_log(spark, f"{self.path}/log", BUCKET_LOG_DDL)
        last = log.groupBy("bucket").agg(F.max("number").alias("number"), F.max_by(F.struct("part"), "number")["part"].alias("part"))
        rows = last.collect()
        return max((row.number for row in rows), default=0), {row.bucket: row.part for row in rows}

    def read(self, spark: SparkSession, buckets: Iterable[str] | None = None) -> DataFrame:
        """The rows of all buckets, or of those named."""
        places = self.places(spark)[1]
        wanted = places if buckets is None else [b for b in buckets if b in places]
        folders = [f"{self.path}/parts/{places[b]}/{BUCKET}={b}" for b in wanted if places[b]]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, bucket: Column, buckets: Iterable[str] = (), gathered: bool = False) -> None:
        """Store ``rows`` as the new content of their buckets, and empty those of ``buckets`` without rows.

        The buckets are written in few files each: large ones are split, small ones gathered.
        Rows that are ``gathered`` already, so that a partition has few buckets, are written as they come.
        """
        spark, part = rows.sparkSession, uuid.uuid4().hex
        folder = f"{self.path}/parts/{part}"
        dealt = rows.select(*self.schema.fieldNames(), bucket.cast("string").alias(BUCKET))
        dealt = dealt if gathered else dealt.hint("rebalance", BUCKET)
        dealt.write.partitionBy(BUCKET).parquet(folder)
        stored = {row[0] for row in spark.read.schema(f"{BUCKET} string").parquet(folder).distinct().collect()}
        last, places = self.places(spark)
        changed = {b: part if b in stored else None for b in stored | set(buckets)}
        places |= changed
        entries = places if (last + 1) % 100 == 0 else changed
        entry = f"log/number={last + 1}"
        spark.createDataFrame(list(entries.items()), "bucket string, part string").coalesce(1).write.parquet(f"{self.path}/{entry}")
        self._tidy(spark, {f"parts/{p}" for p in places.values()} | {f"log/number={n}" for n in range(last // 100 * 100, last + 2)})
        self.written |= {f"parts/{part}": None, entry: None}

    def _tidy(self, spark: SparkSession, needed: set[str]) -> None:
        now = time.monotonic()
        for name, since in list(self.written.items()):
            if name in needed:
                continue
            if since is None:
                self.written[name] = now
            elif since < now - self.keep_seconds:
                _delete_folder(spark, f"{self.path}/{name}")
                del self.written[name]
