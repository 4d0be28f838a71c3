"""Helpers shared by the corpus operators: table reads, stored intermediates, text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_parquet_table


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents table, only the named columns when some are given."""
    docs = read_parquet_table(spark, folder, "documents")
    return docs.select(*columns) if columns else docs


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts lineage, survives lost executors, and tells the optimizer the true size, so that
    it broadcasts the table only when it is small.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def keep_row(df: DataFrame) -> DataFrame:
    """One struct column ``row`` holding every column, so helper columns can never clash."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def tasks_for(spark: SparkSession, share: float = 1.0) -> int:
    """A partition count that follows the session's shuffle setting."""
    return max(1, int(int(spark.conf.get("spark.sql.shuffle.partitions")) * share))


def mark_filter(marks: DataFrame, most: int | None = 27) -> bytes:
    """A bitmap with the bit of every ``mark``, modulo its size: 16 bits for each mark.

    It has 2 ** ``most`` bits at most, 16 MB unless another limit is given; None sets no limit.
    """
    wanted = max(15, (16 * marks.count()).bit_length())
    bits = 1 << (wanted if most is None else min(most, wanted))
    slot = F.pmod("mark", F.lit(bits))
    pages = marks.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32768).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    found = bytearray(bits // 8)
    for row in pages.collect():
        found[row.page * 4096 : (row.page + 1) * 4096] = row.bits
    return bytes(found)
