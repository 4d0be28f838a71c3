"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_by_hash(df: DataFrame, columns: list[str] | None = None, key: str = "hash") -> DataFrame:
    """One row per ``key``, keeping only ``columns``.

    Rows sharing a hash are identical copies, so distinct rows have distinct hashes. The optimizer
    moves later filters on any of the columns below ``distinct`` and into the scan, the shuffle
    carries only what is kept, and local copies are dropped before it.
    """
    if columns is not None:
        return df.select(*dict.fromkeys([key, *columns])).distinct()
    return df.dropDuplicates([key])


def lower_address(c: Column | str) -> Column:
    """Addresses compared case-insensitively: lower-cased, never trimmed."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; Spark plans this as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)
