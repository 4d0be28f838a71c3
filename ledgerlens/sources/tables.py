"""Scans of the stored chain tables.

Tables are Parquet; every reader projects to the typed layout, so later filters and column
selections reach the scan (Parquet prunes columns and pushes filters into row groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import (
    BLOCK_SCHEMA,
    EXPORT_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (a no-op when they already match)."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_transactions(spark: SparkSession, folder: str, name: str = "tx_export") -> DataFrame:
    """The typed transaction table."""
    return conform(read_parquet_table(spark, folder, name), TRANSACTION_SCHEMA)


def read_blocks(spark: SparkSession, folder: str, name: str = "block_export") -> DataFrame:
    """The typed block table."""
    return conform(read_parquet_table(spark, folder, name), BLOCK_SCHEMA)


def read_messages(spark: SparkSession, folder: str, name: str = "topic_messages") -> DataFrame:
    """An archive of message-queue records with the Kafka record layout."""
    return conform(read_parquet_table(spark, folder, name), MESSAGE_SCHEMA)


def read_export_lines(spark: SparkSession, folder: str, name: str = "export_lines") -> DataFrame:
    """CSV shard lines as rows ``(file_name, line_no, line)``."""
    return conform(read_parquet_table(spark, folder, name), EXPORT_LINE_SCHEMA)
