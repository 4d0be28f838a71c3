"""One transaction table from several sources that overlap.

A transaction can be in the typed export, in CSV shards and on the message topic, with different
spellings of its addresses. One row per hash is kept whole: a message before a CSV row, a CSV row
before an exported one, and within a source by a fixed order, so any rerun keeps the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import TRANSACTION_COLUMNS
from ledgerlens.sources.csv_export import parsed_lines_sql
from ledgerlens.sources.messages import decoded_topic_sql, rejected_messages_sql

#: Columns whose surrounding spaces are removed and whose letters are lower-cased.
HEX_COLUMNS = ["hash", "block_hash", "from_address", "to_address", "receipt_contract_address"]

#: What decides between rows of one hash; the smallest wins. Columns that a source lacks are null.
PRECEDENCE = {
    "source": "int", "newest": "long", "partition": "int", "offset": "long", "file_name": "string", "line_no": "long", "stored_hash": "string",
}


def candidates(rows: DataFrame, source: int, **order: Column) -> DataFrame:
    """``hash, row, precedence`` of a source's rows, with tidy hex columns."""
    order = {"source": F.lit(source), "stored_hash": F.col("hash"), **order}
    precedence = F.struct(*[order.get(x, F.lit(None)).cast(kind).alias(x) for x, kind in PRECEDENCE.items()])
    tidy = [F.lower(F.trim(x)).alias(x) if x in HEX_COLUMNS else F.col(x) for x in TRANSACTION_COLUMNS]
    return rows.select(F.struct(*tidy).alias("row"), precedence.alias("precedence")).where("row.hash IS NOT NULL")


def consolidate(exported: DataFrame, from_csv: DataFrame, from_messages: DataFrame) -> DataFrame:
    """One row per hash of the three sources.

    ``from_csv`` has ``file_name, line_no`` besides the transaction columns, and ``from_messages``
    ``broker_time, partition, offset``. The latest message wins, or the first line of the first
    file. The choice is made on each partition before the shuffle.
    """
    rows = candidates(exported, 2)
    rows = rows.unionByName(candidates(from_csv, 1, file_name=F.col("file_name"), line_no=F.col("line_no")))
    rows = rows.unionByName(candidates(
        from_messages, 0, newest=-F.unix_micros("broker_time"), partition=-F.col("partition"), offset=-F.col("offset")))
    return rows.groupBy("row.hash").agg(F.min_by("row", "precedence").alias("row")).select("row.*")


def consolidated_transactions_sql() -> str:
    """Reference SQL (DuckDB) over views tx_export, export_lines and topic_messages, used by the tests."""
    tidy = ", ".join(f'lower(trim("{x}")) AS "{x}"' if x in HEX_COLUMNS else f'"{x}"' for x in TRANSACTION_COLUMNS)
    columns = ", ".join(f'"{x}"' for x in TRANSACTION_COLUMNS)
    return f"""
WITH refused AS ({rejected_messages_sql()}),
sources AS (
  SELECT {tidy}, 2 AS source, 0 AS newest, 0 AS part, 0 AS place, hash AS name, 0 AS line FROM tx_export
  UNION ALL SELECT {tidy}, 1, 0, 0, 0, file_name, line_no FROM {parsed_lines_sql("transaction")} WHERE reason IS NULL
  UNION ALL SELECT {tidy}, 0, -epoch_us(broker_time), -"partition", -"offset", '', 0
  FROM {decoded_topic_sql("transaction")} AS m ANTI JOIN refused USING (topic, "partition", "offset"))
SELECT {columns} FROM sources
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY source, newest, part, place, name, line) = 1
"""
