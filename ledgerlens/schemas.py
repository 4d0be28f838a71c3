"""Typed layouts of the two chain tables and of keyed messages.

Column names and order follow the public chain export format (one CSV column per field).
Numbers are wider than 32 bits on purpose: gas prices exceed 2^31 wei, and amounts in wei
exceed what a double holds exactly, so amounts are ``decimal(38,0)``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Transaction columns in export order.
TRANSACTION_DDL = (
    "hash string, nonce bigint, transaction_index bigint, from_address string, "
    "to_address string, value decimal(38,0), gas bigint, gas_price bigint, input string, "
    "receipt_cumulative_gas_used bigint, receipt_gas_used bigint, "
    "receipt_contract_address string, receipt_root string, receipt_status bigint, "
    "block_timestamp timestamp, block_number bigint, block_hash string"
)

# Block columns in export order.
BLOCK_DDL = (
    "timestamp timestamp, number bigint, hash string, parent_hash string, nonce string, "
    "sha3_uncles string, logs_bloom string, transactions_root string, state_root string, "
    "receipts_root string, miner string, difficulty decimal(38,0), "
    "total_difficulty decimal(38,0), size bigint, extra_data string, gas_limit bigint, "
    "gas_used bigint, transaction_count bigint, base_fee_per_gas bigint"
)

# Layout of a message-queue record (the same columns a Kafka source yields).
MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Raw CSV shard lines: one row per line of a file.
EXPORT_LINE_DDL = "file_name string, line_no bigint, line string"

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "binary": T.BinaryType(),
    "timestamp": T.TimestampType(),
    "decimal(38,0)": T.DecimalType(38, 0),
}


def _struct(ddl: str) -> T.StructType:
    """A StructType from the flat ``name type, ...`` lists above (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


TRANSACTION_SCHEMA: T.StructType = _struct(TRANSACTION_DDL)
BLOCK_SCHEMA: T.StructType = _struct(BLOCK_DDL)
MESSAGE_SCHEMA: T.StructType = _struct(MESSAGE_DDL)
EXPORT_LINE_SCHEMA: T.StructType = _struct(EXPORT_LINE_DDL)

TRANSACTION_COLUMNS: list[str] = TRANSACTION_SCHEMA.fieldNames()
BLOCK_COLUMNS: list[str] = BLOCK_SCHEMA.fieldNames()

# Columns that a well-formed row always fills.
TRANSACTION_REQUIRED: list[str] = [
    "hash", "nonce", "transaction_index", "from_address",
    "block_timestamp", "block_number", "block_hash",
]
BLOCK_REQUIRED: list[str] = ["timestamp", "number", "hash", "nonce"]

# Topic names of the two message streams.
TRANSACTION_TOPIC = "eth_transactions"
BLOCK_TOPIC = "eth_blocks"

# Names under which the raw and report tables are stored.
STORED_TABLES = {
    "transactions": "transactions",
    "blocks": "blocks",
    "daily_stats": "trans_val_batch",
    "top_miners": "top_miners",
    "transactions_stream": "transactions_stream",
    "blocks_stream": "blocks_stream",
}


def schema_for(kind: str) -> T.StructType:
    """Schema of ``kind``: ``"transaction"`` or ``"block"``."""
    if kind == "transaction":
        return TRANSACTION_SCHEMA
    if kind == "block":
        return BLOCK_SCHEMA
    raise ValueError(f"unknown row kind: {kind!r}")


def required_for(kind: str) -> list[str]:
    """Required (never NULL in a well-formed row) columns of ``kind``."""
    return TRANSACTION_REQUIRED if kind == "transaction" else BLOCK_REQUIRED
