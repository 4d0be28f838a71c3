"""Keyed JSON messages: one message per table row, keyed by the row's hash.

Encoding omits NULL columns, writes decimals with every digit and timestamps as ISO-8601 UTC
text with microseconds, so decoding with the same schema returns the row exactly. Decoding
binds fields by exact, case-sensitive name, ignores unknown fields, gives NULL for missing
ones and reads exponent numbers such as ``1.5E18`` at their exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import (
    BLOCK_TOPIC,
    TRANSACTION_TOPIC,
    required_for,
    schema_for,
)

# JSON options for writing rows: microsecond UTC timestamps, so no instant is cut.
ENCODE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
# JSON options for reading rows: text without a zone is UTC.
DECODE_OPTIONS = {"timeZone": "UTC"}

TOPIC_OF = {"transaction": TRANSACTION_TOPIC, "block": BLOCK_TOPIC}
KIND_OF = {TRANSACTION_TOPIC: "transaction", BLOCK_TOPIC: "block"}

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("null_payload", "not_json_object", "bad_type", "missing_required")


def row_json(columns: list[str]) -> Column:
    """The row's non-NULL columns as one JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), ENCODE_OPTIONS)


def encode_rows(df: DataFrame, kind: str) -> DataFrame:
    """``(kind, key, value)``: key is the row's hash, value the row as JSON."""
    cols = schema_for(kind).fieldNames()
    return df.select(F.lit(kind).alias("kind"), F.col("hash").alias("key"), row_json(cols).alias("value"))


def to_topic_messages(df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Messages ready to publish, ``(topic, key, value)`` as text, and the rows refused.

    A row without a hash has no key and is refused rather than sent.
    """
    cols = schema_for(kind).fieldNames()
    msgs = df.select(
        F.lit(TOPIC_OF[kind]).alias("topic"), F.col("hash").alias("key"), row_json(cols).alias("value")
    )
    return msgs.where(F.col("key").isNotNull()), df.where(F.col("hash").isNull())


def payload_text(value: Column | str = "value") -> Column:
    """Message payload bytes as text."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def decode_struct(kind: str, value: Column | str = "value") -> Column:
    """The payload parsed into the typed row of ``kind`` (a struct); all NULL unless the payload is
    exactly one JSON object."""
    text = F.when(is_one_object(payload_text(value)), payload_text(value))
    return typed_struct(kind, F.from_json(text, schema_for(kind), DECODE_OPTIONS), F.from_json(text, _raw_schema(kind), DECODE_OPTIONS))


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing behind it.

    The parser stops after the first value, so the text must also hold up inside a list, as its
    only element, and inside an object, with another field behind it.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"e":1}')), "v string, e int")["e"] == 1
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone & inside, F.lit(False))


def typed_struct(kind: str, typed: Column, raw: Column) -> Column:
    """The typed parse, with integers written like ``3.5E10`` taken from the same fields' text."""
    fields = []
    for field in schema_for(kind).fields:
        value = typed.getField(field.name)
        if isinstance(field.dataType, T.LongType):
            exact = raw.getField(field.name).try_cast("decimal(38,10)")
            value = F.coalesce(value, F.when(exact == F.floor(exact), exact.try_cast("long")))
        fields.append(value.alias(field.name))
    return F.struct(*fields)


def decode_payload(messages: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of ``kind`` decoded from ``value``; columns in ``keep`` are carried in front.

    A NULL or non-object payload gives a row whose columns are all NULL.
    """
    keep = keep or []
    fields = schema_for(kind).fieldNames()
    parsed = messages.select(*keep, decode_struct(kind).alias("_r"))
    return parsed.select(*keep, *[F.col("_r").getField(f).alias(f) for f in fields])


def decode_topic(messages: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Messages of ``kind``'s topic, decoded."""
    return decode_payload(messages.where(F.col("topic") == TOPIC_OF[kind]), kind, keep)


def _raw_schema(kind: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema_for(kind).fields])


def parsed_columns(df: DataFrame, kind: str, when: Column | None = None) -> DataFrame:
    """Add ``_typed`` (payload parsed with ``kind``'s schema) and ``_raw`` (the same fields as
    text) as columns, so later expressions read each parse once instead of re-parsing."""
    text = payload_text("value")
    typed = F.from_json(text, schema_for(kind), DECODE_OPTIONS)
    raw = F.from_json(text, _raw_schema(kind), DECODE_OPTIONS)
    if when is not None:
        typed, raw = F.when(when, typed), F.when(when, raw)
    parsed = df.withColumn(f"_typed_{kind}", typed).withColumn(f"_raw_{kind}", raw)
    whole = typed_struct(kind, F.col(f"_typed_{kind}"), F.col(f"_raw_{kind}"))
    return parsed.withColumn(f"_typed_{kind}", whole)


def reason_from_parsed(kind: str) -> Column:
    """The first reason a message of ``kind`` is rejected, from its parsed columns; NULL when
    it decodes cleanly.

    ``bad_type`` compares the text parse with the typed parse: a field that is present (not
    JSON null) but does not convert is NULL only in the typed one.
    """
    typed, raw = F.col(f"_typed_{kind}"), F.col(f"_raw_{kind}")
    text = payload_text("value")
    bad_type = F.lit(False)
    for f in schema_for(kind).fieldNames():
        bad_type = bad_type | (raw.getField(f).isNotNull() & typed.getField(f).isNull())
    missing = F.lit(False)
    for f in required_for(kind):
        missing = missing | typed.getField(f).isNull()
    return (
        F.when(F.col("value").isNull(), "null_payload")
        .when(~is_one_object(text), "not_json_object")
        .when(bad_type, "bad_type")
        .when(missing, "missing_required")
    )


def tag_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages of both topics with ``kind``, ``reason`` (NULL when decodable) and the decoded
    row of each kind as a struct (``transaction`` / ``block``, NULL unless that kind is valid).
    Columns in ``keep`` are carried in front.

    Each payload is parsed once with its topic's schema (typed and as text); the reason and
    the decoded struct both read those parses.
    """
    kind = F.when(F.col("topic") == TRANSACTION_TOPIC, "transaction").when(F.col("topic") == BLOCK_TOPIC, "block")
    tagged = messages.where(F.col("topic").isin(TRANSACTION_TOPIC, BLOCK_TOPIC)).withColumn("kind", kind)
    for k in ("transaction", "block"):
        tagged = parsed_columns(tagged, k, F.col("kind") == k)
    reason = F.when(F.col("kind") == "transaction", reason_from_parsed("transaction")).otherwise(
        reason_from_parsed("block"))
    tagged = tagged.withColumn("reason", reason)

    def valid_of(k: str) -> Column:
        return (F.col("kind") == k) & F.col("reason").isNull()

    return tagged.select(
        *(keep or []), "topic", "partition", "offset", F.col("key").cast("string").alias("key"), "kind", "reason",
        F.when(valid_of("transaction"), F.col("_typed_transaction")).alias("transaction"),
        F.when(valid_of("block"), F.col("_typed_block")).alias("block"),
    )


def decode_with_rejects(messages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both topics: (valid transactions, valid blocks, rejected messages of either topic).

    For large inputs prefer writing ``tag_messages`` once, partitioned by outcome, and reading
    the three parts back: each part here re-reads the tagged messages.
    """
    tagged = tag_messages(messages)
    tx = tagged.where(F.col("transaction").isNotNull()).select("transaction.*")
    blocks = tagged.where(F.col("block").isNotNull()).select("block.*")
    rejected = tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "key", "reason")
    return tx, blocks, rejected


# Reference SQL (DuckDB) over view topic_messages, used by the tests. Fields are read from the
# payload text by name (exact case); a payload that is not one JSON object gives all NULLs.

def _field_sql(name: str, type_name: str) -> str:
    text = f"regexp_extract(v, '\"{name}\"\\s*:\\s*(\"[^\"]*\"|[-+0-9.eE]+)', 1)"
    token = f"NULLIF({text}, '')"
    unquoted = f"regexp_replace({token}, '^\"|\"$', '', 'g')"
    if type_name == "string":
        return f"CASE WHEN starts_with({token}, '\"') THEN {unquoted} END"
    if type_name == "bigint":
        return f"TRY_CAST({token} AS BIGINT)"
    if type_name.startswith("decimal"):
        return f"TRY_CAST({token} AS DECIMAL(38,0))"
    if type_name == "timestamp":
        return f"TRY_CAST({unquoted} AS TIMESTAMPTZ)"
    raise TypeError(type_name)


def decoded_topic_sql(kind: str) -> str:
    """DuckDB subquery: the messages of ``kind``'s topic with their typed columns, plus topic,
    partition, offset and broker timestamp."""
    fields = ",\n  ".join(
        f"CASE WHEN ok THEN {_field_sql(f.name, f.dataType.simpleString())} END AS \"{f.name}\""
        for f in schema_for(kind).fields
    )
    return f"""(
SELECT topic, "partition", "offset", "timestamp" AS broker_time,
  {fields}
FROM (SELECT *, decode(value) AS v,
             CASE WHEN coalesce(json_valid(decode(value)), false)
                  THEN json_type(decode(value)::JSON) = 'OBJECT' ELSE false END AS ok
      FROM topic_messages WHERE topic = '{TOPIC_OF[kind]}'))"""


def _columns(kind: str) -> str:
    return ", ".join(f'"{c}"' for c in schema_for(kind).fieldNames())


DECODE_MESSAGES_SQL = (
    f'SELECT topic, "partition", "offset", {_columns("transaction")} FROM {decoded_topic_sql("transaction")}'
)
DECODED_TRANSACTIONS_SQL = f'SELECT {_columns("transaction")} FROM {decoded_topic_sql("transaction")}'
DECODED_BLOCKS_SQL = f'SELECT {_columns("block")} FROM {decoded_topic_sql("block")}'


def rejected_messages_sql() -> str:
    """Reference SQL for the rejected messages of both topics, with the first reason."""
    parts = []
    for kind in ("transaction", "block"):
        fields = schema_for(kind).fields
        raw = {f.name: f"NULLIF(regexp_extract(v, '\"{f.name}\"\\s*:\\s*(\"[^\"]*\"|[-+0-9.eE]+)', 1), '')"
               for f in fields}
        typed = {f.name: _field_sql(f.name, f.dataType.simpleString()) for f in fields}
        bad = " OR ".join(f"({raw[f.name]} IS NOT NULL AND {typed[f.name]} IS NULL)"
                          for f in fields if f.dataType.simpleString() != "string")
        missing = " OR ".join(f"{typed[c]} IS NULL" for c in required_for(kind))
        parts.append(f"""
SELECT topic, "partition", "offset", CAST(key AS VARCHAR) AS key, CASE
  WHEN value IS NULL THEN 'null_payload'
  WHEN NOT ok THEN 'not_json_object'
  WHEN {bad} THEN 'bad_type'
  WHEN {missing} THEN 'missing_required' END AS reason
FROM (SELECT *, decode(value) AS v,
             CASE WHEN coalesce(json_valid(decode(value)), false)
                  THEN json_type(decode(value)::JSON) = 'OBJECT' ELSE false END AS ok
      FROM topic_messages WHERE topic = '{TOPIC_OF[kind]}')""")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE reason IS NOT NULL"
