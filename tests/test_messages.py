"""Keyed JSON messages: round trips, decoding rules and reject reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyspark.sql.functions as F
from pyspark.sql import Row
from ledgerlens.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.sources import messages as msg
from ledgerlens.sources.tables import read_blocks, read_transactions


def test_encode_decode_round_trip(spark, odd):
    for df, kind in ((read_transactions(spark, odd), "transaction"), (read_blocks(spark, odd), "block")):
        enc = msg.encode_rows(df, kind)
        back = msg.decode_payload(enc, kind)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert enc.where(F.col("key").isNull() != F.col("value").isNull()).count() <= df.count()


def test_round_trip_keeps_digits_and_microseconds(spark):
    row = {c: None for c in TRANSACTION_SCHEMA.fieldNames()}
    row.update(hash="0x01", nonce=1, transaction_index=0, from_address="0xa",
               value=Decimal("12345678901234567890123456789012345678"),
               block_timestamp=dt.datetime(2021, 9, 25, 12, 0, 1, 123456), block_number=5, block_hash="0xb")
    df = spark.createDataFrame([Row(**row)], TRANSACTION_SCHEMA)
    enc = msg.encode_rows(df, "transaction").first()
    assert "to_address" not in enc.value and "12345678901234567890123456789012345678" in enc.value
    back = msg.decode_payload(msg.encode_rows(df, "transaction"), "transaction").first()
    assert back.value == row["value"] and back.block_timestamp == row["block_timestamp"]


def _messages(spark, payloads, topic="eth_transactions"):
    rows = [Row(key=b"k", value=None if p is None else p.encode(), topic=topic, partition=0, offset=i,
                timestamp=dt.datetime(2021, 9, 25), timestampType=0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_rules_and_reject_reasons(spark):
    # Made-up payloads for the test: one clean, then one per reject reason.
    ok = ('{"hash":"0x1","nonce":1,"transaction_index":0,"from_address":"0xa","value":1.5E18,'
          '"block_timestamp":"2021-09-25T12:00:01.000Z","block_number":7,"block_hash":"0xb","extra":1}')
    payloads = [
        ok,
        None,
        '{"hash":"0x1","nonce":',
        "not json",
        '[1, 2]',
        ok.replace('"nonce":1', '"nonce":"abc"'),
        ok.replace('"hash"', '"Hash"', 1),
    ]
    m = _messages(spark, payloads)
    decoded = msg.decode_topic(m, "transaction", keep=["offset"]).orderBy("offset").collect()
    assert decoded[0].value == Decimal(1500000000000000000)
    assert decoded[0].block_timestamp == dt.datetime(2021, 9, 25, 12, 0, 1)
    assert decoded[0].to_address is None
    assert all(decoded[i].hash is None for i in (1, 2, 3, 4))
    tx, blocks, rejected = msg.decode_with_rejects(m)
    reasons = {r.offset: r.reason for r in rejected.collect()}
    assert reasons == {1: "null_payload", 2: "not_json_object", 3: "not_json_object", 4: "not_json_object",
                       5: "bad_type", 6: "missing_required"}
    assert tx.count() == 1 and blocks.count() == 0


def test_decoding_takes_exactly_one_object_and_exponent_integers(spark):
    good = '{"hash":"0x1","gas_price":3.5E10}'
    payloads = [good, good + " trailing", good + good, good + ',{"a":1}', f"[{good}]", ' {"hash":"0x1"} ', '{"gas_price":1.5}']
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "offset long, value binary")
    got = {r.offset: (r.hash, r.gas_price) for r in msg.decode_payload(rows, "transaction", ["offset"]).collect()}
    assert got == {0: ("0x1", 35_000_000_000), 5: ("0x1", None)} | dict.fromkeys([1, 2, 3, 4, 6], (None, None))
