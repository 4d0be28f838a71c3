"""Settings of the message queue connector."""

from __future__ import annotations

import pytest

from ledgerlens.streaming.topics import kafka_read_options, kafka_write_options

BROKERS = {"kafka.bootstrap.servers": "one:9092,two:9092", "kafka.security.protocol": "SSL"}


def test_reader_settings():
    assert kafka_read_options(BROKERS, ["eth_transactions", "eth_blocks"]) == BROKERS | {
        "subscribe": "eth_transactions,eth_blocks", "startingOffsets": "earliest"}
    limited = kafka_read_options(BROKERS | {"startingOffsets": "earliest"}, ["eth_blocks"], "latest", 500)
    assert limited["maxOffsetsPerTrigger"] == "500" and limited["startingOffsets"] == "latest"


def test_writer_settings():
    assert kafka_write_options(BROKERS)["kafka.acks"] == "all"
    assert kafka_write_options(BROKERS | {"kafka.acks": "0"}, "1")["kafka.acks"] == "1"
    with pytest.raises(ValueError, match="acks"):
        kafka_write_options(BROKERS, "most")


@pytest.mark.parametrize("options", [{}, {"kafka.bootstrap.servers": ""}])
def test_brokers_are_needed(options):
    with pytest.raises(ValueError, match="bootstrap"):
        kafka_read_options(options, ["eth_blocks"])
    with pytest.raises(ValueError, match="bootstrap"):
        kafka_write_options(options)
