"""Structured Streaming jobs: topic sources, table sinks, ingest and live aggregates."""
