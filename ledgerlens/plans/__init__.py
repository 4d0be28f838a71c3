"""Runnable jobs: each reads a folder of Parquet tables and returns its result DataFrame."""
