"""ledgerlens: batch and streaming analytics over blockchain transaction and block data on Spark.

Modules:

* ``schemas``       typed layouts of the transaction, block and message tables
* ``session``       session settings and the shared work folder for checkpoints and stored tables
* ``functions``     column expressions: unit conversion, UTC dates, hex formats
* ``sources``       table scans, CSV shard parsing, keyed JSON messages, JDBC and file-table stores
* ``operators``     DataFrame -> DataFrame reports, checks and models
* ``streaming``     Structured Streaming ingest jobs and live dashboard tables
* ``plans``         runnable jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
