"""Run one job over a folder of tables and write its result.

    python -m ledgerlens jobs.daily_transaction_stats /data/chain --output /data/out/daily
    python -m ledgerlens streams.stream_ingest /data/chain --show 20

The job is named as ``<module>.<function>`` of ``ledgerlens.plans``; every such function
takes the session and the folder of tables.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerlens.session import ensure_utc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in ledgerlens.plans, e.g. jobs.top_miners")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="Parquet save mode for --output")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"ledgerlens.plans.{module_name}"), function_name)
    spark = ensure_utc(SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate())
    result = job(spark, args.folder)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
