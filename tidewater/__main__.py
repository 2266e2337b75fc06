"""Run one ready-made job from the command line.

    python -m tidewater taxi.summary /data/raw            # prints the first rows
    spark-submit --py-files tidewater.zip tidewater/__main__.py \
        bills.missing_date_ranges /data/raw --out /data/out/gaps

The job reads ``<data_dir>/<table>.parquet``; with ``--out`` its result is
written as Parquet (a new folder), otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run a tidewater job.")
    parser.add_argument("job", help="module.function under tidewater.plans, e.g. bills.missing_date_ranges")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(".")
    job = getattr(importlib.import_module(f"tidewater.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
