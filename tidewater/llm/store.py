"""Intermediate tables of long jobs, written once to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import run_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return a DataFrame that
    reads it, so that later steps neither recompute it nor depend on the executors that
    made it."""
    location = run_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
