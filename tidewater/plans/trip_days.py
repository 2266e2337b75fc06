"""Taxi trips stored by day and brought up to date with trips that landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.plans.tables import load
from tidewater.plans.taxi import pickup
from tidewater.session import run_location
from tidewater.sources.parts import part_values, replace_parts, scan_parts

DAY = "pickup_date"
RELOAD_CUTOFF = "2024-03-20 00:00:00"


def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips with their pickup date; those whose pickup time can't be read are left out."""
    return trips.withColumn(DAY, F.to_date(pickup())).where(F.col(DAY).isNotNull())


def landed_before(trips: DataFrame, moment: str) -> DataFrame:
    return trips.where(F.col("ingest_ts") < F.lit(moment).cast("timestamp_ntz"))


def reload_days(trips: DataFrame, path: str, since: str) -> list:
    """Replace every day that has a trip landed at or after ``since`` with all its trips, in
    the table at ``path``, and return these days."""
    days = part_values(trips.where(F.col("ingest_ts") >= F.lit(since).cast("timestamp_ntz")), DAY)
    replace_parts(trips.where(F.col(DAY).isin(days)), path, DAY, days)
    return days


def late_reload(spark: SparkSession, data_dir: str, cutoff: str = RELOAD_CUTOFF) -> DataFrame:
    """Store the trips that had landed by ``cutoff``, reload the days that later ones belong
    to, and tell for each day what changed."""
    trips = trips_by_day(load(spark, data_dir, "taxi_trips"))
    path = run_location(spark, "taxi_trips_by_day")
    replace_parts(landed_before(trips, cutoff), path, DAY)
    replaced = reload_days(trips, path, cutoff)
    schema = StructType([*trips.schema.fields])
    before = scan_parts(spark, path, schema, version=1).groupBy(DAY).agg(F.count("*").alias("trips_before"))
    after = scan_parts(spark, path, schema).groupBy(DAY).agg(F.count("*").alias("trips_after"), F.sum("total_amount").alias("revenue"))
    return after.join(before, DAY, "left").select(
        DAY, F.coalesce("trips_before", F.lit(0)).alias("trips_before"), "trips_after", "revenue", F.col(DAY).isin(replaced).alias("replaced")
    )


LATE_RELOAD_SQL = f"""
WITH t AS (SELECT *, CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date,
                  ingest_ts >= TIMESTAMP '{RELOAD_CUTOFF}' AS late FROM taxi_trips)
SELECT pickup_date, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS trips_before, CAST(count(*) AS BIGINT) AS trips_after,
       sum(total_amount) AS revenue, bool_or(late) AS replaced
FROM t WHERE pickup_date IS NOT NULL GROUP BY 1
"""
