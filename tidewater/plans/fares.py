"""What taxi fares follow: each vendor's tariff, and the typical fare of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import wall_seconds
from tidewater.functions.udfs import udaf_trimmed_mean
from tidewater.plans.tables import load
from tidewater.plans.taxi import pickup

# Share of the product of variances below which two measures count as proportional.
FLAT = 1e-12


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor the base fare and the rates per mile and minute that fit its fares best (least
    squares), from variances and covariances that Spark adds up in one pass. Trips without
    a readable, positive duration are skipped; rates are null where the trips don't
    determine them."""
    begin, end = pickup(), pickup("tpep_dropoff_datetime")
    trips = load(spark, data_dir, "taxi_trips").select(
        "VendorID", "fare_amount", "trip_distance", ((wall_seconds(end) - wall_seconds(begin)) / 60).alias("minutes")
    )
    good = F.coalesce(F.col("minutes") > 0, F.lit(False))
    fare, miles, minutes = (F.when(good, F.col(c)) for c in ("fare_amount", "trip_distance", "minutes"))
    m = trips.groupBy("VendorID").agg(
        F.count_if(good).alias("used"), F.count_if(~good).alias("skipped"),
        F.avg(fare).alias("fare"), F.avg(miles).alias("miles"), F.avg(minutes).alias("minutes"),
        F.var_pop(miles).alias("xx"), F.var_pop(minutes).alias("yy"), F.covar_pop(miles, minutes).alias("xy"),
        F.covar_pop(miles, fare).alias("xf"), F.covar_pop(minutes, fare).alias("yf"),
    )
    free = F.col("xx") * F.col("yy") - F.col("xy") * F.col("xy")
    free = F.when((F.col("used") > 2) & (free > FLAT * F.col("xx") * F.col("yy")), free)
    rates = m.withColumns({
        "per_mile": (F.col("xf") * F.col("yy") - F.col("yf") * F.col("xy")) / free,
        "per_minute": (F.col("yf") * F.col("xx") - F.col("xf") * F.col("xy")) / free,
    })
    base = F.col("fare") - F.col("per_mile") * F.col("miles") - F.col("per_minute") * F.col("minutes")
    return rates.select("VendorID", base.alias("base_fare"), "per_mile", "per_minute", "used", "skipped")


def typical_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean fare per day and payment type without the lowest and highest tenth, computed
    by a Python function over each group's distinct fares."""
    fares = load(spark, data_dir, "taxi_trips").select(F.to_date(pickup()).alias("pickup_date"), "payment_type", "fare_amount")
    counts = fares.where("pickup_date is not null").groupBy("pickup_date", "payment_type", "fare_amount").agg(F.count("*").alias("n"))
    # built-in and Python aggregates cannot share one aggregation
    groups = counts.groupBy("pickup_date", "payment_type")
    typical = groups.agg(udaf_trimmed_mean("fare_amount", "n").alias("typical_fare"))
    trips = groups.agg(F.sum("n").alias("trips"))
    same = trips["payment_type"].eqNullSafe(typical["payment_type"]) & (trips["pickup_date"] == typical["pickup_date"])
    return trips.join(typical, same).select(trips["pickup_date"], trips["payment_type"], "trips", "typical_fare")


TYPICAL_FARE_SQL = """
WITH t AS (SELECT CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date, payment_type, fare_amount FROM taxi_trips),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_date, payment_type ORDER BY fare_amount) AS i,
             count(*) OVER (PARTITION BY pickup_date, payment_type) AS n FROM t WHERE pickup_date IS NOT NULL)
SELECT pickup_date, payment_type, CAST(any_value(n) AS BIGINT) AS trips, favg(fare_amount) FILTER (WHERE i > n // 10 AND i <= n - n // 10) AS typical_fare
FROM r GROUP BY 1, 2
"""
