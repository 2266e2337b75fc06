"""Taxi trip records (``taxi_trips``) with the time each landed in storage:
tidy-up, profiles, quantiles, shares, per-zone thinning, per-trip arithmetic and
daily counts of late or impossible trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import parsing, udfs
from tidewater.operators import clean, profile, relational
from tidewater.plans.tables import load
from tidewater.session import table_location
from tidewater.sources.tables import table_overwrite, table_scan

TRIP_TIME_FORMAT = ("yyyy-MM-dd HH:mm:ss",)
MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
QUANTILE_COLUMNS = ["fare_amount", "trip_distance", "tip_amount"]
QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
# Weights of fare, tip and tolls in the weighted trip amount.
AMOUNT_WEIGHTS = [0.5, 0.3, 0.2]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "taxi_trips")


def pickup(col: str = "tpep_pickup_datetime"):
    return parsing.timestamp_text(col, TRIP_TIME_FORMAT)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Drop columns matching ``id$|store_and_fwd_flag`` (case-sensitive), rename
    passenger and money columns, parse pickup and dropoff times."""
    df = clean.drop_columns(trips, pattern=r"id$|store_and_fwd_flag")
    df = df.withColumnsRenamed(
        {"passenger_count": "no_of_passengers", "tip_amount": "tip", "tolls_amount": "toll"}
    )
    return df.withColumns(
        {
            "tpep_pickup_datetime": pickup("tpep_pickup_datetime"),
            "tpep_dropoff_datetime": pickup("tpep_dropoff_datetime"),
        }
    )


def trip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidied trips stored as the ``taxi_trips_clean`` table."""
    path = table_location(spark, "taxi_trips_clean", data_dir)
    table_overwrite(clean_trips(_trips(spark, data_dir)), path)
    return table_scan(spark, path)


_TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"

TRIP_CLEAN_SQL = f"""
SELECT VendorID, {_TS.format(c='tpep_pickup_datetime')} AS tpep_pickup_datetime,
       {_TS.format(c='tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
       passenger_count AS no_of_passengers, trip_distance, PULocationID, DOLocationID, payment_type,
       fare_amount, tip_amount AS tip, tolls_amount AS toll, total_amount, ingest_ts
FROM taxi_trips
"""


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, type and non-null count."""
    return clean.profile_table(_trips(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max per measure."""
    return profile.summarize_columns(_trips(spark, data_dir), MEASURES)


SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM taxi_trips"""
    for c in MEASURES
)


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles of fare, distance and tip."""
    return profile.quantiles(_trips(spark, data_dir), QUANTILE_COLUMNS, QUANTILE_PROBS, exact=True)


FARE_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS p, quantile_cont({c}, {p}) AS value FROM taxi_trips"
    for c in QUANTILE_COLUMNS
    for p in QUANTILE_PROBS
)


def fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles from a mergeable sketch in one bounded-memory pass; rank error
    at most n / 10000, well inside the one-percent bound."""
    return profile.quantiles(
        _trips(spark, data_dir), QUANTILE_COLUMNS, QUANTILE_PROBS, exact=False, accuracy=10000
    )


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and payment type, as shares of all trips and of the
    vendor's trips. The vendor totals are a window over the small aggregate."""
    counts = profile.value_counts(_trips(spark, data_dir), ["VendorID", "payment_type"], dropna=False)
    w = Window.partitionBy("VendorID")
    return counts.select(
        "VendorID", "payment_type", "n", "share", (F.col("n") / F.sum("n").over(w)).alias("vendor_share")
    )


PAYMENT_SHARES_SQL = """
SELECT VendorID, payment_type, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM taxi_trips) AS share,
       count(*) / sum(count(*)) OVER (PARTITION BY VendorID) AS vendor_share
FROM taxi_trips GROUP BY VendorID, payment_type
"""


def every_nth_trip(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each pickup zone's trips numbered from 1 in the order of all columns
    (nulls first); every ``n``-th kept."""
    trips = _trips(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in trips.columns]
    # sub-ranges: vendor and pickup hour, a prefix of the full row order, so a
    # busy zone is numbered hour by hour in parallel
    ranges = [F.col("VendorID"), F.substring("tpep_pickup_datetime", 1, 13)]
    kept = relational.every_nth_row(trips, ["PULocationID"], order, n, ranges)
    return kept.select(
        "PULocationID", F.col("seq").cast("bigint").alias("seq"), "tpep_pickup_datetime", "total_amount"
    )


EVERY_NTH_TRIP_SQL = """
SELECT PULocationID, seq, tpep_pickup_datetime, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY VendorID NULLS FIRST,
    tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST,
    trip_distance NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
    store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST,
    tip_amount NULLS FIRST, tolls_amount NULLS FIRST, total_amount NULLS FIRST, ingest_ts NULLS FIRST) AS seq
  FROM taxi_trips)
WHERE seq % 2 = 0
"""


def weighted_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.5 fare + 0.3 tip + 0.2 tolls per trip, as a native expression; the
    pandas and Arrow UDF forms in ``tidewater.functions.udfs`` agree with it."""
    cols = ["fare_amount", "tip_amount", "tolls_amount"]
    return _trips(spark, data_dir).select(*cols, udfs.weighted_sum(cols, AMOUNT_WEIGHTS).alias("weighted"))


def weighted_amount_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted amount through a pandas UDF over column batches."""
    cols = ["fare_amount", "tip_amount", "tolls_amount"]
    return _trips(spark, data_dir).select(*cols, udfs.udf_weighted_sum(cols, AMOUNT_WEIGHTS).alias("weighted"))


def weighted_amount_arrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted amount through an Arrow UDF using Arrow compute kernels."""
    cols = ["fare_amount", "tip_amount", "tolls_amount"]
    return _trips(spark, data_dir).select(
        *cols, udfs.udf_weighted_sum_arrow(cols, AMOUNT_WEIGHTS).alias("weighted")
    )


def weighted_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted amount through a row-at-a-time Python UDF (Arrow transfer)."""
    cols = ["fare_amount", "tip_amount", "tolls_amount"]
    return _trips(spark, data_dir).select(
        *cols, udfs.udf_weighted_sum_rows(cols, AMOUNT_WEIGHTS).alias("weighted")
    )


WEIGHTED_AMOUNT_SQL = """
SELECT fare_amount, tip_amount, tolls_amount,
       0.5 * fare_amount + 0.3 * tip_amount + 0.2 * tolls_amount AS weighted
FROM taxi_trips
"""


def fare_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 ln(1 + fare); null at or below -1."""
    fare = F.col("fare_amount")
    return _trips(spark, data_dir).select(
        "fare_amount", F.when(fare > -1, F.lit(2.0) * F.log1p(fare)).alias("fare_log")
    )


def fare_log_scale_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-scaled fare through a NumPy-backed pandas UDF."""
    return _trips(spark, data_dir).select(
        "fare_amount", udfs.udf_log_scale(F.col("fare_amount"), 2.0).alias("fare_log")
    )


FARE_LOG_SCALE_SQL = """
SELECT fare_amount, CASE WHEN fare_amount > -1 THEN 2 * ln(1 + fare_amount) END AS fare_log FROM taxi_trips
"""


def math_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip percentage, whole minutes, half-even rounded fare, fare modulo 5 and
    log fare per trip."""
    fare = F.col("fare_amount")
    return _trips(spark, data_dir).select(
        "fare_amount",
        F.when(fare != 0, F.lit(100.0) * F.col("tip_amount") / fare).alias("tip_pct"),
        parsing.whole_minutes_between(pickup("tpep_pickup_datetime"), pickup("tpep_dropoff_datetime")).alias("minutes"),
        F.bround(fare, 0).alias("fare_round"),
        (fare % F.lit(5.0)).alias("fare_mod5"),
        F.when(fare > -1, F.log1p(fare)).alias("fare_log1p"),
    )


MATH_FIELDS_SQL = f"""
SELECT fare_amount,
       CASE WHEN fare_amount <> 0 THEN 100.0 * tip_amount / fare_amount END AS tip_pct,
       CAST(trunc((epoch({_TS.format(c='tpep_dropoff_datetime')}) - epoch({_TS.format(c='tpep_pickup_datetime')})) / 60) AS BIGINT) AS minutes,
       round_even(fare_amount, 0) AS fare_round,
       fmod(fare_amount, 5) AS fare_mod5,
       CASE WHEN fare_amount > -1 THEN ln(1 + fare_amount) END AS fare_log1p
FROM taxi_trips
"""


def late_and_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, trips that landed over an hour after dropoff and
    trips that end before they start."""
    t = _trips(spark, data_dir).select(
        pickup("tpep_pickup_datetime").alias("p"),
        pickup("tpep_dropoff_datetime").alias("d"),
        "ingest_ts",
    )
    return (
        t.where(F.col("p").isNotNull())
        .groupBy(F.to_date("p").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("ingest_ts") > F.col("d") + F.expr("INTERVAL 1 HOUR")).alias("late"),
            F.count_if(F.col("d") < F.col("p")).alias("ends_before_start"),
        )
    )


LATE_AND_BAD_TRIPS_SQL = f"""
WITH t AS (SELECT {_TS.format(c='tpep_pickup_datetime')} AS p, {_TS.format(c='tpep_dropoff_datetime')} AS d,
                  ingest_ts FROM taxi_trips)
SELECT CAST(p AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE ingest_ts > d + INTERVAL 1 HOUR) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE d < p) AS BIGINT) AS ends_before_start
FROM t WHERE p IS NOT NULL GROUP BY 1
"""

PROFILE_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position, type, CAST(non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM taxi_trips) AS BIGINT) AS rows
FROM (
  SELECT 'VendorID' AS column_name, 1 AS position, 'bigint' AS type, count(VendorID) AS non_null FROM taxi_trips
  UNION ALL SELECT 'tpep_pickup_datetime', 2, 'string', count(tpep_pickup_datetime) FROM taxi_trips
  UNION ALL SELECT 'tpep_dropoff_datetime', 3, 'string', count(tpep_dropoff_datetime) FROM taxi_trips
  UNION ALL SELECT 'passenger_count', 4, 'double', count(passenger_count) FROM taxi_trips
  UNION ALL SELECT 'trip_distance', 5, 'double', count(trip_distance) FROM taxi_trips
  UNION ALL SELECT 'PULocationID', 6, 'bigint', count(PULocationID) FROM taxi_trips
  UNION ALL SELECT 'DOLocationID', 7, 'bigint', count(DOLocationID) FROM taxi_trips
  UNION ALL SELECT 'store_and_fwd_flag', 8, 'string', count(store_and_fwd_flag) FROM taxi_trips
  UNION ALL SELECT 'payment_type', 9, 'bigint', count(payment_type) FROM taxi_trips
  UNION ALL SELECT 'fare_amount', 10, 'double', count(fare_amount) FROM taxi_trips
  UNION ALL SELECT 'tip_amount', 11, 'double', count(tip_amount) FROM taxi_trips
  UNION ALL SELECT 'tolls_amount', 12, 'double', count(tolls_amount) FROM taxi_trips
  UNION ALL SELECT 'total_amount', 13, 'double', count(total_amount) FROM taxi_trips
  UNION ALL SELECT 'ingest_ts', 14, 'timestamp_ntz', count(ingest_ts) FROM taxi_trips)
"""
