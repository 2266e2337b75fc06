"""Streaming jobs: flight files and taxi trip records read as they land.

Each job reads its table's files in the data folder as a file stream, keeps
its progress in a checkpoint under the work folder and maintains a stored
result table; a rerun picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.parsing import hour_of, timestamp_text, whole_number
from tidewater.operators.spells import joined_spells
from tidewater.plans.tables import load
from tidewater.session import table_location
from tidewater.sources.parts import part_values, part_versions, replace_parts, scan_parts
from tidewater.sources.tables import is_folder
from tidewater.streaming.incremental import (
    additive_upsert,
    batch_tag,
    dedup_to_table,
    file_stream,
    loaded_rows,
    next_batch,
    run_available,
    stored_totals,
)


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's files as a stream: every file of its folder, whatever its name, or the
    one file that holds the table."""
    schema = load(spark, data_dir, table).schema
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return file_stream(spark, path, schema)
    return file_stream(spark, data_dir, schema, file_glob=f"{table}.parquet")


def daily_origin_delays(batch: DataFrame) -> DataFrame:
    """Per (origin, month, day): flights, departures over 15 minutes late and
    the sum of departure delays."""
    t = batch.select(
        "origin", whole_number("month").alias("month"), whole_number("day").alias("day"),
        whole_number("dep_delay").alias("d"),
    )
    return t.groupBy("origin", "month", "day").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("d") > 15).alias("n_late"),
        F.sum(F.col("d").cast("bigint")).alias("sum_dep_delay"),
    )


def flight_delay_stream(spark: SparkSession, data_dir: str, table: str = "flight_daily_delays") -> DataFrame:
    """Daily departure-delay totals per origin, kept current as flight files
    arrive; stored in ``table`` with its checkpoint beside it."""
    path = table_location(spark, table, data_dir)
    checkpoint = table_location(spark, f"_checkpoints/{table}", data_dir)
    sink = additive_upsert(
        path, ["origin", "month", "day"], daily_origin_delays, nullable_sums=["sum_dep_delay"], checkpoint=checkpoint,
        part=F.col("month"),
    )
    flights = _stream_of(spark, data_dir, "flights")
    run_available(flights, sink, checkpoint)
    return stored_totals(spark, path, daily_origin_delays(flights).schema)


FLIGHT_DELAY_STREAM_SQL = """
SELECT origin, TRY_CAST(month AS INTEGER) AS month, TRY_CAST(day AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE TRY_CAST(dep_delay AS INTEGER) > 15) AS BIGINT) AS n_late,
       CAST(sum(TRY_CAST(dep_delay AS INTEGER)) AS BIGINT) AS sum_dep_delay
FROM flights GROUP BY 1, 2, 3
"""


def hourly_zone_trips(batch: DataFrame) -> DataFrame:
    """Per (pickup zone, pickup hour): trips and revenue."""
    t = batch.select(
        "PULocationID", timestamp_text("tpep_pickup_datetime", ("yyyy-MM-dd HH:mm:ss",)).alias("p"), "total_amount"
    ).where(F.col("p").isNotNull())
    return t.groupBy("PULocationID", hour_of("p").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def taxi_hourly_stream(spark: SparkSession, data_dir: str, table: str = "taxi_hourly_zone") -> DataFrame:
    """Hourly trips and revenue per pickup zone, updated as trip records land
    (late ones add to their hour); stored in ``table``."""
    path = table_location(spark, table, data_dir)
    checkpoint = table_location(spark, f"_checkpoints/{table}", data_dir)
    sink = additive_upsert(
        path, ["PULocationID", "hour"], hourly_zone_trips, nullable_sums=["revenue"], checkpoint=checkpoint,
        part=F.to_date("hour"),
    )
    trips = _stream_of(spark, data_dir, "taxi_trips")
    run_available(trips, sink, checkpoint)
    return stored_totals(spark, path, hourly_zone_trips(trips).schema)


TAXI_HOURLY_STREAM_SQL = """
WITH t AS (SELECT PULocationID, try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS p, total_amount FROM taxi_trips)
SELECT PULocationID, date_trunc('hour', p) AS hour, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM t WHERE p IS NOT NULL GROUP BY 1, 2
"""


SPELL_GAP_SECONDS = 30 * 60
SPELL_SCHEMA = "PULocationID long, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips long, revenue double, day date"


def _join_zone_spells(spells: DataFrame, keys: list[str]) -> DataFrame:
    totals = {name: F.sum(name) for name in ("trips", "revenue")}
    return joined_spells(spells, keys, "first_pickup", "last_pickup", SPELL_GAP_SECONDS, totals)


def zone_spells_of_days(trips: DataFrame) -> DataFrame:
    """Spells per pickup zone, cut at midnight."""
    t = trips.select(
        "PULocationID", timestamp_text("tpep_pickup_datetime", ("yyyy-MM-dd HH:mm:ss",)).alias("first_pickup"), "total_amount"
    ).where(F.col("first_pickup").isNotNull())
    moments = t.groupBy("PULocationID", F.to_date("first_pickup").alias("day"), "first_pickup").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return _join_zone_spells(moments.withColumn("last_pickup", F.col("first_pickup")), ["PULocationID", "day"])


def taxi_zone_spells(spark: SparkSession, data_dir: str, table: str = "taxi_zone_spells") -> DataFrame:
    """Busy spells per pickup zone: trips that start less than half an hour after the one
    before belong together.

    The stored ``table`` holds the spells of each day. A batch of landed trips, however late,
    changes only its own days, and spells that go on past midnight are joined when the table
    is read."""
    path = table_location(spark, table, data_dir)
    checkpoint = table_location(spark, f"_checkpoints/{table}", data_dir)
    schema = StructType.fromDDL(SPELL_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not next_batch(session, path, batch_id, checkpoint):
            return
        spells = zone_spells_of_days(batch).select(*schema.names)
        days = part_values(spells, "day")
        if part_versions(session, path):
            stored = scan_parts(session, path, schema, part="day", only=days)
            spells = _join_zone_spells(stored.unionByName(spells), ["PULocationID", "day"])
        replace_parts(spells, path, "day", days, tag=batch_tag(session, batch_id, checkpoint))

    run_available(_stream_of(spark, data_dir, "taxi_trips"), add, checkpoint)
    stored = scan_parts(spark, path, schema) if part_versions(spark, path) else spark.createDataFrame([], schema)
    return _join_zone_spells(stored, ["PULocationID"])


TAXI_ZONE_SPELLS_SQL = """
WITH t AS (SELECT PULocationID, try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS p, total_amount FROM taxi_trips),
o AS (SELECT *, CASE WHEN p - lag(p) OVER w < INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS opens FROM t WHERE p IS NOT NULL
      WINDOW w AS (PARTITION BY PULocationID ORDER BY p)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY p) AS spell FROM o)
SELECT PULocationID, min(p) AS first_pickup, max(p) AS last_pickup, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM s GROUP BY PULocationID, spell
"""


def taxi_stream_dedup(spark: SparkSession, data_dir: str, table: str = "taxi_trips_landed") -> DataFrame:
    """Distinct trip records appended once to ``table``."""
    path = table_location(spark, table, data_dir)
    stream = _stream_of(spark, data_dir, "taxi_trips")
    dedup_to_table(stream, path, table_location(spark, f"_checkpoints/{table}", data_dir), "ingest_ts")
    return loaded_rows(spark, path, stream.schema)


TAXI_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM taxi_trips"
