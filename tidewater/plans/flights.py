"""Flight jobs over the raw all-text flight export (``flights``), the airport
lookup (``airports``) and the aircraft register (``planes``).

Numeric text is read with :func:`tidewater.functions.parsing.whole_number`: the
token ``NA``, empty text, null or anything unparsable becomes null. One origin
hub holds about a tenth of all rows, so aggregates combine map-side before the
shuffle, and lookups are broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.parsing import number, whole_number
from tidewater.functions.udfs import udf_weighted_sum
from tidewater.operators import profile, relational
from tidewater.plans.tables import load
from tidewater.session import cut_lineage, run_location, table_location
from tidewater.sources.files import csv_scan_typed, csv_write
from tidewater.sources.tables import table_overwrite, table_scan

INT_COLUMNS = [
    "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay",
    "flight", "air_time", "hour", "minute",
]
TEXT_COLUMNS = ["carrier", "tailnum", "origin", "dest"]
EXPORT_ORDER = [
    "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier",
    "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute",
]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flights")


def _planes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "planes")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "airports")


def type_flights(raw: DataFrame) -> DataFrame:
    """All-text flights to typed columns (ints, distance as double, text kept)."""
    cols = []
    for c in EXPORT_ORDER:
        if c in INT_COLUMNS:
            cols.append(whole_number(c).alias(c))
        elif c == "distance":
            cols.append(number(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


# The flight export as delivered: every column is text.
EXPORT_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_ORDER)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export under an all-text schema, type it and overwrite the
    stored ``flights_typed`` table, laid out by month so monthly reads skip
    the other months; rerunning replaces the table with an identical version."""
    raw = spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/flights.parquet")
    path = table_location(spark, "flights_typed", data_dir)
    typed = type_flights(raw)
    # few files per month, large months split, instead of every task writing every month
    table_overwrite(typed.hint("rebalance", "month"), path, partition_by=["month"])
    return table_scan(spark, path, schema=typed.schema).select(*EXPORT_ORDER)


# Conditions that typed flights are checked against, by name.
FLIGHT_RULES = {
    "long_flight": "distance > 1000",
    "late": "arr_delay > 0",
    "complete": "arr_delay is not null and dep_delay is not null and air_time is not null",
}


def rule_checks(spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Per rule, given as the text of an SQL condition, how many flights pass it, fail it
    or leave it undecided; all rules are counted in one pass."""
    rules = rules or FLIGHT_RULES
    typed = type_flights(_flights(spark, data_dir))
    counts = typed.agg(*[
        F.struct(
            F.lit(name).alias("rule"), F.count_if(F.expr(condition)).alias("passed"),
            F.count_if(~F.expr(condition)).alias("failed"), F.count_if(F.expr(condition).isNull()).alias("unknown"),
        ).alias(f"r{i}")
        for i, (name, condition) in enumerate(rules.items())
    ])
    return counts.select(F.explode(F.array(*counts.columns)).alias("r")).select("r.*")


RULE_CHECKS_SQL = """
WITH f AS (SELECT TRY_CAST(distance AS DOUBLE) AS distance, TRY_CAST(arr_delay AS INTEGER) AS arr_delay,
                  TRY_CAST(dep_delay AS INTEGER) AS dep_delay, TRY_CAST(air_time AS INTEGER) AS air_time FROM flights),
c AS (SELECT unnest([{'rule': 'long_flight', 'ok': distance > 1000}, {'rule': 'late', 'ok': arr_delay > 0},
             {'rule': 'complete', 'ok': arr_delay IS NOT NULL AND dep_delay IS NOT NULL AND air_time IS NOT NULL}]) AS c FROM f)
SELECT c.rule AS rule, count(*) FILTER (WHERE c.ok) AS passed, count(*) FILTER (WHERE NOT c.ok) AS failed,
       count(*) FILTER (WHERE c.ok IS NULL) AS unknown FROM c GROUP BY 1
"""

_I = "TRY_CAST({c} AS INTEGER)"

INGEST_SQL = "SELECT " + ", ".join(
    (f"{_I.format(c=c)} AS {c}" if c in INT_COLUMNS else f"TRY_CAST(distance AS DOUBLE) AS distance" if c == "distance" else c)
    for c in EXPORT_ORDER
) + " FROM flights"


def duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne hours and average speed in miles per hour per flight."""
    f = _flights(spark, data_dir)
    air = whole_number("air_time")
    hours = air / F.lit(60.0)
    return f.select(
        "origin", "dest", "tailnum", hours.alias("duration_hrs"),
        F.when(air != 0, number("distance") / hours).alias("avg_speed"),
    )


DURATION_SPEED_SQL = """
SELECT origin, dest, tailnum, TRY_CAST(air_time AS INTEGER) / 60.0 AS duration_hrs,
       CASE WHEN TRY_CAST(air_time AS INTEGER) <> 0
            THEN TRY_CAST(distance AS DOUBLE) / (TRY_CAST(air_time AS INTEGER) / 60.0) END AS avg_speed
FROM flights
"""


def long_routes(spark: SparkSession, data_dir: str, miles: float = 1000) -> DataFrame:
    """Flights longer than ``miles``, raw text kept."""
    f = _flights(spark, data_dir)
    return f.where(number("distance") > miles).select("origin", "dest", "carrier", "tailnum", "distance")


LONG_ROUTES_SQL = """
SELECT origin, dest, carrier, tailnum, distance FROM flights WHERE TRY_CAST(distance AS DOUBLE) > 1000
"""


def route_filter_by(flights: DataFrame, origin_code: str, dest_code: str) -> DataFrame:
    """Flights from ``origin_code`` to ``dest_code`` (exact match); the equality
    filters reach the Parquet scan."""
    return flights.where((F.col("origin") == origin_code) & (F.col("dest") == dest_code)).select(
        "origin", "dest", "carrier"
    )


def busiest_route(flights: DataFrame) -> tuple[str, str]:
    """The busiest origin and its busiest destination (ties by code)."""
    top_origin = (
        flights.where(F.col("origin").isNotNull()).groupBy("origin").count()
        .orderBy(F.col("count").desc(), "origin").first()["origin"]
    )
    top_dest = (
        flights.where((F.col("origin") == top_origin) & F.col("dest").isNotNull())
        .groupBy("dest").count().orderBy(F.col("count").desc(), "dest").first()["dest"]
    )
    return top_origin, top_dest


def route_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights on the busiest origin's busiest route."""
    f = _flights(spark, data_dir)
    o, d = busiest_route(f)
    return route_filter_by(f, o, d)


ROUTE_FILTER_SQL = """
WITH o AS (SELECT origin FROM flights WHERE origin IS NOT NULL GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
d AS (SELECT dest FROM flights WHERE origin = (SELECT origin FROM o) AND dest IS NOT NULL
      GROUP BY dest ORDER BY count(*) DESC, dest LIMIT 1)
SELECT origin, dest, carrier FROM flights
WHERE origin = (SELECT origin FROM o) AND dest = (SELECT dest FROM d)
"""


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its destination airport's name and zone and its
    aircraft's build year, manufacturer and seats (null without a match)."""
    f = _flights(spark, data_dir).select(
        "carrier", "flight", "tailnum", "origin", "dest", "month", "day"
    )
    airports = _airports(spark, data_dir).select(
        F.col("faa"), F.col("name").alias("dest_name"), F.col("tz").alias("dest_tz")
    )
    planes = _planes(spark, data_dir).select(
        F.col("tailnum").alias("p_tailnum"),
        whole_number("year").alias("plane_year"),
        "manufacturer",
        whole_number("seats").alias("seats"),
    )
    with_airport = relational.join_lookup(f, airports, "dest", "faa")
    with_plane = relational.join_lookup(with_airport, planes, "tailnum", "p_tailnum")
    return with_plane.select(
        "carrier", "flight", "tailnum", "origin", "dest", "month", "day",
        "dest_name", "dest_tz", "plane_year", "manufacturer", "seats",
    )


ENRICH_SQL = """
SELECT f.carrier, f.flight, f.tailnum, f.origin, f.dest, f.month, f.day,
       a.name AS dest_name, a.tz AS dest_tz, TRY_CAST(p.year AS INTEGER) AS plane_year,
       p.manufacturer, TRY_CAST(p.seats AS INTEGER) AS seats
FROM flights f LEFT JOIN airports a ON f.dest = a.faa LEFT JOIN planes p ON f.tailnum = p.tailnum
"""


def delay_features_of(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Labelled training rows: typed features, plane age and late-arrival label."""
    typed = flights.select(
        "carrier", "dest", "tailnum",
        whole_number("year").alias("year"), whole_number("month").alias("month"),
        whole_number("air_time").alias("air_time"), whole_number("arr_delay").alias("arr_delay"),
        whole_number("dep_delay").alias("dep_delay"),
    )
    plane_years = planes.select(F.col("tailnum").alias("p_tailnum"), whole_number("year").alias("plane_year"))
    joined = relational.join_lookup(typed, plane_years, "tailnum", "p_tailnum")
    kept = joined.where(
        F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
        & F.col("air_time").isNotNull() & F.col("plane_year").isNotNull()
    )
    return kept.select(
        "carrier", "dest", "month", "air_time", "arr_delay",
        (F.col("year") - F.col("plane_year")).alias("plane_age"),
        (F.col("arr_delay") > 0).alias("is_late"),
        (F.col("arr_delay") > 0).cast("int").alias("label"),
    )


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled flight-delay training table."""
    return delay_features_of(_flights(spark, data_dir), _planes(spark, data_dir))


DELAY_FEATURES_SQL = """
WITH f AS (SELECT carrier, dest, tailnum, TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
                  TRY_CAST(air_time AS INTEGER) AS air_time, TRY_CAST(arr_delay AS INTEGER) AS arr_delay,
                  TRY_CAST(dep_delay AS INTEGER) AS dep_delay FROM flights),
p AS (SELECT tailnum, TRY_CAST(year AS INTEGER) AS plane_year FROM planes)
SELECT f.carrier, f.dest, f.month, f.air_time, f.arr_delay, f.year - p.plane_year AS plane_age,
       f.arr_delay > 0 AS is_late, CAST(f.arr_delay > 0 AS INTEGER) AS label
FROM f JOIN p ON f.tailnum = p.tailnum
WHERE f.arr_delay IS NOT NULL AND f.dep_delay IS NOT NULL AND f.air_time IS NOT NULL AND p.plane_year IS NOT NULL
"""


def delay_by_month_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null delays and mean departure delay per month and carrier."""
    f = _flights(spark, data_dir).select(
        whole_number("month").alias("month"), "carrier", whole_number("dep_delay").alias("d")
    )
    return f.groupBy("month", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("d").alias("n_delays"), F.avg("d").alias("avg_dep_delay")
    )


DELAY_BY_MONTH_CARRIER_SQL = """
SELECT TRY_CAST(month AS INTEGER) AS month, carrier, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(TRY_CAST(dep_delay AS INTEGER)) AS BIGINT) AS n_delays,
       avg(TRY_CAST(dep_delay AS INTEGER)) AS avg_dep_delay
FROM flights GROUP BY 1, 2
"""


def counts_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure airports by frequency, with shares and a gapless rank."""
    counts = profile.value_counts(_flights(spark, data_dir).select("origin"), ["origin"])
    ranked = profile.rank_by_count(counts, "n", ["origin"])
    return ranked.select("origin", "n", "share", F.col("rank").cast("int"))


COUNTS_BY_ORIGIN_SQL = """
SELECT origin, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(origin) FROM flights) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS rank
FROM flights WHERE origin IS NOT NULL GROUP BY origin
"""


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table figures in one aggregate."""
    f = _flights(spark, data_dir).select(
        number("distance").alias("distance"), whole_number("air_time").alias("air"),
        whole_number("dep_time").alias("dep_time"),
    )
    return f.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.avg("air").alias("avg_air_time"),
        (F.sum("air") / F.lit(60.0)).alias("total_air_hours"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
    )


GLOBAL_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, min(TRY_CAST(distance AS DOUBLE)) AS min_distance,
       max(TRY_CAST(distance AS DOUBLE)) AS max_distance, avg(TRY_CAST(air_time AS INTEGER)) AS avg_air_time,
       sum(TRY_CAST(air_time AS INTEGER)) / 60.0 AS total_air_hours,
       CAST(count(*) FILTER (WHERE TRY_CAST(dep_time AS INTEGER) IS NULL) AS BIGINT) AS cancelled
FROM flights
"""

DESCRIBE_COLUMNS = ["air_time", "distance", "dep_delay", "arr_delay"]


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the main numeric columns."""
    f = _flights(spark, data_dir).select(
        whole_number("air_time").alias("air_time"), number("distance").alias("distance"),
        whole_number("dep_delay").alias("dep_delay"), whole_number("arr_delay").alias("arr_delay"),
    )
    return profile.describe_columns(f, DESCRIBE_COLUMNS)


DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       CAST(min(x) AS DOUBLE) AS min, CAST(max(x) AS DOUBLE) AS max
FROM (SELECT TRY_CAST({c} AS {'DOUBLE' if c == 'distance' else 'INTEGER'}) AS x FROM flights)"""
    for c in DESCRIBE_COLUMNS
)


def top_delays(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most delayed departures, ties at the cut included."""
    f = _flights(spark, data_dir).select(
        "carrier", "flight", "tailnum", "origin", "dest", "month", "day",
        whole_number("dep_delay").alias("dep_delay"),
    )
    return relational.top_n_with_ties(f, "dep_delay", n)


TOP_DELAYS_SQL = """
WITH f AS (SELECT carrier, flight, tailnum, origin, dest, month, day, TRY_CAST(dep_delay AS INTEGER) AS dep_delay FROM flights),
cut AS (SELECT min(dep_delay) AS v FROM (SELECT dep_delay FROM f WHERE dep_delay IS NOT NULL ORDER BY dep_delay DESC LIMIT 100))
SELECT f.* FROM f, cut WHERE f.dep_delay >= cut.v
"""


def plane_top_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: worst departure delay, how many of its rows had it, and one
    such flight. Counted per (aircraft, delay) first, so a busy aircraft is
    reduced map-side before its single row is picked."""
    f = _flights(spark, data_dir).select(
        "tailnum", whole_number("dep_delay").alias("d"), "month", "day", "flight"
    ).where(F.col("tailnum").isNotNull() & F.col("d").isNotNull())
    per_delay = f.groupBy("tailnum", "d").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("month", "day", "flight")).alias("row")
    )
    best = per_delay.groupBy("tailnum").agg(F.max(F.struct("d", "n", "row")).alias("b"))
    return best.select(
        "tailnum", F.col("b.d").alias("max_dep_delay"), F.col("b.n").alias("n_at_max"),
        F.col("b.row.month").alias("month"), F.col("b.row.day").alias("day"), F.col("b.row.flight").alias("flight"),
    )


def unknown_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose aircraft is not in the register (null tails not reported)."""
    f = _flights(spark, data_dir).where(F.col("tailnum").isNotNull()).select(
        "tailnum", "carrier", "flight", "month", "day"
    )
    return relational.anti_join(f, _planes(spark, data_dir), "tailnum", "tailnum")


UNKNOWN_PLANES_SQL = """
SELECT tailnum, carrier, flight, month, day FROM flights f
WHERE tailnum IS NOT NULL AND NOT EXISTS (SELECT 1 FROM planes p WHERE p.tailnum = f.tailnum)
"""


def never_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered aircraft that appear on no flight."""
    planes = _planes(spark, data_dir).select("tailnum", "manufacturer", "year")
    flown = _flights(spark, data_dir).select("tailnum").where(F.col("tailnum").isNotNull()).distinct()
    return planes.join(flown, "tailnum", "left_anti")


NEVER_FLOWN_SQL = """
SELECT tailnum, manufacturer, year FROM planes p
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.tailnum = p.tailnum)
"""

CARRIER_SUMMARY_QUERY = """
SELECT carrier, count(*) AS flights, avg(air_time) AS avg_air_time, sum(distance) AS total_distance
FROM {view} GROUP BY carrier
"""


def carrier_summary_sql(spark: SparkSession, data_dir: str, view: str = "flights_typed") -> DataFrame:
    """Register typed flights as a temporary view and summarise per carrier in SQL."""
    type_flights(_flights(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(CARRIER_SUMMARY_QUERY.format(view=view))


CARRIER_SUMMARY_SQL = """
SELECT carrier, CAST(count(*) AS BIGINT) AS flights, avg(TRY_CAST(air_time AS INTEGER)) AS avg_air_time,
       sum(TRY_CAST(distance AS DOUBLE)) AS total_distance
FROM flights GROUP BY carrier
"""


def date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight date from year, month and day text, with weekday, day of year, the
    date a week later and the date as dd/MM/yyyy."""
    f = _flights(spark, data_dir)
    d = F.try_make_timestamp_ntz(
        whole_number("year"), whole_number("month"), whole_number("day"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    return f.select("carrier", "flight", d.alias("flight_date")).select(
        "carrier", "flight", "flight_date",
        F.date_format("flight_date", "EEE").alias("day_name"),
        F.dayofyear("flight_date").alias("day_of_year"),
        F.date_add("flight_date", 7).alias("week_later"),
        F.date_format("flight_date", "dd/MM/yyyy").alias("date_text"),
    )


DATE_FIELDS_SQL = """
WITH f AS (SELECT carrier, flight,
                  TRY_CAST(try_strptime(TRY_CAST(year AS INTEGER) || '-' || TRY_CAST(month AS INTEGER) || '-'
                           || TRY_CAST(day AS INTEGER), '%Y-%m-%d') AS DATE) AS flight_date FROM flights)
SELECT carrier, flight, flight_date, strftime(flight_date, '%a') AS day_name,
       CAST(dayofyear(flight_date) AS INTEGER) AS day_of_year, CAST(flight_date + 7 AS DATE) AS week_later,
       strftime(flight_date, '%d/%m/%Y') AS date_text
FROM f
"""


def carrier_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier with one count column per month; empty cells 0."""
    months = list(range(1, 13))
    f = _flights(spark, data_dir).select("carrier", whole_number("month").alias("m"))
    p = f.groupBy("carrier").pivot("m", months).count()
    return p.select(
        "carrier", *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(f"m_{m}") for m in months]
    )


CARRIER_MONTH_PIVOT_SQL = "SELECT carrier, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE TRY_CAST(month AS INTEGER) = {m}) AS BIGINT) AS m_{m}" for m in range(1, 13)
) + " FROM flights GROUP BY carrier"


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, arrivals, mean arrival delay, late share and both
    airport names. Aggregated first; the lookup joins run on the small result."""
    f = _flights(spark, data_dir).select("origin", "dest", whole_number("arr_delay").alias("a"))
    agg = f.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("a").alias("arrived"),
        F.avg("a").alias("avg_arr_delay"),
        F.count_if(F.col("a") > 0).alias("_late"),
    )
    airports = _airports(spark, data_dir)
    o = airports.select(F.col("faa").alias("o_faa"), F.col("name").alias("origin_name"))
    d = airports.select(F.col("faa").alias("d_faa"), F.col("name").alias("dest_name"))
    named = relational.join_lookup(relational.join_lookup(agg, o, "origin", "o_faa"), d, "dest", "d_faa")
    return named.select(
        "origin", "dest", "origin_name", "dest_name", "flights", "arrived", "avg_arr_delay",
        F.try_divide(F.col("_late").cast("double"), F.col("arrived")).alias("late_share"),
    )


ROUTE_DELAY_REPORT_SQL = """
WITH g AS (SELECT origin, dest, count(*) AS flights, count(TRY_CAST(arr_delay AS INTEGER)) AS arrived,
                  avg(TRY_CAST(arr_delay AS INTEGER)) AS avg_arr_delay,
                  count(*) FILTER (WHERE TRY_CAST(arr_delay AS INTEGER) > 0) AS late
           FROM flights GROUP BY origin, dest)
SELECT g.origin, g.dest, o.name AS origin_name, d.name AS dest_name, CAST(flights AS BIGINT) AS flights,
       CAST(arrived AS BIGINT) AS arrived, avg_arr_delay, late / NULLIF(arrived, 0) AS late_share
FROM g LEFT JOIN airports o ON g.origin = o.faa LEFT JOIN airports d ON g.dest = d.faa
"""


def registry_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plane register plus placeholder rows for unregistered aircraft seen
    on flights, appended by column name."""
    planes = _planes(spark, data_dir)
    registered = planes.select("tailnum", "manufacturer", "year", F.lit(True).alias("registered"))
    seen = _flights(spark, data_dir).select("tailnum").where(F.col("tailnum").isNotNull()).distinct()
    missing = relational.anti_join(seen, planes, "tailnum", "tailnum").select(
        F.lit(False).alias("registered"),
        F.lit(None).cast("string").alias("year"),
        "tailnum",
        F.lit(None).cast("string").alias("manufacturer"),
    )
    return relational.union_all(registered, missing)


REGISTRY_UNION_SQL = """
SELECT tailnum, manufacturer, year, true AS registered FROM planes
UNION ALL
SELECT DISTINCT tailnum, NULL AS manufacturer, NULL AS year, false AS registered FROM flights f
WHERE tailnum IS NOT NULL AND NOT EXISTS (SELECT 1 FROM planes p WHERE p.tailnum = f.tailnum)
"""


# Regularisation grid searched by the delay model.
REG_PARAMS = [round(0.01 * i, 2) for i in range(10)]
ELASTIC_NETS = [0.0, 1.0]
MODEL_FEATURES = ["carrier", "dest", "month", "air_time", "plane_age"]


def delay_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train and tune a logistic late-arrival model and report held-out ROC AUC.

    Rows are split about 60/40 by a seeded hash of their values (repeatable
    under recomputation), folds come from a second hash, and the training rows
    are checkpointed once so the 61 fits do not recompute the joins. The fitted
    model is saved; the scored test rows are stored and read back for the AUC.
    """
    from tidewater.operators import ml

    feats = delay_features(spark, data_dir)
    marked = feats.withColumn("_u", ml.row_hash_fraction(MODEL_FEATURES + ["arr_delay"], seed)).withColumn(
        "_fold", ml.row_hash_fold(MODEL_FEATURES + ["arr_delay"], seed + 1, 3)
    )
    marked = cut_lineage(marked)
    train = marked.where(F.col("_u") < 0.6)
    test = marked.where(F.col("_u") >= 0.6)
    model, reg, enet = ml.tune_logistic(
        train, ["carrier", "dest"], ["month", "air_time", "plane_age"], "label",
        REG_PARAMS, ELASTIC_NETS, fold_col="_fold", folds=3, parallelism=4,
    )
    model.write().save(run_location(spark, "flight_delay_model"))
    scored_path = table_location(spark, "flight_delay_scored", data_dir)
    table_overwrite(ml.score_rows(model, test).select(*MODEL_FEATURES, "label", "probability"), scored_path)
    scored = table_scan(spark, scored_path)
    auc = ml.binary_auc(scored, "label", "probability").select("roc_auc")
    counts = marked.agg(
        F.count_if(F.col("_u") < 0.6).alias("n_train"), F.count_if(F.col("_u") >= 0.6).alias("n_test")
    )
    return counts.crossJoin(auc).select(
        "n_train", "n_test", F.lit(reg).alias("reg_param"), F.lit(enet).alias("elastic_net"),
        F.col("roc_auc").alias("auc"),
    )


# Weights of the mean delays one, two and three days earlier.
FORECAST_WEIGHTS = [0.5, 0.3, 0.2]


def airport_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's mean departure delay per day beside a forecast from the three days
    before it, weighted by a user-defined function; no forecast where one of them is missing."""
    flight_date = F.try_make_timestamp_ntz(
        whole_number("year"), whole_number("month"), whole_number("day"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    daily = (
        _flights(spark, data_dir).select("origin", flight_date.alias("day"), whole_number("dep_delay").alias("delay"))
        .where("day is not null and delay is not null").groupBy("origin", "day").agg(F.avg("delay").alias("delay"))
    )
    # a day's mean counts for itself and for each of the days that it helps to forecast
    ages = range(len(FORECAST_WEIGHTS) + 1)
    used = daily.withColumn("age", F.explode(F.array(*[F.lit(a) for a in ages])))
    days = used.groupBy("origin", F.date_add("day", F.col("age")).alias("flight_date")).agg(
        *[F.max(F.when(F.col("age") == a, F.col("delay"))).alias(f"delay_{a}") for a in ages]
    )
    forecast = udf_weighted_sum([f"delay_{a}" for a in ages[1:]], FORECAST_WEIGHTS)
    return days.select("origin", "flight_date", F.col("delay_0").alias("actual"), forecast.alias("forecast")).where(
        "actual is not null or forecast is not null"
    )


AIRPORT_DELAY_FORECAST_SQL = """
WITH f AS (SELECT origin, TRY_CAST(dep_delay AS INTEGER) AS delay,
                  TRY_CAST(try_strptime(TRY_CAST(year AS INTEGER) || '-' || TRY_CAST(month AS INTEGER) || '-'
                           || TRY_CAST(day AS INTEGER), '%Y-%m-%d') AS DATE) AS d FROM flights),
a AS (SELECT origin, d, avg(delay) AS m FROM f WHERE d IS NOT NULL AND delay IS NOT NULL GROUP BY origin, d),
k AS (SELECT DISTINCT origin, CAST(d + CAST(i AS INTEGER) AS DATE) AS d FROM a, range(0, 4) r(i)),
j AS (SELECT k.origin, k.d AS flight_date, a0.m AS actual, 0.5 * a1.m + 0.3 * a2.m + 0.2 * a3.m AS forecast FROM k
      LEFT JOIN a a0 ON a0.origin = k.origin AND a0.d = k.d LEFT JOIN a a1 ON a1.origin = k.origin AND a1.d = k.d - 1
      LEFT JOIN a a2 ON a2.origin = k.origin AND a2.d = k.d - 2 LEFT JOIN a a3 ON a3.origin = k.origin AND a3.d = k.d - 3)
SELECT * FROM j WHERE actual IS NOT NULL OR forecast IS NOT NULL
"""

PLANE_SCHEMA = """tailnum string, year int, type string, manufacturer string, model string,
  engines int, seats int, speed int, engine string"""


def plane_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aircraft register from headed CSV files into the typed table ``planes_typed``;
    NA and empty text mean missing, and loading again replaces the table."""
    export = run_location(spark, "planes_csv")
    schema = StructType.fromDDL(PLANE_SCHEMA)
    csv_write(_planes(spark, data_dir).select(*schema.names), export)
    path = table_location(spark, "planes_typed", data_dir)
    table_overwrite(csv_scan_typed(spark, export, schema), path)
    return table_scan(spark, path)


PLANE_CSV_LOAD_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN {c} END AS INTEGER) AS {c}"
    if c in ("year", "engines", "seats", "speed") else f"NULLIF(NULLIF({c}, 'NA'), '') AS {c}"
    for c in ("tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed", "engine")
) + " FROM planes"
