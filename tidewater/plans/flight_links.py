"""What flights tell together: summaries of any period from stored daily ones, delays that an
aircraft carries from flight to flight, connections between airports and delay classes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import number, whole_number
from tidewater.operators.relational import anti_join, inner_join
from tidewater.operators.running import ROWS_PER_RANGE
from tidewater.plans.tables import load
from tidewater.session import table_location
from tidewater.sources.files import inline_table, range_source
from tidewater.sources.tables import table_overwrite, table_scan

# Sketch sizes: distinct counts within about 1 %, quantile ranks within about 0.5 %.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 800
LATE_MINUTES = 15
CLASS_MINUTES = 15
LOWEST_CLASS, HIGHEST_CLASS = -60, 600
DATE_PARTS = ("year", "month", "day")
NUMBERS = ("dep_time", "dep_delay", "arr_time", "arr_delay", "flight", "air_time", "distance", "hour", "minute")


def flight_date() -> Column:
    parts = [whole_number(c) for c in ("year", "month", "day")]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def daily_summaries(flights: DataFrame) -> DataFrame:
    """One row of bounded size per day: flights, and mergeable sketches of the aircraft and
    of the departure delays."""
    typed = flights.select(flight_date().alias("day"), "tailnum", whole_number("dep_delay").cast("long").alias("delay"))
    return typed.where("day is not null").groupBy("day").agg(
        F.count("*").alias("n_flights"),
        F.hll_sketch_agg("tailnum", DISTINCT_LOG_SIZE).alias("aircraft"),
        F.kll_sketch_agg_bigint("delay", QUANTILE_SIZE).alias("delays"),
    )


def summarize_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Answer spans of days (``span_from`` to ``span_to``, both included) from daily
    summaries alone."""
    days = spans.withColumn("day", F.explode(F.sequence("span_from", "span_to")))
    merged = days.join(summaries, "day", "left").groupBy("span_from", "span_to").agg(
        F.coalesce(F.sum("n_flights"), F.lit(0)).alias("n_flights"),
        F.hll_union_agg("aircraft").alias("aircraft"),
        F.kll_merge_agg_bigint("delays").alias("delays"),
    )
    some = F.kll_sketch_get_n_bigint("delays") > 0
    quantile = lambda p: F.when(some, F.kll_sketch_get_quantile_bigint("delays", F.lit(p))).cast("int")
    return merged.select(
        "span_from", "span_to", "n_flights", F.coalesce(F.hll_sketch_estimate("aircraft"), F.lit(0)).alias("aircraft"),
        quantile(0.5).alias("median_delay"), quantile(0.9).alias("p90_delay"),
    )


def year_spans(year: int = 2023) -> list[tuple[str, str]]:
    """Every month of a year, midsummer, and the whole year."""
    ends = [f"{year}-{m + 1:02d}-01" for m in range(1, 12)] + [f"{year + 1}-01-01"]
    months = [(f"{year}-{m:02d}-01", end) for m, end in enumerate(ends, 1)]
    return [*months, (f"{year}-06-15", f"{year}-08-15"), (f"{year}-01-01", f"{year + 1}-01-01")]


def period_summary(spark: SparkSession, data_dir: str, spans: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Flights, distinct aircraft and typical departure delays per span of days, from the
    stored ``flight_daily_summaries``. ``spans`` are dates as text, the second one excluded."""
    path = table_location(spark, "flight_daily_summaries", data_dir)
    table_overwrite(daily_summaries(load(spark, data_dir, "flights")), path)
    rows = inline_table(spark, spans or year_spans(), "span_from string, until string")
    return summarize_spans(
        table_scan(spark, path), rows.select(F.to_date("span_from").alias("span_from"), F.date_sub(F.to_date("until"), 1).alias("span_to"))
    )


def compact_rows(dated: DataFrame) -> DataFrame:
    """Flights with a ``date`` in fewer bytes, equal only where the whole rows are equal.

    Numbers written as text become numbers, and the date stands for its parts. Texts that
    write a number in any other way, such as ``NA`` or ``07``, are kept in ``spelling``, which
    is null for rows without any."""
    texts = [*DATE_PARTS, *NUMBERS]
    unusual = [~F.col(c).eqNullSafe(whole_number(c).cast("string")) for c in texts]
    spelling = F.when(reduce(or_, unusual), F.array(*[F.when(u, F.col(c)) for u, c in zip(unusual, texts)]))
    others = [c for c in dated.columns if c not in texts]
    return dated.select(*others, *[whole_number(c).alias(c) for c in NUMBERS], spelling.alias("spelling"))


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, how often a flight leaves late after its aircraft came in late from its
    previous flight of the day, and how often after it came in on time.

    Repeated rows are dropped where the flights of an aircraft and day meet anyway, in as
    many tasks as there are flights for: a task that looked for them in its part of the
    input would hold nearly all of it. They are made compact first, as whole rows have to
    move."""
    flights = load(spark, data_dir, "flights")
    tasks = max(1, -(-flights.count() // ROWS_PER_RANGE))
    planned = whole_number("hour") * 60 + whole_number("minute")
    dated = flights.withColumn("date", flight_date()).where(F.col("tailnum").isNotNull() & F.col("date").isNotNull() & planned.isNotNull())
    f = compact_rows(dated).repartition(tasks, "tailnum", "date").distinct().select(
        "carrier", "tailnum", "date", (F.col("hour") * 60 + F.col("minute")).alias("planned"),
        F.col("dep_delay").alias("delay"), F.col("arr_delay").alias("arrival"),
    )
    earlier = Window.partitionBy("tailnum", "date").orderBy("planned").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.max(F.struct("planned", "arrival")).over(earlier)["arrival"]
    pairs = f.withColumn("previous", previous).where("delay is not null and previous is not null")
    after_late, late = F.col("previous") > LATE_MINUTES, F.col("delay") > LATE_MINUTES
    return pairs.groupBy("carrier").agg(
        F.count("*").alias("pairs"), F.count_if(after_late).alias("after_late"),
        F.avg(F.when(after_late, late.cast("int"))).alias("share_after_late"),
        F.avg(F.when(~after_late, late.cast("int"))).alias("share_after_on_time"),
    )


DELAY_CARRYOVER_SQL = """
WITH f AS (SELECT carrier, tailnum,
                  TRY_CAST(try_strptime(TRY_CAST(year AS INTEGER) || '-' || TRY_CAST(month AS INTEGER) || '-'
                           || TRY_CAST(day AS INTEGER), '%Y-%m-%d') AS DATE) AS d,
                  TRY_CAST(hour AS INTEGER) * 60 + TRY_CAST(minute AS INTEGER) AS planned,
                  TRY_CAST(dep_delay AS INTEGER) AS delay, TRY_CAST(arr_delay AS INTEGER) AS arrival
           FROM (SELECT DISTINCT * FROM flights)),
s AS (SELECT tailnum, d, planned, max(arrival) AS arrival FROM f
      WHERE tailnum IS NOT NULL AND d IS NOT NULL AND planned IS NOT NULL GROUP BY ALL),
p AS (SELECT tailnum, d, planned, lag(arrival) OVER (PARTITION BY tailnum, d ORDER BY planned) AS previous FROM s)
SELECT carrier, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE previous > 15) AS BIGINT) AS after_late,
       avg(CAST(delay > 15 AS INTEGER)) FILTER (WHERE previous > 15) AS share_after_late,
       avg(CAST(delay > 15 AS INTEGER)) FILTER (WHERE previous <= 15) AS share_after_on_time
FROM f JOIN p USING (tailnum, d, planned) WHERE delay IS NOT NULL AND previous IS NOT NULL GROUP BY carrier
"""


def one_stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs without a direct flight, with the shortest way through one other
    airport."""
    direct = load(spark, data_dir, "flights").groupBy("origin", "dest").agg(F.min(number("distance")).alias("length"))
    legs = direct.where("length is not null and origin <> dest")
    onward = legs.select(F.col("origin").alias("via"), F.col("dest").alias("final"), F.col("length").alias("rest"))
    ways = inner_join(legs, onward, "dest", "via").where("origin <> final")
    best = ways.groupBy("origin", F.col("final")).agg(
        F.min(F.struct((F.col("length") + F.col("rest")).alias("miles"), F.col("dest").alias("via"))).alias("best"), F.count("*").alias("n_via")
    )
    missing = anti_join(best, direct, ["origin", "final"], ["origin", "dest"])
    return missing.select("origin", F.col("final").alias("dest"), "best.via", "best.miles", "n_via")


ONE_STOP_ROUTES_SQL = """
WITH d AS (SELECT origin, dest, min(TRY_CAST(distance AS DOUBLE)) AS length FROM flights GROUP BY 1, 2),
w AS (SELECT a.origin, b.dest, a.dest AS via, a.length + b.length AS miles FROM d a JOIN d b ON a.dest = b.origin
      WHERE a.origin <> b.dest AND a.origin <> a.dest AND b.origin <> b.dest AND a.length IS NOT NULL AND b.length IS NOT NULL)
SELECT origin, dest, arg_min(via, (miles, via)) AS via, min(miles) AS miles, CAST(count(*) AS BIGINT) AS n_via
FROM w WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.origin = w.origin AND d.dest = w.dest) GROUP BY 1, 2
"""


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delays per carrier in classes of a quarter of an hour, with one open class
    at either end; empty classes are listed too."""
    last = (HIGHEST_CLASS - LOWEST_CLASS) // CLASS_MINUTES + 1
    delay = whole_number("dep_delay")
    place = F.floor((F.greatest(F.least(delay, F.lit(HIGHEST_CLASS)), F.lit(LOWEST_CLASS - 1)) - LOWEST_CLASS) / CLASS_MINUTES) + 1
    counts = load(spark, data_dir, "flights").where(delay.isNotNull()).groupBy("carrier", place.cast("int").alias("class_no")).agg(
        F.count("*").alias("flights")
    )
    classes = range_source(spark, 0, last + 1).select(F.col("id").cast("int").alias("class_no"))
    # a fixed number of classes per carrier
    cells = counts.select("carrier").distinct().crossJoin(F.broadcast(classes))
    so_far = Window.partitionBy("carrier").orderBy("class_no")
    all_flights = F.sum("flights").over(Window.partitionBy("carrier"))
    begin = LOWEST_CLASS + (F.col("class_no") - 1) * CLASS_MINUTES
    return cells.join(counts, ["carrier", "class_no"], "left").withColumn("flights", F.coalesce("flights", F.lit(0))).select(
        "carrier", "class_no",
        F.when(F.col("class_no") > 0, begin).cast("int").alias("delay_from"),
        F.when(F.col("class_no") < last, begin + CLASS_MINUTES - 1).cast("int").alias("delay_to"),
        "flights", (F.col("flights") / all_flights).alias("share"),
        (F.sum("flights").over(so_far) / all_flights).alias("cumulative_share"),
    )


DELAY_HISTOGRAM_SQL = """
WITH d AS (SELECT carrier, TRY_CAST(dep_delay AS INTEGER) AS v FROM flights),
c AS (SELECT carrier, CAST(CASE WHEN v < -60 THEN 0 WHEN v >= 600 THEN 45 ELSE (v + 60) // 15 + 1 END AS INTEGER) AS class_no, count(*) AS n
      FROM d WHERE v IS NOT NULL GROUP BY ALL),
k AS (SELECT CAST(i AS INTEGER) AS class_no FROM range(46) r(i)),
g AS (SELECT carrier, class_no, coalesce(n, 0) AS n
      FROM (SELECT DISTINCT carrier FROM c) CROSS JOIN k LEFT JOIN c USING (carrier, class_no))
SELECT carrier, class_no, CASE WHEN class_no > 0 THEN -75 + 15 * class_no END AS delay_from,
       CASE WHEN class_no < 45 THEN -61 + 15 * class_no END AS delay_to, CAST(n AS BIGINT) AS flights,
       n / sum(n) OVER (PARTITION BY carrier) AS share,
       sum(n) OVER (PARTITION BY carrier ORDER BY class_no) / sum(n) OVER (PARTITION BY carrier) AS cumulative_share
FROM g
"""
