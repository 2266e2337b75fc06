"""Jobs that follow customers, territories and pickup zones over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.parsing import timestamp_text
from tidewater.plans.tables import load


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by the month of their first bill: how many bill again, and how
    much, in each later month."""
    month = F.trunc(F.to_date(timestamp_text("bill_date", ("yyyy-MM-dd",))), "month")
    monthly = (
        load(spark, data_dir, "bill_records").select("cust_id", "amount", month.alias("month"))
        .where("month is not null")
        .groupBy("cust_id", "month").agg(F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0)).alias("amount"))
    )
    cohorts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("cust_id")))
    months_after = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    cells = cohorts.groupBy("cohort", months_after.cast("int").alias("month_no")).agg(
        F.count("*").alias("customers"), F.sum("amount").alias("amount")
    )
    # every customer bills in its first month, so that month's count is the cohort's size
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "month_no", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "amount",
    )


COHORT_RETENTION_SQL = """
WITH b AS (SELECT cust_id, amount, date_trunc('month', TRY_CAST(bill_date AS DATE)) AS m FROM bill_records
           WHERE TRY_CAST(bill_date AS DATE) IS NOT NULL),
c AS (SELECT cust_id, min(m) AS cohort FROM b GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_no, cohort_size,
       count(DISTINCT cust_id) AS customers, count(DISTINCT cust_id) / cohort_size AS retention,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM b JOIN c USING (cust_id) JOIN s USING (cohort) GROUP BY cohort, m, cohort_size
"""


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per territory and year, spellings merged, beside the year before."""
    territory = F.lower(F.regexp_replace("Region", r"(?U)^\s+|\s+$", ""))
    yearly = load(spark, data_dir, "region_results").groupBy(territory.alias("territory"), "Year").agg(
        F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit")
    )
    by_year = Window.partitionBy("territory").orderBy("Year").rangeBetween(-1, -1)
    before = yearly.withColumn("previous_sales", F.max("sales").over(by_year))
    return before.withColumn("growth", F.try_divide("sales", "previous_sales") - 1)


YEARLY_GROWTH_SQL = r"""
WITH y AS (SELECT lower(regexp_replace(Region, '^\s+|\s+$', '', 'g')) AS territory, Year,
                  CAST(sum(Sales) AS BIGINT) AS sales, CAST(sum(Profit) AS BIGINT) AS profit
           FROM region_results GROUP BY 1, 2)
SELECT y.*, p.sales AS previous_sales, y.sales / nullif(p.sales, 0) - 1 AS growth
FROM y LEFT JOIN y p ON p.territory = y.territory AND p.Year = y.Year - 1
"""


def zone_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone the largest number of trips under way at once, and when that was
    first reached.

    Trips are sent to the zone's days that they begin and end on, where they become +1 at
    pickup and -1 at dropoff. Each day is reduced to its own peak, which is then lifted by
    what the days before left over, so that a busy zone is not one task. Trips without a
    zone are left out.
    """
    read = lambda c: timestamp_text(c, ("yyyy-MM-dd HH:mm:ss",))
    trips = load(spark, data_dir, "taxi_trips").distinct().select(
        "PULocationID", read("tpep_pickup_datetime").alias("begin"), read("tpep_dropoff_datetime").alias("end")
    ).where("PULocationID is not null and end > begin")
    touched = F.array_distinct(F.array(F.to_date("begin"), F.to_date("end")))
    by_day = trips.withColumn("day", F.explode(touched)).repartition("PULocationID", "day")
    steps = by_day.select("PULocationID", "day", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("trip")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("trip")),
    ))).where(F.to_date("at") == F.col("day"))
    so_far = Window.partitionBy("PULocationID", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    first_peak = F.min_by("at", F.struct(-F.col("load"), "at")).alias("at")
    days = steps.withColumn("load", F.sum("step").over(so_far)).groupBy("PULocationID", "day").agg(
        F.sum("trip").alias("trips"), F.sum("step").alias("step"), F.max("load").alias("load"), first_peak
    )
    earlier = Window.partitionBy("PULocationID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left_over = F.coalesce(F.sum("step").over(earlier), F.lit(0))
    return days.withColumn("load", F.col("load") + left_over).groupBy("PULocationID").agg(
        F.sum("trips").alias("trips"), F.max("load").alias("peak"), first_peak.alias("peak_at")
    )


ZONE_PEAK_LOAD_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
p AS (SELECT PULocationID, try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS b,
             try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS e FROM t),
s AS (SELECT PULocationID, b AS moment, 1 AS d, 1 AS n FROM p WHERE e > b UNION ALL
      SELECT PULocationID, e, -1, 0 FROM p WHERE e > b),
m AS (SELECT PULocationID, moment, sum(d) AS d, sum(n) AS n FROM s GROUP BY 1, 2),
r AS (SELECT *, sum(d) OVER (PARTITION BY PULocationID ORDER BY moment) AS load FROM m)
SELECT PULocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(max(load) AS BIGINT) AS peak,
       arg_min(moment, (-load, moment)) AS peak_at
FROM r GROUP BY 1
"""
