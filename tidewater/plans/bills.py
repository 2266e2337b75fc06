"""Billing-date jobs over ``bill_records`` (cust_id, amount, bill_date text).

A customer bills on some days and skips others; these jobs find the skipped
days and ranges, the runs of active days, previous dates, running totals and
calendars. ``cust_id`` is compared exactly as stored, and a ``bill_date`` that
is null or not ``yyyy-MM-dd`` is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import date_text
from tidewater.operators import dates
from tidewater.operators.running import running_totals
from tidewater.plans.tables import load
from tidewater.session import table_location
from tidewater.sources.tables import table_overwrite, table_scan

KEY = "cust_id"


def _bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bill_records").select(
        KEY, "amount", date_text("bill_date").alias("bill_day")
    )


def write_missing_date_ranges(bills: DataFrame, path: str) -> DataFrame:
    """Store the gap table of ``bills`` (cust_id, bill_day) at ``path`` and return
    the stored version."""
    gaps = dates.missing_date_ranges(bills, KEY, "bill_day")
    table_overwrite(gaps, path)
    return table_scan(bills.sparkSession, path)


def missing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of days without a bill between each customer's first and last
    billing date, written to the stored ``bill_gaps`` table."""
    return write_missing_date_ranges(_bills(spark, data_dir), table_location(spark, "bill_gaps", data_dir))


MISSING_DATE_RANGES_SQL = """
WITH d AS (
  SELECT DISTINCT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day
  FROM bill_records),
n AS (
  SELECT cust_id, day, lead(day) OVER (PARTITION BY cust_id ORDER BY day) AS nxt
  FROM d WHERE day IS NOT NULL)
SELECT cust_id, day + 1 AS missing_from, nxt - 1 AS missing_to
FROM n WHERE nxt - day > 1
"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day a customer did not bill, strictly between its first and last bill."""
    return dates.missing_dates(_bills(spark, data_dir), KEY, "bill_day")


MISSING_DATES_SQL = """
WITH d AS (
  SELECT DISTINCT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day
  FROM bill_records),
b AS (SELECT cust_id, min(day) AS lo, max(day) AS hi FROM d WHERE day IS NOT NULL GROUP BY cust_id),
cal AS (SELECT cust_id, CAST(unnest(range(lo + 1, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date
        FROM b WHERE hi - lo > 1)
SELECT c.cust_id, c.missing_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.cust_id = c.cust_id AND d.day = c.missing_date)
"""


def active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's billing days collapsed into maximal runs of consecutive days."""
    return dates.date_islands(_bills(spark, data_dir), KEY, "bill_day").select(
        KEY, "active_from", "active_to", F.col("days").cast("int").alias("days")
    )


ACTIVE_RUNS_SQL = """
WITH d AS (
  SELECT DISTINCT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day
  FROM bill_records),
g AS (SELECT cust_id, day,
        day - CAST(row_number() OVER (PARTITION BY cust_id ORDER BY day) AS INTEGER) AS grp
      FROM d WHERE day IS NOT NULL)
SELECT cust_id, min(day) AS active_from, max(day) AS active_to,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM g GROUP BY cust_id, grp
"""


def customer_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from each customer's first to last bill, flagged billed or not."""
    return dates.key_calendar(_bills(spark, data_dir), KEY, "bill_day")


CUSTOMER_CALENDAR_SQL = """
WITH d AS (
  SELECT DISTINCT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day
  FROM bill_records),
b AS (SELECT cust_id, min(day) AS lo, max(day) AS hi FROM d WHERE day IS NOT NULL GROUP BY cust_id),
cal AS (SELECT cust_id, CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT c.cust_id, c.day,
       EXISTS (SELECT 1 FROM d WHERE d.cust_id = c.cust_id AND d.day = c.day) AS billed
FROM cal c
"""


def previous_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer billing date with the previous billing date and days since."""
    return dates.previous_dates(_bills(spark, data_dir), KEY, "bill_day").select(
        KEY,
        F.col("day").alias("bill_date"),
        "previous_date",
        F.col("days_since").cast("int").alias("days_since"),
    )


PREVIOUS_DATE_SQL = """
WITH d AS (
  SELECT DISTINCT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day
  FROM bill_records)
SELECT cust_id, day AS bill_date,
       lag(day) OVER (PARTITION BY cust_id ORDER BY day) AS previous_date,
       CAST(day - lag(day) OVER (PARTITION BY cust_id ORDER BY day) AS INTEGER) AS days_since
FROM d WHERE day IS NOT NULL
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billed amount per customer and its cumulative total."""
    return dates.daily_running_total(_bills(spark, data_dir), KEY, "bill_day", "amount").select(
        KEY, F.col("day").alias("bill_date"), "daily_amount", "running_amount"
    )


RUNNING_TOTAL_SQL = """
WITH d AS (
  SELECT cust_id, CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS day,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS daily_amount
  FROM bill_records WHERE TRY_STRPTIME(bill_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2)
SELECT cust_id, day AS bill_date, daily_amount,
       CAST(sum(daily_amount) OVER (PARTITION BY cust_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM d
"""


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last billing date, row count and distinct billing days per customer."""
    return dates.date_bounds(_bills(spark, data_dir), KEY, "bill_day")


DATE_BOUNDS_SQL = """
SELECT cust_id,
       min(CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE)) AS first_date,
       max(CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE)) AS last_date,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE)) AS BIGINT) AS n_days
FROM bill_records GROUP BY cust_id
"""


def amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's non-null amounts in one list ordered by date (unparsable
    dates last) then amount, repeats kept.

    ``collect_list`` merges partial lists map-side; the list itself is the
    result, so a customer's list is as long as its billing history.
    """
    bills = _bills(spark, data_dir)
    entry = F.when(
        F.col("amount").isNotNull(),
        F.struct(
            F.col("bill_day").isNull().alias("no_day"),
            F.col("bill_day").alias("day"),
            F.col("amount").alias("amount"),
        ),
    )
    listed = bills.groupBy(KEY).agg(F.sort_array(F.collect_list(entry)).alias("_items"))
    return listed.select(
        KEY,
        F.transform("_items", lambda x: x["amount"]).alias("amounts"),
        F.size("_items").alias("n_amounts"),
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly calendars from the first to the last billing date overall."""
    return dates.date_spine(_bills(spark, data_dir), "bill_day")


DATE_SPINE_SQL = """
WITH b AS (SELECT min(CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE)) AS lo,
                  max(CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE)) AS hi
           FROM bill_records)
SELECT 'day' AS step, CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL
UNION ALL
SELECT 'week' AS step, CAST(unnest(range(lo, hi + 1, INTERVAL 7 DAY)) AS DATE) AS day FROM b WHERE lo IS NOT NULL
"""


AMOUNT_LISTS_SQL = """
SELECT cust_id,
       coalesce(list(amount ORDER BY TRY_STRPTIME(bill_date, '%Y-%m-%d') IS NULL,
                     TRY_STRPTIME(bill_date, '%Y-%m-%d'), amount)
                FILTER (WHERE amount IS NOT NULL), []) AS amounts,
       CAST(count(amount) AS INTEGER) AS n_amounts
FROM bill_records GROUP BY cust_id
"""


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dated bills in one ledger by date, customer and amount: numbered without gaps,
    with the balance of all entries so far."""
    bills = load(spark, data_dir, "bill_records").select(date_text("bill_date").alias("bill_date"), KEY, "amount")
    order = [F.col("bill_date"), F.col(KEY), F.col("amount").asc_nulls_first()]
    entries = running_totals(bills.where("bill_date is not null"), order, {"entry_no": F.lit(1), "balance": F.col("amount")})
    return entries.select("entry_no", "bill_date", KEY, "amount", "balance")


LEDGER_SQL = """
WITH b AS (SELECT CAST(TRY_STRPTIME(bill_date, '%Y-%m-%d') AS DATE) AS bill_date, cust_id, amount FROM bill_records),
n AS (SELECT CAST(row_number() OVER (ORDER BY bill_date, cust_id, amount NULLS FIRST) AS BIGINT) AS entry_no, *
      FROM b WHERE bill_date IS NOT NULL)
SELECT *, CAST(coalesce(sum(amount) OVER (ORDER BY entry_no), 0) AS BIGINT) AS balance FROM n
"""
