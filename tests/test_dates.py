"""Date-series operators on small inline tables, with their laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import dates

D = dt.date


@pytest.fixture
def visits(spark):
    """Visits around a leap day and a turn of the year, with repeats, unreadable dates and
    visits without a name."""
    days = {
        "leap": ["2024-02-27", "2024-02-28", "2024-03-01", "2024-03-01", "2024-03-02", "2024-03-02"],
        "new year": ["2024-01-03", "2023-12-30"],
        "once": ["2023-07-14", "2023-07-14", "14/07/2023"],
        "never": [None, "", "2023-02-29"],
        None: ["2024-05-10", "2024-05-08"],
    }
    df = spark.createDataFrame([(who, d) for who, ds in days.items() for d in ds], "cust string, d string")
    return df.withColumn("day", F.try_to_date("d", "yyyy-MM-dd"))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_gaps_across_a_leap_day_and_a_new_year(visits):
    got = rows(dates.missing_date_ranges(visits, "cust", "day"), "cust", "missing_from", "missing_to")
    assert got == sorted([
        ("leap", D(2024, 2, 29), D(2024, 2, 29)), ("new year", D(2023, 12, 31), D(2024, 1, 2)),
        (None, D(2024, 5, 9), D(2024, 5, 9)),
    ], key=repr)


def test_gaps_match_a_day_by_day_search(spark):
    rng = random.Random(12)
    start, seen = D(2023, 11, 1), {who: {rng.randrange(120) for _ in range(n)} for who, n in (("a", 3), ("b", 40), ("c", 100), ("d", 1))}
    data = [(who, start + dt.timedelta(i)) for who, days in seen.items() for i in days]
    want = []
    for who, days in seen.items():
        gap = []
        for i in range(min(days), max(days) + 1):
            if i not in days:
                gap.append(start + dt.timedelta(i))
            elif gap:
                want.append((who, gap[0], gap[-1]))
                gap = []
    df = spark.createDataFrame(data, "cust string, day date")
    assert rows(dates.missing_date_ranges(df, "cust", "day"), "cust", "missing_from", "missing_to") == sorted(want, key=repr)


def test_missing_dates_equal_calendar_minus_billed(visits):
    missing = dates.missing_dates(visits, "cust", "day").select("cust", F.col("missing_date").alias("day"))
    cal = dates.key_calendar(visits, "cust", "day").where(~F.col("billed")).select("cust", "day")
    assert rows(missing, "cust", "day") == rows(cal, "cust", "day")


def test_islands_of_missing_days_are_the_ranges(visits):
    missing = dates.missing_dates(visits, "cust", "day")
    islands = dates.date_islands(missing, "cust", "missing_date")
    ranges = dates.missing_date_ranges(visits, "cust", "day")
    assert rows(islands, "cust", "active_from", "active_to") == rows(ranges, "cust", "missing_from", "missing_to")


def test_runs_and_gaps_partition_the_span(visits):
    runs = rows(dates.date_islands(visits, "cust", "day"), "cust", "active_from", "active_to", "days")
    assert [r for r in runs if r[0] == "leap"] == [
        ("leap", D(2024, 2, 27), D(2024, 2, 28), 2), ("leap", D(2024, 3, 1), D(2024, 3, 2), 2)]
    assert [r for r in runs if r[0] == "once"] == [("once", D(2023, 7, 14), D(2023, 7, 14), 1)]


def test_calendar_flags_and_bounds(visits):
    cal = rows(dates.key_calendar(visits, "cust", "day").where(F.col("cust") == "new year"), "day", "billed")
    assert cal == [(D(2023, 12, 30), True), (D(2023, 12, 31), False), (D(2024, 1, 1), False), (D(2024, 1, 2), False), (D(2024, 1, 3), True)]
    b = {r["cust"]: r for r in dates.date_bounds(visits, "cust", "day").collect()}
    assert (b["never"]["first_date"], b["never"]["n_rows"], b["never"]["n_days"]) == (None, 3, 0)
    assert (b["leap"]["n_rows"], b["leap"]["n_days"]) == (6, 4)


def test_date_spine_daily_and_weekly(spark):
    df = spark.createDataFrame([("2024-02-20",), ("2024-02-09",), ("2024-03-07",)], "d string")
    got = {"day": [], "week": []}
    for r in dates.date_spine(df, F.to_date("d")).collect():
        got[r["step"]].append(r["day"])
    assert sorted(got["day"]) == [D(2024, 2, 9) + dt.timedelta(i) for i in range(28)]
    assert sorted(got["week"]) == [D(2024, 2, 9), D(2024, 2, 16), D(2024, 2, 23), D(2024, 3, 1)]


def test_date_spine_empty_without_dates(spark):
    df = spark.createDataFrame([(None,)], "d string")
    assert dates.date_spine(df, F.to_date("d")).count() == 0


def test_integer_gaps_across_blocks(spark):
    ids = [1, 2, 5, 6, 7, 20, 21, None, 40, 40]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = rows(dates.integer_gaps(df, "id", rows_per_range=2), "gap_from", "gap_to", "gap_size")
    assert got == sorted([(3, 4, 2), (8, 19, 12), (22, 39, 18)], key=repr)


def test_running_total_counts_null_amounts_as_zero(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-01", 5), ("a", "2024-01-01", 5), ("a", "2024-01-03", None), ("a", "2024-01-04", 2)],
        "k string, d string, amount int").withColumn("day", F.to_date("d"))
    got = rows(dates.daily_running_total(df, "k", "day", "amount"), "day", "daily_amount", "running_amount")
    assert got == sorted([(D(2024, 1, 1), 10, 10), (D(2024, 1, 3), 0, 10), (D(2024, 1, 4), 2, 12)], key=repr)


def test_results_do_not_depend_on_partitioning(visits):
    a = rows(dates.missing_date_ranges(visits, "cust", "day"), "cust", "missing_from")
    b = rows(dates.missing_date_ranges(visits.repartition(7), "cust", "day"), "cust", "missing_from")
    assert a == b
