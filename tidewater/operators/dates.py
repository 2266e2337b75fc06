"""Date series per key: previous dates, running totals, activity runs, gaps and
calendars.

Every operator first reduces the input to distinct (key, day) pairs. That
pre-aggregation is partial on the map side, and it bounds what a single key can
bring to one window task by the number of days in its span, not by its row
count, so a customer holding a third of all rows is still a small sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import ROWS_PER_RANGE, in_ranges
from tidewater.session import written_once


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def distinct_days(df: DataFrame, keys: str | Sequence[str], day: str | Column, out: str = "day") -> DataFrame:
    """Distinct (keys, day) pairs; rows whose day is null are left out."""
    ks = _keys(keys)
    d = F.col(day) if isinstance(day, str) else day
    return df.select(*ks, d.alias(out)).where(F.col(out).isNotNull()).distinct()


def previous_value(
    df: DataFrame, keys: str | Sequence[str], order_by: str, col: str, out: str = "previous"
) -> DataFrame:
    """Add the previous row's ``col`` within each key, ordered by ``order_by``."""
    w = Window.partitionBy(*_keys(keys)).orderBy(order_by)
    return df.withColumn(out, F.lag(col).over(w))


def running_sum(
    df: DataFrame, keys: str | Sequence[str], order_by: str, col: str, out: str = "running"
) -> DataFrame:
    """Add the cumulative sum of ``col`` within each key up to and including the row."""
    w = (
        Window.partitionBy(*_keys(keys))
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(col).over(w))


def previous_dates(df: DataFrame, keys: str | Sequence[str], day: str | Column, out: str = "day") -> DataFrame:
    """One row per distinct (key, day) with the key's previous day and the days since."""
    days = distinct_days(df, keys, day, out)
    with_prev = previous_value(days, keys, out, out, "previous_date")
    return with_prev.withColumn("days_since", F.datediff(F.col(out), F.col("previous_date")))


def daily_running_total(
    df: DataFrame, keys: str | Sequence[str], day: str | Column, amount: str, out: str = "day"
) -> DataFrame:
    """Sum ``amount`` per (key, day) (null amounts count as 0) and add its running
    total over the key's days."""
    ks = _keys(keys)
    d = F.col(day) if isinstance(day, str) else day
    daily = (
        df.select(*ks, d.alias(out), F.col(amount))
        .where(F.col(out).isNotNull())
        .groupBy(*ks, out)
        .agg(F.coalesce(F.sum(F.col(amount).cast("bigint")), F.lit(0).cast("bigint")).alias("daily_amount"))
    )
    return running_sum(daily, ks, out, "daily_amount", "running_amount")


def date_bounds(df: DataFrame, keys: str | Sequence[str], day: str | Column) -> DataFrame:
    """Per key: first and last day, row count and distinct days.

    Counts are taken per (key, day) first, which combines map-side, and then
    rolled up per key, instead of a distinct count over raw rows.
    """
    ks = _keys(keys)
    d = F.col(day) if isinstance(day, str) else day
    per_day = df.select(*ks, d.alias("_day")).groupBy(*ks, "_day").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy(*ks).agg(
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.sum("_n").alias("n_rows"),
        F.count("_day").alias("n_days"),
    )


def _with_next_day(df: DataFrame, keys: str | Sequence[str], day: str | Column, out: str = "day") -> DataFrame:
    days = distinct_days(df, keys, day, out)
    w = Window.partitionBy(*_keys(keys)).orderBy(out)
    return days.withColumn("_next", F.lead(out).over(w))


def missing_date_ranges(
    df: DataFrame, keys: str | Sequence[str], day: str | Column
) -> DataFrame:
    """Maximal runs of days with no row that lie strictly between each key's first
    and last day, as inclusive ``missing_from`` / ``missing_to``.

    Each gap is found from a day and the key's next day, so one sort per key
    suffices and no calendar of every day is ever built.
    """
    ks = _keys(keys)
    nxt = _with_next_day(df, ks, day)
    return nxt.where(F.datediff("_next", "day") > 1).select(
        *ks,
        F.date_add("day", 1).alias("missing_from"),
        F.date_sub("_next", 1).alias("missing_to"),
    )


def missing_dates(df: DataFrame, keys: str | Sequence[str], day: str | Column) -> DataFrame:
    """Every day without a row strictly between each key's first and last day."""
    ks = _keys(keys)
    ranges = missing_date_ranges(df, ks, day)
    return ranges.select(
        *ks, F.explode(F.sequence("missing_from", "missing_to")).alias("missing_date")
    )


def date_islands(df: DataFrame, keys: str | Sequence[str], day: str | Column) -> DataFrame:
    """Collapse each key's days into maximal runs of consecutive days.

    Within a run, day minus its rank is constant, so one window and one
    aggregate on (key, that constant) find the runs; the aggregate reuses the
    window's partitioning by key.
    """
    ks = _keys(keys)
    days = distinct_days(df, ks, day)
    w = Window.partitionBy(*ks).orderBy("day")
    grouped = days.withColumn("_run", F.date_sub("day", F.row_number().over(w)))
    return grouped.groupBy(*ks, "_run").agg(
        F.min("day").alias("active_from"), F.max("day").alias("active_to")
    ).select(
        *ks,
        "active_from",
        "active_to",
        (F.datediff("active_to", "active_from") + 1).alias("days"),
    )


def key_calendar(df: DataFrame, keys: str | Sequence[str], day: str | Column) -> DataFrame:
    """Every day from each key's first to last day, flagged ``billed`` when the key
    has a row that day.

    Each distinct day expands to itself plus the unbilled days up to the key's
    next day, so the calendar needs no join back to the input.
    """
    ks = _keys(keys)
    nxt = _with_next_day(df, ks, day)
    last = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    return nxt.select(*ks, "day", F.explode(F.sequence("day", last)).alias("_d")).select(
        *ks, F.col("_d").alias("day"), (F.col("_d") == F.col("day")).alias("billed")
    )


def date_spine(df: DataFrame, day: str | Column, steps: dict[str, int] | None = None) -> DataFrame:
    """Calendars anchored at the earliest day of ``df`` and running to its latest:
    one labelled series per step in days (default: daily and weekly). A weekly
    series stops at the last step not after the end. No rows without any day.
    """
    steps = steps or {"day": 1, "week": 7}
    d = F.col(day) if isinstance(day, str) else day
    bounds = df.select(d.alias("_d")).agg(F.min("_d").alias("_start"), F.max("_d").alias("_end"))
    series = [
        bounds.where(F.col("_start").isNotNull()).select(
            F.lit(label).alias("step"),
            F.explode(
                F.sequence("_start", "_end", F.expr(f"INTERVAL {int(n)} DAYS"))
            ).alias("day"),
        )
        for label, n in steps.items()
    ]
    out = series[0]
    for s in series[1:]:
        out = out.unionByName(s)
    return out


def integer_gaps(df: DataFrame, col: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Maximal runs of integers absent from ``col`` between its smallest and largest
    value: ``gap_from``, ``gap_to`` (inclusive) and ``gap_size``.

    Values are dealt to ranges, as many as their number calls for, so that finding each
    value's successor is a window per range instead of one global sort in a single task. A
    range's last value takes its successor from the first value of the next range.
    """
    ids = df.select(F.col(col).cast("bigint").alias("v")).where(F.col("v").isNotNull()).distinct()
    ranges = written_once(in_ranges(ids, [F.col("v")], rows_per_range), "integer-ranges")
    w = Window.partitionBy("_range").orderBy("v")
    within = ranges.withColumn("nxt", F.lead("v").over(w))
    heads = ranges.groupBy("_range").agg(F.min("v").alias("head"))
    next_head = heads.select("_range", F.lead("head").over(Window.orderBy("_range")).alias("next_head"))
    pairs = within.join(F.broadcast(next_head), "_range").select("v", F.coalesce("nxt", "next_head").alias("nxt"))
    return pairs.where(F.col("nxt") - F.col("v") > 1).select(
        (F.col("v") + 1).alias("gap_from"),
        (F.col("nxt") - 1).alias("gap_to"),
        (F.col("nxt") - F.col("v") - 1).alias("gap_size"),
    )


def calendar(spark, start: str, end: str, step_days: int = 1) -> DataFrame:
    """Dates from ``start`` to ``end`` (``yyyy-MM-dd``, inclusive) every
    ``step_days`` days, anchored at the start; no rows when start is after end."""
    bounds = spark.createDataFrame([(start, end)], "s string, e string").select(
        F.to_date("s").alias("s"), F.to_date("e").alias("e")
    )
    return bounds.where(F.col("s") <= F.col("e")).select(
        F.explode(F.sequence("s", "e", F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("day")
    )
