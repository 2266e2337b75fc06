"""Aggregations and profiling: frequency tables and shares, first-seen order,
descriptive statistics, exact and approximate quantiles, per-key summaries.

Statistics over several columns are computed in one aggregate pass and then
laid out as one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.running import running_totals
from tidewater.operators.select import exact_quantiles_many


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows per distinct combination of ``cols`` as ``n`` plus ``share`` of all
    counted rows. With ``dropna`` rows with a null in ``cols`` are left out of
    both. The total is a one-row aggregate of the counts, broadcast back."""
    src = df.na.drop(subset=list(cols)) if dropna else df
    counts = src.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(counts.agg(F.sum("n").alias("_total")))
    return counts.crossJoin(total).withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def rank_by_count(df: DataFrame, count_col: str, tie_cols: Sequence[str], out: str = "rank") -> DataFrame:
    """Gapless 1..k ranking by descending count, ties broken by ``tie_cols``,
    numbered range by range rather than in one task."""
    order = [F.col(count_col).desc(), *[F.col(c).asc() for c in tie_cols]]
    return running_totals(df, order, {out: F.lit(1)}).withColumn(out, F.col(out).cast("int"))


def distinct_first_seen(
    df: DataFrame, col: str, order_by: str, first_out: str = "first", order_out: str = "seen_order"
) -> DataFrame:
    """Distinct non-null values of ``col`` with where each first appears (smallest
    ``order_by``), its 1-based order of appearance and its number of rows."""
    firsts = (
        df.where(_c(col).isNotNull())
        .groupBy(col)
        .agg(F.min(order_by).alias(first_out), F.count(F.lit(1)).alias("n_lines"))
    )
    return running_totals(firsts, [F.col(first_out), F.col(col)], {order_out: F.lit(1)})


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean, sample standard deviation, min and max,
    as doubles, from one aggregate."""
    return _describe(df, cols, drop_nan=False)


def _describe(df: DataFrame, cols: Sequence[str], drop_nan: bool) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        if drop_nan:
            x = F.when(~F.isnan(x), x)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)))


def summarize_columns(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """:func:`describe_columns` plus exact linearly interpolated quantiles
    (``q25``, ``q50``, ``q75`` by default), NaN counted as missing. Quantiles are
    selected with bounded memory (:mod:`tidewater.operators.select`)."""
    described = {r["column_name"]: r for r in _describe(df, cols, drop_nan=True).collect()}
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    qs = exact_quantiles_many(df, list(cols), probs, [described[c]["n"] for c in cols])
    rows = []
    for c, q in zip(cols, qs):
        d = described[c]
        rows.append((c, d["n"], d["mean"], d["stddev"], d["min"], *q, d["max"]))
    schema = ", ".join(
        ["column_name string", "n bigint", "mean double", "stddev double", "min double"]
        + [f"{n} double" for n in names] + ["max double"]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """(column_name, p, value) for every column and probability.

    ``exact`` interpolates linearly between order statistics, which are
    selected with bounded memory (:mod:`tidewater.operators.select`).
    Otherwise one pass of a mergeable sketch is used; its value is an input
    value whose rank is within ``n / accuracy`` of ``p n``.
    """
    if exact:
        rows = [
            (c, float(p), v)
            for c, qs in zip(cols, exact_quantiles_many(df, list(cols), probs))
            for p, v in zip(probs, qs)
        ]
        return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")
    parr = F.array(*[F.lit(float(p)) for p in probs])
    aggs = []
    for i, c in enumerate(cols):
        x = F.when(~F.isnan(_c(c).cast("double")), _c(c).cast("double"))
        aggs.append(F.percentile_approx(x, parr, accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[j].cast("double").alias("value"))
        for i, c in enumerate(cols)
        for j, p in enumerate(probs)
    ]
    return one.select(F.inline(F.array(*entries)))
