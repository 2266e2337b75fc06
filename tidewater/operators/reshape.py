"""Pivots and unpivots with explicit value lists, so no extra job is spent
discovering pivot values and the output schema is known up front."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(
    df: DataFrame, keys: Sequence[str], on: str, measure: str, values: Sequence
) -> DataFrame:
    """One summed ``measure`` column per value of ``on``, named
    ``<measure>_<value>``; null where a key has no row for that value."""
    p = df.groupBy(*keys).pivot(on, list(values)).agg(F.sum(measure))
    return p.select(*keys, *[F.col(f"`{v}`").alias(f"{measure}_{v}") for v in values])


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    measures: Sequence[str],
    values: Sequence,
    fill=0,
) -> DataFrame:
    """Several measures pivoted in one aggregate, columns ``<measure>_<value>``
    grouped by measure; empty cells become ``fill`` (``None`` keeps them null)."""
    p = df.groupBy(*keys).pivot(on, list(values)).agg(*[F.sum(m).alias(m) for m in measures])
    cols = []
    for m in measures:
        for v in values:
            c = F.col(f"`{v}_{m}`")
            cols.append((F.coalesce(c, F.lit(fill)) if fill is not None else c).alias(f"{m}_{v}"))
    return p.select(*keys, *cols)


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "metric", value: str = "value"
) -> DataFrame:
    """Measure columns to (name, value) rows; null values are kept as rows."""
    return df.unpivot(list(ids), list(measures), name, value)


def repivot(
    df: DataFrame, keys: Sequence[str], on: str, measures: Sequence[str], values: Sequence
) -> DataFrame:
    """Unpivot ``measures``, then pivot on the label ``<measure>_<value of on>``;
    columns come in sorted label order and empty cells stay null."""
    long = unpivot_measures(df, [*keys, on], measures)
    labelled = long.withColumn("_label", F.concat_ws("_", F.col("metric"), F.col(on).cast("string")))
    labels = sorted(f"{m}_{v}" for m in measures for v in values)
    p = labelled.groupBy(*keys).pivot("_label", labels).agg(F.sum("value"))
    return p.select(*keys, *[F.col(f"`{lab}`") for lab in labels])


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the listed columns with constants."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(v)) for c, v in values.items()})
