"""Cleaning and data-quality operators for raw exports: header repair, money,
typo fixes, flags, multi-format dates, cross-column rules, date repair, outlier
caps, pattern extraction, imputation, audits and quality counts.

All are column expressions or single aggregates; the only global statistics
(quartiles) come back as a one-row frame that is broadcast to every task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.select import exact_quantiles
from tidewater.session import cut_lineage

# Most group medians that are sent to every task.
BROADCAST_GROUPS = 100_000


def _c(col: str | Column) -> Column:
    return F.col(f"`{col}`") if isinstance(col, str) else col


def normal_name(name: str) -> str:
    """Header normal form: trimmed, lower case, spaces as ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normal form; when two columns share a normal
    form, the first one is kept and the later ones dropped."""
    seen: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        seen.setdefault(normal_name(name), i)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(n) for n, i in seen.items()])


def drop_columns(df: DataFrame, names: Sequence[str] = (), pattern: str | None = None) -> DataFrame:
    """Drop columns by name and those whose name contains a match of ``pattern``
    (case-sensitive regular-expression search)."""
    rx = re.compile(pattern) if pattern else None
    drop = [c for c in df.columns if c in set(names) or (rx is not None and rx.search(c))]
    return df.drop(*drop)


def replace_values(col: str | Column, mapping: Mapping[str, str | None]) -> Column:
    """Exact replacement of listed values (``None`` as a target gives null);
    every other value, null included, is kept."""
    c = _c(col)
    out = None
    for src, dst in mapping.items():
        target = F.lit(dst)
        out = F.when(c == src, target) if out is None else out.when(c == src, target)
    return c if out is None else out.otherwise(c)


def map_values(col: str | Column, mapping: Mapping, value_type: str | None = None) -> Column:
    """Recode through a dictionary; values not listed, and null, give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), _c(col))
    return looked.cast(value_type) if value_type else looked


def extract_pattern(col: str | Column, regex: str, group: int = 1) -> Column:
    """First match's capture ``group``; null (never empty text) when nothing matches."""
    c = _c(col)
    return F.when(c.rlike(regex), F.regexp_extract(c, regex, group))


def find_violations(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str | Column]) -> DataFrame:
    """One row per input row and broken rule: ``keep`` columns plus ``rule``.
    A rule whose condition is null is not broken."""
    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    kept = [_c(k) if isinstance(k, str) else k for k in keep]
    return df.select(*kept, F.explode(names).alias("rule"))


def repair_date_order(start: str | Column, end: str | Column, days: int = 30) -> tuple[Column, Column]:
    """(new end, repaired flag): where both dates exist and end < start, the end
    becomes start + ``days`` days; otherwise the end is unchanged."""
    s, e = _c(start), _c(end)
    bad = F.coalesce(e < s, F.lit(False))
    return F.when(bad, s + F.expr(f"INTERVAL {int(days)} DAYS")).otherwise(e), bad


def quartile_fence(df: DataFrame, col: str | Column, k: float = 3.0) -> DataFrame:
    """One row: exact linearly interpolated Q1, Q3 of the non-null values and the
    upper fence ``Q3 + k (Q3 - Q1)``. NaN counts as missing. The quartiles are
    selected with bounded memory, so the fence comes back as constants."""
    q1, q3 = exact_quantiles(df, col, [0.25, 0.75])
    fence = None if q1 is None else q3 + k * (q3 - q1)
    return df.sparkSession.createDataFrame([(q1, q3, fence)], "q1 double, q3 double, upper_fence double")


def count_while_read(df: DataFrame, conditions: Mapping[str, Column]) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Count rows that meet each condition while another job reads them.

    Returns the rows to work on, and a function that gives the counts once the first job on
    them, such as storing a table, is done; it waits for that job. No read of its own is
    needed. ``df`` should come from an :func:`tidewater.session.observing_session`. The job
    has to read the rows to their end (no limit), and in one stage with its output, where a
    lost executor doesn't count a row twice.
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in conditions.items()])
    return observed, lambda: {name: seen.get.get(name, 0) for name in ["rows", *conditions]}


def count_table(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Counts as one ``metric`` and ``value`` row each."""
    return spark.createDataFrame(list(counts.items()), "metric string, value long").coalesce(1)


def upper_fence(df: DataFrame, col: str | Column, k: float = 3.0) -> float | None:
    """The upper fence ``Q3 + k IQR`` of ``col`` as a number (None without values)."""
    q1, q3 = exact_quantiles(df, col, [0.25, 0.75])
    return None if q1 is None else q3 + k * (q3 - q1)


def cap_outliers(df: DataFrame, col: str, k: float = 3.0, limit_col: str | None = None) -> DataFrame:
    """Cap ``col`` at the upper fence ``Q3 + k IQR``; no lower cap, nulls stay.
    The fence is computed first, so capping is a map-only projection."""
    return cap_at(df, col, upper_fence(df, col, k), limit_col)


def cap_at(df: DataFrame, col: str, fence: float | None, limit_col: str | None = None) -> DataFrame:
    """Cap ``col`` at ``fence``; without one, values stay as they are."""
    limit = F.lit(fence).cast("double")
    out = df.withColumn(col, F.when(F.col(col) > limit, limit).otherwise(F.col(col)))
    return out.withColumn(limit_col, limit) if limit_col else out


def group_median_fill(
    df: DataFrame, col: str, by: str, out: str, flag: str | None = None
) -> DataFrame:
    """Fill nulls in ``col`` with the median of its ``by`` group (null key is a
    group), rounded half away from zero. Medians are computed per group with a
    partial aggregate and stored; up to ``BROADCAST_GROUPS`` of them are broadcast, so that
    the rows stay where they are however uneven the groups."""
    med = df.groupBy(by).agg(
        F.round(F.percentile(F.col(col), F.lit(0.5))).cast("bigint").alias("_median")
    ).withColumnRenamed(by, "_by")
    med = cut_lineage(med)
    if med.count() <= BROADCAST_GROUPS:
        med = F.broadcast(med)
    joined = df.join(med, df[by].eqNullSafe(med["_by"]), "left")
    result = joined.withColumn(out, F.coalesce(F.col(col), F.col("_median")))
    if flag:
        result = result.withColumn(flag, F.col(col).isNull() & F.col("_median").isNotNull())
    return result.drop("_by", "_median")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, lower-case type name, non-null
    count and the table's row count -- all from a single aggregate pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{n}`")).alias(f"_nn{i}") for i, n in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(t.lower()).alias("type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, (n, t) in enumerate(df.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def metric_rows(one_row: DataFrame, metrics: Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Turn a one-row frame of metric columns into (metric, value) rows."""
    entries = [
        F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast(value_type).alias("value"))
        for m in metrics
    ]
    return one_row.select(F.inline(F.array(*entries)))


def drop_duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each distinct row (or each distinct ``cols`` combination) once."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()




def cleaning_audit(
    before: DataFrame, after: DataFrame, key: str, cols: Sequence[str], step_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Rows (key, step, before, after) for every column in ``cols`` whose value
    changed between two versions of a table joined on a unique ``key``; a change
    to or from null counts. Values are shown as text."""
    names = step_names or {c: c for c in cols}
    b = before.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_a_{c}") for c in cols])
    j = b.join(a, "_k")
    steps = F.array(*[
        F.struct(F.lit(names[c]).alias("step"), F.col(f"_b_{c}").cast("string").alias("before"),
                 F.col(f"_a_{c}").cast("string").alias("after"),
                 (~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))).alias("changed"))
        for c in cols
    ])
    return j.select(F.col("_k").alias(key), F.inline(steps)).where("changed").drop("changed")
