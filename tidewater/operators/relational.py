"""Projections, filters, joins, ordering and sampling helpers.

Joins never broadcast on faith: :func:`broadcast_if_small` checks the
optimizer's size estimate of a side first and leaves it to a shuffle join (and
adaptive execution) when it is larger or unknown.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import unsigned_hash_fraction

# Largest estimated size of a join side that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, if it has one."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size of ``df`` is known and below
    ``limit``; otherwise return it unchanged for a shuffle join."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def select_columns(df: DataFrame, cols: Sequence[str | Column | int]) -> DataFrame:
    """Project by name, Column or 0-based position."""
    return df.select(*[df.columns[c] if isinstance(c, int) else c for c in cols])


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows passing every condition (Column or Spark SQL text)."""
    for c in conditions:
        df = df.where(c)
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def join_lookup(
    df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, how: str = "left"
) -> DataFrame:
    """Attach a lookup's columns by key (``right_on`` dropped afterwards); the
    lookup is broadcast when it is small enough. Otherwise, for a left join,
    rows with a null key skip the shuffle join (they cannot match, and would
    all hash to one partition) and get null lookup columns."""
    right = broadcast_if_small(lookup)
    if right is not lookup or how != "left":
        return df.join(right, df[left_on] == right[right_on], how).drop(right[right_on])
    keyed = df.where(F.col(left_on).isNotNull())
    joined = keyed.join(lookup, keyed[left_on] == lookup[right_on], "left").drop(lookup[right_on])
    extra = [f for f in lookup.schema.fields if f.name != right_on]
    unkeyed = df.where(F.col(left_on).isNull()).select(
        *df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return joined.unionByName(unkeyed)


def _listed(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def inner_join(df: DataFrame, other: DataFrame, left_on: str | Sequence[str], right_on: str | Sequence[str]) -> DataFrame:
    """Every pair of rows with equal keys, none of them null. The keys of ``other`` are
    dropped; it is broadcast when it is small enough."""
    names = {k: f"_k{i}" for i, k in enumerate(_listed(right_on))}
    right = broadcast_if_small(other.withColumnsRenamed(names))
    same = [df[a] == right[b] for a, b in zip(_listed(left_on), names.values())]
    return df.join(right, same).drop(*names.values())


def anti_join(df: DataFrame, other: DataFrame, left_on: str | Sequence[str], right_on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key, of one or more columns, matches no ``other`` key; a key with
    a null matches nothing."""
    names = [f"_k{i}" for i in range(len(_listed(right_on)))]
    keys = other.select(*[F.col(k).alias(n) for k, n in zip(_listed(right_on), names)]).dropna().distinct()
    keys = broadcast_if_small(keys)
    return df.join(keys, [df[a] == keys[b] for a, b in zip(_listed(left_on), names)], "left_anti")


def top_n_with_ties(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose ``col`` is at least the n-th largest non-null value (repeats
    counted), so ties at the cut are all kept. The cut comes from a top-n per
    partition merged into one row, which is broadcast back to the filter."""
    cut = (
        df.where(F.col(col).isNotNull())
        .select(col)
        .orderBy(F.col(col).desc())
        .limit(n)
        .agg(F.min(col).alias("_cut"))
    )
    return df.crossJoin(F.broadcast(cut)).where(F.col(col) >= F.col("_cut")).drop("_cut")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def hash_sample(df: DataFrame, key: str | Column, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below ``fraction``: repeatable, independent of
    partitioning, and rows sharing a key are kept or dropped together."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(unsigned_hash_fraction(k, seed) < fraction)


def slice_rows(df: DataFrame, start: int, stop: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Zero-based, half-open slice ``[start, stop)`` under a total order."""
    return df.orderBy(*order_by).offset(start).limit(max(0, stop - start))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping repeats."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def numbered_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    ranges: Sequence[Column],
    out: str = "seq",
) -> DataFrame:
    """Number rows 1, 2, ... within each key group in ``order`` without sorting a
    whole group in one task.

    ``ranges`` must be a prefix-monotone coarsening of ``order`` (for example the
    leading order column, or a truncated leading text column): rows are cut into
    contiguous sub-ranges per key, numbered by a window within each sub-range,
    and shifted by the row count of all earlier sub-ranges of the key. The
    offsets come from a table with one row per sub-range.
    """
    rcols = [f"_r{i}" for i in range(len(ranges))]
    tagged = df.select("*", *[r.alias(c) for r, c in zip(ranges, rcols)])
    counts = tagged.groupBy(*keys, *rcols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in rcols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*keys, *rcols, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, *rcols).orderBy(*order)))
    cond = None
    for c in [*keys, *rcols]:
        e = local[c].eqNullSafe(offsets[c])
        cond = e if cond is None else cond & e
    joined = local.join(broadcast_if_small(offsets), cond).select(
        *[local[c] for c in df.columns], (offsets["_off"] + local["_local"]).alias(out)
    )
    return joined


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add or replace columns from Column or Spark SQL expressions, in one projection."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to types. Text that does not convert becomes null, unless
    ``strict``, where it fails the job. Booleans cast to whole numbers as 0/1;
    text holding a decimal reaches a whole-number type through double, truncating."""
    out = {}
    for name, t in types.items():
        c = F.col(f"`{name}`")
        whole = t.lower() in ("int", "integer", "bigint", "long", "smallint", "tinyint")
        if dict(df.dtypes).get(name) == "string" and whole:
            # whole numbers are read as they are: a double holds them only up to 2^53
            through = c.cast("double").cast(t) if strict else c.try_cast("double").try_cast(t)
            out[name] = F.coalesce(c.try_cast(t), through)
        else:
            out[name] = c.cast(t) if strict else c.try_cast(t)
    return df.withColumns(out)


def flatten_struct(df: DataFrame, paths: Mapping[str, str] | None = None, struct: str | None = None) -> DataFrame:
    """Select nested fields by dotted path (``{"theme": "user.profile.settings.theme"}``)
    or expand every field of one struct column into top-level columns."""
    if struct is not None:
        return df.select(*[c for c in df.columns if c != struct], f"{struct}.*")
    return df.select(*[F.col(p).alias(n) for n, p in (paths or {}).items()])


def label_rows(df: DataFrame, cases: Sequence[tuple[Column, object]], default, out: str) -> DataFrame:
    """The value of the first case whose condition holds, else ``default``."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return df.withColumn(out, d if expr is None else expr.otherwise(d))


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    return df.na.drop(how="any", subset=list(cols))


def head_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows under an order that breaks all ties (a per-partition
    top-n merged once, never a full sort)."""
    return df.orderBy(*order_by).limit(n)


def every_nth_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 2,
    ranges: Sequence[Column] | None = None,
    out: str = "seq",
) -> DataFrame:
    """Rows numbered from 1 per key in ``order``; every ``n``-th kept. With
    ``ranges`` (a coarsening of the order, see :func:`numbered_within`) a busy
    key is numbered in parallel."""
    if ranges:
        numbered = numbered_within(df, keys, order, ranges, out)
    else:
        numbered = df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return numbered.where(F.col(out) % n == 0)


def hash_sample_n(df: DataFrame, key: str | Column, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer): those whose key hashes lowest, ties
    by key. Repeatable; planned as a per-partition top-n merged once."""
    k = F.col(key) if isinstance(key, str) else key
    return df.orderBy(unsigned_hash_fraction(k, seed), k).limit(n)
