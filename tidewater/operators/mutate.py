"""Update, delete and merge as transforms from a table's contents to its next
contents. :func:`tidewater.sources.tables.table_overwrite` stores the result as a
new version, so a job never rewrites the folder it is reading.

Semantics: assignments all see the old row; a condition that is null leaves the
row alone; null keys never match in a merge; two source rows for one key is an
error, unless the merge is told to accept them as long as they match nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def table_update(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]
) -> DataFrame:
    """Assign expressions to columns on rows where ``condition`` is true."""
    cond = F.coalesce(_expr(condition), F.lit(False))
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.when(cond, _expr(value).cast(types[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def table_delete(df: DataFrame, condition: Column | str) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(_expr(condition), F.lit(False)))


class DuplicateSourceKey(ValueError):
    """Raised when a merge source has two rows for the same key."""


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two rows of ``source`` with non-null keys share a key."""
    non_null = source
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    dup = non_null.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"merge source has several rows for key {dup[0].asDict()}")


def table_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    check_source: bool | str = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``: target rows with a matching
    source row are replaced by it, source rows without a match are inserted,
    other target rows stay. Done as one full outer join with presence markers.

    Two source rows for one key are an error. With ``check_source="matched"`` they are one
    only where the target has the key, and are all inserted otherwise.

    Rows with a null key can never match, so they bypass the join: shuffled
    with the others they would all land in one partition.
    """
    keys = list(keys)
    if check_source:
        met = source.join(target.select(*keys).distinct(), keys, "left_semi") if check_source == "matched" else source
        check_unique_keys(met, keys)
    cols = target.columns
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    bypass = target.where(any_null).unionByName(source.select(*cols).where(any_null))
    target = target.where(~any_null)
    source = source.where(~any_null)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("s__present"))
    cond = None
    for k in keys:
        c = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    from_source = F.col("s__present").isNotNull()
    merged = joined.select(
        *[F.when(from_source, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in cols]
    )
    return merged.unionByName(bypass)


def last_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows that share their keys keep the last in ascending order of all columns, nulls
    first: a merge source with one row per key."""
    rows = source.groupBy(*keys).agg(F.max(F.struct(*source.columns)).alias("_row"))
    return rows.select("_row.*")


def version_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct rows with more copies in one version of a table than in the other: ``change``
    (added or removed), ``copies`` (how many more) and the row. Nulls count as equal."""
    columns = earlier.columns
    both = later.withColumn("_copies", F.lit(1)).unionByName(earlier.withColumn("_copies", F.lit(-1)))
    counts = both.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    return counts.select(
        F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_copies").alias("copies"), *columns,
    )
