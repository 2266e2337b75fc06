"""Joins of moments with the periods that they lie in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_force(
    events: DataFrame, periods: DataFrame, keys: Sequence[str], at: str, valid_from: str, valid_to: str, bucket_days: int = 7
) -> DataFrame:
    """Add to each event the columns of the periods with the same ``keys`` that hold at its
    time ``at``: from ``valid_from``, included, to ``valid_to``, excluded, or without end if
    that is null. Events outside every period stay, with nulls.

    Time is cut into buckets of ``bucket_days``. A period is listed once for each bucket that
    it reaches into, so the join is one on equal keys and buckets, which no busy key can
    bring into one task. Periods are only listed for buckets between the first and the last
    event.
    """

    def bucket(moment):
        return F.floor(F.datediff(moment, F.lit("1970-01-01")) / bucket_days)

    first, last = events.agg(F.min(bucket(at)), F.max(bucket(at))).first()
    if first is None:
        first, last = 0, -1
    begin = F.greatest(bucket(valid_from), F.lit(first))
    end = F.least(F.coalesce(bucket(valid_to), F.lit(last)), F.lit(last))
    listed = (
        periods.where(begin <= end)
        .withColumn("_bucket", F.explode(F.sequence(begin, end)))
        .withColumnsRenamed({k: f"_{k}" for k in keys})
    )
    found = events.withColumn("_at_bucket", bucket(at))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    holds = (F.col(valid_from) <= F.col(at)) & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    return found.join(listed, [*same, F.col("_at_bucket") == F.col("_bucket"), holds], "left").drop(
        "_at_bucket", "_bucket", *[f"_{k}" for k in keys]
    )
