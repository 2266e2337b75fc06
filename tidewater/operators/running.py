"""Numbers and running totals over a whole table in one order, without a task that sees
all of it.

Rows are dealt to ranges of the order, as many as their number calls for, and each range is
sorted and totalled by one task. The ranges are stored, since a second read would deal them
anew; what the ranges before a row add up to then reaches it as one small row per range.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import written_once

ROWS_PER_RANGE = 1_000_000


def in_ranges(df: DataFrame, order: Sequence[Column], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Deal the rows to ranges of ``order``, sorted within each, and add the range's number
    as ``_range``. Equal rows may be dealt to several ranges, so none grows without bound."""
    ranges = max(1, -(-df.count() // rows_per_range))
    sort = [*order, F.col("_tie")]
    dealt = df.withColumn("_tie", F.rand(0)).repartitionByRange(ranges, *sort).sortWithinPartitions(*sort)
    return dealt.drop("_tie").withColumn("_range", F.spark_partition_id())


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add the running total of each of ``totals`` (whole numbers, null counts as 0), from
    the first row in ``order`` up to and including the row itself. ``F.lit(1)`` numbers the
    rows from 1.

    Rows that ``order`` doesn't tell apart come in any order. An empty table gives an empty
    table.
    """
    totals = {**totals, "_row": F.lit(1)}
    values = df.withColumns({name: F.coalesce(value.cast("long"), F.lit(0)) for name, value in totals.items()})
    dealt = in_ranges(values, order, rows_per_range)
    names = list(totals)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names if batch.num_rows else ():
                at = batch.schema.get_field_index(name)
                sums = np.cumsum(batch.column(at).to_numpy()) + so_far[name]
                so_far[name] = sums[-1]
                batch = batch.set_column(at, name, pa.array(sums))
            yield batch

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in dealt.schema.fields])
    summed = written_once(dealt.mapInArrow(total, schema), "running-totals")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = summed.groupBy("_range").agg(*[F.max_by(name, "_row").alias(f"_{name}") for name in totals])
    offsets = ends.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    # one row per range, so the offsets stay small at any number of rows
    placed = summed.join(F.broadcast(offsets), "_range")
    return placed.withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals}).drop(
        "_range", "_row", *[f"_{name}" for name in totals]
    )
