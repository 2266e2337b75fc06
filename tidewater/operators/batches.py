"""Python over whole column batches: Arrow batch maps and per-group pandas maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_arrow_batches(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply ``fn`` to every Arrow record batch of ``df``; ``schema`` defaults to
    the input's. Whole batches are yielded, with no pandas conversion."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = fn(b)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema or df.schema)


def arrow_filter(column: str, op: str, value) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A batch function keeping rows where ``column op value`` holds (nulls dropped)."""
    compare = {
        ">": pc.greater, ">=": pc.greater_equal, "<": pc.less,
        "<=": pc.less_equal, "==": pc.equal, "!=": pc.not_equal,
    }[op]

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        mask = pc.fill_null(compare(batch.column(column), value), False)
        return batch.filter(mask)

    return keep


def grouped_map(
    df: DataFrame, keys: Sequence[str], fn: Callable, schema: StructType | str
) -> DataFrame:
    """Run a pandas function on each group. Each group must fit in one Python
    worker; prefer native aggregates when they can express the result."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
