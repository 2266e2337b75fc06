"""User-defined functions that run Python on executors over Arrow batches.

Each has a native Spark expression that computes the same thing; the UDF forms
exist for logic that needs Python and as the template for it. Scalar pandas
UDFs receive whole column batches, never single rows.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def udf_prefix(col: str | Column, prefix: str) -> Column:
    """``prefix`` followed by the text, null treated as empty text."""

    @F.pandas_udf(StringType())
    def add_prefix(s: pd.Series) -> pd.Series:
        return prefix + s.fillna("").astype(str)

    return add_prefix(col)


def udf_square(col: str | Column) -> Column:
    """The number times itself, as a double; null stays null."""

    @F.pandas_udf(DoubleType())
    def square(s: pd.Series) -> pd.Series:
        x = s.astype("float64")
        return x * x

    return square(col)


def udf_log_scale(col: str | Column, factor: float = 2.0) -> Column:
    """``factor * ln(1 + x)``; null at or below -1 (never NaN or infinity)."""

    @F.pandas_udf(DoubleType())
    def log_scale(s: pd.Series) -> pd.Series:
        x = s.astype("float64").to_numpy()
        out = np.full(x.shape, np.nan)
        ok = x > -1
        out[ok] = factor * np.log1p(x[ok])
        return pd.Series(out)

    return log_scale(col)


def udf_weighted_sum(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Weighted sum of several numeric columns over pandas batches; null when any
    input is null."""
    ws = [float(w) for w in weights]

    @F.pandas_udf(DoubleType())
    def weighted(*series: pd.Series) -> pd.Series:
        total = pd.Series(0.0, index=series[0].index)
        for s, w in zip(series, ws):
            total = total + w * s.astype("float64")
        return total

    return weighted(*cols)


def udf_weighted_sum_arrow(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The same weighted sum computed with Arrow compute kernels on Arrow arrays,
    with no pandas conversion; nulls propagate."""
    ws = [float(w) for w in weights]

    @F.arrow_udf(DoubleType())
    def weighted(*arrays: pa.Array) -> pa.Array:
        total = None
        for a, w in zip(arrays, ws):
            term = pc.multiply(pc.cast(a, pa.float64()), w)
            total = term if total is None else pc.add(total, term)
        return total

    return weighted(*cols)


def udf_weighted_sum_rows(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The weighted sum as a row-at-a-time Python function with Arrow transfer:
    each call sees one row's values; null when any is null."""
    ws = [float(w) for w in weights]

    def weighted(*values):
        if any(v is None for v in values):
            return None
        return sum(w * float(v) for v, w in zip(values, ws))

    return F.udf(weighted, DoubleType(), useArrow=True)(*cols)


def weighted_sum(cols: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The native expression for the weighted sum (stays in generated code)."""
    total = None
    for c, w in zip(cols, weights):
        term = F.lit(float(w)) * (F.col(c) if isinstance(c, str) else c).cast("double")
        total = term if total is None else total + term
    return total


def udf_parse_struct(col: str | Column, schema: StructType | str) -> Column:
    """JSON text to a struct with ``schema``'s top-level fields; null or
    malformed text gives a struct of nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = [f.name for f in schema.fields]

    @F.pandas_udf(schema)
    def parse(s: pd.Series) -> pd.DataFrame:
        rows = []
        for text in s:
            try:
                obj = json.loads(text) if text is not None else None
            except ValueError:
                obj = None
            obj = obj if isinstance(obj, dict) else {}
            rows.append({n: obj.get(n) for n in names})
        return pd.DataFrame(rows, columns=names)

    return parse(col)


def udf_text_parts(col: str | Column, pattern: str) -> Column:
    """The named groups of the first match of ``pattern`` as a struct of texts; a struct of
    nulls for null text or without a match."""
    names = sorted(re.compile(pattern).groupindex.items(), key=lambda item: item[1])
    schema = StructType([StructField(name, StringType()) for name, _ in names])

    @F.pandas_udf(schema)
    def split(s: pd.Series) -> pd.DataFrame:
        return s.astype("string").str.extract(pattern)

    return split(col)


def udaf_mean(col: str | Column) -> Column:
    """Group mean as a series-to-scalar pandas aggregate (for ``groupBy().agg``)."""

    @F.pandas_udf(DoubleType())
    def mean(s: pd.Series) -> float:
        v = s.dropna()
        return float(v.mean()) if len(v) else float("nan")

    return mean(col)


def udaf_trimmed_mean(values: str | Column, counts: str | Column, trim: int = 10) -> Column:
    """Mean of a group without its lowest and highest values: of ``n`` values, ``n // trim``
    are left out at either end. The group comes as distinct ``values`` with their ``counts``,
    which keeps it small however many rows it has."""

    @F.pandas_udf(DoubleType())
    def mean(v: pd.Series, n: pd.Series) -> float:
        order = np.argsort(v.to_numpy(), kind="stable")
        v, n = v.to_numpy()[order], n.to_numpy()[order]
        end = np.cumsum(n)
        left_out = end[-1] // trim
        kept = np.clip(end, left_out, end[-1] - left_out) - np.clip(end - n, left_out, end[-1] - left_out)
        return math.fsum(v * kept) / int(kept.sum())

    return mean(values, counts)


def udaf_count(col: str | Column) -> Column:
    """Rows per group as a series-to-scalar pandas aggregate (nulls counted)."""

    @F.pandas_udf("long")
    def count(s: pd.Series) -> int:
        return int(len(s))

    return count(col)
