"""Exact quantiles with bounded memory, whatever the number or spread of the values.

Spark's exact ``percentile`` merges one count per distinct value in a single task, which
grows with the data. Here an approximate sketch proposes splitters around each wanted
order statistic, and one map-side combined count per slot between them shows which slot
holds it. A statistic that equals a splitter is settled; otherwise the search goes on
between the two splitters next to it. Every pass leaves about 1/2,500 of the values, and
always fewer than before, so the search ends. Spark's driver receives a few counts per
wanted statistic, never values in bulk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


class Gap(NamedTuple):
    """Values of a column strictly between two bounds (None: open), ``below`` before them."""

    column: int
    low: float | None
    high: float | None
    below: int
    count: int

    def holds(self, x: Column) -> Column:
        inside = x.isNotNull()
        if self.low is not None:
            inside = inside & (x > self.low)
        if self.high is not None:
            inside = inside & (x < self.high)
        return inside


def _clean(col: str | Column) -> Column:
    c = (F.col(f"`{col}`") if isinstance(col, str) else col).cast("double")
    return F.when(~F.isnan(c), c)


def _splitters(df: DataFrame, values: Sequence[Column], gaps: dict[Gap, set[int]]) -> dict[int, list[float]]:
    """Per column: approximate values just before, at and after each rank, with the gaps' bounds."""
    sketches = []
    for gap, ranks in gaps.items():
        middles = [(r - gap.below + 0.5) / gap.count for r in ranks]
        probs = sorted({min(1.0, max(0.0, m + d / ACCURACY)) for m in middles for d in (-2, 0, 2)})
        x = values[gap.column]
        sketches.append(F.percentile_approx(F.when(gap.holds(x), x), probs, ACCURACY))
    found: dict[int, set[float]] = {}
    for gap, proposed in zip(gaps, df.agg(*sketches).first()):
        bounds = [b for b in (gap.low, gap.high) if b is not None]
        found.setdefault(gap.column, set()).update(proposed, bounds)
    return {column: sorted(s) for column, s in found.items()}


def _slot_counts(df: DataFrame, values: Sequence[Column], splitters: dict[int, list[float]]) -> dict[tuple[int, int], int]:
    """Values per (column, slot): slot 2i + 1 equals splitter i, slot 2i lies just before it."""
    cells = []
    for column, cuts in splitters.items():
        x = values[column]
        slot = sum(((x >= s).cast("int") + (x > s).cast("int") for s in cuts), F.lit(0))
        cells.append(F.struct(F.lit(column).alias("column"), slot.alias("slot")))
    counts = df.select(F.inline(F.array(*cells))).where("slot is not null").groupBy("column", "slot").count()
    return {(r["column"], r["slot"]): r["count"] for r in counts.collect()}


def order_statistics(
    df: DataFrame, cols: Sequence[str | Column], counts: Sequence[int], ranks: Sequence[set[int]]
) -> list[dict[int, float]]:
    """Values at the given 0-based ranks of each column, which has ``counts`` non-null values."""
    values = [_clean(c) for c in cols]
    found: list[dict[int, float]] = [{} for _ in cols]
    gaps = {Gap(i, None, None, 0, n): set(rs) for i, (n, rs) in enumerate(zip(counts, ranks)) if rs}
    while gaps:
        splitters = _splitters(df, values, gaps)
        sizes = _slot_counts(df, values, splitters)
        open_ranks = {c: set().union(*(rs for g, rs in gaps.items() if g.column == c)) for c in splitters}
        gaps = {}
        for column, cuts in splitters.items():
            below = 0
            for slot in range(2 * len(cuts) + 1):
                n = sizes.get((column, slot), 0)
                hit = {r for r in open_ranks[column] if below <= r < below + n}
                i = slot // 2
                if hit and slot % 2:
                    found[column].update(dict.fromkeys(hit, cuts[i]))
                elif hit:
                    low = cuts[i - 1] if i else None
                    high = cuts[i] if i < len(cuts) else None
                    gaps[Gap(column, low, high, below, n)] = hit
                below += n
    return found


def exact_quantiles_many(
    df: DataFrame,
    cols: Sequence[str | Column],
    probs: Sequence[float],
    counts: Sequence[int] | None = None,
) -> list[list[float | None]]:
    """Linearly interpolated quantiles (position p(n-1) of the sorted non-null, non-NaN
    values) of every column; None without values. ``counts`` may pass each column's number
    of such values when already known."""
    if counts is None:
        counts = list(df.agg(*[F.count(_clean(c)) for c in cols]).first())
    positions = [[float(p) * (n - 1) for p in probs] if n else [] for n in counts]
    ranks = [{r for q in qs for r in (math.floor(q), math.ceil(q))} for qs in positions]
    found = order_statistics(df, cols, counts, ranks)
    out: list[list[float | None]] = []
    for values, qs in zip(found, positions):
        quantiles = []
        for q in qs:
            v0, v1 = values[math.floor(q)], values[math.ceil(q)]
            quantiles.append(v0 if v0 == v1 else v0 + (v1 - v0) * (q - math.floor(q)))
        out.append(quantiles or [None for _ in probs])
    return out


def exact_quantiles(df: DataFrame, col: str | Column, probs: Sequence[float]) -> list[float | None]:
    """:func:`exact_quantiles_many` for one column."""
    return exact_quantiles_many(df, [col], probs)[0]
