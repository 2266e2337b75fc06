"""Spells of activity separated by idle gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import wall_seconds


def joined_spells(
    spells: DataFrame, keys: Sequence[str], first: str, last: str, gap_seconds: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Join spells of the same ``keys`` that begin less than ``gap_seconds`` after the end of
    another: ``first`` and ``last`` of each joined spell, and ``measures``, aggregates over
    its parts. A single event is a spell with equal ``first`` and ``last``.

    Joining in steps, part by part and in any order, gives the same spells as joining all
    events at once.
    """
    order = Window.partitionBy(*keys).orderBy(first, last)
    reached = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (wall_seconds(first) - wall_seconds(reached) >= gap_seconds)
    numbered = spells.withColumn("_opens", opens.cast("int")).withColumn("_spell", F.sum("_opens").over(order))
    joined = numbered.groupBy(*keys, "_spell").agg(
        F.min(first).alias(first), F.max(last).alias(last), *[m.alias(name) for name, m in measures.items()]
    )
    return joined.drop("_spell")
