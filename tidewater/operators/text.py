"""Word counts over text columns: tokens are split on single spaces,
case-sensitively, and empty tokens are dropped; whole texts are processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(col: str | Column) -> Column:
    """Tokens of a text split on single spaces, empty tokens dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, " "), lambda t: t != "")


def term_counts(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per distinct token over all texts: ``n`` occurrences and ``docs``, the
    number of texts (identified by ``keys``) containing it. Counted per (text,
    token) first, which combines map-side, then per token."""
    exploded = df.where(F.col(col).isNotNull()).select(*keys, F.explode(tokens(col)).alias("term"))
    per_doc = exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("_k"))
    return per_doc.groupBy("term").agg(F.sum("_k").alias("n"), F.count(F.lit(1)).alias("docs"))


def vocabulary_counts(col: str | Column, words: Sequence[str], prefix: str = "") -> list[Column]:
    """One integer column per word: how many tokens equal it exactly."""
    toks = tokens(col)

    def count_of(word: str) -> Column:
        return F.size(F.filter(toks, lambda t: t == F.lit(word)))

    return [count_of(w).alias(f"{prefix}{w}") for w in words]
