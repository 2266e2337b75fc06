"""Text values that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shortened(text: Column) -> Column:
    """All texts that ``text`` becomes when one character is left out."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def common_forms(text: Column, max_distance: int) -> Column:
    """Hashes of the text with up to ``max_distance`` characters left out. Two texts within
    that distance always share one, while texts further apart hardly ever do."""
    forms = F.array(text)
    longest = forms
    for _ in range(max_distance):
        longest = F.array_distinct(F.flatten(F.transform(longest, _shortened)))
        forms = F.concat(forms, longest)
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def close_pairs(left: DataFrame, right: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every value of ``left`` with every value of ``right`` (one text column each) that
    takes at most ``max_distance`` insertions, deletions or replacements of a character:
    ``a``, ``b`` and ``distance``. Null values have no partner. No pair is missed, and values
    are only compared where they share a shortened form, never all with all.

    A value has a hundred forms and more, which Spark's size estimates don't foresee: the
    values are spread over all tasks before, and the forms are merged, never broadcast."""
    tasks = 2 * left.sparkSession.sparkContext.defaultParallelism

    def forms(df: DataFrame, name: str) -> DataFrame:
        values = df.select(F.col(df.columns[0]).alias(name)).where(F.col(name).isNotNull()).repartition(tasks, name).distinct()
        return values.select(name, F.explode(common_forms(F.col(name), max_distance)).alias("form"))

    candidates = forms(left, "a").hint("merge").join(forms(right, "b"), "form").select("a", "b").distinct()
    return candidates.withColumn("distance", F.levenshtein("a", "b", max_distance)).where("distance >= 0")


def nearest_known(values: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match each distinct value to the one known value nearest to it: ``value``, ``match``
    and ``distance``. The match is null where none is near enough or several are equally
    near, so that nothing is replaced by a guess."""
    pairs = close_pairs(values, known, max_distance)
    best = pairs.withColumn("best", F.min("distance").over(Window.partitionBy("a"))).where("distance = best")
    single = best.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("match"), F.min("distance").alias("distance")).where("n = 1")
    distinct = values.select(F.col(values.columns[0]).alias("value")).where("value is not null").distinct()
    return distinct.join(single, distinct["value"] == single["a"], "left").select("value", "match", "distance")
