"""Python table functions that count words of a text argument.

``FixedTermCounts`` declares one count column per word of a fixed vocabulary;
``DynamicTermCounts`` derives its columns at analysis time from a constant term
string (its sorted distinct words). Both split on single spaces,
case-sensitively, and drop empty tokens. Native column expressions
(:func:`tidewater.plans.devices.term_count_columns`) compute the same counts and
are preferred for large inputs.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import udtf
from pyspark.sql.types import IntegerType, StructField, StructType

try:
    from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult
except ImportError:
    AnalyzeArgument = AnalyzeResult = None

# Words counted by the fixed-vocabulary table function.
FIXED_VOCABULARY = ("ka", "lo", "mi")


def tokens(text: str | None) -> list[str]:
    return [t for t in (text or "").split(" ") if t]


def sorted_terms(terms: str) -> list[str]:
    return sorted(set(tokens(terms)))


@udtf(returnType="count_ka int, count_lo int, count_mi int")
class FixedTermCounts:
    """Counts of ``ka``, ``lo`` and ``mi`` in one text."""

    def eval(self, text: str | None):
        c = Counter(tokens(text))
        yield tuple(c.get(w, 0) for w in FIXED_VOCABULARY)


@udtf
class DynamicTermCounts:
    """One count column per sorted distinct word of the constant ``terms``."""

    @staticmethod
    def analyze(text: "AnalyzeArgument", terms: "AnalyzeArgument") -> "AnalyzeResult":
        if terms.value is None:
            raise ValueError("terms must be a constant string")
        return AnalyzeResult(
            StructType([StructField(w, IntegerType()) for w in sorted_terms(terms.value)])
        )

    def eval(self, text: str | None, terms: str):
        c = Counter(tokens(text))
        yield tuple(c.get(w, 0) for w in sorted_terms(terms))
