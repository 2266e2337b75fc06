"""Parse raw text columns into typed values without failing the job.

Spark runs with ANSI mode on, where a plain ``cast('NA' as int)`` raises; every
parser here turns text that does not fit into null instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

# Tokens read as "true" when parsing a yes/no flag (after trimming, any case).
TRUE_TOKENS = ("true", "yes", "y", "1")

# Date and time layouts tried in order when a column mixes formats: full
# timestamp, plain date, then day-first with slashes (single digits allowed).
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "d/M/yyyy")


def _c(col: str | Column) -> Column:
    return F.col(f"`{col}`") if isinstance(col, str) else col


def whole_number(col: str | Column, bits: int = 32) -> Column:
    """Text to a whole number; tokens such as ``NA``, empty text or junk give null."""
    return _c(col).try_cast(IntegerType() if bits == 32 else LongType())


def number(col: str | Column) -> Column:
    """Text to a double; anything unparsable gives null."""
    return _c(col).try_cast(DoubleType())


def money(col: str | Column) -> Column:
    """Money text to a double: keep only digits, ``.`` and ``-`` (so ``$1,234.50``
    reads as 1234.5); null when what is left is empty or not a number."""
    digits = F.regexp_replace(_c(col), r"[^0-9.\-]", "")
    return F.when(digits != "", digits.try_cast(DoubleType()))


def date_text(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a calendar date in ``fmt``; null or unparsable text gives null."""
    return F.try_to_date(_c(col), fmt)


def timestamp_text(col: str | Column, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """Text to a timestamp without zone: the first format that parses wins, and
    text matching none (``TBD``, empty, an impossible date) gives null."""
    c = _c(col)
    parsed = [
        F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
        for fmt in formats
    ]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def boolean_flag(
    col: str | Column,
    truthy: Iterable[str] = TRUE_TOKENS,
    default: bool = False,
) -> Column:
    """Mixed yes/no spellings to a boolean: trimmed, case-insensitive match with
    ``truthy``; every other value, null included, gives ``default``."""
    norm = F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", ""))
    hit = norm.isin([t.lower() for t in truthy])
    return F.when(hit, F.lit(True)).otherwise(F.lit(default))


def unsigned_hash_fraction(text: Column, seed: int | str) -> Column:
    """A repeatable number in [0, 1) from ``seed:text``: the first 8 hex digits of
    its MD5, read as an unsigned integer and divided by 2^32. It depends only on
    the value, never on partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast(LongType()) / F.lit(float(2**32))


def hour_of(ts: str | Column) -> Column:
    """A timestamp without zone truncated to its hour on the wall clock (no
    session time zone involved, so daylight-saving days keep every hour)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def wall_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 on the wall clock of a timestamp without
    zone (whole seconds), independent of the session time zone."""
    t = _c(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * 86400
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (timestamps without zone),
    truncated toward zero; negative when ``end`` is earlier."""
    return ((wall_seconds(end) - wall_seconds(start)) / 60).cast("bigint")
