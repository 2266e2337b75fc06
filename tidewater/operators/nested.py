"""Nested JSON: typed extraction from text without a declared schema (Variant),
objects of paged API bodies, and JSON request bodies built from columns.

Variant keeps keys that differ only by case apart (``capacity`` and
``Capacity``), which a struct schema resolved case-insensitively cannot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MARK = "end of text"
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def parse_json(col: str | Column) -> Column:
    """JSON text to a Variant; null for null or malformed text.

    The parser ignores whatever follows a first value. Read as the first of two elements,
    the second a known mark, the text must be one whole value.
    """
    text = F.col(col) if isinstance(col, str) else col
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]'))), "$", "array<variant>")
    marked = (F.size(both) == 2) & (F.try_variant_get(F.try_element_at(both, F.lit(2)), "$", "string") == _MARK)
    return F.when(marked, F.try_element_at(both, F.lit(1)))


def quote_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string of the same spelling; parsing and
    writing JSON would otherwise respell ``14.10`` and ``1e2``."""
    before = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.regexp_replace(text, before + r"(-?[0-9][0-9.eE+-]*)", '$1"$2"')


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse objects that repeat a key, as JSON allows; the last wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def kind(v: Column) -> Column:
    """The JSON kind of a Variant value: OBJECT, ARRAY, STRING, BIGINT, ...,
    VOID for JSON null; null when the value is missing."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def at(v: Column, *keys: str) -> Column:
    """The Variant at a key path (null when any level is missing or not an object)."""
    return F.try_variant_get(v, _path(*keys), "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "OBJECT", F.lit(False))


def text_at(v: Column, *keys: str) -> Column:
    """The string at a key path; null when missing, null or not a string."""
    x = at(v, *keys)
    return F.when(kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def int_at(v: Column, *keys: str) -> Column:
    """The integer at a key path; null when missing, null, not an integer or too
    large for 32 bits."""
    x = at(v, *keys)
    return F.when(kind(x).isin(list(INTEGER_KINDS)), F.try_variant_get(x, "$", "int"))


def long_at(v: Column, *keys: str) -> Column:
    """As :func:`int_at`, up to 64 bits."""
    x = at(v, *keys)
    return F.when(kind(x).isin(list(INTEGER_KINDS)), F.try_variant_get(x, "$", "bigint"))


def number_at(v: Column, *keys: str) -> Column:
    """A double from a number, or from text that reads as a number; else null."""
    x = at(v, *keys)
    k = kind(x)
    as_text = F.when(k == "STRING", F.try_variant_get(x, "$", "string")).try_cast("double")
    as_num = F.when(k.isin(*INTEGER_KINDS, "DECIMAL", "DOUBLE", "FLOAT"), F.try_variant_get(x, "$", "double"))
    return F.coalesce(as_num, as_text)


def scalar_text_at(v: Column, *keys: str) -> Column:
    """Text of a scalar at a key path as written: strings as they are, numbers
    and booleans in their JSON spelling; null when missing or JSON null."""
    x = at(v, *keys)
    k = kind(x)
    return F.when(k == "STRING", F.try_variant_get(x, "$", "string")).when(
        k.isNotNull() & ~k.isin("VOID", "OBJECT", "ARRAY"), F.to_json(x)
    )


def body_objects(v: Column, field: str = "objects") -> Column:
    """The array of objects in a page body: the body itself when it is an array,
    else the array under ``field``; an object without it has none."""
    top = F.try_variant_get(v, "$", "array<variant>")
    nested = F.try_variant_get(v, _path(field), "array<variant>")
    return F.when(kind(v) == "ARRAY", top).when(
        kind(v) == "OBJECT", F.coalesce(nested, F.array().cast("array<variant>"))
    )


def json_payload(fields: Mapping[str, Column], nested: Mapping[str, Mapping[str, Column]] | None = None) -> Column:
    """JSON object text from columns; ``nested`` adds sub-objects by name."""
    parts = [c.alias(k) for k, c in fields.items()]
    for name, sub in (nested or {}).items():
        parts.append(F.struct(*[c.alias(k) for k, c in sub.items()]).alias(name))
    return F.to_json(F.struct(*parts))


def parse_json_struct(col: str | Column, schema, strict: bool = False) -> Column:
    """JSON text to a struct under ``schema``. Malformed text gives a struct of
    nulls, or fails the job with ``strict``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "FAILFAST" if strict else "PERMISSIVE"})
