"""File sources and sinks: headed CSV, nested JSON, in-memory rows and ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType


def _all_text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def csv_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a headed CSV folder or file with every column as text.

    Passing ``columns`` (the header names) avoids the extra job Spark runs to
    read the header; values are never trimmed or re-typed.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if columns is not None:
        reader = reader.schema(_all_text_schema(columns)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    na_tokens: Iterable[str] = ("NA", ""),
) -> DataFrame:
    """Read a headed CSV into ``schema``: values equal to any ``na_tokens`` and
    values that do not convert to the column's type become null. Whole numbers are an
    optional minus sign and digits, nothing else.

    The file is read as text first, so a bad value in one cell nulls that cell
    instead of failing or dropping the whole row.
    """
    raw = csv_scan(spark, path, [f.name for f in schema.fields])
    tokens = list(na_tokens)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cleaned = F.when(c.isin(tokens), F.lit(None)).otherwise(c) if tokens else c
        if isinstance(f.dataType, IntegralType):
            cleaned = F.when(cleaned.rlike(r"\A-?[0-9]+\z"), cleaned)
        cols.append(
            (cleaned if isinstance(f.dataType, StringType) else cleaned.try_cast(f.dataType)).alias(f.name)
        )
    return raw.select(*cols)


def csv_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV files that read back unchanged with
    :func:`csv_scan`: nulls are written as empty fields and empty text as
    ``""``, quotes are doubled, white space and line breaks are kept."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


# Stand-in that quoted empty fields read as, so they stay apart from nulls
# (written as empty unquoted fields) and turn back into empty text.
_EMPTY_MARK = "\u0001\u0002"


def csv_read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`csv_write` under an explicit schema; nulls and
    empty text come back as they were written."""
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            (F.when(col_ref(f.name) == _EMPTY_MARK, F.lit("")).otherwise(col_ref(f.name)) if isinstance(f.dataType, StringType) else col_ref(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def json_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines under a declared (possibly nested) schema; no inference pass."""
    return spark.read.schema(schema).json(path)


def inline_table(spark: SparkSession, data, schema: StructType | str | None = None) -> DataFrame:
    """Lift tuples, dicts or a pandas frame into a DataFrame (small lookup data)."""
    return spark.createDataFrame(data, schema=schema)


def range_source(spark: SparkSession, start: int, end: int, step: int = 1) -> DataFrame:
    """Half-open integer sequence ``[start, end)`` as column ``id``."""
    return spark.range(start, end, step)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def col_ref(name: str) -> Column:
    """Column reference that tolerates spaces and dots in the name."""
    return F.col(f"`{name}`")


def catalog_tables(spark: SparkSession) -> DataFrame:
    """Tables and views the session can see: name, database, whether temporary."""
    rows = [(t.name, t.database, bool(t.isTemporary)) for t in spark.catalog.listTables()]
    return spark.createDataFrame(rows, "name string, database string, is_temporary boolean")
