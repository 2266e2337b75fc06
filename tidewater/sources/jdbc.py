"""Relational databases over JDBC: overwrite a table and read it back in parallel
by ranges of a numeric column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    text_type: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to ``table``. ``text_type`` (for example ``VARCHAR(4000)``)
    overrides the database type used for text columns when the dialect's
    default is unsuitable. Each partition writes over its own connection."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    if text_type:
        types = ", ".join(
            f"{f.name} {text_type}" for f in df.schema.fields if isinstance(f.dataType, StringType)
        )
        if types:
            writer = writer.option("createTableColumnTypes", types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run in parallel. Rows whose column is null
    are read by the first range, so none is lost."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", max(upper, lower + 1))
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def column_bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column`` (for partitioned reads)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]
