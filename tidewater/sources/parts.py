"""Stored tables of which a write replaces only some parts, such as days or ranges of ids.

Each write puts the new contents of the parts it touches in a folder of its own, laid out by
Spark's ``partitionBy``. A small table of parts, itself stored version by version (see
:mod:`tidewater.sources.tables`), says which folder holds each part. Its commit makes all
new parts visible at once, so readers see whole versions, earlier ones included, and the
files of untouched parts stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.operators.mutate import table_merge
from tidewater.sources.tables import committed_versions, current_tag, folder_names, table_overwrite, table_scan

PART_TYPES = ("date", "tinyint", "smallint", "int", "bigint")
_LOAD = "_load"
_FOLDERS = f"folder string, {_LOAD} string"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def _root(path: str) -> str:
    return f"{path.rstrip('/')}/_parts"


def _folders(spark: SparkSession, path: str, version: int | None = None) -> dict[str, str]:
    rows = table_scan(spark, _root(path), version=version, schema=StructType.fromDDL(_FOLDERS)).collect()
    return {r["folder"]: r[_LOAD] for r in rows}


def _folder_name(part: str, value) -> str:
    return f"{part}={_NULL if value is None else value}"


def part_versions(spark: SparkSession, path: str) -> list[int]:
    """The committed versions of the table, ascending."""
    return committed_versions(spark, _root(path))


def part_tag(spark: SparkSession, path: str) -> str | None:
    """The tag committed with the current version, if any."""
    return current_tag(spark, _root(path))


def part_values(df: DataFrame, part: str) -> list:
    """The parts that ``df`` has rows for: as many values as a write of it makes folders."""
    return [r[0] for r in df.select(part).distinct().collect()]


def replace_parts(df: DataFrame, path: str, part: str, replaced: Sequence = (), tag: str | None = None) -> None:
    """Store ``df`` as the new contents of the parts that its rows belong to. Parts listed in
    ``replaced`` become empty if ``df`` has no row for them. ``part`` is a date or whole
    number column; null is a part too. The first write makes the table."""
    kind = dict(df.dtypes)[part]
    if kind not in PART_TYPES:
        raise ValueError(f"parts must be dates or whole numbers, but {part} is {kind}")
    spark = df.sparkSession
    folders = _folders(spark, path) if part_versions(spark, path) else {}
    load = uuid.uuid4().hex[:12]
    location = f"{path.rstrip('/')}/{_LOAD}={load}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(location)
    for value in replaced:
        folders.pop(_folder_name(part, value), None)
    folders |= dict.fromkeys((name for name in folder_names(spark, location) if name.startswith(f"{part}=")), load)
    table_overwrite(spark.createDataFrame(list(folders.items()), _FOLDERS).coalesce(1), _root(path), tag=tag)


def scan_parts(
    spark: SparkSession, path: str, schema: StructType, version: int | None = None, part: str | None = None, only: Sequence | None = None
) -> DataFrame:
    """Read the current (or a given) version of the table; with ``part`` and ``only``, just
    the parts listed."""
    folders = _folders(spark, path, version)
    if only is not None:
        wanted = {_folder_name(part, value) for value in only}
        folders = {name: load for name, load in folders.items() if name in wanted}
    if not folders:
        return spark.createDataFrame([], schema)
    root = path.rstrip("/")
    reader = spark.read.schema(StructType([*schema.fields]).add(_LOAD, "string")).option("basePath", root)
    return reader.parquet(*[f"{root}/{_LOAD}={load}/{name}" for name, load in folders.items()]).select(*schema.names)


def merge_parts(source: DataFrame, path: str, keys: Sequence[str], part: str, part_of: Column, check_source: bool | str = True) -> None:
    """Upsert ``source`` by ``keys`` into the table at ``path`` (see
    :func:`tidewater.operators.mutate.table_merge`), reading and rewriting only the parts
    that it has rows for. ``part_of`` gives a row's part from its keys."""
    source = source.withColumn(part, part_of)
    touched = part_values(source, part)
    current = scan_parts(source.sparkSession, path, source.schema, part=part, only=touched)
    replace_parts(table_merge(current, source, keys, check_source), path, part, touched)
