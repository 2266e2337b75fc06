"""Stored tables that are replaced as a whole, version by version.

Parquet cannot be updated in place, so every write of a table lands in a new
numbered folder ``<path>/v000001``, ``v000002``, ... Spark's job commit writes the
``_SUCCESS`` marker last, and readers only pick versions that carry it, so a
reader never sees a half-written table. A job that mutates a table reads the
current version and writes the next one, never the folder it is reading.

With ``format="delta"`` the path is handed to the Delta writer unchanged, since
Delta keeps its own transaction log.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})(?:_([A-Za-z0-9-]+))?$")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    fs, jpath, jvm = _filesystem(spark, path)
    if not fs.exists(jpath):
        return {}
    found = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found[int(m.group(1))] = name
    return found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    fs, jpath, _ = _filesystem(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    fs, jpath, _ = _filesystem(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``."""
    fs, jpath, _ = _filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write has committed, ascending."""
    return sorted(_committed(spark, path))


def current_tag(spark: SparkSession, path: str) -> str | None:
    """The tag committed with the current version of the table, if any."""
    found = _committed(spark, path)
    if not found:
        return None
    m = _VERSION.match(found[max(found)])
    return m.group(2)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, jpath, _ = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        int(m.group(1))
        for m in (_VERSION.match(s.getPath().getName()) for s in fs.listStatus(jpath))
        if m
    )


def table_overwrite(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    tag: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as the next version of the table at ``path``; return its folder.

    The version folder must not exist yet, so two concurrent writers cannot
    interleave: the second one fails instead of mixing files. An optional
    ``tag`` (letters, digits, ``-``) is committed together with the version, as
    part of its folder name; :func:`current_tag` reads it back. ``partition_by``
    lays the version out in folders per value, so filters on those columns skip
    whole folders when the table is read.
    """
    writer = df.write.format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "delta":
        writer.mode("overwrite").save(path)
        return path
    spark = df.sparkSession
    existing = _all_versions(spark, path)
    nxt = (existing[-1] + 1) if existing else 1
    target = f"{path.rstrip('/')}/v{nxt:06d}" + (f"_{tag}" if tag else "")
    writer.mode("errorifexists").save(target)
    return target


def table_scan(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    version: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the current (or a given committed) version of the table at ``path``. A version
    that may hold no rows needs its ``schema``, which can't be read off its files."""
    if format == "delta":
        reader = spark.read.format("delta")
        if version is not None:
            reader = reader.option("versionAsOf", version)
        return reader.load(path)
    found = _committed(spark, path)
    if not found:
        raise FileNotFoundError(f"no committed version of a table at {path}")
    if version is None:
        version = max(found)
    elif version not in found:
        raise FileNotFoundError(f"version {version} of {path} is not committed")
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path.rstrip('/')}/{found[version]}")
