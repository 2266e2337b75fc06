"""Workbook files as a Spark data source of their own.

After :func:`register`, one sheet of many files is read like any other format::

    spark.read.format("workbook").schema("Col1 string, Col2 double").option("sheet", "Sheet1").load("/stock/*.xlsx")

The schema must be declared: its columns are found by their headers. Three names are filled
by the source itself where they are declared: ``source_file``, ``sheet_row`` (the row's
number) and ``problem``. A file that can't be opened or lacks the sheet gives one row that
says so under ``problem``; without that column it is an error that names the file.

Options: ``sheet`` (default ``Sheet1``) and ``groupBytes``, the amount of file data per
partition (default 32 MB). Paths may lie on any file system that Arrow opens on the driver
and the executors.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import posixpath
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.sources.workbook import read_sheet

GROUP_BYTES = 32 << 20
OWN_COLUMNS = ("source_file", "sheet_row", "problem")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def matching_files(path: str) -> list[tuple[str, int]]:
    """Files at ``path`` with their sizes: one file, all of a folder, or those whose names
    match a pattern in the last part of the path."""
    system, name = _open(path)
    folder, pattern = posixpath.split(name.rstrip("/"))
    if not any(c in pattern for c in "*?["):
        info = system.get_file_info(name)
        if info.type == fs.FileType.File:
            return [(name, info.size)]
        folder, pattern = name, "*"
    found = system.get_file_info(fs.FileSelector(folder))
    return sorted((f.path, f.size) for f in found if f.type == fs.FileType.File and fnmatch.fnmatchcase(f.base_name, pattern))


def converter(kind: T.DataType) -> Callable[[str], object]:
    """How cell text becomes a value of ``kind``."""
    if isinstance(kind, T.StringType):
        return str
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return float
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        bits = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}[type(kind)]

        def whole(text: str) -> int:
            number = Decimal(text)
            if number != int(number) or not -(1 << bits - 1) <= number < 1 << bits - 1:
                raise ValueError(text)
            return int(number)

        return whole
    if isinstance(kind, T.BooleanType):
        return {"true": True, "false": False}.__getitem__
    if isinstance(kind, T.DateType):
        return dt.date.fromisoformat
    raise ValueError(f"a workbook column can't be read as {kind.simpleString()}")


def _value(convert: Callable[[str], object], text: str | None):
    try:
        return None if text is None else convert(text)
    except (ValueError, KeyError, InvalidOperation, OverflowError):
        return None


class FileGroup(InputPartition):
    def __init__(self, files: list[str]) -> None:
        self.files = files


class WorkbookReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]) -> None:
        self.schema = schema
        self.path = options["path"]
        self.sheet = options.get("sheet", "Sheet1")
        self.group_bytes = int(options.get("groupbytes", GROUP_BYTES))
        self.columns = [f.name for f in schema.fields if f.name not in OWN_COLUMNS]
        self.converters = [converter(f.dataType) for f in schema.fields if f.name not in OWN_COLUMNS]

    def partitions(self) -> list[FileGroup]:
        groups, size = [[]], 0
        for name, n_bytes in matching_files(self.path):
            if groups[-1] and size + n_bytes > self.group_bytes:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += n_bytes
        return [FileGroup(files) for files in groups]

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        system, _ = _open(self.path)
        for name in partition.files:
            with system.open_input_file(name) as file:
                problem, rows = read_sheet(file.read(), self.sheet, self.columns)
            if problem and "problem" not in self.schema.names:
                raise ValueError(f"{name}: {problem}")
            for number, *texts in rows if not problem else [(None, *[None] * len(self.columns))]:
                cells = dict(zip(self.columns, map(_value, self.converters, texts)))
                cells |= {"source_file": name, "sheet_row": number, "problem": problem}
                yield tuple(cells[column] for column in self.schema.names)


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> T.StructType:
        raise ValueError("declare the columns to read from workbooks with .schema(...)")

    def reader(self, schema: T.StructType) -> WorkbookReader:
        return WorkbookReader(schema, {k.lower(): v for k, v in self.options.items()})


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("workbook")`` available in this session."""
    spark.dataSource.register(WorkbookSource)
