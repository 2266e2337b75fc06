"""Spreadsheet workbooks (.xlsx) read inside Spark tasks.

Workbooks are loaded with the ``binaryFile`` source, so each file is one row
and files are spread over tasks; ``mapInPandas`` then reads the named sheet's
cell values with ``zipfile`` and ``xml.etree``: shared and inline strings,
numbers and booleans (formulas give their cached value). Styles are ignored.
The first row of the sheet is the header; cells come back as text and are cast
to the requested schema with ``try_cast``, so a bad cell is null.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> dict[int, list[str | None]] | None:
    """Cell values of ``sheet`` as text by row number (missing cells are None, rows without
    cells are left out); None where the workbook has no such sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in book.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return None
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['rel']}}}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        ws = ET.fromstring(z.read(target))
    rows: dict[int, list[str | None]] = {}
    number = 0
    for row in ws.iter(f"{{{_NS['m']}}}row"):
        number = int(row.get("r") or number + 1)
        values: dict[int, str | None] = {}
        for i, c in enumerate(row.iter(f"{{{_NS['m']}}}c")):
            ref = c.get("r")
            col = _column_index(_REF.match(ref).group(1)) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                values[col] = _text(is_) if is_ is not None else None
            elif v is None:
                values[col] = None
            elif kind == "s":
                values[col] = shared[int(v.text)]
            elif kind == "b":
                values[col] = "true" if v.text == "1" else "false"
            else:
                values[col] = v.text
        if values:
            rows[number] = [values.get(i) for i in range(max(values) + 1)]
    return rows


def read_sheet(content: bytes, sheet: str, columns: list[str]) -> tuple[str | None, list[tuple]]:
    """What is wrong with a workbook, if anything, and the rows of ``sheet`` as text: the
    row's number and its cells under the headers ``columns``."""
    try:
        rows = sheet_rows(content, sheet)
    except (zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError) as e:
        return f"unreadable: {type(e).__name__}", []
    if rows is None:
        return "no such sheet", []
    header = [(h or "").strip() for h in rows.pop(min(rows))] if rows else []
    where = [header.index(c) if c in header else None for c in columns]
    return None, [(number, *[row[i] if i is not None and i < len(row) else None for i in where]) for number, row in rows.items()]


def workbook_rows(files: DataFrame, name_col: str, content_col: str, sheet: str, schema: StructType) -> DataFrame:
    """Rows of worksheet ``sheet`` of every workbook in ``files``: ``source_file``, the row's
    number ``sheet_row``, ``problem`` and the columns of ``schema``, found by header. A workbook
    that can't be opened or lacks the sheet gives one row that says so under ``problem``."""
    names = [f.name for f in schema.fields]
    fixed = ["source_file", "sheet_row", "problem"]
    text_schema = ", ".join(["source_file string, sheet_row int, problem string", *[f"`{n}` string" for n in names]])

    def table(name: str, content: bytes) -> pd.DataFrame:
        problem, rows = read_sheet(bytes(content), sheet, names)
        if problem:
            return pd.DataFrame([(name, None, problem, *[None] * len(names))], columns=[*fixed, *names])
        cells = [(name, number, None, *texts) for number, *texts in rows]
        return pd.DataFrame(cells, columns=[*fixed, *names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["name"], pdf["content"]):
                yield table(name, content)

    source = files.select(F.col(name_col).alias("name"), F.col(content_col).alias("content"))
    return source.mapInPandas(parse, text_schema).select(
        *fixed,
        *[
            (F.col(f"`{f.name}`") if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`").try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ],
    )


def workbook_scan(spark: SparkSession, path_glob: str, sheet: str, schema: StructType) -> DataFrame:
    """:func:`workbook_rows` of every workbook file that matches ``path_glob``."""
    return workbook_rows(spark.read.format("binaryFile").load(path_glob), "path", "content", sheet, schema)
