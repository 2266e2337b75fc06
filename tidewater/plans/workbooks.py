"""Stock lists kept as spreadsheet workbooks (``workbooks``: file name and content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.plans.tables import load
from tidewater.session import table_location
from tidewater.sources.tables import table_overwrite, table_scan
from tidewater.sources.workbook import workbook_rows
from tidewater.sources.workbook_format import register

SHEET = "Sheet1"
SHEET_SCHEMA = "Col1 string, Col2 double, Remark string"


def sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of every workbook's Sheet1, with their file and row number. The stored table
    ``workbook_rows`` also lists the workbooks that are unreadable or lack the sheet."""
    path = table_location(spark, "workbook_rows", data_dir)
    files = load(spark, data_dir, "workbooks")
    table_overwrite(workbook_rows(files, "file_name", "content", SHEET, StructType.fromDDL(SHEET_SCHEMA)), path)
    return table_scan(spark, path).where("problem is null").drop("problem")


def stock_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of Sheet1 of all workbook files at ``path`` (a file, folder or pattern), read
    through the ``workbook`` format. Files that can't be read have one row with the reason
    under ``problem``."""
    register(spark)
    columns = f"source_file string, sheet_row int, problem string, {SHEET_SCHEMA}"
    return spark.read.format("workbook").schema(columns).option("sheet", SHEET).load(path)
