"""Sources and sinks: files, stored versioned tables, JDBC, REST pages and workbooks."""

from tidewater.sources.files import (
    catalog_tables,
    csv_read_back,
    csv_scan,
    csv_scan_typed,
    csv_write,
    inline_table,
    json_scan,
    range_source,
    temp_view,
)
from tidewater.sources.jdbc import column_bounds, jdbc_scan, jdbc_write
from tidewater.sources.rest import fetch_pages, http_enrich
from tidewater.sources.tables import committed_versions, current_tag, table_overwrite, table_scan
from tidewater.sources.workbook import sheet_rows, workbook_scan

__all__ = [
    "catalog_tables",
    "csv_read_back",
    "csv_scan",
    "csv_scan_typed",
    "csv_write",
    "inline_table",
    "json_scan",
    "range_source",
    "temp_view",
    "column_bounds",
    "jdbc_scan",
    "jdbc_write",
    "fetch_pages",
    "http_enrich",
    "committed_versions",
    "current_tag",
    "table_overwrite",
    "table_scan",
    "sheet_rows",
    "workbook_scan",
]
