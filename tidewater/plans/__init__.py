"""Ready-made jobs over named tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and composes the
library's operators. Where SQL can state a job's result, the module also holds
that SQL as a constant named for what it computes; the tests run it in DuckDB
over the same tables and compare.
"""
