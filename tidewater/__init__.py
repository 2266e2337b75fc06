"""tidewater: composable PySpark jobs for turning raw tables into clean data,
reports and predictions.

The library is a set of plain functions over Spark DataFrames:

* ``tidewater.sources``   -- file, table, JDBC, REST and workbook ingest and sinks
* ``tidewater.operators`` -- cleaning, profiling, joins, reshaping, date gaps,
  table mutation, nested JSON, batch functions and classification
* ``tidewater.functions`` -- column expressions (text parsing, hashing, UDFs, UDTFs)
* ``tidewater.streaming`` -- incremental jobs over folders that keep receiving files
* ``tidewater.plans``     -- ready-made jobs that bind the operators to named tables

Every function returns a lazy DataFrame unless it is a sink, a model fit or an
evaluator; Catalyst plans the work.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions and classes to Python workers by value, so
    UDFs, table functions and batch maps run even where workers cannot import
    the package (a driver started from another folder, a cluster without it)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
