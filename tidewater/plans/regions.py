"""Yearly results per sales territory (``region_results``): pivots to one column
per year, unpivots to metric rows and re-pivots on metric-and-year labels.
``Region`` is compared exactly as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import reshape
from tidewater.plans.tables import load

YEARS = list(range(2019, 2026))
MEASURES = ["Sales", "Profit"]


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "region_results")


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per territory, one column per year, null without rows."""
    return reshape.pivot_sum(_results(spark, data_dir), ["Region"], "Year", "Sales", YEARS)


def _year_cols(measure: str, zero: bool) -> str:
    agg = "coalesce(sum({m}) FILTER (WHERE Year = {y}), 0)" if zero else "sum({m}) FILTER (WHERE Year = {y})"
    return ", ".join(
        f"CAST({agg.format(m=measure, y=y)} AS BIGINT) AS {measure}_{y}" for y in YEARS
    )


PIVOT_SUM_SQL = f"SELECT Region, {_year_cols('Sales', False)} FROM region_results GROUP BY Region"


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per territory side by side per year; empty cells 0."""
    return reshape.pivot_measures(_results(spark, data_dir), ["Region"], "Year", MEASURES, YEARS, fill=0)


PIVOT_MEASURES_SQL = (
    f"SELECT Region, {_year_cols('Sales', True)}, {_year_cols('Profit', True)} "
    "FROM region_results GROUP BY Region"
)


def unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and Profit as (metric, value) rows, nulls kept."""
    return reshape.unpivot_measures(
        _results(spark, data_dir).select("Region", "Year", *MEASURES), ["Region", "Year"], MEASURES
    )


UNPIVOT_SQL = """
SELECT Region, Year, 'Sales' AS metric, Sales AS value FROM region_results
UNION ALL SELECT Region, Year, 'Profit' AS metric, Profit AS value FROM region_results
"""


def repivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot, then pivot on ``<metric>_<year>`` labels; empty cells stay null."""
    return reshape.repivot(_results(spark, data_dir), ["Region"], "Year", MEASURES, YEARS)


REPIVOT_SQL = (
    f"SELECT Region, {_year_cols('Profit', False)}, {_year_cols('Sales', False)} "
    "FROM region_results GROUP BY Region"
)
