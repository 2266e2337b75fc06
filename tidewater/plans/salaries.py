"""Salary lines per employee (``staff_salaries``): per-employee summaries,
lines joined to their summary, means per title, and row-wise user functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.operators import batches, similar
from tidewater.plans.tables import load


def _salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staff_salaries")


def summarize_employees(s: DataFrame) -> DataFrame:
    """Per id: smallest first name (with the smallest non-null last name under
    it), smallest designation, salary max, min, 64-bit total and sorted list.
    One native aggregate; the name pair comes from a minimum over a struct."""
    name = F.min(F.struct("FirstName", F.col("LastName").isNull().alias("no_last"), "LastName"))
    agg = s.groupBy("id").agg(
        name.alias("_name"),
        F.min("Designation").alias("designation"),
        F.max("Salary").alias("max_salary"),
        F.min("Salary").alias("min_salary"),
        F.sum(F.col("Salary").cast("bigint")).alias("total_salary"),
        F.sort_array(F.collect_list("Salary")).alias("salaries"),
    )
    return agg.select(
        "id",
        F.col("_name.FirstName").alias("first_name"),
        F.col("_name.LastName").alias("last_name"),
        "designation", "max_salary", "min_salary", "total_salary", "salaries",
    )


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per employee id over ``staff_salaries``."""
    return summarize_employees(_salaries(spark, data_dir))


GROUP_PROFILE_SQL = """
WITH n AS (SELECT id, FirstName, min(LastName) AS ln FROM staff_salaries GROUP BY id, FirstName),
m AS (SELECT id, min(FirstName) AS first_name FROM n GROUP BY id),
f AS (SELECT m.id, m.first_name, n.ln AS last_name FROM m JOIN n ON m.id = n.id AND m.first_name = n.FirstName)
SELECT s.id, f.first_name, f.last_name, min(Designation) AS designation,
       max(Salary) AS max_salary, min(Salary) AS min_salary, CAST(sum(Salary) AS BIGINT) AS total_salary,
       coalesce(list(Salary ORDER BY Salary) FILTER (WHERE Salary IS NOT NULL), []) AS salaries
FROM staff_salaries s JOIN f ON s.id = f.id
GROUP BY s.id, f.first_name, f.last_name
"""


def group_profile_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary as :func:`group_profile` computed by a pandas function per
    employee group (each group is one employee's handful of lines)."""
    schema = (
        "id bigint, first_name string, last_name string, designation string, max_salary int, "
        "min_salary int, total_salary bigint, salaries array<int>"
    )

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf["FirstName"].min()
        last = pdf.loc[pdf["FirstName"] == first, "LastName"].dropna()
        sal = pdf["Salary"].dropna().astype("int64").sort_values().tolist()
        return pd.DataFrame(
            [{
                "id": int(pdf["id"].iloc[0]),
                "first_name": first,
                "last_name": last.min() if len(last) else None,
                "designation": pdf["Designation"].min(),
                "max_salary": max(sal) if sal else None,
                "min_salary": min(sal) if sal else None,
                "total_salary": sum(sal) if sal else None,
                "salaries": sal,
            }]
        )

    return batches.grouped_map(_salaries(spark, data_dir), ["id"], summarize, schema)


def join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary line with its employee's max, min and total salary, computed
    as window aggregates over the id partition (one shuffle, no join back)."""
    w = Window.partitionBy("id")
    return _salaries(spark, data_dir).select(
        "id", "FirstName", "LastName", "Salary",
        F.max("Salary").over(w).alias("max_salary"),
        F.min("Salary").over(w).alias("min_salary"),
        F.sum(F.col("Salary").cast("bigint")).over(w).alias("total_salary"),
    )


JOIN_SUMMARY_SQL = """
SELECT id, FirstName, LastName, Salary,
       max(Salary) OVER (PARTITION BY id) AS max_salary,
       min(Salary) OVER (PARTITION BY id) AS min_salary,
       CAST(sum(Salary) OVER (PARTITION BY id) AS BIGINT) AS total_salary
FROM staff_salaries
"""


def mean_by_designation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and mean salary per job title."""
    return _salaries(spark, data_dir).groupBy("Designation").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("Salary").alias("mean_salary")
    )


MEAN_BY_DESIGNATION_SQL = """
SELECT Designation, CAST(count(*) AS BIGINT) AS n_lines, avg(Salary) AS mean_salary
FROM staff_salaries GROUP BY Designation
"""


def mean_by_designation_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per title through a pandas aggregate function."""
    return _salaries(spark, data_dir).groupBy("Designation").agg(
        udfs.udaf_count(F.col("Designation")).alias("n_lines"),
        udfs.udaf_mean(F.col("Salary")).alias("mean_salary"),
    )


def udf_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefixed surname and squared salary computed by pandas UDFs."""
    s = _salaries(spark, data_dir)
    return s.select(
        "id", "LastName",
        udfs.udf_prefix(F.col("LastName"), "p_").alias("tagged_name"),
        "Salary",
        udfs.udf_square(F.col("Salary")).alias("salary_sq"),
    )


UDF_COLUMNS_SQL = """
SELECT id, LastName, 'p_' || coalesce(LastName, '') AS tagged_name, Salary,
       CAST(Salary AS DOUBLE) * Salary AS salary_sq
FROM staff_salaries
"""


def name_matches(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of employee ids that may be one person entered twice: their full names, in lower
    case, differ by at most ``max_distance`` characters. Of several names of an id the
    nearest count."""
    full = F.lower(F.concat_ws(" ", "FirstName", "LastName"))
    names = _salaries(spark, data_dir).where("LastName is not null and id is not null").select("id", full.alias("name")).distinct()
    close = similar.close_pairs(names.select("name"), names.select("name"), max_distance)
    pairs = (
        close.join(names.select(F.col("id").alias("id_a"), F.col("name").alias("a")), "a")
        .join(names.select(F.col("id").alias("id_b"), F.col("name").alias("b")), "b")
        .where("id_a < id_b")
    )
    best = pairs.groupBy("id_a", "id_b").agg(F.min(F.struct("distance", F.col("a").alias("name_a"), F.col("b").alias("name_b"))).alias("best"))
    return best.select("id_a", "id_b", "best.*")


NAME_MATCHES_SQL = """
WITH n AS (SELECT DISTINCT id, lower(FirstName || ' ' || LastName) AS name FROM staff_salaries WHERE LastName IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance, a.name AS name_a, b.name AS name_b
FROM n a JOIN n b ON a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
QUALIFY row_number() OVER (PARTITION BY a.id, b.id ORDER BY levenshtein(a.name, b.name), a.name, b.name) = 1
"""
