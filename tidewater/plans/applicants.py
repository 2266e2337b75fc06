"""Jobs over the stored applicant table (``credit_applicants``): update, delete
and merge into new versions, id gaps, and a batch-wise filter.

Each mutation job starts a table of its own under the work folder, stores the
input as its first version and writes every later step as a new version, so a
step always reads the previous stored version. Tables are stored by ranges of ids, and a
step rewrites only the ranges that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators import batches, dates, mutate
from tidewater.plans.tables import load
from tidewater.session import run_location
from tidewater.sources.parts import merge_parts, part_values, replace_parts, scan_parts

ID = "CustomerID"
BLOCK = "id_block"
IDS_PER_BLOCK = 1_000_000


def even_id():
    """Condition: the applicant id is even (null when the id is null)."""
    return F.col(ID) % 2 == 0


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "credit_applicants")


def id_block():
    """The part of the stored table that an applicant belongs to: a range of ids."""
    return F.floor(F.col(ID) / IDS_PER_BLOCK).cast("bigint")


def read_version(spark: SparkSession, path: str, like: DataFrame, version: int | None = None) -> DataFrame:
    """The applicants in the current or a given version of the table at ``path``."""
    schema = StructType([*like.schema.fields]).add(BLOCK, "long")
    return scan_parts(spark, path, schema, version).drop(BLOCK)


def store(df: DataFrame, path: str, replaced: Sequence = ()) -> None:
    """Store ``df`` by ranges of ids, in place of those ranges and of those in ``replaced``."""
    replace_parts(df.withColumn(BLOCK, id_block()), path, BLOCK, replaced)


def _stored(spark: SparkSession, data_dir: str, name: str) -> str:
    path = run_location(spark, name)
    store(_applicants(spark, data_dir), path)
    return path


def raise_even_income(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Store the next version of the table at ``path`` with Income + 100 on even ids."""
    store(mutate.table_update(read_version(spark, path, like), even_id(), {"Income": F.col("Income") + 100}), path)
    return read_version(spark, path, like)


def delete_even(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Store the next version of the table at ``path`` without even ids."""
    current = read_version(spark, path, like)
    store(mutate.table_delete(current, even_id()), path, part_values(current.withColumn(BLOCK, id_block()), BLOCK))
    return read_version(spark, path, like)


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 100 to the income of applicants with an even id, as a new table version."""
    return raise_even_income(spark, _stored(spark, data_dir, "applicants_update"), _applicants(spark, data_dir))


TABLE_UPDATE_SQL = """
SELECT CustomerID, Age,
       CASE WHEN CustomerID % 2 = 0 THEN Income + 100 ELSE Income END AS Income,
       YearsEmployed, NumDefaultAccounts, DebtToIncomeRatio, EmploymentStatus, CreditScore, DefaultRisk
FROM credit_applicants
"""


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete applicants with an even id, as a new table version."""
    return delete_even(spark, _stored(spark, data_dir, "applicants_delete"), _applicants(spark, data_dir))


TABLE_DELETE_SQL = """
SELECT * FROM credit_applicants WHERE CustomerID IS NULL OR CustomerID % 2 <> 0
"""


def _raised_even(df: DataFrame) -> DataFrame:
    return df.where(even_id()).withColumn("Income", F.col("Income") + 100)


def _stored_merge(spark: SparkSession, data_dir: str) -> str:
    src = _applicants(spark, data_dir)
    path = run_location(spark, "applicants_merge")
    store(src.where(F.col(ID).isNull() | (F.col(ID) % 3 != 0)), path)
    merge_parts(mutate.last_per_key(_raised_even(src), [ID]), path, [ID], BLOCK, id_block())
    return path


def table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed applicants (even ids, income + 100) into the table of applicants whose
    id is null or not a multiple of three. Of changed applicants that share an id, the last
    in order of all columns counts. Only the ranges of ids that change are rewritten."""
    return read_version(spark, _stored_merge(spark, data_dir), _applicants(spark, data_dir))


TABLE_MERGE_SQL = """
WITH t AS (SELECT * FROM credit_applicants WHERE CustomerID IS NULL OR CustomerID % 3 <> 0),
s AS (SELECT CustomerID, Age, Income + 100 AS Income, YearsEmployed, NumDefaultAccounts,
             DebtToIncomeRatio, EmploymentStatus, CreditScore, DefaultRisk
      FROM credit_applicants WHERE CustomerID % 2 = 0
      QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY
          Age DESC NULLS LAST, Income DESC NULLS LAST, YearsEmployed DESC NULLS LAST, NumDefaultAccounts DESC NULLS LAST,
          DebtToIncomeRatio DESC NULLS LAST, EmploymentStatus DESC NULLS LAST, CreditScore DESC NULLS LAST,
          DefaultRisk DESC NULLS LAST) = 1)
SELECT t.* FROM t WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM s)
UNION ALL SELECT s.* FROM t JOIN s USING (CustomerID)
UNION ALL SELECT s.* FROM s WHERE CustomerID NOT IN (SELECT CustomerID FROM t WHERE CustomerID IS NOT NULL)
"""


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the merge removed from the stored table and rows that it added, with the
    number of copies; rows it left alone cancel out."""
    path, like = _stored_merge(spark, data_dir), _applicants(spark, data_dir)
    return mutate.version_changes(read_version(spark, path, like, 1), read_version(spark, path, like, 2))


VERSION_CHANGES_SQL = f"""
WITH earlier AS (SELECT * FROM credit_applicants WHERE CustomerID IS NULL OR CustomerID % 3 <> 0),
later AS ({TABLE_MERGE_SQL}),
u AS (SELECT 1 AS d, * FROM later UNION ALL SELECT -1 AS d, * FROM earlier)
SELECT CASE WHEN sum(d) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(d)) AS BIGINT) AS copies, * EXCLUDE (d)
FROM u GROUP BY ALL HAVING sum(d) <> 0
"""


def table_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update, delete, then merge the original changed rows back, each step stored
    as a new version read by the next; return the final version. Changed applicants that
    share an id all come back, since the table then has none with that id."""
    like = _applicants(spark, data_dir)
    path = _stored(spark, data_dir, "applicants_sequence")
    raise_even_income(spark, path, like)
    delete_even(spark, path, like)
    merge_parts(_raised_even(like), path, [ID], BLOCK, id_block(), check_source="matched")
    return read_version(spark, path, like)


TABLE_SEQUENCE_SQL = TABLE_UPDATE_SQL


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of ids absent between the smallest and largest applicant id."""
    return dates.integer_gaps(_applicants(spark, data_dir), ID)


ID_GAPS_SQL = """
WITH i AS (SELECT DISTINCT CustomerID AS v FROM credit_applicants WHERE CustomerID IS NOT NULL),
n AS (SELECT v, lead(v) OVER (ORDER BY v) AS nxt FROM i)
SELECT v + 1 AS gap_from, nxt - 1 AS gap_to, nxt - v - 1 AS gap_size FROM n WHERE nxt - v > 1
"""


def age_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants over thirty, filtered by a function over whole Arrow batches."""
    return batches.map_arrow_batches(_applicants(spark, data_dir), batches.arrow_filter("Age", ">", 30))


AGE_BATCHES_SQL = "SELECT * FROM credit_applicants WHERE Age > 30"


def jdbc_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str = "credit_applicants",
    properties: dict[str, str] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Overwrite ``table`` in the database at ``url`` with the applicants, then
    read it back in ``partitions`` parallel range queries over CustomerID
    (rows with a null id are read by the first range)."""
    from tidewater.sources.jdbc import column_bounds, jdbc_scan, jdbc_write

    src = _applicants(spark, data_dir)
    jdbc_write(src, url, table, mode="overwrite", properties=properties, text_type="VARCHAR(256)")
    lo, hi = column_bounds(src, ID)
    if lo is None:
        return jdbc_scan(spark, url, table, properties=properties)
    return jdbc_scan(spark, url, table, ID, int(lo), int(hi), partitions, properties).select(*src.columns)
