"""Pivots, table mutation and versioned storage on small inline tables."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import mutate, reshape
from tidewater.sources.tables import committed_versions, current_tag, table_overwrite, table_scan


@pytest.fixture
def results(spark):
    """Two lines for one cell, a loss, a year missing for one territory and a territory
    without a name."""
    rows = [("Fjord", 2021, 40, -7), ("Fjord", 2021, 2, 1), ("Fjord", 2023, 15, 0), ("Heath", 2022, 8, None), (None, 2023, 1, 1)]
    return spark.createDataFrame(rows, "Region string, Year long, Sales long, Profit long")


def test_pivot_measures_adds_up_and_fills_with_zero(results):
    out = reshape.pivot_measures(results, ["Region"], "Year", ["Sales", "Profit"], [2021, 2022, 2023])
    assert out.columns == ["Region", *[f"{m}_{y}" for m in ("Sales", "Profit") for y in (2021, 2022, 2023)]]
    got = {r["Region"]: tuple(r)[1:] for r in out.collect()}
    assert got == {"Fjord": (42, 0, 15, -6, 0, 0), "Heath": (0, 8, 0, 0, 0, 0), None: (0, 0, 1, 0, 0, 1)}


def test_repivot_sorts_labels_and_keeps_nulls(results):
    out = reshape.repivot(results, ["Region"], "Year", ["Sales", "Profit"], [2022, 2023])
    assert out.columns == ["Region", "Profit_2022", "Profit_2023", "Sales_2022", "Sales_2023"]
    got = {r["Region"]: tuple(r)[1:] for r in out.collect()}
    assert got == {"Fjord": (None, 0, None, 15), "Heath": (None, None, 8, None), None: (None, 1, None, 1)}


def test_unpivot_keeps_null_values(results):
    long = reshape.unpivot_measures(results, ["Region", "Year"], ["Sales", "Profit"])
    assert long.count() == 10
    assert long.where(F.col("value").isNull()).count() == 1


def test_stock_that_is_counted_sold_out_and_restocked(spark):
    stock = spark.createDataFrame([("nut", 4), ("bolt", 0), ("cog", None), (None, 9)], "part string, n int")
    counted = mutate.table_update(stock, "n > 3", {"n": "n * 10", "part": F.upper("part")})
    assert {tuple(r) for r in counted.collect()} == {("NUT", 40), ("bolt", 0), ("cog", None), (None, 90)}
    left = mutate.table_delete(counted, F.col("n") < 50)
    assert {tuple(r) for r in left.collect()} == {("cog", None), (None, 90)}
    restocked = mutate.table_merge(left, spark.createDataFrame([("cog", 7), ("bolt", 5)], stock.schema), ["part"])
    assert {tuple(r) for r in restocked.collect()} == {("cog", 7), ("bolt", 5), (None, 90)}


def test_update_assignments_see_the_old_row(spark):
    df = spark.createDataFrame([(1, 10, 20), (None, 1, 2)], "k long, a long, b long")
    out = mutate.table_update(df, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")})
    got = sorted((r["k"] or 0, r["a"], r["b"]) for r in out.collect())
    assert got == [(0, 1, 2), (1, 20, 10)]


def test_merge_null_keys_never_match_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k long, v string")
    once = mutate.table_merge(target, source, ["k"])
    expect = sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], key=str)
    assert sorted([tuple(r) for r in once.collect()], key=str) == expect
    # a source row with a null key never matches, so only keyed rows are idempotent
    keyed = source.where("k IS NOT NULL")
    again = mutate.table_merge(mutate.table_merge(target, keyed, ["k"]), keyed, ["k"])
    assert sorted([tuple(r) for r in again.collect()], key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "n")], key=str)


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string")
    with pytest.raises(mutate.DuplicateSourceKey):
        mutate.table_merge(target, source, ["k"])


def test_versioned_table_reads_latest_committed(spark, tmp_path):
    path = str(tmp_path / "t")
    table_overwrite(spark.range(3), path)
    table_overwrite(spark.range(5), path, tag="b000000000002")
    assert committed_versions(spark, path) == [1, 2]
    assert table_scan(spark, path).count() == 5
    assert table_scan(spark, path, version=1).count() == 3
    assert current_tag(spark, path) == "b000000000002"
    # an uncommitted folder (no _SUCCESS marker) is never read
    (tmp_path / "t" / "v000003").mkdir()
    assert table_scan(spark, path).count() == 5


def test_partitioned_version_prunes_folders(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.range(100).withColumn("month", (F.col("id") % 12 + 1).cast("int"))
    table_overwrite(df, path, partition_by=["month"])
    q = table_scan(spark, path).where("month = 3")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month" in plan
    assert sorted(r["id"] for r in q.collect()) == list(range(2, 100, 12))
