"""Tables of which a write replaces only some parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import mutate
from tidewater.sources.parts import merge_parts, part_versions, replace_parts, scan_parts

SCHEMA = "id long, v string"


def files(df):
    return set(df.inputFiles())


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    path, block = str(tmp_path / "t"), F.floor(F.col("id") / 10).cast("int")
    rows = [(i, "old") for i in range(100)] + [(None, "none")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("block", block)
    replace_parts(df, path, "block")
    first = scan_parts(spark, path, df.schema)
    before = files(first)
    merge_parts(spark.createDataFrame([(25, "new"), (26, "new"), (205, "new")], SCHEMA), path, ["id"], "block", block)
    second = scan_parts(spark, path, df.schema)
    after = files(second)
    # 10 ranges and the rows without an id: one range is rewritten and one is new
    assert len(before) == 11 and len(after) == 12 and len(before - after) == 1
    want = {i: "old" for i in range(100)} | {None: "none", 25: "new", 26: "new", 205: "new"}
    assert {r["id"]: r["v"] for r in second.collect()} == want and second.count() == len(want)
    # the earlier version is still whole
    assert part_versions(spark, path) == [1, 2]
    assert sorted(scan_parts(spark, path, df.schema, version=1).select("id", "v").collect(), key=str) == sorted(
        df.select("id", "v").collect(), key=str)


def test_parts_can_become_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (3, None)], "id long, day date")
    replace_parts(df, path, "day")
    replace_parts(df.where("id > 5"), path, "day", [dt.date(2024, 1, 2), None])
    assert [r["id"] for r in scan_parts(spark, path, df.schema).collect()] == [1]
    replace_parts(df.where("id > 5"), path, "day", [dt.date(2024, 1, 1)])
    assert scan_parts(spark, path, df.schema).count() == 0
    with pytest.raises(ValueError, match="string"):
        replace_parts(df.withColumn("day", F.lit("a/b")), path, "day")


def test_repeated_source_keys_may_only_be_inserted(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    twice = spark.createDataFrame([(2, "x"), (2, "y")], SCHEMA)
    merged = mutate.table_merge(target, twice, ["id"], check_source="matched")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "x"), (2, "y")]
    with pytest.raises(mutate.DuplicateSourceKey):
        mutate.table_merge(target.union(twice.limit(1)), twice, ["id"], check_source="matched")
    assert [tuple(r) for r in mutate.last_per_key(twice.union(spark.createDataFrame([(2, None)], SCHEMA)), ["id"]).collect()] == [(2, "y")]
