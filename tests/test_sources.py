"""File sources and sinks with small files written by the tests."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.operators import relational
from tidewater.sources import files


def test_json_scan_nested_schema(spark, tmp_path):
    # made-up preference records for the test
    lines = [{"user": {"name": "a", "profile": {"settings": {"theme": "dark"}}}}, {"user": None}, {"other": 1}]
    (tmp_path / "in.json").write_text("\n".join(json.dumps(x) for x in lines) + "\n{broken\n")
    df = files.json_scan(spark, str(tmp_path / "in.json"),
                         "user struct<name string, profile struct<settings struct<theme string>>>")
    got = [r["user"]["profile"]["settings"]["theme"] if r["user"] else None for r in df.collect()]
    assert got == ["dark", None, None, None]


def test_csv_typed_with_na_tokens(spark, tmp_path):
    (tmp_path / "f.csv").write_text("id,delay,name\n1,NA,x\n2,15,\n3,oops,\"a, b\"\n")
    schema = StructType([StructField("id", LongType()), StructField("delay", LongType()), StructField("name", StringType())])
    rows = [tuple(r) for r in files.csv_scan_typed(spark, str(tmp_path / "f.csv"), schema).orderBy("id").collect()]
    assert rows == [(1, None, "x"), (2, 15, None), (3, None, "a, b")]
    raw = files.csv_scan(spark, str(tmp_path / "f.csv"))
    assert raw.dtypes == [("id", "string"), ("delay", "string"), ("name", "string")]


def test_csv_write_read_back_keeps_empty_text(spark, tmp_path):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", ' x "q",\n y ')], "k string, v string")
    files.csv_write(df, str(tmp_path / "out"))
    back = files.csv_read_back(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_inline_range_view_and_head(spark):
    weights = files.inline_table(spark, [("Facebook", 1.0), ("Email", 0.5)], "channel string, w double")
    ids = files.range_source(spark, 0, 10)
    view = files.temp_view(ids.withColumn("sq", F.col("id") * F.col("id")), "squares_for_test")
    assert spark.sql("SELECT sum(sq) FROM squares_for_test").first()[0] == 285
    assert weights.count() == 2 and view.count() == 10
    listed = {r["name"]: r["is_temporary"] for r in files.catalog_tables(spark).collect()}
    assert listed.get("squares_for_test") is True
    assert [r["id"] for r in relational.head_rows(ids, 3, [F.col("id").desc()]).collect()] == [9, 8, 7]
    assert [r["id"] for r in relational.slice_rows(ids, 2, 5, ["id"]).collect()] == [2, 3, 4]
