"""Odd JSON bodies, missing classes, empty tables and large whole numbers."""

import json

from pyspark.sql import functions as F

from tidewater.functions.parsing import boolean_flag
from tidewater.operators import ml, nested, relational
from tidewater.plans import campaigns, devices, flights


def _pages(spark, bodies):
    rows = [(i, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, status int, body string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp")
    )


def test_a_body_is_one_whole_json_value(spark):
    nested.accept_repeated_keys(spark)
    bodies = ['{"a":1} x', '{"a":1}', '{"a":1,"a":2}', "[]", "", " ", '{"a":1}] x', '1,2', '{"a":', None, '"end of text"']
    parsed = _pages(spark, bodies).select("page_id", nested.parse_json("body").isNotNull().alias("ok"))
    assert [r.ok for r in parsed.orderBy("page_id").collect()] == [False, True, True, True, False, False, False, False, False, False, True]


def test_payload_keeps_null_names_and_number_spelling(spark):
    body = '{"objects":[{"id":"7","name":null,"data":{"capacity":14.10,"generation":1e2,"year":2020}}],"next":3000000000}'
    rows = devices.device_objects(_pages(spark, [body]))
    payload = rows.select(devices.payload_column(F.col("device_id"), F.col("device_name"), F.col("data_json"))).first()[0]
    read = json.loads(payload)
    assert "name" in read and read["name"] is None
    assert (read["data"]["capacity"], read["data"]["generation"], read["data"]["year"]) == ("14.10", "1e2", "2020")


def test_next_page_beyond_32_bits(spark, tmp_path):
    _pages(spark, ['{"objects":[],"next":3000000000}']).write.parquet(str(tmp_path / "device_pages.parquet"))
    assert devices.page_fields(spark, str(tmp_path)).first()["next_page"] == 3_000_000_000


def test_auc_without_positives_is_null(spark):
    for labels in ([0, 0], [1, 1], []):
        df = spark.createDataFrame([(x, 0.5) for x in labels], "y int, s double")
        assert tuple(ml.binary_auc(df, "y", "s").first()) == (None, None)


def test_empty_exports(spark, data_root, tmp_path):
    for table in ("campaigns", "flights"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert {r[1] for r in campaigns.quality_report(spark, str(tmp_path)).collect()} == {0}
    assert flights.ingest(spark, str(tmp_path)).count() == 0


def test_flags_and_whole_numbers(spark):
    df = spark.createDataFrame([("Yes\t\n", str(2**53 + 1)), ("no", "12.7"), (None, "x")], "flag string, n string")
    cast = relational.cast_columns(df, {"n": "bigint"}).select(boolean_flag("flag").alias("f"), "n")
    assert [tuple(r) for r in cast.collect()] == [(True, 2**53 + 1), (False, 12), (False, None)]
