"""Column-level helpers on small inline tables (some values deliberately malformed)."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import clean, ml, nested, relational


def test_derive_cast_label(spark):
    df = spark.createDataFrame([("7.9", True, 10.0), ("NA", False, 0.0), (None, None, 5.0)], "s string, b boolean, x double")
    out = relational.cast_columns(df, {"s": "int", "b": "int"})
    assert [tuple(r)[:2] for r in out.collect()] == [(7, 1), (None, 0), (None, None)]
    d = relational.derive_columns(df, {"half": "x / 2", "big": F.col("x") > 6})
    assert [(r["half"], r["big"]) for r in d.collect()] == [(5.0, True), (0.0, False), (2.5, False)]
    lab = relational.label_rows(df, [(F.col("x") > 8, "high"), (F.col("x") > 1, "mid")], "low", "band")
    assert [r["band"] for r in lab.collect()] == ["high", "low", "mid"]
    assert relational.drop_null_rows(df, ["s"]).count() == 2


def test_flatten_and_parse_struct(spark):
    # made-up preference lines for the test
    df = spark.createDataFrame([('{"user": {"name": "a", "profile": {"theme": "dark"}}}',), ("{oops",)], "t string")
    parsed = df.select(nested.parse_json_struct("t", "user struct<name string, profile struct<theme string>>").alias("s"))
    flat = relational.flatten_struct(parsed, {"name": "s.user.name", "theme": "s.user.profile.theme"})
    assert [tuple(r) for r in flat.collect()] == [("a", "dark"), (None, None)]
    expanded = relational.flatten_struct(parsed.select("s.user"), struct="user")
    assert expanded.columns == ["name", "profile"]


def test_generic_cleaning_audit(spark):
    before = spark.createDataFrame([(1, "Facebok", 5.0), (2, "Email", None), (3, "N/A", 1.0)], "id long, ch string, v double")
    after = spark.createDataFrame([(1, "Facebook", 5.0), (2, "Email", 2.0), (3, None, 1.0)], "id long, ch string, v double")
    got = sorted(tuple(r) for r in clean.cleaning_audit(before, after, "id", ["ch", "v"]).collect())
    assert got == [(1, "ch", "Facebok", "Facebook"), (2, "v", None, "2.0"), (3, "ch", "N/A", None)]


def test_plain_logistic_fit_recovers_rule(spark):
    rows = [(float(i % 50), "a" if i % 3 else "b", 1 if (i % 50) > 25 else 0) for i in range(600)]
    df = spark.createDataFrame(rows, "x double, c string, y int")
    model = ml.fit_logistic(df, ["c"], ["x"], "y")
    scored = ml.score_rows(model, df)
    acc = scored.where(F.col("prediction") == F.col("y")).count() / df.count()
    assert acc > 0.9


def test_projection_filter_rename_fill_topk(spark):
    from tidewater.operators import reshape

    df = spark.createDataFrame(
        [(1, "a", 5.0), (1, "b", 9.0), (2, "c", None), (2, "d", 3.0), (3, None, 1.0)], "g long, name string, v double")
    assert relational.select_columns(df, [0, "v"]).columns == ["g", "v"]
    assert relational.filter_rows(df, F.col("v") > 2, "g < 2").count() == 2
    assert relational.rename_columns(df, {"v": "value"}).columns == ["g", "name", "value"]
    filled = reshape.fill_nulls(df, {"v": 0.0, "name": "?"})
    assert filled.where("v IS NULL OR name IS NULL").count() == 0
    top = relational.top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 1)
    assert sorted((r["g"], r["name"]) for r in top.collect()) == [(1, "b"), (2, "d"), (3, None)]
    both = relational.union_all(df.select("g", "v"), df.select("v", "g"))
    assert both.count() == 10 and both.columns == ["g", "v"]


def test_exact_n_sample_split_frames_and_calendar(spark):
    import datetime as dt

    from tidewater.operators import dates

    df = spark.range(0, 500).withColumn("k", F.concat(F.lit("id-"), F.col("id").cast("string")))
    a = [r["k"] for r in relational.hash_sample_n(df, "k", 25).collect()]
    b = [r["k"] for r in relational.hash_sample_n(df.repartition(7), "k", 25).collect()]
    assert len(a) == 25 and sorted(a) == sorted(b)
    train, test = ml.split_frames(df, F.col("id"), 0.8)
    assert train.count() + test.count() == 500 and train.join(test, "id").count() == 0
    days = [r["day"] for r in dates.calendar(spark, "2025-01-01", "2025-04-30").collect()]
    weeks = [r["day"] for r in dates.calendar(spark, "2025-01-01", "2025-04-30", 7).collect()]
    assert len(days) == 120 and len(weeks) == 18 and weeks[-1] == dt.date(2025, 4, 30)
    assert dates.calendar(spark, "2025-05-01", "2025-04-30").count() == 0


def test_sql_filter_with_quoted_names(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 50.0)], "id long, `mass (g)` double")
    kept = relational.filter_rows(df, "`mass (g)` > 10")
    assert [r["id"] for r in kept.collect()] == [2]
    assert relational.cast_columns(df, {"mass (g)": "int"}).first()["mass (g)"] == 5


def test_lookup_join_without_broadcast_keeps_null_keys(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), (None, 4)], "k string, v long")
    lookup = spark.createDataFrame([("a", "A"), ("c", "C")], "key string, name string")
    got = sorted((r["v"], r["k"], r["name"]) for r in relational.join_lookup(df, lookup, "k", "key").collect())
    assert got == [(1, "a", "A"), (2, None, None), (3, "b", None), (4, None, None)]


def test_rows_without_features_can_be_skipped(spark):
    from pyspark.ml import Pipeline

    from tidewater.operators import ml

    df = spark.createDataFrame([("a", 1.0), ("b", None), (None, float("nan")), ("a", 2.0)], "c string, x double")
    vectors = lambda invalid: Pipeline(stages=ml.feature_pipeline(["c"], ["x"], invalid=invalid)).fit(df).transform(df)
    assert [r["x"] for r in vectors("skip").collect()] == [1.0, 2.0]
    assert vectors("keep").count() == 4
    with pytest.raises(Exception, match="null|NaN"):
        vectors("error").select("features").collect()
