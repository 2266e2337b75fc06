"""Operators on empty inputs and all-null columns."""

from tidewater.operators import clean, dates, ml, profile, relational, reshape


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k string, day date, v double, y int")
    assert dates.missing_date_ranges(empty, "k", "day").count() == 0
    assert dates.date_islands(empty, "k", "day").count() == 0
    assert dates.key_calendar(empty, "k", "day").count() == 0
    assert dates.date_spine(empty, "day").count() == 0
    assert dates.integer_gaps(empty.selectExpr("CAST(v AS BIGINT) AS id"), "id").count() == 0
    assert profile.value_counts(empty, ["k"]).count() == 0
    q = profile.quantiles(empty, ["v"], [0.5]).first()
    assert q["value"] is None
    auc = ml.binary_auc(empty, "y", "v").first()
    assert auc["roc_auc"] is None and auc["pr_auc"] is None
    assert [r["rows"] for r in clean.profile_table(empty).collect()] == [0, 0, 0, 0]
    assert relational.top_n_with_ties(empty, "v", 3).count() == 0
    assert reshape.pivot_sum(empty, ["k"], "y", "v", [1, 2]).count() == 0


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    d = profile.describe_columns(df, ["v"]).first()
    assert (d["n"], d["mean"], d["stddev"], d["min"]) == (0, None, None, None)
    assert clean.cap_outliers(df, "v").where("v IS NOT NULL").count() == 0
