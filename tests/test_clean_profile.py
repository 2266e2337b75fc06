"""Cleaning, parsing and profiling operators on small inline tables,
including deliberately malformed values made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.operators import clean, profile, relational


def test_headers_normalised_first_duplicate_kept(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Campaign_ID ` long, `Clicks ` long, `clicks` long")
    out = clean.normalize_headers(df)
    assert out.columns == ["campaign_id", "clicks"]
    assert tuple(out.first()) == (1, 2)


def test_money_parsing(spark):
    df = spark.createDataFrame([("$1,234.50",), ("-12.00",), ("abc",), ("",), (None,), ("1.2.3",)], "s string")
    got = [r[0] for r in df.select(parsing.money("s")).collect()]
    assert got == [1234.5, -12.0, None, None, None, None]


def test_boolean_flag_tokens(spark):
    vals = ["True", " yes ", "Y", "1", "0", "No", "False", None, "maybe"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parsing.boolean_flag("s")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_timestamps_in_three_formats(spark):
    vals = ["2023-05-06 07:08:09", "2023-05-06", "5/6/2023", "31/31/2023", "TBD", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parsing.timestamp_text("s")).collect()]
    assert got == [dt.datetime(2023, 5, 6, 7, 8, 9), dt.datetime(2023, 5, 6), dt.datetime(2023, 6, 5),
                   None, None, None, None]


def test_extract_pattern_null_not_empty(spark):
    df = spark.createDataFrame([("Q3_Summer_0042",), ("NoSeparators",), (None,), ("x_Q1_Spring_1",)], "n string")
    got = [r[0] for r in df.select(clean.extract_pattern("n", r"Q\d_([^_]+)_")).collect()]
    assert got == ["Summer", None, None, "Spring"]


def test_cap_outliers_upper_only(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 1000.0, -50.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    fence = clean.quartile_fence(df, "x").first()
    capped = sorted((r[0] is None, r[0]) for r in clean.cap_outliers(df, "x").collect())
    assert fence["q1"] == 1.5 and fence["q3"] == 4.5
    assert [v for _, v in capped] == [-50.0, 1.0, 2.0, 3.0, 4.0, 5.0, 13.5, None]


def test_replace_and_map_values(spark):
    df = spark.createDataFrame([("Facebok",), ("N/A",), ("Other",), (None,)], "c string")
    fixed = [r[0] for r in df.select(clean.replace_values("c", {"Facebok": "Facebook", "N/A": None})).collect()]
    assert fixed == ["Facebook", None, "Other", None]
    mapped = [r[0] for r in df.select(clean.map_values("c", {"Other": 1}, "int")).collect()]
    assert mapped == [None, None, 1, None]


def test_group_median_fill_with_null_group(spark):
    rows = [("a", 1), ("a", None), ("a", 4), (None, 10), (None, None), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = clean.group_median_fill(df, "v", "g", "filled", "imputed").collect()
    got = sorted(((r["g"] or ""), r["v"] is None, r["filled"], r["imputed"]) for r in out)
    assert ("a", True, 3, True) in got  # median 2.5 rounds half away from zero
    assert ("", True, 10, True) in got
    assert ("b", True, None, False) in got


def test_value_counts_shares_and_rank(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,), ("z",), ("y",)], "k string")
    counts = profile.rank_by_count(profile.value_counts(df, ["k"]), "n", ["k"])
    got = sorted((r["rank"], r["k"], r["n"], r["share"]) for r in counts.collect())
    assert got == [(1, "x", 2, 0.4), (2, "y", 2, 0.4), (3, "z", 1, 0.2)]


def test_first_seen_order(spark):
    df = spark.createDataFrame([(1, "CA"), (2, "NY"), (3, "CA"), (4, "FL"), (5, None)], "line long, s string")
    out = profile.distinct_first_seen(df, "s", "line").orderBy("seen_order")
    assert [r["s"] for r in out.collect()] == ["CA", "NY", "FL"]


def test_quantiles_exact_match_linear_interpolation(spark):
    import numpy as np

    vals = [float(v) for v in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    got = {r["p"]: r["value"] for r in profile.quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9]).collect()}
    for p, v in got.items():
        assert abs(v - float(np.quantile(vals, p))) < 1e-12


def test_quantiles_approx_rank_bound(spark):
    import random

    rnd = random.Random(7)
    vals = [rnd.expovariate(1.0) for _ in range(5000)] + [1.0] * 800
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.1, 0.5, 0.9, 0.99]
    out = {r["p"]: r["value"] for r in profile.quantiles(df, ["x"], probs, exact=False).collect()}
    s = sorted(vals)
    n = len(s)
    for p in probs:
        v = out[p]
        lo = sum(1 for x in s if x < v) + 1
        hi = sum(1 for x in s if x <= v)
        assert v in vals
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    assert [out[p] for p in probs] == sorted(out[p] for p in probs)


def test_profile_table_counts(spark):
    df = spark.createDataFrame([(1, "a"), (None, ""), (3, None)], "x long, `odd name` string")
    got = [tuple(r) for r in clean.profile_table(df).collect()]
    assert got == [("x", 1, "bigint", 2, 3), ("odd name", 2, "string", 2, 3)]


def test_top_n_with_ties(spark):
    df = spark.createDataFrame([(v,) for v in [5, 9, 9, 7, 1, None]], "d int")
    assert sorted(r[0] for r in relational.top_n_with_ties(df, "d", 2).collect()) == [9, 9]
    assert sorted(r[0] for r in relational.top_n_with_ties(df, "d", 3).collect()) == [7, 9, 9]
    assert relational.top_n_with_ties(df, "d", 50).count() == 5


def test_hash_sample_is_repeatable_and_keeps_copies_together(spark):
    df = spark.createDataFrame([(f"id-{i % 50}",) for i in range(500)], "k string")
    a = relational.hash_sample(df, "k", 0.3)
    b = relational.hash_sample(df.repartition(5), "k", 0.3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert all(c == 10 for c in [r["count"] for r in a.groupBy("k").count().collect()])


def test_hour_of_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-11-03 01:30:00",)], "s string")
        p = parsing.timestamp_text("s", ("yyyy-MM-dd HH:mm:ss",))
        got = [r[0] for r in df.select(parsing.hour_of(p)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 11, 3, 1)]


def test_minutes_between_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2024-03-10 01:50:00", "2024-03-10 03:20:00"), ("2024-03-10 03:20:00", "2024-03-10 01:50:59")],
            "a string, b string")
        fmt = ("yyyy-MM-dd HH:mm:ss",)
        got = [r[0] for r in df.select(parsing.whole_minutes_between(
            parsing.timestamp_text("a", fmt), parsing.timestamp_text("b", fmt))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [90, -89]


def test_numbers_over_ranges_match_a_single_window(spark):
    import random

    from pyspark.sql import Window

    from tidewater.operators.running import running_totals

    rnd = random.Random(5)
    rows = [(rnd.randint(0, 40) if rnd.random() > 0.05 else None, f"k{rnd.randint(0, 9999):05d}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "n long, k string").dropDuplicates(["k"])
    for order in ([F.col("n").desc(), F.col("k").asc()], [F.col("n"), F.col("k")]):
        got = running_totals(df, order, {"rank": F.lit(1)}, rows_per_range=200)
        want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_every_second_item(spark):
    df = spark.createDataFrame([(1, i) for i in range(1, 8)], "g long, v long")
    plain = relational.every_nth_row(df, ["g"], [F.col("v")], 2)
    ranged = relational.every_nth_row(df, ["g"], [F.col("v")], 2, ranges=[F.floor(F.col("v") / 3)])
    assert sorted(r["v"] for r in plain.collect()) == [2, 4, 6]
    assert sorted((r["v"], r["seq"]) for r in ranged.collect()) == [(2, 2), (4, 4), (6, 6)]


def test_word_counts(spark):
    from tidewater.operators import text

    df = spark.createDataFrame([(1, "hello world hello spark"), (2, "spark  x"), (3, None)], "id long, t string")
    got = {r["term"]: (r["n"], r["docs"]) for r in text.term_counts(df, ["id"], "t").collect()}
    assert got == {"hello": (2, 1), "world": (1, 1), "spark": (2, 2), "x": (1, 1)}


def test_salary_summary_fixture(spark):
    from tidewater.plans.salaries import summarize_employees

    rows = [(1, "Ann", "Lee", 2000, "Dev"), (1, "Ann", "Lee", 3000, "Dev"), (2, "Bob", None, 1000, "Ops"),
            (2, "Rob", "Ray", 3000, "Ops"), (3, "Cy", "Moe", 1500, "QA"), (3, "Cy", "Moe", 2500, "QA")]
    df = spark.createDataFrame(rows, "id long, FirstName string, LastName string, Salary int, Designation string")
    got = {r["id"]: (r["first_name"], r["last_name"], r["max_salary"], r["min_salary"], r["total_salary"], r["salaries"])
           for r in summarize_employees(df).collect()}
    assert got == {1: ("Ann", "Lee", 3000, 2000, 5000, [2000, 3000]), 2: ("Bob", None, 3000, 1000, 4000, [1000, 3000]),
                   3: ("Cy", "Moe", 2500, 1500, 4000, [1500, 2500])}


def test_a_table_and_its_counts_come_from_one_read(spark, tmp_path):
    from tidewater.session import observing_session

    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = observing_session(spark).range(500).mapInArrow(read, "id long")
    counted, counts = clean.count_while_read(rows, {"even": F.col("id") % 2 == 0, "negative": F.col("id") < 0})
    counted.write.parquet(str(tmp_path / "t"))
    assert counts() == {"rows": 500, "even": 250, "negative": 0} and reads.value == 500


def test_problems_are_stored_with_the_clean_campaigns(spark, sf001):
    from tidewater.plans import campaigns
    from tidewater.session import table_location
    from tidewater.sources.tables import table_scan

    campaigns.clean_table(spark, sf001)
    stored = {r["metric"]: r["value"] for r in table_scan(spark, table_location(spark, "campaigns_problems", sf001)).collect()}
    report = {r["metric"]: r["value"] for r in campaigns.quality_report(spark, sf001).collect()}
    del report["repeated_rows"]
    assert stored == report
