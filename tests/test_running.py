import random

from pyspark.sql import functions as F

from tidewater.operators.running import in_ranges, running_totals


def test_equals_one_pass_over_the_sorted_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "b", "é"]), rng.choice([None, -5, 3, 8])) for _ in range(500)]
    rows += [("b", 1)] * 700  # one group of equal rows larger than a range
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    order = [F.col("k").desc_nulls_last(), F.col("v").asc_nulls_first()]
    got = running_totals(df, order, {"no": F.lit(1), "balance": F.col("v")}, rows_per_range=100).orderBy("no").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or "", r[1] is None, -(r[1] or 0)), reverse=True)
    balance, want = 0, []
    for no, (k, v) in enumerate(rows, 1):
        balance += v or 0
        want.append((k, v, no, balance))
    assert [tuple(r) for r in got] == want


def test_ranges_follow_the_number_of_rows(spark):
    for n in (0, 1000, 10_000):
        dealt = in_ranges(spark.range(n), [F.lit(1)], rows_per_range=500)
        sizes = [r["count"] for r in dealt.groupBy("_range").count().collect()]
        assert len(sizes) == n // 500 and max(sizes, default=0) < 1000


def test_no_rows(spark):
    empty = spark.createDataFrame([], "k string")
    assert running_totals(empty, [F.col("k")], {"no": F.lit(1)}).collect() == []
