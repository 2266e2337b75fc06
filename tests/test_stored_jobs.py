"""Jobs that keep tables up to date, crawl pages or read workbooks, on rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.test_udfs_nested import _xlsx
from tidewater.operators import mutate, nested
from tidewater.operators.running import in_ranges
from tidewater.plans import devices
from tidewater.session import run_location
from tidewater.sources import files
from tidewater.sources.workbook import workbook_rows


def _page(number, *prices):
    objects = [{"id": "d", "name": "n", "data": {} if p is None else {"price": p}} for p in prices]
    return number, dt.datetime(2024, 1, number), 200, json.dumps({"page": number, "objects": objects})


def test_price_history_is_the_same_for_any_portions_and_order(spark):
    nested.accept_repeated_keys(spark)
    pages = [_page(1, 5), _page(2, 5, None), _page(3, 7.5), _page(4, 5)]

    def load(*portions):
        prices, history = run_location(spark, "prices"), run_location(spark, "history")
        for rows in portions:
            df = spark.createDataFrame(rows, "page_id long, fetched_at timestamp_ntz, status int, body string")
            out = devices.update_price_history(spark, prices, history, df)
        return sorted(tuple(r) for r in out.collect())

    whole = load(pages)
    day = [None] + [dt.datetime(2024, 1, d) for d in range(1, 5)]
    assert whole == [("d", 1, 5.0, 2, day[1], day[3]), ("d", 2, 7.5, 1, day[3], day[4]), ("d", 3, 5.0, 1, day[4], None)]
    assert load(pages[2:], pages[:3]) == whole


def test_version_changes_lead_from_one_version_to_the_other(spark):
    earlier = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "id long, t string")
    later = spark.createDataFrame([(1, None), (2, "B"), (3, "c"), (4, None), (4, None)], "id long, t string")
    got = {tuple(r) for r in mutate.version_changes(earlier, later).collect()}
    assert got == {("removed", 1, 1, None), ("removed", 1, 2, "b"), ("added", 1, 2, "B"), ("added", 2, 4, None)}


def test_crawl_follows_links_retries_and_stops_in_a_circle(spark):
    bodies = {1: (200, 2), 2: (200, 3), 3: (200, 2), 5: (200, 6), 6: (503, None), 8: (200, 9)}

    def transport(method, url, body, headers, timeout):
        status, following = bodies.get(int(url), (404, None))
        return status, json.dumps({"objects": [{}], "next": following})

    starts = spark.createDataFrame([(1,), (5,), (8,)], "page_id long")
    out = devices.page_crawl(
        spark, starts, lambda df: df.withColumn("url", F.col("page_id").cast("string")), transport=transport, wait_seconds=0.001
    )
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 0, 1, 200, 1, 1), (1, 1, 2, 200, 1, 1), (1, 2, 3, 200, 1, 1),
        (5, 0, 5, 200, 1, 1), (5, 1, 6, 503, 3, None), (8, 0, 8, 200, 1, 1), (8, 1, 9, 404, 1, None),
    ]


def test_broken_workbooks_are_named_and_the_others_read(spark):
    content = _xlsx([[("s", 0), ("s", 1)], [], [("s", 2), 7]])
    books = spark.createDataFrame([("a", content), ("cut", content[:200])], "name string, content binary")
    schema = spark.createDataFrame([], "Col1 string, Col2 double").schema
    rows = {(r["source_file"], r["sheet_row"], r["Col1"], r["Col2"]): r["problem"]
            for r in workbook_rows(books, "name", "content", "Sheet1", schema).collect()}
    assert rows == {("a", 3, "rich text", 7.0): None, ("cut", None, None, None): "unreadable: BadZipFile"}
    missing = workbook_rows(books.where("name = 'a'"), "name", "content", "Sheet9", schema).first()
    assert missing["problem"] == "no such sheet"


def test_one_far_value_leaves_the_others_spread_over_ranges(spark):
    ids = spark.range(1000).union(spark.createDataFrame([(10**15,)], "id long"))
    dealt = in_ranges(ids, [F.col("id")], rows_per_range=101)
    sizes = [r["count"] for r in dealt.groupBy("_range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 250


def test_csv_keeps_awkward_text_and_strict_whole_numbers(spark):
    texts = [' "a", b ', "line\nbreak", "carriage\rreturn", "both\r\n", "back\\slash", "\\", "#x", "'", "NA ", "tab\t"]
    rows = [(i, t, n) for i, (t, n) in enumerate(zip(texts, ["1", "+1", " 1", "1.0", "-7", "3000000000", "NA", "", None, "1\n"]))]
    path = run_location(spark, "awkward_csv")
    files.csv_write(spark.createDataFrame(rows, "id int, t string, n string"), path)
    schema = spark.createDataFrame([], "id int, t string, n int").schema
    got = sorted(tuple(r) for r in files.csv_scan_typed(spark, path, schema).collect())
    assert [r[1] for r in got] == texts
    assert [r[2] for r in got] == [1, None, None, None, -7, None, None, None, None, None]
