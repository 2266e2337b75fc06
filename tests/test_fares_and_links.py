"""Jobs whose results no SQL comparison covers, against brute force."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import relational
from tidewater.operators.spells import joined_spells
from tidewater.plans import fares, flight_links, trends


def test_tariffs_are_the_least_squares_solution(spark, sf001):
    got = {r["VendorID"]: r for r in fares.tariff_fit(spark, sf001).collect()}
    read = lambda text: dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    trips = defaultdict(list)
    columns = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount"]
    for vendor, begin, end, miles, fare in spark.read.parquet(f"{sf001}/taxi_trips.parquet").select(*columns).collect():
        minutes = (read(end) - read(begin)).total_seconds() / 60
        trips[vendor].append((minutes, miles, fare))
    assert set(got) == set(trips)
    for vendor, rows in trips.items():
        used = np.array([r for r in rows if r[0] > 0])
        want = np.linalg.lstsq(np.column_stack([np.ones(len(used)), used[:, 1], used[:, 0]]), used[:, 2], rcond=None)[0]
        r = got[vendor]
        assert [r["base_fare"], r["per_mile"], r["per_minute"]] == pytest.approx(list(want), rel=1e-6)
        assert (r["used"], r["skipped"]) == (len(used), len(rows) - len(used))


def test_tariffs_that_trips_leave_open_are_null(spark, tmp_path):
    at = lambda minutes: f"2024-03-01 10:{minutes:02d}:00"
    rows = [(1, at(0), at(m), m * 0.3, 5.0 + m) for m in (5, 10, 20, 30)]  # distance follows time
    rows += [(2, at(0), at(5), 1.0, 6.0), (2, at(0), at(9), 3.0, 7.0), (3, at(5), at(0), 1.0, 4.0), (3, "soon", at(1), 1.0, 4.0)]
    schema = "VendorID long, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, fare_amount double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    got = sorted(tuple(r) for r in fares.tariff_fit(spark, str(tmp_path)).collect())
    assert got == [(1, None, None, None, 4, 0), (2, None, None, None, 2, 0), (3, None, None, None, 0, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spans_are_answered_within_the_error_of_their_sketches(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    spans = [*flight_links.year_spans(), ("2023-03-03", "2023-03-04"), ("1999-01-01", "1999-02-01")]
    got = flight_links.period_summary(spark, folder, spans).collect()
    assert len(got) == len(spans)
    flights = spark.read.parquet(f"{folder}/flights.parquet").select(
        flight_links.flight_date().alias("d"), "tailnum", F.col("dep_delay").try_cast("int").alias("delay")).collect()
    for r in got:
        inside = [f for f in flights if f["d"] and r["span_from"] <= f["d"] <= r["span_to"]]
        planes = len({f["tailnum"] for f in inside} - {None})
        delays = np.sort([f["delay"] for f in inside if f["delay"] is not None])
        assert r["n_flights"] == len(inside) and abs(r["aircraft"] - planes) <= max(0.05 * planes, 2)
        for p, value in ((0.5, r["median_delay"]), (0.9, r["p90_delay"])):
            if not len(delays):
                assert value is None
                continue
            first, last = np.searchsorted(delays, value, "left") + 1, np.searchsorted(delays, value, "right")
            error = 0.02 * len(delays) + 1
            assert value in delays and first <= p * len(delays) + error and last >= p * len(delays) - error


def test_spells_joined_in_any_steps_are_the_same(spark):
    at = lambda minute: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute)
    events = [("a", at(m), at(m), 1) for m in (0, 29, 58, 88, 100, 100, 200)] + [("b", at(30), at(30), 1)]
    df = spark.createDataFrame(events, "k string, first timestamp_ntz, last timestamp_ntz, n int")
    join = lambda d: joined_spells(d, ["k"], "first", "last", 1800, {"n": F.sum("n")})
    want = [("a", at(0), at(58), 3), ("a", at(88), at(100), 3), ("a", at(200), at(200), 1), ("b", at(30), at(30), 1)]
    assert sorted(tuple(r) for r in join(df).collect()) == want
    odd, even = (join(df.where(F.minute("first") % 2 == i)) for i in (1, 0))
    assert sorted(tuple(r) for r in join(odd.unionByName(even)).collect()) == want


def test_joins_on_several_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "x int, y string")
    right = spark.createDataFrame([(1, "a", 9), (1, None, 8), (2, None, 7), (1, "a", 6)], "p int, q string, z int")
    assert sorted(tuple(r) for r in relational.inner_join(left, right, ["x", "y"], ["p", "q"]).collect()) == [(1, "a", 6), (1, "a", 9)]
    rest = relational.anti_join(left, right, ["x", "y"], ["p", "q"]).collect()
    assert {tuple(r) for r in rest} == {(1, "b"), (2, None), (3, "c")}


def test_flights_are_spread_over_as_many_tasks_as_they_need(spark, sf001, monkeypatch, capsys):
    whole = sorted(flight_links.delay_carryover(spark, sf001).collect())
    monkeypatch.setattr(flight_links, "ROWS_PER_RANGE", 1000)
    spread = flight_links.delay_carryover(spark, sf001)
    spread.explain()
    assert re.search(r"hashpartitioning\(tailnum#\d+, date#\d+, 27\)", capsys.readouterr().out)
    assert sorted(spread.collect()) == whole


def test_peak_loads_carry_trips_over_midnight(spark, tmp_path):
    at = lambda day, time: f"2024-03-{day:02d} {time}:00"
    rows = [
        (1, at(1, "23:00"), at(4, "01:00"), 1.0),  # under way on days without a step of their own
        (1, at(1, "23:30"), at(2, "00:00"), 1.0),  # ends as the next one begins
        (1, at(2, "00:00"), at(2, "00:10"), 1.0),
        (1, at(4, "00:30"), at(4, "02:00"), 1.0),
        (1, at(4, "00:30"), at(4, "02:00"), 1.0),  # the same row again
        (1, at(4, "00:30"), at(4, "02:00"), 2.0),  # another trip at the same time
        (1, at(4, "01:00"), at(4, "01:30"), 1.0),
        (2, at(1, "10:00"), at(1, "10:00"), 1.0),
        (2, "soon", at(1, "10:00"), 1.0),
        (3, at(1, "10:00"), at(1, "10:05"), None),
        (3, at(1, "10:00"), at(1, "10:05"), None),
        (None, at(1, "10:00"), at(1, "10:05"), 1.0),
    ]
    schema = "PULocationID long, tpep_pickup_datetime string, tpep_dropoff_datetime string, fare_amount double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    got = sorted(tuple(r) for r in trends.zone_peak_load(spark, str(tmp_path)).collect())
    assert got == [(1, 6, 3, dt.datetime(2024, 3, 4, 0, 30)), (3, 1, 1, dt.datetime(2024, 3, 1, 10, 0))]


FLIGHT_COLUMNS = ["year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier",
                  "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute"]


def flight(**changed):
    usual = dict(zip(FLIGHT_COLUMNS, "2023 5 7 900 20 1000 30 AA N1 12 AAA BBB 60 300 9 0".split()))
    return tuple((usual | changed).values())


def test_compact_flights_are_equal_only_where_whole_rows_are(spark):
    rows = [flight(), flight(), flight(carrier=None)]
    for column in ("year", "month", "day", "flight", "air_time", "hour"):
        text = dict(zip(FLIGHT_COLUMNS, flight()))[column]
        rows += [flight(**{column: t}) for t in (f"0{text}", f"+{text}", f" {text}", f"0{text}")]
    rows += [flight(air_time=t) for t in ("NA", "", None, None, "-0", "0", "99999999999", "99999999998", "60.0")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))
    compact = flight_links.compact_rows(df.withColumn("date", flight_links.flight_date())).where("date is not null")
    assert compact.distinct().count() == len(set(rows))
    assert compact.where("spelling is null").count() == 6  # three usual rows, two nulls and the 0
    assert not {"year", "month", "day"} & set(compact.columns)


def test_carried_delays_count_rows_that_only_look_alike(spark, tmp_path):
    late = {"hour": "11", "dep_delay": "16"}
    rows = [flight(), flight(), flight(**late), flight(**late), flight(**late, minute="00"), flight(**late, air_time="NA"),
            flight(**late, air_time=None), flight(**late, day="07"), flight(**late, tailnum=None), flight(**late, day="x")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))
    df.write.parquet(str(tmp_path / "flights.parquet"))
    assert [tuple(r) for r in flight_links.delay_carryover(spark, str(tmp_path)).collect()] == [("AA", 5, 5, 1.0, None)]
