"""Incremental jobs over a landing folder that receives files between runs."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tidewater.plans import streams
from tidewater.streaming.incremental import additive_upsert, dedup_to_table, file_stream, loaded_rows, run_available, stored_totals


def _totals(batch):
    return batch.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))


def _stored(spark, table):
    schema = _totals(spark.createDataFrame([], "k string, v long")).schema
    return stored_totals(spark, table, schema)


def test_resume_counts_every_row_once(spark, tmp_path):
    land = str(tmp_path / "land")
    schema = "k string, v long, t timestamp_ntz"
    rows = [(f"k{i % 3}", i if i % 4 else None, None) for i in range(30)]
    spark.createDataFrame(rows[:10], schema).coalesce(1).write.parquet(f"{land}/part=1")
    stream = lambda: file_stream(spark, land, spark.createDataFrame([], schema).schema, file_glob="*.parquet")
    table, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    sink = additive_upsert(table, ["k"], _totals, nullable_sums=["s"])
    run_available(stream(), sink, ckpt)
    # later files land, including rows for keys already seen
    spark.createDataFrame(rows[10:25], schema).coalesce(1).write.parquet(f"{land}/part=2")
    spark.createDataFrame(rows[25:], schema).coalesce(1).write.parquet(f"{land}/part=3")
    run_available(stream(), sink, ckpt)
    run_available(stream(), sink, ckpt)
    got = {r["k"]: (r["n"], r["s"]) for r in _stored(spark, table).collect()}
    want = {}
    for k, v, _ in rows:
        n, s = want.get(k, (0, None))
        want[k] = (n + 1, s if v is None else (s or 0) + v)
    assert got == want


def test_replayed_batch_is_skipped(spark, tmp_path):
    table = str(tmp_path / "totals")
    sink = additive_upsert(table, ["k"], _totals)
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v long")
    sink(batch, 0)
    sink(batch, 0)  # the same micro-batch delivered again after a failure
    sink(batch, 1)
    got = {r["k"]: (r["n"], r["s"]) for r in _stored(spark, table).collect()}
    assert got == {"a": (4, 6), "b": (2, 10)}


def _land(path, ids, stamp):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    t = dt.datetime.fromisoformat(stamp)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64()), "ingest_ts": pa.array([t] * len(ids), pa.timestamp("us"))}), path)


def test_streaming_dedup_appends_distinct_rows(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    _land(str(land / "a.parquet"), [1, 1, 1], "2024-03-01 10:00:00")
    schema = spark.createDataFrame([], "id long, ingest_ts timestamp_ntz").schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup_to_table(file_stream(spark, str(land), schema, file_glob="*.parquet"), out, ckpt, "ingest_ts")
    _land(str(land / "b.parquet"), [2, 2], "2024-03-01 11:00:00")
    dedup_to_table(file_stream(spark, str(land), schema, file_glob="*.parquet"), out, ckpt, "ingest_ts")
    assert sorted(r["id"] for r in loaded_rows(spark, out, schema).collect()) == [1, 2]
    # an older file lands last, with a copy of a stored row and a new one
    _land(str(land / "0.parquet"), [1, 7], "2024-03-01 10:00:00")
    _land(str(land / "z.parquet"), [2, 2], "2023-01-01 00:00:00")
    dedup_to_table(file_stream(spark, str(land), schema, file_glob="*.parquet"), out, ckpt, "ingest_ts")
    dedup_to_table(file_stream(spark, str(land), schema, file_glob="*.parquet"), out, str(tmp_path / "new"), "ingest_ts")
    assert sorted(r["id"] for r in loaded_rows(spark, out, schema).collect()) == [1, 2, 2, 7]


def test_lost_checkpoint_stops_the_totals(spark, tmp_path):
    land = str(tmp_path / "land")
    spark.createDataFrame([("a", 1)], "k string, v long").write.parquet(land)
    table = str(tmp_path / "totals")

    def run(checkpoint):
        stream = file_stream(spark, land, spark.read.parquet(land).schema)
        run_available(stream, additive_upsert(table, ["k"], _totals, checkpoint=checkpoint), checkpoint)

    run(str(tmp_path / "first"))
    run(str(tmp_path / "first"))
    with pytest.raises(Exception, match="another checkpoint"):
        run(str(tmp_path / "second"))
    assert _stored(spark, table).first()["n"] == 1


SECOND_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tidewater.plans import streams

folder, shared = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", shared).getOrCreate()
)
landed = streams.taxi_stream_dedup(spark, folder)
trips = streams.taxi_hourly_stream(spark, folder).agg({"trips": "sum"}).first()[0]
print("RESULT", landed.count(), trips)
"""


def test_a_new_application_resumes(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "taxi_trips.parquet"))
    folder, shared = tmp_path / "data", str(tmp_path / "shared")
    first, second = (table.where(F.pmod(F.hash("ingest_ts"), F.lit(2)) == i) for i in (0, 1))

    def run():
        env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
        done = subprocess.run([sys.executable, "-c", SECOND_APPLICATION, str(folder), shared], env=env, capture_output=True, text=True)
        return [int(x) for x in done.stdout.partition("RESULT")[2].split()]

    first.write.parquet(str(folder / "taxi_trips.parquet"))
    assert run() == [first.distinct().count(), first.count()]
    second.union(first.limit(5)).write.mode("append").parquet(str(folder / "taxi_trips.parquet"))
    assert run() == [table.distinct().count(), table.count() + 5]


def test_late_trips_join_spells(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "taxi_trips.parquet"))
    folders = [str(tmp_path / name) for name in ("whole", "portions")]
    table.write.parquet(f"{folders[0]}/taxi_trips.parquet")
    key = lambda r: (r["PULocationID"], r["first_pickup"], r["last_pickup"], r["trips"], round(r["revenue"], 6))
    want = sorted(map(key, streams.taxi_zone_spells(spark, folders[0]).collect()))
    for portion in range(3):
        table.where(F.pmod(F.hash("total_amount"), F.lit(3)) == portion).write.mode("append").parquet(f"{folders[1]}/taxi_trips.parquet")
        got = streams.taxi_zone_spells(spark, folders[1]).collect()
    assert sorted(map(key, got)) == want
    assert sum(r["trips"] for r in got) == table.count()
