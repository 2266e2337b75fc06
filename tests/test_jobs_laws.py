"""Jobs whose result is checked by a law, a brute-force twin or held-out
accuracy rather than one SQL statement."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.operators import ml
from tidewater.plans import applicants, campaigns, credit, devices, flights, salaries, taxi, users


@pytest.fixture(scope="module")
def sf(sf001):
    return sf001


def test_sequence_equals_update(spark, sf):
    seq = sorted(map(tuple, applicants.table_sequence(spark, sf).collect()), key=str)
    upd = sorted(map(tuple, applicants.table_update(spark, sf).collect()), key=str)
    assert seq == upd


def test_split_is_disjoint_and_complete(spark, sf):
    s = credit.train_test_split(spark, sf)
    lab = credit.labelled(spark.read.parquet(f"{sf}/credit_applicants.parquet"))
    assert s.count() == lab.count() == s.select("CustomerID").distinct().count()
    share = s.where("split = 'train'").count() / s.count()
    assert 0.7 < share < 0.9


def test_risk_tree_beats_majority(spark, sf):
    scored = credit.risk_tree(spark, sf)
    rows = scored.collect()
    assert all((r["prediction"] == 1) == (r["probability"] > 0.5) for r in rows)
    test_ids = credit.split_rows(spark.read.parquet(f"{sf}/credit_applicants.parquet")).where(
        "split = 'test' AND Income IS NOT NULL").select("CustomerID")
    assert sorted(r[0] for r in test_ids.collect()) == sorted(r["CustomerID"] for r in rows)
    if len(rows) >= 200:
        acc = sum(r["prediction"] == r["DefaultRisk"] for r in rows) / len(rows)
        pos = sum(r["DefaultRisk"] for r in rows) / len(rows)
        assert acc > max(pos, 1 - pos)


def test_new_applicants_scored(spark, sf):
    out = credit.score_new_applicants(spark, sf).collect()
    raw = spark.read.parquet(f"{sf}/credit_applicants.parquet")
    n = raw.where("CustomerID IS NULL AND DefaultRisk IS NULL AND Income IS NOT NULL").count()
    assert len(out) == n
    assert all(0 <= r["probability"] <= 1 and (r["prediction"] == 1) == (r["probability"] > 0.5) for r in out)


def test_tree_importances_and_structure(spark, sf):
    imp = credit.feature_importances(spark, sf).collect()
    assert imp and all(r["importance"] > 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    s = credit.tree_structure(spark, sf).first()
    assert s["depth"] <= 5 and s["num_nodes"] >= 3 and "If (feature" in s["rules"]


def test_auc_matches_mllib_without_binning(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = credit.stand_in_scores(spark.read.parquet(f"{sf}/credit_applicants.parquet"))
    ours = credit.auc(spark, sf).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    data = scored.select(F.col("score"), F.col("label").cast("double").alias("label"))
    assert abs(ours["roc_auc"] - ev.setMetricName("areaUnderROC").evaluate(data)) < 1e-9
    assert abs(ours["pr_auc"] - ev.setMetricName("areaUnderPR").evaluate(data)) < 1e-9


def test_auc_handles_many_buckets_and_missing_class(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.random(), 1 if rnd.random() < 0.3 else 0) for _ in range(3000)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = ml.binary_auc(df, "y", "s").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(got["roc_auc"] - brute) < 1e-9
    none = ml.binary_auc(df.where("y = 1"), "y", "s").first()
    assert none["roc_auc"] is None and none["pr_auc"] is None


def test_flight_delay_model_meets_bounds(spark, sf):
    r = flights.delay_model(spark, sf).first()
    n = flights.delay_features(spark, sf).count()
    assert r["n_train"] + r["n_test"] == n
    assert 0.38 <= r["n_test"] / n <= 0.42
    assert r["reg_param"] in flights.REG_PARAMS and r["elastic_net"] in (0.0, 1.0)
    assert r["auc"] >= 0.55


def test_plane_top_delay_rows_exist(spark, sf):
    got = {r["tailnum"]: r for r in flights.plane_top_delay(spark, sf).collect()}
    con = duck(sf)
    want = con.execute("""
        WITH f AS (SELECT tailnum, TRY_CAST(dep_delay AS INTEGER) d, month, day, flight FROM flights
                   WHERE tailnum IS NOT NULL AND TRY_CAST(dep_delay AS INTEGER) IS NOT NULL),
        m AS (SELECT tailnum, max(d) mx FROM f GROUP BY 1)
        SELECT m.tailnum, m.mx, count(*), list((f.month, f.day, f.flight))
        FROM m JOIN f ON f.tailnum = m.tailnum AND f.d = m.mx GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for tail, mx, n, choices in want:
        r = got[tail]
        assert (r["max_dep_delay"], r["n_at_max"]) == (mx, n)
        assert (r["month"], r["day"], r["flight"]) in [tuple(c.values()) if isinstance(c, dict) else tuple(c) for c in choices]


def test_cleaning_audit_reports_only_changes(spark, sf):
    audit = campaigns.cleaning_audit(spark, sf)
    rows = audit.collect()
    assert rows and all(r["before"] != r["after"] for r in rows)
    assert audit.select("campaign_id", "step").distinct().count() == len(rows)
    fixes = campaigns.channel_fix(spark, sf).where(~F.col("channel_raw").eqNullSafe(F.col("channel")))
    assert {r["campaign_id"] for r in rows if r["step"] == "channel"} == {r[0] for r in fixes.select("campaign_id").collect()}


def test_typed_settings_agree_with_flat_fields(spark, sf):
    typed = {r["line_no"]: r["user"] for r in users.typed(spark, sf).collect()}
    flat = {r["line_no"]: r for r in users.theme_extract(spark, sf).collect()}
    for k, f in flat.items():
        u = typed[k]
        assert (u["name"] if u else None) == f["user_name"]
        s = u["profile"]["settings"] if u and u["profile"] else None
        assert (s["theme"] if s else None) == f["theme"]
        assert (s["font_size"] if s else None) == f["font_size"]


def test_payload_matches_bodies(spark, sf):
    latest = {r["device_id"]: r for r in devices.latest_catalog(spark, sf).collect()}
    payloads = {r["device_id"]: json.loads(r["payload"]) for r in devices.payload_build(spark, sf).collect()}
    assert set(latest) == set(payloads)
    for dev, p in payloads.items():
        assert p["id"] == dev and p["name"] == latest[dev]["device_name"]
        assert p["data"]["price"] == 200
        assert p["data"]["color"] == (latest[dev]["color"] or "")
        assert p["data"]["Description"] == (latest[dev]["description"] or "")


def test_latest_catalog_upsert_is_idempotent(spark, sf):
    a = sorted(map(tuple, devices.latest_catalog(spark, sf).collect()), key=str)
    b = sorted(map(tuple, devices.latest_catalog(spark, sf).collect()), key=str)
    assert a == b


def test_fare_quantiles_approx_within_rank_error(spark, sf):
    got = taxi.fare_quantiles_approx(spark, sf).collect()
    con = duck(sf)
    for r in got:
        n, lo, hi = con.execute(
            f"SELECT count({r['column_name']}), count(*) FILTER (WHERE {r['column_name']} < ?) + 1, "
            f"count(*) FILTER (WHERE {r['column_name']} <= ?) FROM taxi_trips", [r["value"], r["value"]]
        ).fetchone()
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n


def test_grouped_map_agrees_with_native(spark, sf):
    a = sorted(map(tuple, salaries.group_profile(spark, sf).collect()), key=str)
    b = sorted(map(tuple, salaries.group_profile_pandas(spark, sf).collect()), key=str)
    assert a == b


def test_stream_rerun_does_not_double_count(spark, sf):
    from tidewater.plans import streams

    first = sorted(map(tuple, streams.taxi_hourly_stream(spark, sf).collect()), key=str)
    again = sorted(map(tuple, streams.taxi_hourly_stream(spark, sf).collect()), key=str)
    assert first == again


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payloads_equal_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r["device_id"]: json.loads(r["payload"]) for r in devices.payload_build(spark, data_dir).collect()}
    pages = duckdb.sql(
        f"SELECT page_id, fetched_at, status, body FROM '{data_dir}/device_pages.parquet'"
    ).fetchall()
    best = {}
    for pid, fetched, status, body in pages:
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body, parse_float=lambda x: x, parse_int=lambda x: x)
        except ValueError:
            continue
        objs = doc if isinstance(doc, list) else (doc.get("objects") or []) if isinstance(doc, dict) else []
        for pos, o in enumerate(objs):
            if o.get("id") is not None and (o["id"] not in best or (fetched, pid, pos) > best[o["id"]][0]):
                best[o["id"]] = ((fetched, pid, pos), o)
    want = {}
    for dev, (_, o) in best.items():
        d = o.get("data") if isinstance(o.get("data"), dict) else {}
        data = {k: "" if d.get(k) is None else str(d[k]) for k in devices.PAYLOAD_DATA_KEYS}
        data["price"] = 200
        want[dev] = {"id": dev, "name": o.get("name"), "data": data}
    assert got == want
