"""Physical plans: native jobs stay in the JVM, filters reach the scan, small
lookups are broadcast and large ones are not forced to be."""

import importlib

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas", "AggregateInPandas", "MapInArrow")

NATIVE = [
    ("bills", "missing_dates"), ("bills", "customer_calendar"), ("bills", "active_runs"),
    ("bills", "running_total"), ("campaigns", "clean_table"), ("campaigns", "quality_report"),
    ("campaigns", "cleaning_audit"), ("campaigns", "channel_performance"), ("regions", "pivot_measures"),
    ("regions", "repivot"), ("salaries", "group_profile"), ("salaries", "join_summary"),
    ("taxi", "weighted_amount"), ("taxi", "fare_log_scale"), ("taxi", "every_nth_trip"),
    ("taxi", "math_fields"), ("flights", "enrich"), ("flights", "route_delay_report"),
    ("flights", "top_delays"), ("flights", "plane_top_delay"), ("devices", "catalog_ingest"),
    ("devices", "payload_build"), ("devices", "fixed_term_counts"), ("users", "theme_extract"),
    ("credit", "auc"), ("credit", "multiclass"),
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", NATIVE, ids=[f"{m}.{j}" for m, j in NATIVE])
def test_native_jobs_run_no_python(spark, sf001, module, job):
    df = getattr(importlib.import_module(f"tidewater.plans.{module}"), job)(spark, sf001)
    plan = plan_of(df)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_udf_twins_do_run_python(spark, sf001):
    from tidewater.plans import salaries, taxi

    assert "ArrowEvalPython" in plan_of(taxi.weighted_amount_pandas(spark, sf001))
    assert "ArrowEvalPython" in plan_of(taxi.weighted_amount_arrow(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan_of(salaries.group_profile_pandas(spark, sf001))


def test_route_filter_reaches_the_scan_with_pruned_columns(spark, sf001):
    from tidewater.plans import flights

    f = spark.read.parquet(f"{sf001}/flights.parquet")
    plan = plan_of(flights.route_filter_by(f, "AAA", "BBB"))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(dest), EqualTo(origin,AAA), EqualTo(dest,BBB)]" in plan
    assert "ReadSchema: struct<carrier:string,origin:string,dest:string>" in plan


def test_lookups_broadcast_only_when_small(spark, sf001):
    from tidewater.operators import relational
    from tidewater.plans import flights

    assert "BroadcastHashJoin" in plan_of(flights.enrich(spark, sf001))
    big = spark.range(0, 10).withColumnRenamed("id", "k")
    other = spark.range(0, 10).withColumnRenamed("id", "k2")
    joined = relational.join_lookup(big, other, "k", "k2")
    assert "BroadcastHashJoin" in plan_of(joined)
    # above the limit the hint is withheld and the planner decides
    assert relational.broadcast_if_small(other, limit=1) is other


def test_cleaning_chain_has_no_cross_join(spark, sf001):
    from tidewater.plans import campaigns

    plan = plan_of(campaigns.clean_campaigns(spark.read.parquet(f"{sf001}/campaigns.parquet")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_peak_loads_read_trips_once_and_join_nothing(spark, sf001):
    from tidewater.plans import trends

    plan = plan_of(trends.zone_peak_load(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 3  # repeated rows, days of a zone, zones
