import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import logistic, ml

REGS, MIXES = [0.0, 0.05], [0.0, 0.5, 1.0]


@pytest.fixture(scope="module")
def arrivals(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        a, b, x = rnd.choice(["p", "q", "r", None]), rnd.choice(["t", "tu", "tuv", "tuvw"]), rnd.gauss(50, 20)
        odds = {"p": 0.9, "q": -0.8}.get(a, 0.0) + (len(b) - 2) * 0.4 + (x - 50) / 40 - 0.6
        rows.append((a, b, x, 3.0, int(rnd.random() < 1 / (1 + math.exp(-odds))), i % 3))
    return spark.createDataFrame(rows, "a string, b string, x double, same double, y int, fold int").repartition(2).cache()


def tuned(rows, regs, mixes):
    return ml.tune_logistic(rows, ["a", "b"], ["x", "same"], "y", regs, mixes, fold_col="fold")


def test_tuning_passes_do_not_grow_with_the_grid(spark, arrivals):
    jobs = []
    for name, regs, mixes in (("few", [0.01], [0.0, 1.0]), ("many", [0.01 * i for i in range(1, 7)], [0.0, 1.0])):
        spark.sparkContext.setJobGroup(f"tuning-{name}", name)
        try:
            tuned(arrivals, regs, mixes)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"tuning-{name}")))
    assert 0 < jobs[1] < 1.5 * jobs[0]


def test_shared_passes_give_the_areas_of_separate_fits(arrivals, monkeypatch):
    areas, shared = [], logistic.cross_validated_auc
    monkeypatch.setattr(logistic, "cross_validated_auc", lambda *a: areas.append(shared(*a)) or areas[-1])
    model, reg, mix = tuned(arrivals, REGS, MIXES)

    encoded = ml.Pipeline(stages=ml.feature_pipeline(["a", "b"], ["x", "same"], one_hot=True)).fit(arrivals).transform(arrivals)
    vectors = encoded.select("features", F.col("y").cast("double").alias("_label"), "fold").cache()
    lr = ml.LogisticRegression(featuresCol="features", labelCol="_label")
    want = ml.cross_validator(lr, REGS, MIXES, "fold", 3, 4).fit(vectors)
    settings = [(p[lr.regParam], p[lr.elasticNetParam]) for p in want.getEstimatorParamMaps()]
    assert settings == [(r, m) for r in REGS for m in MIXES]
    assert np.allclose(areas[0].mean(axis=0), want.avgMetrics, atol=1e-3)
    assert want.avgMetrics[settings.index((reg, mix))] > max(want.avgMetrics) - 1e-3
    assert (model.stages[-1].getRegParam(), model.stages[-1].getElasticNetParam()) == (reg, mix)


def test_many_categories_are_fitted_one_by_one(arrivals, monkeypatch):
    monkeypatch.setattr(logistic, "MOST_FEATURES", 3)
    monkeypatch.setattr(logistic, "cross_validated_auc", None)
    _, reg, mix = tuned(arrivals, [0.0, 10.0], [1.0])
    assert (reg, mix) == (0.0, 1.0)


def test_tuning_rejects_missing_numbers(arrivals):
    with pytest.raises(Exception, match="x is null or NaN"):
        tuned(arrivals.withColumn("x", F.when(F.col("x") > 20, F.col("x"))), [0.0], [0.0])
