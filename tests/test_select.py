"""Bounded-memory exact quantiles against NumPy on awkward value sets."""

import math
import random

import numpy as np
import pytest

from tidewater.operators import select

PROBS = [0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1]


def _cases():
    rnd = random.Random(1)
    return {
        "uniform": [rnd.random() for _ in range(2000)],
        "one_mass": [5.0] * 1500 + [rnd.random() for _ in range(300)],
        "few_values": [float(rnd.randint(0, 3)) for _ in range(3000)],
        "heavy_tail": [rnd.lognormvariate(0, 3) for _ in range(3000)] + [1e-300, -1e9],
        "halving": [2.0**-k for k in range(1000)],
        "single": [1.0],
        "pair": [2.0, 1.0],
        "tiny_spacing": [1.0, 1.0 + 1e-15, 1.0 + 2e-15] * 100,
        "huge_range": [-1.5e308, 1.7e308, 0.0, 5e-324] + [rnd.uniform(-1e300, 1e300) for _ in range(500)],
    }


@pytest.mark.parametrize("name", list(_cases()))
def test_matches_numpy_over_several_passes(spark, monkeypatch, name):
    monkeypatch.setattr(select, "ACCURACY", 20)
    vals = _cases()[name]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    got = select.exact_quantiles(df, "x", PROBS)
    want = [float(np.quantile(np.array(vals), p)) for p in PROBS]
    assert all(abs(g - w) <= 1e-12 * max(1.0, abs(w)) for g, w in zip(got, want))


def test_many_columns_share_passes(spark, monkeypatch):
    monkeypatch.setattr(select, "ACCURACY", 20)
    rnd = random.Random(2)
    rows = [(rnd.random(), float(rnd.randint(0, 9)), None) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = select.exact_quantiles_many(df, ["a", "b", "c"], PROBS)
    for i, g in enumerate(got[:2]):
        v = np.array([r[i] for r in rows])
        assert g == pytest.approx([float(np.quantile(v, p)) for p in PROBS], abs=1e-12)
    assert got[2] == [None] * len(PROBS)


def test_infinite_values_are_values(spark):
    df = spark.createDataFrame([(v,) for v in [-math.inf, 1.0, 2.0, math.inf, math.inf]], "x double")
    assert select.exact_quantiles(df, "x", [0, 0.25, 0.5, 1]) == [-math.inf, 1.0, 2.0, math.inf]
