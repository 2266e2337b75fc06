import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, rank string"
def every_fiftieth():
    return F.col("vec_id") % 50 == 0


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(3_000, 24))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    found = neighbours.nearest_neighbours(df, every_fiftieth()).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = units @ units[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(rows.vec_id))
        assert np.allclose(rows.sort_values("rank").score, scores[rows.sort_values("rank").vec_id])
    assert len(found) == 300 and hits / 300 >= 0.9


def test_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 16, (500, 4), dtype=np.uint8)
    index = neighbours.MultiIndex(codes)
    for radius in range(12):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
        assert index.within(codes[0], radius).tolist() == expected.tolist()


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (50, [0.0, 0.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (7, [2.0, 0.0]), (4, [2.0, 0.0]), (5, [-1e200, 0.0]), (6, [1.0] * 3), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = neighbours.nearest_neighbours(df, every_fiftieth()).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 4, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), every_fiftieth()).count() == 0
