"""Nearest neighbours by cosine, through binary codes and multi-index hashing.

Vectors are rotated by learned rotations and cut to their signs, which gives codes of
``CODE_BITS`` bits whose Hamming distance follows the angle between vectors. Codes are
split into bytes, and every byte position has an index from value to rows. By the
pigeonhole principle a code within a Hamming radius of the query's must come close to it in
at least one byte, so probing all nearby byte values finds every code within the radius.
Those rows are ranked by exact cosine on the original vectors.

Rotations and radius are fitted on at most ``SAMPLE_ROWS`` vectors; every vector is
indexed. Rows and queries meet in blocks of fixed size, each of which returns only its
nearest rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CODE_BITS = 128
SAMPLE_ROWS = 10_000
ROW_BLOCK = 16_384
QUERY_BLOCK = 2_048
FOUND_SHARE = 0.98


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to length one without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def codes(units: np.ndarray, model: dict) -> np.ndarray:
    """One row of code bytes per vector."""
    signs = [(units - model["mean"]) @ r > 0 for r in model["rotations"]]
    return np.packbits(np.concatenate(signs, axis=1), axis=1)


def fit_codes(sample: np.ndarray, k: int) -> dict:
    """Learn rotations whose signs lose least (iterative quantisation), and the radius
    within which ``FOUND_SHARE`` of the sample's true ``k`` nearest lie. A sample is
    thinner than the whole, so neighbours found later are nearer still."""
    rng = np.random.default_rng(7)
    units = unit_vectors(sample)
    mean = units.mean(axis=0)
    centred, width = units - mean, units.shape[1]
    rotations = []
    for _ in range(-(-CODE_BITS // width)):
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(20):
            signs = np.where(centred @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(signs.T @ centred)
            rotation = (left @ right).T
        rotations.append(rotation)
    model = {"mean": mean, "rotations": rotations}
    own = codes(units, model)
    model["radius"] = own.shape[1]
    some = np.arange(0, len(units), max(1, len(units) // 200))
    if len(units) > 1:
        near = units[some] @ units.T
        near[np.arange(len(some)), some] = -2
        nearest = np.argsort(-near, axis=1)[:, : min(k, len(units) - 1)]
        distance = np.bitwise_count(own[some][:, None] ^ own[nearest]).sum(axis=2)
        model["radius"] = int(np.quantile(distance, FOUND_SHARE)) + 1
    return model


class MultiIndex:
    """Index of a block of codes by the value of each byte."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        values = np.arange(257)
        self.begins = [np.searchsorted(rows[o, j], values) for j, o in enumerate(self.order.T)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        width = self.rows.shape[1]
        # distances d_j with sum(d_j) <= radius cannot all exceed these limits
        limits = (radius + 1) // width - 1 + (np.arange(width) < (radius + 1) % width)
        met = np.zeros(len(self.rows), bool)
        values = np.arange(256, dtype=np.uint8)
        for j in range(width):
            begins = self.begins[j]
            for v in values[np.bitwise_count(values ^ code[j]) <= limits[j]] if limits[j] >= 0 else ():
                met[self.order[begins[v] : begins[int(v) + 1], j]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.rows[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten()).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine in double
    precision), nearest first, ties to the smaller id. A query with fewer than ``k`` other
    rows gets them all. Vectors without a direction (see ``usable``), of another length
    than most, or without an id take no part. Rows that share an id are never each
    other's neighbours. Other columns are ignored; an empty table gives an empty table.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("is_query")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["size"])
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"]
    model = vectors.sparkSession.sparkContext.broadcast(fit_codes(_matrix(sample), k))
    row_blocks, query_blocks = 1 + common["n"] // ROW_BLOCK, 1 + common["q"] // QUERY_BLOCK

    def placed(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Deal rows to blocks, and send each block to all blocks of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own), every.alias(other), "vec_id", "vector")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            ids, units = block["vec_id"].to_numpy(), unit_vectors(_matrix(block["vector"]))
            index = MultiIndex(codes(units, model.value))
            query_units = unit_vectors(_matrix(asked["vector"]))
            for query, unit, code in zip(asked["vec_id"].to_pylist(), query_units, codes(query_units, model.value)):
                radius, others = model.value["radius"], np.count_nonzero(ids != query)
                while True:
                    near = index.within(code, radius)
                    near = near[ids[near] != query]
                    if len(near) >= min(k, others):
                        break
                    radius += max(1, radius // 4)
                # summed row by row, so that equal vectors have equal scores
                scores = (units[near] * unit).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    blocks = placed(rows, "row_block", row_blocks, "query_block", query_blocks)
    asked = placed(rows.where("is_query"), "query_block", query_blocks, "row_block", row_blocks)
    near = blocks.groupBy("row_block", "query_block").cogroup(asked.groupBy("row_block", "query_block")).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
