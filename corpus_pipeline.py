"""From raw documents to training tokens: keep texts in a known language, drop near
copies, cut repeated passages, drop documents with benchmark items, and encode the rest.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept;
its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, contamination, language, passages, simhash
from tidewater.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined: those without a letter.
    Where no document has a label there is no language to learn, and all with a letter stay."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("language"))
    model = language.train(labelled)
    if not model["languages"]:
        return docs.where(language.has_letter("text"))
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = language.predict(rows, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is
    left."""
    return passages.replace_texts(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contamination.find_benchmark_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, which decode to its text."""
    return bpe.encode_texts(docs, bpe.vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
