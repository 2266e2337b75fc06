import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm import language


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 7, 8, 30):
        codes = language.codewords(n)
        differ = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(n, dtype=bool)]
        assert len(codes) == n and differ.min() >= codes.shape[1] // 2 and differ.min() > 0


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01")).join(docs, "doc_id")
    accuracy = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert accuracy > 0.98
    assert found.where("score < 0 or score > 1 or ambiguous").count() < 20


def test_odd_texts_and_models(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat sat", "en"), ("le chat noir", "fr"), (None, "fr"), ("x", None)] * 3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, language string")
    texts = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 !?", 5), (4, "the cat " * 30_000, 5)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in language.predict(texts, language.train(labelled)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert found[1].score == 0 and found[4].score > 0.5
    empty = spark.createDataFrame([(90 + i, "", lang) for i, lang in enumerate(["aa", "zz", "zz"])], labelled.schema)
    some = language.train(labelled.union(empty))
    assert some["languages"] == ["en", "fr"] and language.predict(texts, some).where("lang_pred = 'en'").count() == 1
    one = language.train(labelled.where("language = 'en'"))
    assert language.predict(texts, one).where("lang_pred = 'en'").count() == 1
    none = language.train(labelled.limit(0))
    assert language.predict(texts, none).where("lang_pred = 'und'").count() == 4
    assert language.predict(texts.limit(0), one).count() == 0


def test_many_short_texts_take_little_memory():
    texts = pa.array([f"text {i}" for i in range(10_000)])
    tracemalloc.start()
    rows = sum(len(counts) for _, counts in language.ngram_counts(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 60 << 20
