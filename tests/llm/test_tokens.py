import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import bpe, token_counts


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.vocabulary_path(), encoding="utf-8") as f:
        return bpe.ByteBpe(f.read())


def odd_texts(n):
    """Invented character soup: white space of many kinds, contractions, wide characters."""
    rng = random.Random(5)
    alphabet = [*" \n\t\xa0　 \x1c\x85'.,!?abcdst éàñ中文😀½²٣́’_-<|>0123"]
    alphabet += ["<|endoftext|>", "'s", "'ll", "  ", "\n\n", " the", "ation"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(n)]


def test_encoder_agrees_with_library(encoder):
    texts = odd_texts(20_000)
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u4") for ids in encoder.encode(texts)]
    assert [ids.tolist() for ids in got] == expected
    assert [encoder.decode(ids) for ids in got] == texts


def test_no_token_spans_a_forced_boundary(encoder):
    assert encoder.boundary[ord("a"), ord(" ")] and not encoder.boundary[ord(" "), ord("a")]


def test_long_texts_without_spaces_fall_into_short_fragments(encoder):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcXYZ019+/=_'é中文字漢", k=50_000)), "".join(rng.choices("语言模型数据处理", k=5_000))]
    fragments = encoder.fragments(texts)
    assert ["".join(f) for f in fragments] == texts
    assert all(max(map(len, f)) < 200 for f in fragments)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids
    assert encoder.fragments(["", "a", ""]) == [[""], ["a"], [""]]


def test_column_round_trip_and_counts(spark, encoder):
    texts = [None, "", " ", "x" * 70_000, "a b " * 20_000, *odd_texts(500)]
    rows = [(i % 400, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    path = bpe.vocabulary_path()
    back = bpe.decode_ids(bpe.encode_texts(docs, path), path).toPandas()
    assert back.decoded.tolist() == [t or "" for t in texts]
    assert back.columns.tolist() == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    counted = token_counts.count_tokens(docs, path).toPandas()
    assert counted.n_tokens.tolist() == back.token_ids.map(len).tolist()
    for empty in (bpe.encode_texts(docs.limit(0), path), token_counts.count_tokens(docs.limit(0), path)):
        assert empty.count() == 0


def test_round_trip_digests(spark):
    docs = spark.createDataFrame([(1, None), (2, "Hello there")], "doc_id long, text string")
    checked = bpe.check_round_trip(docs, bpe.vocabulary_path())
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("d"))
    assert checked.join(texts, "doc_id").where("d = decoded_sha256").count() == 2
