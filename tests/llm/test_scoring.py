import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import scoring
from tidewater.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, score string"


@pytest.mark.parametrize(("n", "universe"), [(0, 10), (1, 5), (300, 301), (4_000, 1 << 40)])
def test_elias_fano(n, universe):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, universe, n)).astype(np.uint64)
    asked = np.concatenate([values, rng.integers(0, universe, 300).astype(np.uint64)])
    sequence = EliasFano(values, universe)
    at, equal = sequence.successor(asked)
    assert (at == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()
    assert (sequence[np.arange(n)] == values).all()


def test_scores_agree_with_counting(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["the", "The", "cat", "dog", f"w{i % 40}"], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(1_000, None), (1_005, "\n"), (1_010, "new words only"), (7_000_000_000, "the " * 40_000)]
    learn = {i for i, _ in rows if i % 3}
    got = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), "</s>"] for i, t in rows}
    single = Counter(t for i in learn for t in tokens[i])
    pairs = Counter(p for i in learn for p in zip(["<s>", *tokens[i]], tokens[i]))
    total = single.total() + 0.5 * (len(single) + 1)
    context = single | Counter({"<s>": single["</s>"]})
    share = lambda t: (single[t] + 0.5) / total
    for i, own in tokens.items():
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in single for t in own), single.total())
        assert row.base_score == pytest.approx(sum(math.log10(share(t)) for t in own))
        exact = sum(math.log10((pairs[v, t] + scoring.PRIOR * share(t)) / (context[v] + scoring.PRIOR)) for v, t in zip(["<s>", *own], own))
        assert abs(row.score - exact) <= 0.03 * len(own)


def test_repeated_pairs_are_listed_once():
    rng = np.random.default_rng(3)
    tokens = rng.choice(np.array([5, 1 << 63, (1 << 64) - 1, 0], np.uint64), 500)
    contexts = rng.choice(np.array([0, 7, (1 << scoring.CONTEXT_BITS) - 1], np.uint32), 500)
    learned = (rng.random(500) < 0.5) & (tokens != 5)
    token, context, n, pair = scoring.distinct_pairs(tokens, contexts, learned)
    pairs = [*zip(token.tolist(), context.tolist())]
    assert pairs == sorted(set(zip(tokens.tolist(), contexts.tolist())))
    assert (token[pair] == tokens).all() and (context[pair] == contexts).all()
    counts = Counter(zip(tokens[learned].tolist(), contexts[learned].tolist()))
    assert n.tolist() == [counts[p] for p in pairs]


def test_rows_that_repeat_an_id_add_up(spark):
    score = lambda rows: {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 9).collect()}
    learned = [(1, "a b a b", "x"), (2, "b a", "x"), (None, "a b", "x")]
    apart = score([*learned, (10, "a b c", "x"), (11, "b", "x"), (12, None, "x")])
    together = score([*learned, (10, "a b c", "x"), (10, "b", "x"), (10, None, "x")])
    assert set(together) == {1, 2, 10} and together[1] == apart[1]
    total = lambda name: sum(apart[i][name] for i in (10, 11, 12))
    assert (together[10].n_tokens, together[10].n_known) == (total("n_tokens"), total("n_known"))
    assert together[10].base_score == pytest.approx(total("base_score"))
    # what precedes the first token counts once per id
    assert together[10].score == pytest.approx(total("score") + 2 * math.log10(2 + scoring.PRIOR))


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    row = scoring.score_texts(df, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert scoring.score_texts(df.limit(0), F.lit(True)).count() == 0
