import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm.mixing import document_mix, mixed_documents, plan_mix, shard_quotas

SCHEMA = "doc_id long, text string, source string, size string, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share by weight, stop sources at their limit, share the excess, until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {s: 0.0 for s in names if not sizes[s]}
    while True:
        left = sum(sizes.values()) * share - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        given = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: float(sizes[s] * repeats) for s in free if given[s] > sizes[s] * repeats}
        if not over:
            return fixed | given
        fixed |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [
        (i, " ".join(f"w{i}x{j}" for j in range(rng.randrange(60))) + "\n", rng.choice(["a"] * 5 + ["b", "c", "d", None, "é"]), "x", "y")
        for i in range(400)
    ]
    rows += [(None, "no id", "a", "x", "y"), (901, None, "a", "x", "y"), (902, "", "empty", "x", "y"), (903, "long text " * 3000, "f", "x", "y")]
    return rows + [rows[7]] * 3


def test_every_source_gives_its_target(spark, rows):
    options = {"block_words": 50, "shard_words": 3000}
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plan = plan_mix(df, **options).collect()
    assert len(plan) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(d.words for d in r.draws)
    want = targets(sizes)
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    key = lambda r: (r.doc_id is None, r.doc_id, str(r.draws))
    assert sorted(plan_mix(df.repartition(9), **options).collect(), key=key) == sorted(plan, key=key)

    mix = mixed_documents(df, **options).collect()
    texts = {r[0]: r[1] for r in rows}
    words, shards = Counter(), defaultdict(list)
    for r in mix:
        words[r.doc_id] += len(WORD.findall(r.text))
        shards[r.shard].append(r.place)
        assert texts[r.doc_id].startswith(r.text)
    per_id = Counter()
    for r in plan:
        per_id[r.doc_id] += r.taken
    assert words == +per_id
    assert all(sorted(places) == list(range(1, len(places) + 1)) for places in shards.values())
    assert len(shards) > 8


def test_quotas_deal_every_block_once_and_fill_shards_evenly():
    blocks = [700, 0, 31, 250, 1]
    depth, filled, share = 4, Counter(), Counter()
    for seed in range(30):
        shards = Counter()
        for number, own in enumerate(blocks):
            beside = [sum(b for i, b in enumerate(blocks) if i >> level == number >> level ^ 1) for level in range(3)]
            end = 0
            for part in range(4):
                for shard, first, n in shard_quotas(own, beside, number, depth, 2, part, seed):
                    assert first == end and shard >> 2 == part
                    end += n
                    shards[shard] += n
                    share[number, shard < 8] += n
            assert end == own
        assert max(shards.values()) - min(shards.values()) <= 1
        filled[sum(shards.values())] += 1
    assert filled == {sum(blocks): 30}
    assert 0.45 < share[2, True] / (31 * 30) < 0.55  # a small source isn't kept together


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_are_found_in_the_shards(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert all(r.taken == sum(d.words for d in r.draws) and len(r.places) == len(r.draws) for r in found)
    places = sorted((p.shard, p.place) for r in found for p in r.places)
    assert places == sorted((r.shard, r.place) for r in mixed_documents(df).collect())
