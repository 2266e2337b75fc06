import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tidewater.llm import prefix_trie
from tidewater.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def brute_force(chats):
    nodes = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in nodes:
        if path:
            children[path[:-1]] += 1
    for path, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(members) - 1) * words
    result = []
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(chats[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        result.append((min(members), len(path), parent, len(members), children[path], leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return sorted(result)


def some_chats():
    # invented conversations that share beginnings; some repeat whole, some have no turn
    rng = random.Random(4)
    pool = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("", "a b  c"), ("user", "why?\nso"), ("assistant", "x " * 50)]
    chats = {c: [rng.choice(pool[:2] if d < 2 else pool) for d in range(rng.randrange(7))] for c in range(5, 400)}
    chats |= {c: pool[:3] for c in range(1000, 1300)}
    chats[2000] = pool * 60
    chats[2001] = pool * 59 + pool[:2]
    return chats


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BUSY_MEMBERS", 40)
    chats = some_chats()
    rows = [(c, None if d == 0 else d, role or None, text or None, "x") for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", "x"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(tuple(r) for r in conversation_trie(turns, ids).collect()) == brute_force(chats)


def test_a_sketch_too_small_to_prove_anything_changes_nothing(spark, monkeypatch):
    chats = {c: turns for c, turns in some_chats().items() if turns}
    rows = [(c, d, *turn, "x") for c, turns in chats.items() for d, turn in enumerate(turns)]
    monkeypatch.setattr(prefix_trie, "MAX_WIDTH_BITS", 4)
    assert sorted(tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == brute_force(chats)


def test_a_sketch_that_proves_some_prefixes_but_not_what_follows_them(spark, monkeypatch):
    # invented conversations of their own; a small sketch takes some of their prefixes for shared
    chats = {c: [("user", f"{c} {d}") for d in range(8)] for c in range(100)}
    rows = [(c, d, *turn, "x") for c, turns in chats.items() for d, turn in enumerate(turns)]
    monkeypatch.setattr(prefix_trie, "MAX_WIDTH_BITS", 10)
    assert sorted(tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == brute_force(chats)


def test_turns_with_equal_numbers_form_one_chain(spark):
    # invented pairs of conversations whose turns all have the same number
    rows = [(2 * pair + copy, 1, "user", f"{pair} " * n, "x") for pair in range(20) for copy in (0, 1) for n in (1, 2, 4)]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in trie if r.depth) == [(2 * pair, d, 2) for pair in range(20) for d in (1, 2, 3)]
    assert {r.saved_tokens for r in trie if r.depth == 1} == {7}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    assert conversation_trie(empty, spark.range(3).select(F.col("id").alias("conv_id"))).collect()[0]["n_convs"] == 3
