import random
import re

import numpy as np
import xxhash

from tidewater.llm import components, simhash


def groups_by_brute_force(values, max_bits):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    return {v: root(v) for v in values}


def test_links_join_the_same_groups(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(12):  # families around a centre, from sparse to dense
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 5, 60])):
            flipped = centre
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    groups = groups_by_brute_force(values, 4)
    mine = [roots.get(s, s) for (s,) in signed]
    theirs = [groups[v] for v in values]
    assert len(set(mine)) == len(set(theirs)) == len(set(zip(mine, theirs)))
    assert links.count() < 70 * len(values)


def test_fingerprints_by_brute_force():
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "a A a", "É é\x0bÀ b c d", "w " * 500]
    texts += [" ".join(rng.choices(["Ab", "c", "Ünd", "x,", "中文"], k=n)) for n in (3, 4, 5, 40, 3_000)]
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text) % (1 << 64) == bits


def test_pairs_below_the_guaranteed_matches_are_not_linked(spark):
    values = [0, 0x0101010101, 0x01010101, 0x0F << 32 | 0x0F << 56]  # 5, 4 and 8 bits from zero
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {(r.a, r.b) for r in links.collect()} == {(0, 0x01010101), (0x01010101, 0x0101010101)}


def test_large_entries_are_split_without_losing_links():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 40, 3_000, dtype=np.uint64)  # one entry: three bytes in common
    flips = np.uint64(1) << rng.integers(0, 40, (3, 1_000), dtype=np.uint64)
    values = np.unique(np.concatenate([centres, *(centres[:1_000] ^ f for f in flips)]))

    def groups(links):
        parent = {v: v for v in values.tolist()}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in np.concatenate([np.zeros((2, 0), np.uint64), *links], axis=1).T.tolist():
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        return [root(v) for v in values.tolist()]

    found = groups(simhash.split_links(values, 4))
    assert found == groups(simhash.joining_links(values, 4)) and len(set(found)) < len(values)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert components.component_roots(links).select("root").distinct().count() == 1


def test_many_near_values_give_few_links():
    values = np.arange(512, dtype=np.uint64)  # nine bits, all linked through others
    links = np.concatenate(simhash.joining_links(values, 4), axis=1)
    assert links.shape[1] == len(values) - 1


def test_copies_blank_texts_and_empty_tables(spark):
    text = "One two three four five six"
    rows = [(4, text), (2, text.upper()), (9, text), (9, text), (7, None), (5, " \n"), (8, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    result = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in result.items()} == {4: 2, 2: 2, 9: 2, 7: 5, 5: 5, 8: 8}
    assert result[7].fingerprint == "0" * 16
    assert simhash.near_duplicates(df.limit(0)).count() == 0
