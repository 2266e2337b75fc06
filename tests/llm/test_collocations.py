import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import quotient_filter as qf
from tidewater.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, min_count, top, share_percent):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in frequent.items():
            if p in inside and 100 * inside[p] >= share_percent * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_matches_brute_force(spark):
    rng = random.Random(7)
    vocabulary = ["Rain", "rain", "falls", "on", "the", "old", "mill", "ça", "水车", "of", "new", "york", "a b", "#1"]
    phrases = ["new york", "the old mill", "rain falls on the", "of the"]

    def text():
        return "".join(rng.choice(phrases if rng.random() < 0.4 else vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randrange(40)))

    rows = [(i, text(), rng.choice(["en", "en", "de", None, "und"]), "x", 1) for i in range(300)]
    rows += [(1, None, "en", "x", 1), (None, "", None, "x", 1), (5, "  .. ", "fr", "x", 1), (6, "one two " * 5000, "it", "x", 1)]
    rows += [rows[0]] * 20
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), 12, 25, 80).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 12, 25, 80)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_keep_every_count():
    rng = np.random.default_rng(3)
    top = np.uint64(5 << 61 & (1 << 64) - 1)
    for n in (1, 300, 300_000):
        ids = rng.integers(0, 1 << 63, (n, 3), dtype=np.uint64)
        assert (qf.restore(qf.permute(ids)) == ids).all()
        keys = ids.copy()
        keys[:, 0] = (keys[:, 0] >> np.uint64(3)) | top
        keys[: n // 2, 0] = keys[0, 0]  # different rows with the same leading number
        keys, counts = qf.combined(np.concatenate([keys, keys]), rng.integers(1, 400, 2 * n))
        assert len(keys) == n
        packed = qf.pack(keys, counts, 3)
        back, back_counts = qf.unpack(packed)
        assert (back == keys).all() and (back_counts == counts).all()
        merged, sums = qf.merge([packed, packed])
        assert (merged == keys).all() and (sums == 2 * counts).all()
