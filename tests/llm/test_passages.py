import random
from hashlib import sha256

from tidewater.llm import passages

SCHEMA = "doc_id long, text string"


def brute_force(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                removed[i : i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, r in zip(words, removed) if not r)
        result[doc_id] = (len(words), sum(removed), sha256(kept).hexdigest())
    return result


def found(df, **options):
    rows = passages.remove_repeated_passages(df, **options).collect()
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}


def test_agrees_with_brute_force(spark):
    rng = random.Random(2)
    shared = [" ".join(rng.choices("abcdefgh", k=n)) for n in (20, 21, 45, 120)]
    rows = [(-7, None), (-3, ""), (-2, " \n "), (5_000_000_000, "x " * 900), (5_000_000_001, "y\tx " * 300)]
    for i in range(200):
        own = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 50))) for _ in range(3)]
        rows.append((3 * i, "\n".join([own[0], rng.choice(shared), own[1], rng.choice(shared)[:60], own[2]])))
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(df) == brute_force(rows, 20)
    assert found(df, window=8, seed=5) == brute_force(rows, 8)


def test_spans_texts_and_other_columns(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, "k", passage, 9), (2, None, f"Before\n\nthis:  {passage} after\nit", 9), (3, "z", passage, 9), (4, "n", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, spans string, text string, n_chars int")
    by_id = {r.doc_id: r for r in passages.remove_repeated_passages(df).collect()}
    assert by_id[2].spans == [[2, 27]] and by_id[2].text == "Before\n\nthis: after\nit"
    kept = passages.replace_texts(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.n_chars) for r in kept.collect()) == [(1, len(passage)), (2, 22), (4, None)]


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], SCHEMA)
    assert [r.n_removed for r in passages.remove_repeated_passages(df).collect()] == [0, 0]
    assert passages.remove_repeated_passages(df.limit(0)).count() == 0
