"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit one binary classifier over hashed
byte n-grams tells the languages with a one from those with a zero. A text's language is
the one whose codeword has the smallest loss over all bits, each bit weighted by how
reliably its classifier gave it for training texts of that language. A few wrong bits are
thereby corrected; texts whose two best codewords lie close are marked as ambiguous.

The classifiers are fitted on at most about ``TRAIN_DOCS`` whole texts per language,
chosen by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w

UNDETERMINED = "und"
TRAIN_DOCS = 2_000
BUCKETS = 4_096
BLOCK_TEXTS = 256
NGRAMS = (1, 2, 3)
AMBIGUOUS_GAP = 0.2


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, every two rows far apart.

    Up to seven languages get every way of telling them apart in two groups; more get
    rows of a Hadamard matrix, of which any two differ in half their bits.
    """
    if languages <= 7:
        splits = [
            [1 if i == 0 or i in group else -1 for i in range(languages)]
            for size in range(languages - 1)
            for group in combinations(range(1, languages), size)
        ]
        return np.array(splits, np.float64).reshape(len(splits), languages).T
    order = np.ones((1, 1))
    while len(order) < 2 * languages:
        order = np.block([[order, order], [order, -order]])
    return order[1 : languages + 1, 1:]


def _few_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of text of at most ``BLOCK_TEXTS`` rows, since each row gets a table."""
    for first, data, at in w.text_blocks(texts):
        for row in range(0, len(at) - 1, BLOCK_TEXTS):
            own = at[row : row + BLOCK_TEXTS + 1]
            yield first + row, data[own[0] : own[-1]], own - own[0]


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Hashed n-gram counts of whole texts: ``(first row, one row of counts per text)``.
    Letters A-Z count as lower case; digits and ASCII punctuation as one character."""
    plain = w.lower_case(np.arange(256, dtype=np.uint8))
    plain[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
    for first, data, at in _few_texts(texts):
        codes = plain[data].astype(np.uint32)
        owner = np.repeat(np.arange(len(at) - 1) * BUCKETS, np.diff(at))
        counts = np.zeros((len(at) - 1) * BUCKETS, np.int64)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            grams = grams[: len(codes) - n + 1] * np.uint32(257) + codes[n - 1 :]
            if n in NGRAMS and len(grams):
                bucket = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
                same = owner[: len(grams)] == owner[n - 1 :]
                counts += np.bincount((owner[: len(grams)] + bucket)[same], minlength=len(counts))
        yield first, counts.reshape(-1, BUCKETS)


def _evidence(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each text's log odds for each bit: the mean over its n-grams, firmer the more there
    are, up to a hundred."""
    total = counts.sum(axis=1, keepdims=True)
    return (counts @ weights) / np.maximum(total, 1) * np.sqrt(np.minimum(total, 100))


def _training_rows(labelled: DataFrame, limit: int) -> DataFrame:
    """``language`` and ``text`` of about ``limit`` texts of each language at most. Only the
    sizes of larger languages are broadcast: at most one for every ``limit`` texts."""
    sizes = labelled.groupBy("language").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1e6
    return (
        labelled.join(F.broadcast(sizes.where(F.col("n") > limit)), "language", "left")
        .where(share * F.coalesce("n", F.lit(0)) < limit)
        .select("language", "text")
    )


def train(labelled: DataFrame, limit: int = TRAIN_DOCS) -> dict:
    """Fit the bit classifiers on columns ``doc_id``, ``text`` and ``language``.

    Rows without text or language are left out. Without any labelled row the model knows
    no language and finds none."""
    rows = _training_rows(labelled.where("text is not null and language is not null"), limit)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            found: dict[str, np.ndarray] = {}
            for first, counts in ngram_counts(batch.column(1)):
                own = labels[first : first + len(counts)]
                for language in set(own):
                    found[language] = found.get(language, 0) + counts[own == language].sum(axis=0)
            for language, total in found.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["language", "bucket", "n"]
                )

    table = (
        rows.mapInArrow(sums, "language string, bucket long, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(set(table["language"].to_pylist()))
    counts = np.zeros((len(languages), BUCKETS))
    row = np.searchsorted(languages, table["language"].to_pylist()) if languages else []
    counts[row, table["bucket"].to_numpy()] = table["n"].to_numpy()
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).T.astype(float), (codes < 0).T.astype(float)
    mean = lambda groups: groups @ shares / np.maximum(groups.sum(axis=1, keepdims=True), 1)
    model = {"languages": languages, "codes": codes, "weights": np.log(mean(ones) / mean(zeros)).T if len(languages) > 1 else np.zeros((BUCKETS, 0))}
    model["trust"] = _reliability(rows, model)
    return model


def _reliability(rows: DataFrame, model: dict) -> np.ndarray:
    """Share of each language's training texts for which each bit comes out right, as
    weights that add up to one per language."""
    languages, codes, weights = model["languages"], model["codes"], model["weights"]
    if codes.size == 0:
        return codes

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a language whose texts are all empty was not learned
            batch = batch.filter(pa.compute.is_in(batch.column(0), pa.array(languages, pa.string())))
            row = np.searchsorted(languages, batch.column(0).to_pylist())
            right = np.zeros(codes.shape, np.int64)
            for first, counts in ngram_counts(batch.column(1)):
                own = row[first : first + len(counts)]
                np.add.at(right, own, _evidence(counts, weights) * codes[own] > 0)
            at = np.arange(right.size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(right.ravel())], names=["cell", "n"])

    table = rows.mapInArrow(check, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    right = np.zeros(codes.size)
    right[table["cell"].to_numpy()] = table["n"].to_numpy()
    right = right.reshape(codes.shape) + 1
    return right / right.sum(axis=1, keepdims=True)


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to each row from its whole
    text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language. Of languages with equal loss the first by name wins.
    Columns already so named are replaced; repeated rows and other columns stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, ambiguous boolean")
    def decide(texts):
        import pandas as pd

        known = model.value
        languages, codes, trust = known["languages"], known["codes"], known["trust"]
        parts = []
        for _, counts in ngram_counts(pa.array(texts, pa.string(), from_pandas=True)):
            bits = _evidence(counts, known["weights"])
            loss = np.stack([np.logaddexp(0, -2 * bits * c) @ t for c, t in zip(codes, trust)], axis=1)
            odds = np.exp((loss.min(axis=1, keepdims=True) - loss) * max(codes.shape[1], 1) / 2)
            odds /= odds.sum(axis=1, keepdims=True)
            best = np.sort(odds, axis=1)[:, ::-1]
            second = best[:, 1] if len(languages) > 1 else np.zeros(len(best))
            parts.append(pd.DataFrame({
                "language": np.array(languages, object)[odds.argmax(axis=1)],
                "score": best[:, 0],
                "ambiguous": best[:, 0] - second < AMBIGUOUS_GAP,
            }))
        return pd.concat(parts) if parts else pd.DataFrame({"language": [], "score": [], "ambiguous": []})

    if not model.value["languages"]:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    found = docs.withColumn("_found", decide(F.col(text)))
    either = lambda field, other: F.when(has_letter(text), F.col(f"_found.{field}")).otherwise(F.lit(other))
    return found.withColumns({
        "lang_pred": either("language", UNDETERMINED),
        "score": either("score", 0.0),
        "ambiguous": either("ambiguous", True),
    }).drop("_found")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", F.col("lang").alias("language")))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
