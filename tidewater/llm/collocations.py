"""Phrases whose words keep company far more often than apart, per language.

A phrase can only be frequent if every shorter phrase inside it is, so texts are read three
times: for words, for pairs of frequent words, and for longer phrases of frequent pairs.
Each task counts its n-grams in counting quotient filters, one per range of permuted
n-grams, and the filters of all tasks are merged range by range. What is frequent so far
goes to the tasks as a bitmap of bounded size: it may let a rare phrase through, which the
exact counts drop later, but never holds a frequent one back.

Words are numbered by a 64-bit hash of language and spelling. Should a frequent word ever
share its number with another word, the count starts again with another hash function.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import quotient_filter as qf
from tidewater.llm import words as w
from tidewater.llm.store import stored

UNKNOWN_LANGUAGE = "und"
#: Distinct words or n-grams that a task holds before it hands them on.
HELD_ENTRIES = 1 << 20
#: Words of text per range of n-grams, which bounds what is merged at once.
RANGE_WORDS = 1 << 21
#: Bits of the largest bitmap sent to the tasks (64 MB).
MAX_BITS = 29
HASH_SEEDS = 5

_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_STOP
_INSIDE[[0x20, 0x09]] = False


def numbered_words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[w.Words, np.ndarray, np.ndarray]]:
    """``(words, ids, pieces)`` of runs of a batch's texts. Two words lie in the same piece
    of one text if their piece numbers are equal."""
    languages = batch.column(1).fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    salts = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in languages.dictionary.to_pylist()]
    salts = np.array(salts, np.uint64)[languages.indices.to_numpy()]
    for block in w.word_blocks(batch.column(0), lower=True, inside_word=_INSIDE.__getitem__):
        rows = block.owner()
        ids = w.mix(w.word_hashes(block, seed) ^ salts[block.row + rows])
        yield block, ids, np.cumsum(_STOP[block.data])[block.starts] + rows


def count_words(docs: DataFrame, min_count: int, seed: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of every word used ``min_count`` times in its
    language, and an empty word per language with the number of all its words.
    ``clash`` says that another word has the same id."""

    def merged(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables).group_by(["id", "lang", "word"]).aggregate([("n", "sum")])
        return table.rename_columns(["id", "lang", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            languages = batch.column(1).fill_null(UNKNOWN_LANGUAGE)
            for block, ids, _ in numbered_words(batch, seed):
                distinct, first, n = np.unique(ids, return_index=True, return_counts=True)
                rows = block.row + block.owner()
                spelled = [block.data[a:b].tobytes() for a, b in zip(block.starts[first].tolist(), block.ends[first].tolist())]
                held.append(pa.table({
                    "id": distinct.view(np.int64), "lang": languages.take(pa.array(rows[first])),
                    "word": pa.array(spelled, pa.binary()).cast(pa.string()), "n": n,
                }))
                used = languages.take(pa.array(rows)).value_counts()
                ids_ = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), signed=True) for x in used.field(0).to_pylist()]
                held.append(pa.table({
                    "id": pa.array(ids_, pa.int64()), "lang": used.field(0),
                    "word": pa.array([""] * len(used)), "n": used.field(1),
                }))
                size += len(distinct)
                if size > HELD_ENTRIES:
                    held = [merged(held)]
                    size = held[0].num_rows
                    if size > HELD_ENTRIES // 2:
                        yield from held[0].to_batches()
                        held, size = [], 0
        if held:
            yield from merged(held).to_batches()

    seen = docs.mapInArrow(count, "id long, lang string, word string, n long").repartition("id")
    spellings = seen.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    return (
        spellings.groupBy("id")
        .agg(F.sum("n").alias("n"), F.max("lang").alias("lang"), F.max("word").alias("word"), (F.count("*") > 1).alias("clash"))
        .where((F.col("n") >= min_count) | (F.col("word") == ""))
    )


def bitmap_of(df: DataFrame, number: str) -> np.ndarray:
    """Mark the lower bits of every number in a bitmap with room for 16 bits per row, but
    never more than ``MAX_BITS`` bits say."""
    bits = min(max(18, (16 * df.count()).bit_length()), MAX_BITS)
    place = F.col(number).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = df.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((1 << bits) // 8, np.uint8)
    for part in parts.toLocalIterator():
        at = (part["part"] - 1) * 4096
        marks[at : at + 4096] = np.frombuffer(part["bits"], np.uint8)
    return marks


def marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers & np.uint64(len(marks) * 8 - 1)
    return (marks[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_phrases(
    docs: DataFrame, lengths: list[int], known: np.ndarray, known_length: int, min_count: int, ranges: int, seed: int
) -> DataFrame:
    """``gram`` (word ids), ``key`` (its permuted first id) and ``a`` of all phrases of the
    given lengths that occur ``min_count`` times. Phrases in which a part of
    ``known_length`` words isn't marked in ``known`` are left out."""
    marks = docs.sparkSession.sparkContext.broadcast(known)
    used_bits = max(ranges - 1, 0).bit_length()

    def phrases(block_ids: np.ndarray, pieces: np.ndarray) -> Iterator[np.ndarray]:
        m = len(block_ids) - known_length + 1
        if m <= 0:
            return
        parts = np.column_stack([block_ids[j : j + m] for j in range(known_length)])
        parts = marked(marks.value, qf.permute(parts)[:, 0] if known_length > 1 else parts[:, 0])
        for n in lengths:
            m = len(block_ids) - n + 1
            if m <= 0:
                continue
            good = pieces[:m] == pieces[n - 1 :]
            for j in range(n - known_length + 1):
                good &= parts[j : j + m]
            at = np.flatnonzero(good)
            yield qf.permute(np.column_stack([block_ids[at + j] for j in range(n)]))

    def filters(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for n, tables in held.items():
            keys, counts = qf.combined(np.concatenate([k for k, _ in tables]), np.concatenate([c for _, c in tables]))
            part = (keys[:, 0] >> np.uint64(64 - used_bits)).astype(np.int64) if used_bits else np.zeros(len(keys), np.int64)
            cuts = np.searchsorted(part, np.arange((1 << used_bits) + 1))
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                rows = slice(cuts[p], cuts[p + 1])
                data = qf.pack(keys[rows], counts[rows], used_bits)
                yield pa.RecordBatch.from_pydict({"words": pa.array([n], pa.int32()), "part": [p], "filter": pa.array([data], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for _, ids, pieces in numbered_words(batch, seed):
                for keys in phrases(ids, pieces):
                    if len(keys):
                        table = qf.combined(keys, np.ones(len(keys), np.int64))
                        held.setdefault(keys.shape[1], []).append(table)
                        size += len(table[0])
                if size > HELD_ENTRIES:
                    yield from filters(held)
                    held, size = {}, 0
        yield from filters(held)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = qf.merge(table["filter"].to_pylist())
        often = counts >= min_count
        keys, counts = keys[often], counts[often]
        ids = np.ascontiguousarray(qf.restore(keys)).view(np.int64)
        grams = pa.ListArray.from_arrays(np.arange(0, ids.size + 1, ids.shape[1], dtype=np.int32), pa.array(ids.ravel()))
        return pa.table({"gram": grams, "key": np.ascontiguousarray(keys[:, 0]).view(np.int64), "a": counts})

    packed = docs.mapInArrow(count, "words int, part long, filter binary")
    return packed.groupBy("words", "part").applyInArrow(merge, "gram array<long>, key long, a long")


def _wide(count: str | Column) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def with_parts(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Join phrases with the phrases one word shorter that they begin and end with: adds
    their language, their text and the counts of all their first parts and rests, from the
    shortest first part on."""
    n = F.size("gram")
    beginning = shorter.select(
        F.col("gram").alias("first"), "lang", F.col("phrase").alias("first_phrase"), F.col("firsts").alias("inner_firsts"), F.col("a").alias("first_a")
    )
    ending = shorter.select(
        F.col("gram").alias("rest"), F.element_at("spelled", -1).alias("last_word"), F.col("rests").alias("inner_rests"), F.col("a").alias("rest_a")
    )
    return (
        longer.select("gram", "a", F.slice("gram", 1, n - 1).alias("first"), F.slice("gram", 2, n - 1).alias("rest"))
        .join(beginning, "first")
        .join(ending, "rest")
        .select(
            "gram", "a", "lang",
            F.concat_ws(" ", "first_phrase", "last_word").alias("phrase"),
            F.array("last_word").alias("spelled"),
            F.concat("inner_firsts", F.array("first_a")).alias("firsts"),
            F.concat(F.array("rest_a"), "inner_rests").alias("rests"),
        )
    )


def without_fragments(phrases: DataFrame, longer: DataFrame | None, share_percent: int) -> DataFrame:
    """Drop phrases of which ``share_percent`` of all occurrences lie in one longer phrase.
    Phrases one word longer suffice: each further word can only lower the count."""
    if longer is None:
        return phrases
    n = F.size("gram")
    around = longer.select(F.explode(F.array(F.slice("gram", 1, n - 1), F.slice("gram", 2, n - 1))).alias("gram"), "a")
    most = around.groupBy("gram").agg(F.max("a").alias("around"))
    inside = _wide("around") * 100 >= _wide("a") * share_percent
    return phrases.join(most, "gram", "left").where(F.col("around").isNull() | ~inside).drop("around")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, share_percent: int = 80) -> DataFrame:
    """The strongest phrases of two to four words per language: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Takes ``text`` and ``lang``; other columns are ignored. Texts are put in lower case
    (A-Z) and cut at ``.,;:!?`` and line ends; phrases don't cross such cuts. A phrase that
    occurs ``a`` times is cut into two parts with counts ``l`` and ``r``; the cut with the
    lowest ``2000000 * a / (l + r)``, rounded down, gives its score, the first of equal
    ones. Phrases found mostly inside one longer phrase are dropped. Equal scores are ordered
    by ``a``, then by phrase. ``n`` counts all words of the language.

    A null or empty text has no words, a null language counts as ``und``, repeated rows
    count each time, texts of any length are read whole, and an empty table gives an empty
    table.
    """
    texts = docs.select(F.col("text").alias("text"), F.col("lang").alias("lang"))
    for seed in range(HASH_SEEDS):
        counted = stored(count_words(texts, min_count, seed), "frequent-words")
        if counted.where("clash").isEmpty():
            break
    else:
        raise RuntimeError("frequent words share their hash with other words under every hash function")
    totals = counted.where("word = ''").select("lang", F.col("n"))
    frequent = counted.where("word <> ''")
    none = F.array().cast("array<long>")
    words = frequent.select(
        F.array("id").alias("gram"), F.col("n").alias("a"), "lang", F.col("word").alias("phrase"),
        F.array("word").alias("spelled"), none.alias("firsts"), none.alias("rests"),
    )
    ranges = (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS + 1
    pairs = stored(count_phrases(texts, [2], bitmap_of(frequent, "id"), 1, min_count, ranges, seed), "frequent-pairs")
    long = stored(count_phrases(texts, [3, 4], bitmap_of(pairs, "key"), 2, min_count, ranges, seed), "frequent-phrases")

    levels, shorter = [], words
    for counts in (pairs, long.where("size(gram) = 3"), long.where("size(gram) = 4")):
        shorter = stored(with_parts(counts, shorter), "phrases-with-parts")
        levels.append(shorter)
    kept = [without_fragments(level, longer, share_percent) for level, longer in zip(levels, [*levels[1:], None])]
    phrases = kept[0].unionByName(kept[1]).unionByName(kept[2])

    def cut(l: Column, i: Column) -> Column:
        r = F.get("rests", i)
        score = F.call_function("div", _wide("a") * 2_000_000, _wide(l) + _wide(r))
        return F.struct(score.alias("score"), i.alias("cut"), l.alias("l"), r.alias("r"))

    scored = phrases.select("lang", "phrase", "a", F.array_min(F.transform("firsts", cut)).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases per language of all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
