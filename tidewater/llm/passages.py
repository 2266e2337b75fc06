"""Removal of passages that repeat across documents, by parsing each document against
the blocks of an index over the whole corpus.

A passage counts as repeated where a window of ``window`` consecutive words also starts
earlier: in a document with a smaller id, or earlier in the same one. The parse is a
relative Lempel-Ziv factorisation cut down to what that needs:

1. Seeds. From every window the sequences of ``SEED_WORDS`` words with the smallest hash
   are picked, so equal windows pick equal seeds at equal places, and about one word in six
   starts a seed. Seeds that occur once cannot lie in a repeated window.
2. Index blocks. Windows around repeated seeds are looked up in the reference index,
   which is cut into blocks by hash; each block keeps the earliest place of every window.
3. Factors. In each document, runs of windows found earlier join to factors. Since every
   window at the edge of a factor was itself looked up, factors end exactly at the last
   word that an earlier passage shares.

Whatever repeats within one task is settled there and leaves it once, so a passage in a
third of all documents makes no large block. Blocks of text and of the index hold about
``BLOCK_BYTES`` of text at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w

WINDOW_WORDS = 20
SEED_WORDS = 10
BLOCK_BYTES = 6 << 20
SECOND_FACTOR = 0xA0761D6478BD642F

PLACES = np.dtype([("doc", "<i8"), ("word", "<i4")])
KEYS = np.dtype([("high", "<u8"), ("low", "<u4")])
#: ``keys`` are looked up in index block ``block``; ``found`` are places already settled.
INDEX_ROWS = "block int, keys binary, places binary, often binary, found binary"
TEXT_ROWS = "block int, places binary"


def _text_block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (ids ^ (ids >> 15)) % blocks


def _packed(order: np.ndarray, blocks: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Split columns by block number: ``(block, bytes of each column)``."""
    by = np.argsort(order, kind="stable")
    cuts = np.searchsorted(order[by], np.arange(blocks + 1))
    columns = [c[by] for c in columns]
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        yield b, *(c[cuts[b] : cuts[b + 1]].tobytes() for c in columns)


def _index_rows(keys: np.ndarray, places: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Send the first place of each distinct key to its index block; later places of the
    same task, known to repeat, only pass through. A place given twice counts once."""
    order = np.lexsort((places["word"], places["doc"], keys["low"], keys["high"]))
    keys, places = keys[order], places[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    once = new | np.append(True, places[1:] != places[:-1])[: len(keys)]
    keys, places, new = keys[once], places[once], new[once]
    often = np.diff(np.append(np.flatnonzero(new), len(keys))) > 1
    rows = {
        b: [k, p, o, b""]
        for b, k, p, o in _packed((keys["high"][new] % np.uint64(blocks)).astype(np.int64), blocks, keys[new], places[new], often)
    }
    later = places[~new]
    for b, p in _packed(_text_block(later["doc"], blocks), blocks, later):
        rows.setdefault(b, [b"", b"", b"", b""])[3] = p
    return pa.RecordBatch.from_arrays(
        [pa.array(list(rows), pa.int32()), *(pa.array([r[i] for r in rows.values()], pa.binary()) for i in range(4))],
        names=["block", "keys", "places", "often", "found"],
    )


def _joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _look_up(index: DataFrame, blocks: int, earlier: bool) -> DataFrame:
    """Merge each index block and return the places found, by block of text: those with
    an earlier place of equal key (``earlier``), or all whose key occurs twice."""

    def run(table: pa.Table) -> pa.Table:
        keys, places = _joined(table["keys"], KEYS), _joined(table["places"], PLACES)
        often = _joined(table["often"], np.dtype(bool))
        order = np.lexsort((places["word"], places["doc"], keys["low"], keys["high"]))
        same = keys[order][1:] == keys[order][:-1]
        found = np.append(False, same)[: len(keys)]
        if not earlier:
            found = found | np.append(same, False)[: len(keys)] | often[order]
        settled = np.concatenate([places[order][found], _joined(table["found"], PLACES)])
        rows = list(_packed(_text_block(settled["doc"], blocks), blocks, settled))
        return pa.table(
            [pa.array([b for b, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())],
            names=["block", "places"],
        )

    return index.groupBy("block").applyInArrow(run, TEXT_ROWS)


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``length`` consecutive values."""
    span = 1
    while 2 * span <= length:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def seed_places(words: w.Words, hashes: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the seeds that a block's windows pick."""
    whole = w.whole_windows(words, window)
    seeds = w.window_hashes(hashes, seed)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    span = window - seed + 1
    smallest = np.where(whole, _sliding(seeds, span, np.minimum)[: len(whole)], 0)
    edge = np.zeros(span - 1, np.uint64)
    picked = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), span, np.maximum) == seeds)
    return picked, seeds[picked]


def _places(words: w.Words, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    owner = np.searchsorted(words.first, at, "right") - 1
    places = np.empty(len(at), PLACES)
    places["doc"] = ids[words.row + owner]
    places["word"] = at - words.first[owner]
    return places


def _seed_index(docs: DataFrame, blocks: int, window: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, places = batch.column(0).to_numpy(), [np.zeros(0, KEYS)], [np.zeros(0, PLACES)]
            for block in w.word_blocks(batch.column(1)):
                at, hashes = seed_places(block, w.word_hashes(block), window, seed)
                keys.append(np.zeros(len(at), KEYS))
                keys[-1]["high"] = hashes
                places.append(_places(block, ids, at))
            yield _index_rows(np.concatenate(keys), np.concatenate(places), blocks)

    return docs.select("doc_id", "text").mapInArrow(run, INDEX_ROWS)


def _word_flags(words: w.Words, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Mark the words of a block that ``places``, ordered by document, name."""
    own = ids[words.row : words.row + words.rows]
    flags = np.zeros(len(words.starts) + 1, bool)
    begin, end = np.searchsorted(places["doc"], own), np.searchsorted(places["doc"], own, "right")
    for r in np.flatnonzero(end > begin).tolist():
        flags[words.first[r] + places["word"][begin[r] : end[r]]] = True
    return flags[:-1]


def _spread(flags: np.ndarray, before: int, after: int) -> np.ndarray:
    """Mark also the ``before`` positions before and ``after`` positions after a mark."""
    marks = np.append(0, np.cumsum(flags))
    at = np.arange(len(flags))
    return marks[np.minimum(at + before + 1, len(flags))] > marks[np.maximum(at - after, 0)]


def _in_order(docs: pa.Table, found: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """A text block's ids, texts and places, all by document id."""
    docs = docs.sort_by("doc_id")
    places = np.sort(_joined(found["places"], PLACES), order=["doc", "word"])
    return docs["doc_id"].to_numpy(), docs["text"].combine_chunks(), places


def _window_index(texts: DataFrame, seeds: DataFrame, blocks: int, window: int, seed: int) -> DataFrame:
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        ids, column, marked = _in_order(docs, found)
        keys, places = [np.zeros(0, KEYS)], [np.zeros(0, PLACES)]
        for block in w.word_blocks(column) if len(marked) and len(ids) else ():
            around = _spread(_word_flags(block, ids, marked), window - seed, 0)
            at = np.flatnonzero(w.whole_windows(block, window) & around[: max(len(around) - window + 1, 0)])
            hashes = w.word_hashes(block)
            keys.append(np.empty(len(at), KEYS))
            keys[-1]["high"] = w.window_hashes(hashes, window)[at]
            keys[-1]["low"] = w.window_hashes(hashes, window, SECOND_FACTOR)[at] >> np.uint64(32)
            places.append(_places(block, ids, at))
        return pa.Table.from_batches([_index_rows(np.concatenate(keys), np.concatenate(places), blocks)])

    return texts.groupBy("block").cogroup(seeds.groupBy("block")).applyInArrow(run, INDEX_ROWS)


def _runs(flags: np.ndarray) -> np.ndarray:
    """Begin and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """Cut every word that lies in a repeated window out of each whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans``
    (array of the removed runs, as first word and word after the last, from 0), ``text``
    (what is left, with its own white space; unchanged if nothing was removed, so null
    stays null) and ``kept_sha256`` (of the kept words joined by single spaces).

    All windows are judged on the input. The earliest occurrence of a passage stays.
    Null, blank and short texts lose nothing. Rows with one id are one document: repeated
    rows do not count as copies of each other. Rows without an id are left out. An empty
    table gives an empty table; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 13 + size // BLOCK_BYTES
    id_ = F.col("doc_id")
    placed = texts.select(
        F.pmod(id_.bitwiseXOR(F.shiftright(id_, 15)), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text"
    )
    seeds = _look_up(_seed_index(texts, blocks, window, seed), blocks, earlier=False)
    repeats = _look_up(_window_index(placed, seeds, blocks, window, seed), blocks, earlier=True)

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, column, marked = _in_order(table, found)
        rows = []
        for block in w.word_blocks(column) if len(ids) else ():
            repeated = _spread(_word_flags(block, ids, marked), 0, window - 1)
            data = block.data.tobytes()
            starts, ends = block.starts.tolist(), block.ends.tolist()
            for r in range(block.rows):
                a, b = block.first[r : r + 2].tolist()
                original = column[block.row + r].as_py()
                kept, spans = original, _runs(repeated[a:b])
                if len(spans):
                    pieces = _runs(~repeated[a:b]) + a
                    kept = b" ".join(data[starts[i] : ends[j - 1]] for i, j in pieces.tolist()).decode()
                joined = b" ".join((kept or "").encode().split())
                rows.append((int(ids[block.row + r]), b - a, int(np.diff(spans).sum()), spans.tolist(), kept, sha256(joined).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string(), pa.string()]
        names = ["doc_id", "n_words", "n_removed", "spans", "text", "kept_sha256"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return placed.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        run, "doc_id long, n_words long, n_removed long, spans array<array<long>>, text string, kept_sha256 string"
    )


def replace_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, if there, set to
    the new length. Documents of which nothing is left are dropped; all columns keep their
    names and order."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    texts = cut.groupBy("doc_id").agg(F.first("text").alias("text"))  # rows with one id are one document
    joined = docs.drop("text").join(texts, "doc_id")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return joined.select(docs.columns)


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the
    rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
