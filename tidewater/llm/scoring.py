"""Scores of texts under an n-gram language model learned from the corpus itself.

The model predicts each token from the one before it. With ``c(w)`` the count of a token,
``n(v, w)`` that of a pair, and ``p(w)`` the smoothed share of a token, its probability is
``(n(v, w) + PRIOR * p(w)) / (c(v) + PRIOR)``: a proper distribution that falls back on
single tokens after rare ones. The logarithm splits in two. The upper part belongs to the
token, the lower one to its predecessor, so each token of a text has to visit only the part
of the model that holds the token itself.

The model is a trie in blocks by token hash: a level of tokens and, below each token, a
level of those that precede it. Both are Elias-Fano sequences in memory maps, pointers
included, with smoothed probabilities quantised to one byte; a pair is found by searching
the successor of the context among its token's children, once however often texts repeat
it. Blocks are built where their tokens arrive and hold about ``BLOCK_TOKENS`` tokens at any
corpus size. The ``HOT_WORDS`` most frequent tokens are spread over all blocks by their
predecessor, and their counts are sent along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.elias_fano import EliasFano

PRIOR = 500.0
HOT_WORDS = 1_000
BLOCK_TOKENS = 2_000_000
LEAST_BLOCKS = 40
ROWS_AT_ONCE = 4_000
TOKENS_AT_ONCE = 500_000
END, START = np.uint64(0x656E64), np.uint64(0x7374617274)
CONTEXT_BITS = 31
_LEARNED = np.uint32(1 << CONTEXT_BITS)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and predecessor's hash of every token, each text's end included."""
    rows, tokens, before = [], [], []
    for block in w.word_blocks(texts, lower=True):
        at = np.arange(len(block.starts)) + block.owner()
        ends = block.first[1:] + np.arange(block.rows)
        own = np.full(len(at) + block.rows, END)
        own[at] = w.word_hashes(block)
        previous = np.append(START, own[:-1])
        previous[ends[:-1] + 1] = START
        rows.append(block.row + np.repeat(np.arange(block.rows), np.diff(block.first) + 1))
        tokens.append(own)
        before.append(previous)
    none = np.zeros(0, np.uint64)
    return tuple(np.concatenate([none.astype(kind), *x]) for x, kind in ((rows, np.int64), (tokens, np.uint64), (before, np.uint64)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that working memory stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _bytes(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _dealt(block: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        yield b, order[cuts[b] : cuts[b + 1]]


def _occurrences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token, context and text id of all tokens dealt to one block."""
    tokens, contexts, ids = [], [], []
    for _, own, repeats, context, offsets, least in zip(*(c.to_pylist() for c in table.columns)):
        contexts.append(np.frombuffer(context, np.uint32))
        tokens.append(np.repeat(np.frombuffer(own, np.uint64), np.frombuffer(repeats, np.uint32)))
        ids.append(np.frombuffer(offsets, f"u{len(offsets) // len(contexts[-1])}").astype(np.int64) + least)
    return np.concatenate(tokens), np.concatenate(contexts), np.concatenate(ids)


def count_words(texts: DataFrame, blocks: int) -> dict:
    """Total and distinct tokens of the texts to learn from, and the most frequent ones
    with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tokens, n = np.unique(_tokens(batch.column(0))[1], return_counts=True)
            parts = list(_dealt((tokens % np.uint64(blocks)).astype(np.int64), blocks))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int32()), _bytes([tokens[at] for _, at in parts]), _bytes([n[at] for _, at in parts])],
                names=["block", "tokens", "n"],
            )

    def merge(table: pa.Table) -> pa.Table:
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.int64)
        distinct, back = np.unique(tokens, return_inverse=True)
        total = np.bincount(back, n, len(distinct)).astype(np.int64)
        top = np.lexsort((distinct, -total))[:HOT_WORDS]
        first = np.arange(len(top)) == 0
        return pa.table(
            [pa.array(distinct[top].view(np.int64)), pa.array(total[top]), pa.array(np.where(first, total.sum(), 0)), pa.array(np.where(first, len(total), 0))],
            names=["token", "n", "all", "distinct"],
        )

    counted = (
        texts.mapInArrow(count, "block int, tokens binary, n binary")
        .groupBy("block").applyInArrow(merge, "token long, n long, all long, distinct long")
        .persist()
    )
    total = counted.agg(F.sum("all"), F.sum("distinct")).first()
    hot = counted.orderBy(F.desc("n"), "token").limit(HOT_WORDS).select("token", "n").toArrow()
    ends = counted.where(F.col("token") == int(END)).select(F.sum("n")).first()[0]
    counted.unpersist()
    tokens = hot["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return {"all": total[0] or 0, "distinct": total[1] or 0, "texts": ends or 0, "hot": tokens[order], "n": hot["n"].to_numpy()[order]}


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.searchsorted(among, values).clip(max=len(among) - 1)
    return at, among[at] == values


def distinct_pairs(tokens: np.ndarray, contexts: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, ...]:
    """Token and context of each distinct pair, in order; how often it was learned; and the
    index of every occurrence's pair."""
    distinct, token = np.unique(tokens, return_inverse=True)
    keys, pair = np.unique((token.astype(np.uint64) << np.uint64(CONTEXT_BITS)) | contexts, return_inverse=True)
    context = (keys & np.uint64((1 << CONTEXT_BITS) - 1)).astype(np.uint32)
    return distinct[keys >> np.uint64(CONTEXT_BITS)], context, np.bincount(pair[learned], minlength=len(keys)), pair


class ModelBlock:
    """One block of the trie: tokens, and below each its predecessors with quantised
    logarithms of the upper part of the pair's probability. It is built from distinct pairs,
    in order of tokens and contexts, and their counts ``n``."""

    def __init__(self, tokens: np.ndarray, contexts: np.ndarray, n: np.ndarray, counts: dict, prior: float):
        self.prior, self.total = prior, counts["all"] + 0.5 * (counts["distinct"] + 1)
        self.hot, self.hot_counts = np.append(counts["hot"], END), np.append(counts["n"], 0)
        new_token = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
        self.tokens = EliasFano(tokens[new_token] >> np.uint64(1), 1 << 63)
        node = np.cumsum(new_token) - 1
        totals = np.bincount(node, n).astype(np.int64)
        self.counts = self.with_hot(tokens[new_token], totals)
        self.children = EliasFano((node.astype(np.uint64) << np.uint64(CONTEXT_BITS)) | contexts, max(1, len(totals)) << CONTEXT_BITS)
        upper = np.log10(n + self.fallback(self.counts[node]))
        edges = np.linspace(upper.min(initial=0), upper.max(initial=0), 257)
        self.codes = np.clip(np.searchsorted(edges, upper, "right") - 1, 0, 255).astype(np.uint8)
        self.levels = np.bincount(self.codes, upper, 256) / np.maximum(np.bincount(self.codes, minlength=256), 1)

    def with_hot(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Counts with those of frequent tokens, of which a block holds only a part, set
        to their totals."""
        at, hot = _find(tokens, self.hot[:-1])
        return np.where(hot, self.hot_counts[at], counts)

    def fallback(self, counts: np.ndarray) -> np.ndarray:
        return self.prior * (counts + 0.5) / self.total

    def look_up(self, tokens: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token, and the upper part's logarithm of each pair."""
        node, known = self.tokens.successor(tokens >> np.uint64(1))
        count = np.zeros(len(tokens), np.int64)
        count[known] = self.counts[node[known]]
        count = self.with_hot(tokens, count)
        upper = np.log10(self.fallback(count))
        # a context is looked for among the children of its token only
        child, seen = self.children.successor((node[known].astype(np.uint64) << np.uint64(CONTEXT_BITS)) | contexts[known])
        upper[np.flatnonzero(known)[seen]] = self.levels[self.codes[child[seen]]]
        return count, upper


def score_texts(
    docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", prior: float = PRIOR
) -> DataFrame:
    """Score every whole text with a model learned from those that ``learn`` selects.

    A-Z count as lower case; tokens are the words and one end per text. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens met in learning), ``train_tokens``,
    ``base_score`` (log10 probability from smoothed single-token shares) and ``score``
    (log10 probability under the model). Null and blank texts consist of their end. Rows
    that repeat an id add up; rows without an id are left out. With nothing to learn from
    all tokens are unknown. Other columns are ignored; an empty table gives an empty table.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    ).where("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = LEAST_BLOCKS + size // (6 * BLOCK_TOKENS)
    counts = count_words(rows.where("learn").select("text"), blocks)
    model = docs.sparkSession.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, learned = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            row, token, before = _tokens(batch.column(1))
            context = (w.mix(before) >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint32)
            _, hot = _find(token, model.value["hot"])
            block = np.where(hot, w.mix(token ^ before), token) % np.uint64(blocks)
            order = np.lexsort((row, token))
            row, token, context, block = row[order], token[order], context[order], block[order]
            least = ids.min(initial=0)
            offsets = (ids - least).astype(np.min_scalar_type(int((ids - least).max(initial=0))))
            columns = [[] for _ in range(6)]
            for b, at in _dealt(block.astype(np.int64), blocks):
                new = np.flatnonzero(np.append(True, token[at][1:] != token[at][:-1]))
                values = (token[at][new], np.diff(np.append(new, len(at))).astype(np.uint32), context[at] | np.where(learned[row[at]], _LEARNED, np.uint32(0)), offsets[row[at]])
                for column, value in zip(columns, (b, *values, least)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *map(_bytes, columns[1:5]), pa.array(columns[5], pa.int64())],
                names=["block", "tokens", "repeats", "contexts", "ids", "least"],
            )

    def score(table: pa.Table) -> pa.Table:
        token, context, doc = _occurrences(table)
        token, context, n, pair = distinct_pairs(token, context & ~_LEARNED, context >= _LEARNED)
        trie = ModelBlock(token[n > 0], context[n > 0], n[n > 0], model.value, prior)
        count, upper = np.empty(len(token), np.int64), np.empty(len(token))
        for start in range(0, len(token), TOKENS_AT_ONCE):
            some = slice(start, start + TOKENS_AT_ONCE)
            count[some], upper[some] = trie.look_up(token[some], context[some])
        lower = np.where(token == END, 0.0, np.log10(count + prior))
        docs_, back = np.unique(doc, return_inverse=True)
        add = lambda x: np.bincount(back, x[pair], len(docs_))
        return pa.table({
            "doc_id": docs_,
            "n_tokens": np.bincount(back, minlength=len(docs_)),
            "n_known": add(count > 0).astype(np.int64),
            "base": add(np.log10(count + 0.5)),
            "score": add(upper - lower),
        })

    parts = rows.mapInArrow(deal, "block int, tokens binary, repeats binary, contexts binary, ids binary, least long")
    scored = parts.groupBy("block").applyInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double")
    total = counts["all"] + 0.5 * (counts["distinct"] + 1)
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(counts["all"]).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * float(np.log10(total))).alias("base_score"),
        (F.sum("score") - float(np.log10(counts["texts"] + prior))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
