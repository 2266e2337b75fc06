"""Token counts of whole texts without encoding most of them.

Texts are cut at the start of each run of white space, where no token can span, into
parts such as `` word``. One pass finds the parts that are frequent somewhere in the
corpus: each task reports those making up at least ``FREQUENT_SHARE`` of its parts, so a
report has a bounded length. The most frequent of them go with their token counts into a
compact sorted table of at most ``TABLE_PARTS`` 64-bit hashes, which is broadcast. The
second pass looks up every part in that table; what is missing is encoded once per
task and kept in a bounded cache. Parts themselves are never shuffled, and the table
only affects speed, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import words as w
from tidewater.llm.bpe import ByteBpe, encoder, replace_column, send_vocabulary, vocabulary_path, with_field

FREQUENT_SHARE = 1 / 20_000
TABLE_PARTS = 200_000
CACHED_PARTS = 1_000_000

# Last and last but one bytes of the UTF-8 forms of white space beyond ASCII. A part
# does not end after such a character, as the splitting pattern may span from it.
_WIDE_LAST = np.zeros(256, bool)
_WIDE_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_BEFORE = np.zeros(256, bool)
_WIDE_BEFORE[[0x80, 0x81, 0x9A, 0xC2]] = True


def text_parts(texts: pa.Array) -> Iterator[w.Words]:
    """Cut every text into parts that can be encoded on their own: white space and the
    word that follows it. Trailing white space is a part too."""
    for block in w.word_blocks(texts):
        data, ends = block.data, block.ends
        wide = np.zeros(len(ends), bool)
        long = ends >= 2
        wide[long] = _WIDE_LAST[data[ends[long] - 1]] & _WIDE_BEFORE[data[ends[long] - 2]]
        rows = np.append(block.text_starts, len(data))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[rows] = is_cut[ends[~wide]] = True
        cuts = np.flatnonzero(is_cut)
        starts, stops = cuts[:-1], cuts[1:]
        yield w.Words(block.row, data, starts, stops, np.searchsorted(starts, rows), rows[:-1])


def part_texts(blocks: list[w.Words], wanted: np.ndarray) -> list[str]:
    """Texts of parts given by their position among the parts of all blocks."""
    begins = np.cumsum([0, *(len(b.starts) for b in blocks)])
    texts = []
    for i, at in zip((np.searchsorted(begins, wanted, "right") - 1).tolist(), wanted.tolist()):
        block, k = blocks[i], at - begins[i]
        texts.append(block.data[block.starts[k] : block.ends[k]].tobytes().decode())
    return texts


def count_each(bpe: ByteBpe, texts: list[str]) -> np.ndarray:
    return np.array([len(bpe.part_ids(text)) for text in texts], np.int64)


def count_missing(bpe: ByteBpe, block: w.Words, hashes: np.ndarray, missing: np.ndarray, cache: dict[int, int]) -> np.ndarray:
    """Token counts of a block's parts at ``missing``, encoding only those that the task
    has not met."""
    distinct, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
    keys = distinct.tolist()
    if len(cache) > CACHED_PARTS:
        cache.clear()
    new = [i for i, key in enumerate(keys) if key not in cache]
    sizes = count_each(bpe, part_texts([block], missing[first[new]])).tolist()
    cache.update(zip([keys[i] for i in new], sizes))
    return np.array([cache[key] for key in keys], np.int64)[back]


def frequent_parts(
    docs: DataFrame, path: str, text: str = "text", share: float = FREQUENT_SHARE, limit: int = TABLE_PARTS
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token counts of the corpus's most frequent parts."""
    vocabulary = send_vocabulary(docs.sparkSession, path)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            blocks = list(text_parts(batch.column(0)))
            hashes = np.concatenate([np.zeros(0, np.uint64), *map(w.word_hashes, blocks)])
            keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            often = counts >= max(2, share * len(hashes))
            sizes = count_each(bpe, part_texts(blocks, first[often]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[often].view(np.int64)), pa.array(counts[often]), pa.array(sizes)],
                names=["part", "n", "tokens"],
            )

    top = (
        docs.select(text)
        .mapInArrow(report, "part long, n long, tokens long")
        .groupBy("part")
        .agg(F.sum("n").alias("n"), F.max("tokens").alias("tokens"))
        .orderBy(F.desc("n"), "part")
        .limit(limit)
        .toArrow()
    )
    keys = top["part"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top["tokens"].to_numpy()[order]


def count_tokens(
    docs: DataFrame, path: str, text: str = "text", count: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens that a byte-level BPE vocabulary gives each whole text,
    without begin, end or other added tokens.

    A null or empty text has none. Strings of added tokens inside a text count as one
    token each. A column already named ``count`` is replaced; repeated rows and all other
    columns stay, and an empty table gives an empty table.
    """
    vocabulary = send_vocabulary(docs.sparkSession, path)
    table = docs.sparkSession.sparkContext.broadcast(frequent_parts(docs, path, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = encoder(vocabulary), {}
        keys, sizes = table.value
        keys, sizes = np.append(keys, ~np.uint64(0)), np.append(sizes, 0)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            for block in text_parts(batch.column(text)):
                hashes = w.word_hashes(block)
                at = np.searchsorted(keys, hashes)
                known = (keys[at] == hashes) & (sizes[at] > 0)
                tokens = np.where(known, sizes[at], 0)
                missing = np.flatnonzero(~known)
                if len(missing):
                    tokens[missing] = count_missing(bpe, block, hashes, missing, cache)
                sums = np.append(0, np.cumsum(tokens))
                totals[block.row : block.row + block.rows] = sums[block.first[1:]] - sums[block.first[:-1]]
            yield replace_column(batch, count, pa.array(totals))

    return docs.mapInArrow(run, with_field(docs.schema, count, T.LongType()))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``
    tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
