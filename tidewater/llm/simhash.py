"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight byte positions. An inverted index over byte positions lists
each distinct fingerprint under the bytes it has there. Entries for single positions would
each hold a 256th of the corpus, so an entry stands for several positions, one fewer than
the guaranteed matches. For every pair that meets in an entry the matching bytes are
tallied; pairs that reach the guaranteed number are verified by their differing bits.

Copies have equal fingerprints and take part once. Within an entry only links that join
something new are returned, so a family of many near copies gives as many links as it
has members, not as many as it has pairs. Large entries are split by further bits before
their members are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import component_roots
from tidewater.llm.store import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SMALL_ENTRY = 16
LARGE_ENTRY = 1_024


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are put in lower case, words are split at ASCII white space, and every shingle
    counts as often as it occurs. A text with fewer words is one shingle; one without
    words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends)])
    ones = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(rows), 65_536):
        ones += np.unpackbits(rows[at : at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _near(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    """Tally the byte positions that agree, and count bits only for pairs with enough."""
    differ = x ^ y
    shared = sum(((differ >> np.uint64(8 * i)) & np.uint64(255)) == 0 for i in range(8))
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def joining_links(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join near values into the same groups as all near pairs would."""
    links, left = [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = _near(left, x, max_bits)
            found, left = left[near], left[~near]
            links.append(np.stack([np.full(len(found), x), found]))
            reached.extend(found)
    return links


def split_links(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links as ``joining_links`` gives them, found without comparing all values of a large
    entry: the bits in which they differ are dealt to ``max_bits + 1`` groups, and near
    values agree in all bits of at least one group."""
    differing = int(np.bitwise_or.reduce(values ^ values[0])) if len(values) else 0
    bits = [1 << i for i in range(64) if differing >> i & 1]
    if len(values) <= LARGE_ENTRY or len(bits) <= 2 * max_bits:
        return joining_links(values, max_bits)
    links = []
    for group in range(max_bits + 1):
        shared = values & np.uint64(sum(bits[group :: max_bits + 1]))
        order = np.argsort(shared, kind="stable")
        begins = np.flatnonzero(np.diff(shared[order])) + 1
        for part in np.split(values[order], begins):
            links += split_links(part, max_bits) if len(part) > 1 else []
    return links


def _entry_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within whole index entries; equal keys are neighbours."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(begins, len(keys)))
    links = []
    small = np.repeat(np.where(sizes <= SMALL_ENTRY, sizes, 0), sizes)
    for step in range(1, int(small.max(initial=0))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & (small[step:] > 0))
        x, y = values[at], values[at + step]
        near = _near(x, y, max_bits)
        links.append(np.stack([x[near], y[near]]))
    for i in np.flatnonzero(sizes > SMALL_ENTRY):
        links += split_links(values[begins[i] : begins[i] + sizes[i]], max_bits)
    found = np.concatenate([np.zeros((2, 0), np.uint64), *links], axis=1)
    return np.unique(np.sort(found, axis=0), axis=1)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that join
    all those within ``max_bits`` (0 to 7) differing bits, directly or through others."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7")
    masks = [
        sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), max(1, 7 - max_bits))
    ]
    entries = F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(masks)
    ])
    index = prints.select("fingerprint", F.explode(entries).alias("entry"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _entry_links(keys, values, max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last entry may go on in the next batch
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[0][0][0] != keys[0]):
                held.append((keys[:last], values[:last]))
                yield links(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[last:].copy(), values[last:].copy()))
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    placed = index.select("entry", "fingerprint").repartition("entry").sortWithinPartitions("entry")
    return placed.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at
    most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group (a document without relatives is its
    own group). Null and blank texts share fingerprint zero and are linked like others;
    copies and repeated rows share a group; an empty table gives an empty table. Other
    columns are ignored.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(near_links(distinct, max_bits).distinct(), "fingerprint-links")
    roots = component_roots(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
