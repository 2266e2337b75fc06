"""Counting quotient filters that lose nothing: compact sorted tables of n-gram counts.

An n-gram is a row of 64-bit word ids. Its first id is shifted by a hash of the others,
which can be undone, so the permuted n-grams spread evenly over the number range however
often single words occur. A filter keeps them in order and splits the leading 64 bits: the
upper part, the quotient, is only stored as the number of entries that share it; the rest,
the remainder, is stored in full with the other ids. Counts take one byte, larger ones a
place in a second list. Since remainders are full, counts are exact, and filters merge by
merging sorted tables.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.words import mix

SMALL = 255


def permute(ids: np.ndarray) -> np.ndarray:
    """Spread n-grams, one per row, evenly over the leading column. Undone by
    :func:`restore`."""
    return np.column_stack([ids[:, 0] + _shift(ids), ids[:, 1:]])


def restore(keys: np.ndarray) -> np.ndarray:
    return np.column_stack([keys[:, 0] - _shift(keys), keys[:, 1:]])


def _shift(rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows), np.uint64)
    for j in range(1, rows.shape[1]):
        total = mix(total + rows[:, j] + np.uint64(j))
    return total


def combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort permuted n-grams and add up the counts of equal ones."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")
    differs = _differs(keys, order)
    if (differs & (keys[order[1:], 0] == keys[order[:-1], 0])).any():
        # different n-grams share a leading column, so the other columns must order them
        order = np.lexsort(keys.T[::-1])
        differs = _differs(keys, order)
    starts = np.flatnonzero(np.append(True, differs))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _differs(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    differs = np.zeros(len(order) - 1, bool)
    for j in range(keys.shape[1]):
        column = keys[order, j]
        differs |= column[1:] != column[:-1]
    return differs


def pack(keys: np.ndarray, counts: np.ndarray, used_bits: int = 0) -> bytes:
    """A filter of sorted, distinct permuted n-grams. All share the ``used_bits`` upper
    bits of the leading column, which the quotient then skips."""
    n, width = keys.shape
    quotient_bytes = 2 if n >= 1 << 18 else 1
    head = (keys[:, 0] << np.uint64(used_bits)) | (keys[:, 0] >> np.uint64(64 - used_bits) if used_bits else np.uint64(0))
    quotient = (head >> np.uint64(64 - 8 * quotient_bytes)).astype(np.int64)
    runs = np.bincount(quotient, minlength=1 << 8 * quotient_bytes).astype(np.uint32)
    remainder = head.astype(">u8").view(np.uint8).reshape(n, 8)[:, quotient_bytes:]
    large = counts[counts >= SMALL].astype(np.int64)
    header = np.array([n, width, quotient_bytes, used_bits, len(large)], np.int64)
    parts = [header, runs, remainder, np.ascontiguousarray(keys[:, 1:]), np.minimum(counts, SMALL).astype(np.uint8), large]
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The permuted n-grams and counts of a filter, in order."""
    n, width, quotient_bytes, used_bits, n_large = np.frombuffer(data, np.int64, 5).tolist()
    at = 40
    runs = np.frombuffer(data, np.uint32, 1 << 8 * quotient_bytes, at)
    at += runs.nbytes
    head = np.zeros((n, 8), np.uint8)
    head[:, quotient_bytes:] = np.frombuffer(data, np.uint8, n * (8 - quotient_bytes), at).reshape(n, -1)
    at += n * (8 - quotient_bytes)
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(64 - 8 * quotient_bytes)
    head = head.view(">u8")[:, 0].astype(np.uint64) | quotient
    if used_bits:
        head = (head >> np.uint64(used_bits)) | (head << np.uint64(64 - used_bits))
    others = np.frombuffer(data, np.uint64, n * (width - 1), at).reshape(n, width - 1)
    at += others.nbytes
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == SMALL] = np.frombuffer(data, np.int64, n_large, at + n)
    return np.column_stack([head, others]), counts


def merge(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The summed counts of several filters, in order."""
    parts = [unpack(data) for data in filters]
    return combined(np.concatenate([keys for keys, _ in parts]), np.concatenate([counts for _, counts in parts]))
