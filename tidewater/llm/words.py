"""Words of whole Arrow text columns, found and hashed without a Python loop per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words. Texts are taken in blocks of about
``BLOCK_BYTES``, so the working memory does not grow with the batches Spark hands over;
a text longer than that makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Powers(dict[int, np.ndarray]):
    """Tables of powers by base, built where needed and never sent to workers."""

    def __reduce__(self):
        return _Powers, ()


_powers = _Powers()


@dataclass
class Words:
    """The words of consecutive rows: ``first[r]`` to ``first[r + 1]`` are those of row
    ``row + r``. ``starts``, ``ends`` and ``text_starts`` (of whole rows) are byte
    offsets into ``data``."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray | None = None

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """Row, counted from this block's first, of every word."""
        return np.repeat(np.arange(self.rows), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """Put the letters A-Z of UTF-8 bytes in lower case."""
    return _LOWER[data]


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets into them)`` for runs of rows."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_blocks(
    texts: pa.Array,
    lower: bool = False,
    inside_word: Callable[[np.ndarray], np.ndarray] = lambda data: ~_SPACE[data],
    begins_word: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[Words]:
    """Split every text into words; ``lower`` puts A-Z in lower case first.
    ``inside_word`` says of each byte whether it belongs to a word, and ``begins_word``
    which bytes begin one even without a gap before them."""
    for row, data, at in text_blocks(texts):
        if lower:
            data = lower_case(data)
        inside = inside_word(data)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = at[:-1][at[:-1] < len(data)]
        begins[edges] = inside[edges]  # a word never runs on from the text before
        finishes = inside.copy()
        if begins_word is None:
            finishes[:-1] &= ~inside[1:]
        else:
            begins |= inside & begins_word(data)
            finishes[:-1] &= ~inside[1:] | begins[1:]
        last = at[1:][at[1:] > 0] - 1
        finishes[last] = inside[last]
        starts = np.flatnonzero(begins)
        yield Words(
            row, data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, at), at[:-1]
        )


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word's bytes, the same on every machine; each ``seed`` gives
    another hash function."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    codes = mix(_BYTE_CODES + np.uint64(seed)) if seed else _BYTE_CODES
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(codes[words.data] * _power(_BASE, len(words.data)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(words.data))
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts])


def window_hashes(hashes: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes, by the window's first word.
    Windows may cross from one text into the next; callers mask those."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(length):
        total = total * np.uint64(factor) + hashes[j : j + n]
    return mix(total)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Which windows of ``length`` words, by first word, lie within one text."""
    n = max(len(words.starts) - length + 1, 0)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + length <= ends
