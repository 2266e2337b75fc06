"""Sorted integers in little more memory than their differences need."""

from __future__ import annotations

import mmap

import numpy as np


def mapped(array: np.ndarray) -> np.ndarray:
    """Copy an array to an anonymous memory map, outside the process's heap: the system
    takes the pages back as soon as the array is gone."""
    if not array.nbytes:
        return array
    space = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype)
    space[:] = array
    return space


class EliasFano:
    """A monotone sequence: low bits as they are, high bits in unary.

    Element ``i`` with high part ``h`` sets bit ``h + i``. The zero that ends part ``h``
    tells where the next part's elements begin, so a search looks at few elements.
    """

    def __init__(self, values: np.ndarray, universe: int):
        n = len(values)
        self.size = n
        self.shift = np.uint64(max(0, int(universe // max(n, 1)).bit_length() - 1))
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        self.low = mapped(low.astype(np.min_scalar_type(int((np.uint64(1) << self.shift) - np.uint64(1)))))
        bits = np.zeros(64 * (1 + (n + (universe >> int(self.shift)) + 2) // 64), bool)
        bits[(values >> self.shift).astype(np.int64) + np.arange(n)] = True
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.zeros = mapped(np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64)))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the ``k``-th zero among the high bits, from 0."""
        word = np.searchsorted(self.zeros, k, "right")
        left = k - np.where(word > 0, self.zeros[word - 1], 0)
        free, at = ~self.high[word], 64 * word
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(free & np.uint64((1 << width) - 1)).astype(np.int64)
            right = left >= below
            left = np.where(right, left - below, left)
            free = np.where(right, free >> np.uint64(width), free)
            at = np.where(right, at + width, at)
        return at

    def _begin(self, part: np.ndarray) -> np.ndarray:
        """First element whose high part is at least ``part``."""
        return np.where(part > 0, self._zero(np.maximum(part - 1, 0)) - np.maximum(part - 1, 0), 0)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Elements by index, through the position of their one bits."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[at]
        return ((ones - at).astype(np.uint64) << self.shift) | self.low[at]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value the index of the first element not below it, and whether that
        element equals it. Values must lie in the universe."""
        part = (values >> self.shift).astype(np.int64)
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype)
        begin, stop = self._begin(part), self._begin(part + 1)
        end = stop.copy()
        while (open_ := begin < end).any():
            middle = (begin + end) // 2
            below = np.zeros(len(values), bool)
            below[open_] = self.low[middle[open_]] < low[open_]
            begin = np.where(open_ & below, middle + 1, begin)
            end = np.where(open_ & ~below, middle, end)
        equal = begin < stop
        equal[equal] = self.low[begin[equal]] == low[equal]
        return begin, equal
