"""An FM-index over word numbers, for finding windows of a fixed length among many short segments.

All steps work on numpy arrays: one backward search runs for every segment at the same time.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = []
        for level in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bit = (symbols >> level) & 1
            packed = np.packbits(np.pad(bit.astype(np.uint8), (0, 64 - len(bit) % 64)), bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.bits.append((level, packed, before, len(bit) - int(bit.sum())))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        every = np.arange(n_symbols)
        self.start = self._move(every, np.zeros(n_symbols, dtype=np.int64))

    def _move(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.bits:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbols >> level) & 1, zeros + ones, at - ones)
        return at

    def count_before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._move(symbols, at) - self.start[symbols]


def _pair_ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)[1]


class WindowIndex:
    """Segments of word numbers (from 1 on), sorted by the ``size`` words that follow each position."""

    def __init__(self, segments: np.ndarray, lengths: np.ndarray, size: int):
        self.size, self.lengths = size, lengths
        self.ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(segments) + len(lengths) + size, dtype=np.int64)  # 0 ends a segment
        inside = np.ones(len(segments) + len(lengths), dtype=bool)
        inside[self.ends] = False
        text[: len(inside)][inside] = segments
        self.text, n = text, len(text)

        def shifted(ranks, by):
            return np.concatenate((ranks[by:], np.zeros(by, dtype=ranks.dtype)))

        # Ranks of 1, 2, 4, ... words; two overlapping ones order any length in between.
        ranks, width = text, 1
        while 2 * width < size:
            ranks, width = _pair_ranks(ranks, shifted(ranks, width)), 2 * width
        windows = _pair_ranks(ranks, shifted(ranks, size - width))
        shorter = _pair_ranks(ranks, shifted(ranks, size - 1 - width))
        self.positions = np.argsort(windows, kind="stable")
        self.window_starts = self._group_starts(windows)
        starts = self._group_starts(shorter)
        group = np.cumsum(np.isin(np.arange(n), starts, assume_unique=True)) - 1
        self.shorter_low, self.shorter_high = starts[group], np.append(starts[1:], n)[group]
        n_symbols = int(text.max()) + 1
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.before = WaveletTree(text[self.positions - 1], n_symbols)

    def _group_starts(self, ranks: np.ndarray) -> np.ndarray:
        ordered = ranks[self.positions]
        return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Text position and first matching row of every window, found by backward search.

        The search reads each segment from its end. Once ``size`` words match, the last one is dropped by
        moving to the rows that share all but it, so each further window takes a single step.
        """
        low = np.zeros(len(self.lengths), dtype=np.int64)
        high = np.full(len(self.lengths), len(self.text))
        at_all, row_all = [], []
        for step in range(int(self.lengths.max(initial=0))):
            live = np.flatnonzero(self.lengths > step)
            at = self.ends[live] - 1 - step
            lo, hi = low[live], high[live]
            if step >= self.size:
                lo, hi = self.shorter_low[lo], self.shorter_high[lo]
            word = self.text[at]
            low[live] = self.first_row[word] + self.before.count_before(word, lo)
            high[live] = self.first_row[word] + self.before.count_before(word, hi)
            if step >= self.size - 1:
                at_all.append(at)
                row_all.append(low[live])
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *at_all]), np.concatenate([none, *row_all])

    def earliest(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text position of every window, and the least ``order`` (one for each position) of its matches."""
        at, row = self.matches()
        padded = np.concatenate((order, np.full(len(self.text) - len(order), np.iinfo(np.int64).max)))
        least = np.minimum.reduceat(padded[self.positions], self.window_starts)
        return at, least[np.searchsorted(self.window_starts, row)]
