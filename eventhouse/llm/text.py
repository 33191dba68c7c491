"""Words of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. All of these are
single bytes in UTF-8, so words can be found and hashed on the encoded text directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about so many bytes; a single longer text is its own slice.
SLICE_BYTES = 1 << 20
#: Words hashed at once, which bounds the working arrays however long a text is.
BLOCK_WORDS = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


@dataclass
class Words:
    """Words of several texts in a row; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    text_bytes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, 1 << 20)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; the spans must be in order and not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), BLOCK_WORDS):
        s, e = starts[i : i + BLOCK_WORDS], ends[i : i + BLOCK_WORDS]
        block = data[s[0] : e[-1]]
        power, inverse = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * power[: len(block)], out=sums[1:])
        at = s - s[0]
        out[i : i + BLOCK_WORDS] = mix((sums[e - s[0]] - sums[at]) * inverse[at] + (e - s).astype(np.uint64))
    return out


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts) in slices of about SLICE_BYTES; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, texts.slice(at, min(to, len(texts)) - at)
        at = to


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Finds and hashes the words of one slice from :func:`text_slices`."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, dtype=np.uint8)
    bounds = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside))[:-1]
    after = np.concatenate((inside, [False]))[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if lower:
        data = _LOWER[data]
    return Words(data, bounds, np.searchsorted(starts, bounds), starts, ends, span_hashes(data, starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Marks the positions below ``n`` that windows of ``size`` at ``starts`` cover."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:n]) > 0
