"""A minimal perfect hash of fixed keys: a distinct number below the number of keys for each of them."""

from __future__ import annotations

import numpy as np

from eventhouse.llm.text import mix

_LEVEL_SALT = 0x9E3779B97F4A7C15


class KeyIndex:
    """Numbers distinct keys. Keys that hash alone into a slot keep it; the others go on to the next, smaller level."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), dtype=np.uint64)
        rest, numbered = keys.astype(np.uint64), 0
        while len(rest):
            slots = np.full(2 * len(rest) + 1, -1, dtype=np.int32)
            at = self._slot(rest, len(self.levels), len(slots))
            alone = np.bincount(at, minlength=len(slots))[at] == 1
            held = rest[alone]
            slots[at[alone]] = np.arange(numbered, numbered + len(held))
            self.keys[numbered : numbered + len(held)] = held
            self.levels.append(slots)
            rest, numbered = rest[~alone], numbered + len(held)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _LEVEL_SALT % 2**64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that was not numbered is an error, found by comparing the keys themselves."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        missing = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found[missing] = slots[self._slot(keys[missing], level, len(slots))]
            missing = missing[found[missing] < 0]
        if len(missing) or (self.keys[found] != keys).any():
            raise KeyError("a key that the index doesn't have")
        return found
