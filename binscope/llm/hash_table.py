"""A fixed table from 64-bit keys to row numbers that looks up whole arrays at once."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Maps each of ``keys`` (distinct, not negative) to its position; other keys to -1.

    Open addressing with linear probing in a table at most a quarter full.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.int64)
        self.bits = max(4, int(len(keys) * 4 - 1).bit_length()) if len(keys) else 4
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.probes = 0
        todo, at = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            self.probes += 1
            free = np.flatnonzero(self.slots[at] == -1)
            slot, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.slots[slot], self.rows[slot] = keys[todo[placed]], todo[placed]
            rest = np.ones(len(todo), bool)
            rest[placed] = False
            todo, at = todo[rest], (at[rest] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ``keys`` (int64) in the table's keys, -1 where they aren't in it."""
        shape, keys = keys.shape, keys.ravel()
        at = self._slot(keys)
        seen = self.slots[at]
        found = np.where(seen == keys, self.rows[at], -1)
        todo = np.flatnonzero((seen != keys) & (seen != -1))
        for _ in range(self.probes):
            if not len(todo):
                break
            at_todo = (at[todo] + 1) & (len(self.slots) - 1)
            at[todo] = at_todo
            seen = self.slots[at_todo]
            hit = seen == keys[todo]
            found[todo[hit]] = self.rows[at_todo[hit]]
            todo = todo[~hit & (seen != -1)]
        return found.reshape(shape)
