"""Minimal perfect hashing of 64-bit keys (Limasset et al., 2017)."""

import numpy as np

from semgraph.llm import arrays

# Bits allocated in each level per remaining key.
BITS_PER_KEY = 4


class PerfectHash:
    """Maps ``n`` distinct keys to the slots 0 to ``n - 1``.

    Each level is a bit array into which the remaining keys are hashed. A key with no collision
    sets its bit, and colliding keys move on to the next level. A key's slot is its rank: the number
    of set bits before its own. Unknown keys can also hash to set bits, so every hit is verified
    against ``keys``, which stores the keys in slot order.
    """

    def __init__(self, keys: np.ndarray):
        keys = remaining = np.unique(keys)
        levels = []
        while len(remaining):
            size = 64 * -(-BITS_PER_KEY * len(remaining) // 64)
            bits = _bit_index(remaining, len(levels), size)
            levels.append(np.bincount(bits, minlength=size) == 1)
            remaining = remaining[~levels[-1][bits]]
        self._starts = arrays.lengths_to_offsets([len(level) for level in levels])
        bitmap = np.concatenate([np.zeros(0, bool), *levels])
        self._words = np.packbits(bitmap, bitorder="little").view("<u8")
        self._ranks = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.keys = np.empty_like(keys)
        self.keys[self._hash(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``len(self)`` for keys that are not in the set."""
        slots = self._hash(keys)
        hits = np.flatnonzero(slots < len(self))
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = len(self)
        return slots

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), len(self))
        remaining = np.arange(len(keys))
        for level, size in enumerate(np.diff(self._starts)):
            bits = self._starts[level] + _bit_index(keys[remaining], level, size)
            prefix_bits = self._words[bits >> 6] << (~bits & 63).view(np.uint64)
            is_set = prefix_bits.view(np.int64) < 0
            ranks = self._ranks[bits >> 6] + np.bitwise_count(prefix_bits)
            slots[remaining[is_set]] = ranks[is_set] - 1
            remaining = remaining[~is_set]
        return slots


def _bit_index(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    fraction = arrays.mix64(keys.view(np.uint64) + arrays.salt(level)) >> 33
    return fraction.view(np.int64) * size >> 31
