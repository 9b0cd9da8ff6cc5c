"""A static binary fuse filter over 64-bit keys (Graf and Lemire, "Binary Fuse Filters", 2022)."""

import math
import struct
from dataclasses import dataclass
from itertools import count

import numpy as np

from semgraph.llm.arrays import mix64, salt

_HEADER_FORMAT = "<II"


@dataclass(frozen=True)
class FuseFilter:
    """Approximate membership filter with no false negatives and a 1/256 false positive rate.

    A key matches if its three slots, in adjacent segments, XOR to its one-byte fingerprint. Large
    filters use 9 to 10 bits per key.
    """

    seed: int
    segment: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's segment length and space overhead for three slots per key.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        overhead = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        n_slots = max(math.ceil(size * overhead / segment_length), 3) * segment_length
        candidates = (
            cls(seed, segment_length, np.zeros(n_slots, np.uint8)) for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FuseFilter":
        slots = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        return cls(*struct.unpack_from(_HEADER_FORMAT, data), slots)

    def to_bytes(self) -> bytes:
        return (
            struct.pack(_HEADER_FORMAT, self.seed, self.segment) + self.slots.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_idx, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_idx], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64) + salt(self.seed))
        first_segment = (hashes >> 8) % np.uint64(len(self.slots) // self.segment - 2)
        steps = np.arange(3, dtype=np.uint64)
        slot_offsets = (mix64(hashes)[:, None] >> (20 * steps)) % np.uint64(
            self.segment
        )
        slot_idx = (first_segment[:, None] + steps) * np.uint64(
            self.segment
        ) + slot_offsets
        return slot_idx.view(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Returns False if some keys cannot be peeled with this seed.
        """
        slot_idx, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_idx.ravel(), minlength=len(self.slots))
        key_idx_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_idx_sums, slot_idx.ravel(), np.arange(len(keys)).repeat(3))
        peel_stack = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_idx = np.unique(key_idx_sums[singletons], return_index=True)
            peel_stack.append((peeled, singletons[first_idx]))
            affected_slots = slot_idx[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_idx_sums, affected_slots, peeled.repeat(3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(peel_stack):
            other_slots_xor = np.bitwise_xor.reduce(
                self.slots[slot_idx[peeled]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
