"""Vectorised XXH64 for many short slices of one buffer, following the public specification."""

import numpy as np
import xxhash

from semgraph.llm import arrays

# XXH64 processes inputs of at least this length in stripes, and one library call per slice becomes
# worth the overhead.
STRIPE_BYTES = 32

# The five primes defined by the specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each ``data[start:end]``. Short slices are hashed in vectorised batches by length."""
    lengths = np.minimum(ends - starts, STRIPE_BYTES).astype(np.uint8)
    group_offsets = arrays.lengths_to_offsets(
        np.bincount(lengths, minlength=STRIPE_BYTES + 1)
    )
    *indices_by_length, long_indices = np.split(
        np.argsort(lengths, kind="stable"), group_offsets[1:-1]
    )
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = np.empty(len(starts), "<u8")
    for length, indices in enumerate(indices_by_length):
        if len(indices):
            hashes[indices] = _hash_fixed_length(
                uint64_windows, starts[indices], length, seed
            )
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    digests = (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def _hash_fixed_length(
    uint64_windows: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash short slices of equal length, consuming eight bytes at a time, then four, then one."""
    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        lane = _rotate_left(uint64_windows[starts + offset] * _P2, 31) * _P1
        state = _rotate_left(state ^ lane, 27) * _P1 + _P4
    tail = uint64_windows[starts + (length - length % 8)]
    if length % 8 >= 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail >>= 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
