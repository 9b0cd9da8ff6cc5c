"""NumPy and Arrow helpers for ragged arrays, shared by the text operators' tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. Every row, even if empty, adds an overhead.
CHUNK_BYTES = 512 << 10
ROW_BYTES = 128

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt(seed: int) -> np.uint64:
    """Derive a deterministic 64-bit salt from a small integer seed."""
    return mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64)[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each run's contiguous true spans as (start, end), relative to the start of the run."""
    indices = np.flatnonzero(mask)
    run_idx = np.searchsorted(offsets, indices, "right") - 1
    span_offsets = np.flatnonzero(
        run_start_mask(indices - np.arange(len(indices)), run_idx)
    )
    starts = indices[span_offsets] - offsets[run_idx[span_offsets]]
    ends = starts + np.diff(span_offsets, append=len(indices))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return as_lists(
        spans, np.searchsorted(run_idx[span_offsets], np.arange(len(offsets)))
    )


def distinct_per_run(
    hashes: np.ndarray, run_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct (run, hash), in ascending order, and its occurrence count."""
    keys = hashes + run_idx.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    counts = np.zeros(len(keys), np.int64)
    counts[order[group_starts]] = np.diff(group_starts, append=len(keys))
    indices = np.flatnonzero(counts)
    return indices, counts[indices]


class HashLookup:
    """Looks up hashes in a fixed set. A prefilter on the high bits rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._shift = 64 - (len(self.hashes).bit_length() + 4)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes in the input and in ``self.hashes``."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_match], set_indices[is_match]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def as_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow string or binary array."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``budget``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // budget))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        for rows in slices(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES, size
        ):
            yield batch[rows]
