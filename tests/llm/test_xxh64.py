import numpy as np
import pytest
import xxhash

from semgraph.llm.xxh64 import hash_slices


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 100])
def test_slice_hashes_match_xxhash_library(seed, size):
    data = np.random.default_rng(size).bytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends, seed).tolist() == expected


def test_empty_offsets_return_no_hashes():
    empty_offsets = np.empty(0, np.int64)
    assert hash_slices(b"text", empty_offsets, empty_offsets, 42).tolist() == []
