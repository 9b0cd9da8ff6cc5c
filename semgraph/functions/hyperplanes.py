"""Random-hyperplane locality-sensitive hashing (Charikar, 2002).

Each bit of two vectors' *signatures* differs with probability angle / pi, regardless of the data
distribution. A hash *table* buckets vectors by a few bits sampled from the signature.
"""

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from semgraph.functions.matrices import SCORE_SCALE

SIGNATURE_BITS = 512
MAX_BITS = 24
MAX_TABLES = 4096
# Fraction of the allowed recall loss spent on pruning pairs by full-signature Hamming distance.
SCREENING_LOSS = 0.1
PAIR_BATCH_SIZE = 1 << 18


class HyperplaneLSH(NamedTuple):
    """LSH scheme tuned to reach the target ``recall`` for pairs at cosine distance ``radius``."""

    radius: float
    recall: float
    seed: int = 0

    @property
    def max_differences(self) -> int:
        """Hamming distance above which a pair is treated as outside the radius."""
        screening_recall = 1 - SCREENING_LOSS * (1 - self.recall)
        return int(np.searchsorted(self._chances().cumsum(), screening_recall))

    def tables(self, bits_per_table: int) -> int | None:
        """Return the table count needed for the target recall, or None if over ``MAX_TABLES``."""
        pmf = self._chances()[: self.max_differences + 1]
        miss_probs = 1 - (1 - np.arange(len(pmf)) / SIGNATURE_BITS) ** bits_per_table
        table_counts = range(MAX_TABLES + 1)
        num_tables = bisect_left(
            table_counts, self.recall, key=lambda n: pmf @ (1 - miss_probs**n)
        )
        return num_tables if num_tables <= MAX_TABLES else None

    def planes(self, dim: int) -> np.ndarray:
        """Generate random hyperplane normals, one column per signature bit."""
        return np.random.RandomState(self.seed).standard_normal((dim, SIGNATURE_BITS))

    def buckets(
        self, signs: np.ndarray, bits_per_table: int, num_tables: int
    ) -> np.ndarray:
        """Return one bucket id per table for each row of ``signs``. Ids are unique across tables."""
        sampled_bits = np.random.RandomState(self.seed).randint(
            SIGNATURE_BITS, size=(bits_per_table, num_tables)
        )
        bucket_ids = np.tile(np.arange(num_tables), (len(signs), 1))
        for positions in sampled_bits:
            bucket_ids = bucket_ids << 1 | signs[:, positions]
        return bucket_ids

    def _chances(self) -> np.ndarray:
        """Return the binomial distribution of the Hamming distance for a pair at the radius."""
        p_flip = math.acos(max(1 - self.radius - 1 / SCORE_SCALE, -1)) / math.pi
        n = SIGNATURE_BITS
        return np.array(
            [
                math.comb(n, k) * p_flip**k * (1 - p_flip) ** (n - k)
                for k in range(n + 1)
            ]
        )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of distinct pairs that share a bucket. Each input row lists bucket ids."""
    order = np.argsort(right, axis=None)
    sorted_right = right.ravel()[order]
    left_buckets = left.ravel()
    starts = np.searchsorted(sorted_right, left_buckets)
    counts = np.searchsorted(sorted_right, left_buckets, "right") - starts
    is_candidate = np.zeros((len(left), len(right)), bool)
    matched = np.flatnonzero(counts)
    split_points = (
        np.flatnonzero(np.diff(counts[matched].cumsum() // PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(matched, split_points):
        sizes = counts[batch]
        positions = np.arange(sizes.sum()) + (
            starts[batch] + sizes - sizes.cumsum()
        ).repeat(sizes)
        is_candidate[
            (batch // left.shape[1]).repeat(sizes), order[positions] // right.shape[1]
        ] = True
    return np.divmod(np.flatnonzero(is_candidate), len(right))


def hamming_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute Hamming distances for the given pairs. Each signature is a row of 64-bit words."""
    distances = np.zeros(len(left_idx), np.uint16)
    for left_words, right_words in zip(left.T, right.T):
        distances += np.bitwise_count(
            (left_words[left_idx] ^ right_words[right_idx]).view(np.uint64)
        )
    return distances
