"""ProbMinHash signatures and exact similarity for texts represented as weighted word shingles.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", 2020, and Moulton and Jiang, "Maximally Consistent Sampling", 2018.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semgraph.llm import arrays
from semgraph.llm.words import Words, ngram_hashes

# Limits on the Poisson arrivals sampled ahead per step and on the cells in a dense matrix block.
ARRIVALS_PER_STEP = 1 << 18
MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class WeightedShingles:
    """Distinct shingles and their weights, with those of text ``t`` bounded by ``offsets[t:t + 2]``.

    Weights are 1 + ln(count), so that a heavily repeated line does not dominate a text.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "WeightedShingles":
        """Shingle each text. One that is empty or under ``width`` words yields a single shingle."""
        words = Words.split(pc.utf8_lower(texts))
        # Zero-pad after each text so that a short text still fills one shingle.
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, words.counts)] = words.hashes()
        n_shingles = np.maximum(words.counts - width + 1, 1)
        hashes = ngram_hashes(padded, width)[arrays.concat_ranges(starts, n_shingles)]
        distinct_indices, counts = arrays.distinct_per_run(
            hashes, arrays.run_indices(n_shingles)
        )
        offsets = np.searchsorted(
            distinct_indices, arrays.lengths_to_offsets(n_shingles)
        )
        return cls(hashes[distinct_indices], 1 + np.log(counts), offsets)

    def signatures(self, size: int) -> np.ndarray:
        """Return each text's signature: the first shingle to arrive at each of ``size`` registers.

        Every shingle seeds a Poisson process whose rate is its weight and whose arrivals go to
        random registers. The process stops once its time passes the text's maximum register time,
        so most shingles of a long text are sampled only once. Two texts match in a register with
        probability equal to their similarity.
        """
        min_times = np.full((len(self.offsets) - 1, size), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_ids = arrays.run_indices(np.diff(self.offsets))
        elapsed, n_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            batch_size = 1 + min(n_drawn // 4, ARRIVALS_PER_STEP // len(hashes))
            counters = np.arange(
                n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64
            )[:, None]
            random = arrays.mix64(hashes + counters * arrays.GOLDEN_RATIO_64)
            gaps = -np.log(((random >> 24).view(np.int64) + 0.5) / 2**40)
            gaps[0] += elapsed
            unit_times = np.cumsum(gaps, axis=0) if batch_size > 1 else gaps
            times = (unit_times / rates).ravel()
            registers = (
                text_ids * size + ((random & 0xFFFFFF).view(np.int64) * size >> 24)
            ).ravel()
            np.minimum.at(min_times.ravel(), registers, times)
            min_indices = np.flatnonzero(min_times.ravel()[registers] == times)
            signatures.ravel()[registers[min_indices]] = hashes[
                min_indices % len(hashes)
            ]
            active = np.flatnonzero(
                unit_times[-1] / rates < min_times.max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            elapsed = unit_times[-1, active]
            n_drawn += batch_size
        return signatures

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices.

        This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
        When sorted by x / y, the maximum is the second term up to i and the first term after it.
        The result is rounded so that summation order cannot move it across a threshold.
        """
        a, b = (
            slice(*self.offsets[text_id : text_id + 2]) for text_id in (left, right)
        )
        _, a_indices, b_indices = np.intersect1d(
            self.hashes[a], self.hashes[b], True, return_indices=True
        )
        x = self.weights[a][a_indices]
        y = self.weights[b][b_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[a].sum() - np.cumsum(x)
        y_prefix_sum = self.weights[b].sum() - y.sum() + np.cumsum(y)
        return round(float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum()), 10)

    def similarity_ceilings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise upper bounds on ``similarity`` between two lists of texts.

        If shared shingles make up fractions a and b of two texts' weights, the bound is
        1 / (1/a + 1/b - 1). It is exact if no shingle repeats within a text. The fractions are
        computed as matrix products over the shingles that occur in more than one text.
        """
        n_texts = len(self.offsets) - 1
        text_ids = arrays.run_indices(np.diff(self.offsets))
        shares = self.weights / np.bincount(text_ids, self.weights)[text_ids]
        _, shingle_ids, doc_counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_counts > 1
        for side in (left, right):
            is_shared &= (
                np.bincount(
                    shingle_ids[np.isin(text_ids, side)], minlength=len(doc_counts)
                )
                > 0
            )
        entries = np.flatnonzero(is_shared[shingle_ids])
        block_width = max(min(MATRIX_CELLS // n_texts, is_shared.sum()), 1)
        block_ids, columns = np.divmod(
            (np.cumsum(is_shared) - 1)[shingle_ids[entries]], block_width
        )
        a, b = np.full((2, len(left), len(right)), 1e-12)
        for in_block in (block_ids == block_id for block_id in np.unique(block_ids)):
            matrix = np.zeros((n_texts, block_width))
            matrix[text_ids[entries[in_block]], columns[in_block]] = shares[
                entries[in_block]
            ]
            a += matrix[left] @ np.sign(matrix[right]).T
            b += np.sign(matrix[left]) @ matrix[right].T
        return 1 / (1 / a + 1 / b - 1)
