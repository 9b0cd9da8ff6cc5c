"""Exact top-k cosine search over sparse vectors (Ding and Suel, "Block-Max Indexes", 2011)."""

import numpy as np

from semgraph.llm import arrays

BLOCK_ROWS = 256
# A posting list is considered long if it covers more than this fraction of the rows.
LONG_POSTING_FRACTION = 1 / 12
# Approximate limit on the number of scores plus postings in one batch of queries.
BATCH_CELLS = 1 << 20
# Scores are quantised at this scale so that floating-point summation error does not break ties.
SCORE_SCALE = 10**9


class BlockMaxIndex:
    """An inverted index of non-negative unit vectors with each term's maximum weight per block.

    As in block-max MaxScore, a query scans the short posting lists of its terms in full. The long
    lists, which hold most postings but little weight, are split into blocks of rows. A block is
    scored only if its upper bound beats the query's current k-th hit.

    Rows are sorted by their most common term and their weight in the long lists, so that similar
    rows share blocks and the bounds are tight. Hits are ordered by an integer *ranking key* that
    packs the score with a tie-breaker favouring smaller ids.
    """

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ):
        doc_idx = arrays.run_indices(np.diff(offsets))
        doc_freq = np.append(np.bincount(terms), 0)
        is_long = doc_freq > LONG_POSTING_FRACTION * max(len(ids), BLOCK_ROWS)
        in_long = is_long[terms]
        top_term = np.zeros(len(ids), np.int64)
        np.maximum.at(top_term, doc_idx, doc_freq[terms] << 32 | terms)
        order = np.lexsort(
            (ids, np.bincount(doc_idx, weights**2 * in_long, len(ids)), top_term)
        )
        row = np.argsort(order)[doc_idx]
        self._by_precedence = np.argsort(ids)[::-1]
        precedence = np.argsort(self._by_precedence)[order]
        self._precedence = np.pad(precedence, (0, -len(ids) % BLOCK_ROWS)).reshape(
            -1, BLOCK_ROWS
        )

        short_idx = np.flatnonzero(~in_long)
        short_idx = short_idx[np.lexsort((row[short_idx], terms[short_idx]))]
        self._rows = row[short_idx]
        self._weights = weights[short_idx]
        self._starts = arrays.lengths_to_offsets(doc_freq * ~is_long)

        self._column = np.where(is_long, is_long.cumsum(dtype=np.int32) - 1, -1)
        block, row_in_block = np.divmod(row[in_long], BLOCK_ROWS)
        dense = np.zeros((len(self._precedence), is_long.sum(), BLOCK_ROWS))
        dense[block, self._column[terms[in_long]], row_in_block] = weights[in_long]
        self._maxima = dense.max(axis=2)
        self._blocks = [
            postings[maxima > 0] for postings, maxima in zip(dense, self._maxima)
        ]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, scores and offsets of each query's top ``k`` hits with a positive score.

        Ties are broken in favour of the smaller id.
        """
        terms = np.minimum(terms, len(self._column) - 1)
        n_postings = arrays.run_sums(
            self._starts[terms + 1] - self._starts[terms], offsets
        )
        top_k = np.zeros((len(n_postings), k), np.int64)
        for batch in arrays.slices(n_postings + self._precedence.size, BATCH_CELLS):
            span = slice(offsets[batch.start], offsets[batch.stop])
            top_k[batch] = self._best_merits(
                terms[span], weights[span], np.diff(offsets)[batch], k
            )
        is_hit = top_k >> 32 > 0
        rows = self._by_precedence[top_k[is_hit] & 0xFFFFFFFF]
        scores = top_k[is_hit] >> 32
        return rows, scores / SCORE_SCALE, arrays.lengths_to_offsets(is_hit.sum(axis=1))

    def _best_merits(
        self, terms: np.ndarray, weights: np.ndarray, query_lengths: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top ``k`` ranking keys in descending order.

        The block with the highest upper bound is scored first, then any that can beat the k-th hit.
        """
        query_idx = arrays.run_indices(query_lengths)
        columns = self._column[terms]
        short_scores = self._read_short_lists(
            terms, weights, query_idx, len(query_lengths)
        )
        queries = np.zeros((len(query_lengths), self._maxima.shape[1] + 1))
        queries[query_idx, columns] = weights
        bounds = short_scores.max(axis=2) + queries[:, :-1] @ self._maxima.T
        bounds = _ranking_keys(bounds + 1e-12, self._precedence.max(axis=1))
        is_top_block = bounds == bounds.max(axis=1, keepdims=True, initial=0)
        top_k = np.full((len(query_lengths), k), 0xFFFFFFFF)
        for block_mask in (is_top_block, ~is_top_block):
            for block in np.flatnonzero(block_mask.any(axis=0)):
                active = np.flatnonzero(
                    block_mask[:, block] & (bounds[:, block] > top_k[:, 0])
                )
                if not len(active):
                    continue
                scores = (
                    self._score(queries.take(active, 0), block)
                    + short_scores[active, block]
                )
                can_improve = (
                    _ranking_keys(scores.max(axis=1), self._precedence[block].max())
                    > top_k[active, 0]
                )
                block_keys = _ranking_keys(scores[can_improve], self._precedence[block])
                candidates = np.hstack([top_k[active[can_improve]], block_keys])
                top_k[active[can_improve]] = np.partition(candidates, -k, axis=1)[
                    :, -k:
                ]
        return np.sort(top_k, axis=1)[:, ::-1]

    def _read_short_lists(
        self, terms: np.ndarray, weights: np.ndarray, owner: np.ndarray, count: int
    ) -> np.ndarray:
        """Return partial scores from the short posting lists, shaped (query, block, row in block).

        ``owner`` holds the query index of each term, and ``count`` is the number of queries.
        """
        starts = self._starts[terms]
        n_padded_rows = self._precedence.size
        lengths = self._starts[terms + 1] - starts
        postings = arrays.concat_ranges(starts, lengths)
        flat_idx = self._rows[postings]
        products = self._weights[postings]
        flat_idx += np.repeat(owner * n_padded_rows, lengths)
        products *= np.repeat(weights, lengths)
        return np.bincount(flat_idx, products, count * n_padded_rows).reshape(
            count, *self._precedence.shape
        )

    def _score(self, queries: np.ndarray, block: int) -> np.ndarray:
        """Return the given queries' partial scores from one block's long posting lists."""
        return (
            queries.take(np.flatnonzero(self._maxima[block]), 1) @ self._blocks[block]
        )


def _ranking_keys(scores: np.ndarray, precedence: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCORE_SCALE).astype(np.int64) << 32 | precedence
