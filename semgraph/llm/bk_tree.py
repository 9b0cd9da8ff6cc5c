"""BK-trees (Burkhard and Keller, 1973) for Hamming distance search over 64-bit fingerprints."""

from typing import NamedTuple

import numpy as np

from semgraph.llm import arrays

# Each edge is keyed by the Hamming distance to the parent, from 0 to 64 inclusive.
_NUM_DISTANCES = 65


class Forest(NamedTuple):
    """One BK-tree per key in ``names``, stored as three flat arrays that fit in one table row.

    Nodes are numbered in level order, so the roots come first, in the order of ``names``. Every
    other node has the edge key ``parent * 65 + distance``. Because ``edges`` is sorted, a parent's
    children within any distance range occupy a contiguous range of nodes.
    """

    names: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, tree_keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Insert each fingerprint into the tree for its key, building all trees level by level."""
        order = np.argsort(arrays.mix64(fingerprints.view(np.uint64)))
        pending = fingerprints[order]
        keys = tree_keys[order]
        levels, level_keys, n_nodes = [pending[:0]], [], 0
        while len(pending) or not level_keys:
            unique_keys, first, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            levels.append(pending[first])
            level_keys.append(unique_keys)
            keys = (n_nodes + inverse) * _NUM_DISTANCES + distances(
                pending, levels[-1][inverse]
            )
            pending = np.delete(pending, first)
            keys = np.delete(keys, first)
            n_nodes += len(first)
        return cls(
            level_keys[0],
            np.concatenate(levels),
            np.concatenate(level_keys)[len(level_keys[0]) :],
        )

    def search(
        self, tree_keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each probe's tree within ``radius``; return parallel arrays of probes and matches.

        For a node at distance ``d`` from the probe, the triangle inequality prunes every subtree
        whose edge distance is outside ``[d - radius, d + radius]``.
        """
        node = np.searchsorted(self.names, tree_keys)
        matches = [(probes[:0], probes[:0])]
        while len(probes):
            distance = distances(probes, self.fingerprints[node])
            is_match = distance <= radius
            matches.append((probes[is_match], self.fingerprints[node[is_match]]))
            starts, ends = (
                np.searchsorted(
                    self.edges, node * _NUM_DISTANCES + np.clip(key, 0, _NUM_DISTANCES)
                )
                for key in (distance - radius, distance + radius + 1)
            )
            probes = np.repeat(probes, ends - starts)
            node = arrays.concat_ranges(len(self.names) + starts, ends - starts)
        return tuple(map(np.concatenate, zip(*matches)))


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
