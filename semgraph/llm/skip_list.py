"""An indexable skip list (Pugh, "A Skip List Cookbook", 1990) over the units of a text."""

from typing import NamedTuple

import numpy as np

from semgraph.llm import arrays

# On average, one in this many nodes is promoted to the next level.
PROMOTION_FACTOR = 8
# Link width of the last node in a level. It exceeds any rank, so searches never pass the end.
_SENTINEL = 1 << 60


class SkipLevel(NamedTuple):
    """Each node's link width, in units and code points, and its index in the level below."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray


class SkipList:
    """Maps unit ranks to code point offsets.

    The bottom level has a node before each unit and one after the last. Nodes are promoted to
    higher levels pseudo-randomly; the head node is present in every level.
    """

    def __init__(self, unit_lengths: np.ndarray):
        n_units = len(unit_lengths)
        units = np.append(np.ones(n_units, np.int64), _SENTINEL)
        self.lanes = [
            SkipLevel(units, np.append(unit_lengths, 0), np.arange(n_units + 1))
        ]
        while len((top := self.lanes[-1]).units) > PROMOTION_FACTOR:
            salt = arrays.salt(len(self.lanes))
            hashes = arrays.mix64(np.arange(len(top.units), dtype=np.uint64) + salt)
            promoted = np.append(
                0, 1 + np.flatnonzero(hashes[1:] % PROMOTION_FACTOR == 0)
            )
            widths = (
                np.add.reduceat(width, promoted) for width in (top.units, top.points)
            )
            self.lanes.append(SkipLevel(*widths, promoted))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, for each of ``ranks``.

        Each search advances along a level as far as it can without exceeding its rank, then
        descends. The result is exact because bottom-level links are one unit wide.
        """
        node, skipped, points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.flatnonzero(skipped + level.units[node] <= ranks)
            while len(active):
                skipped[active] += level.units[node[active]]
                points[active] += level.points[node[active]]
                node[active] += 1
                active = active[
                    skipped[active] + level.units[node[active]] <= ranks[active]
                ]
            node = level.below[node]
        return points
