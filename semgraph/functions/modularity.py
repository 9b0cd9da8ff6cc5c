"""The sweeps of ``graph.communities`` on one block of links, with the same draws and ties."""

from itertools import count

import numpy as np

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = np.array([42], np.uint64)


def detect_communities(
    tails: np.ndarray, heads: np.ndarray, tolerance: float, patience: int
) -> tuple[np.ndarray, np.ndarray]:
    """The vertices of distinct links, given both ways, and the leaders of their groups."""
    keys, node, degree = np.unique(tails, return_inverse=True, return_counts=True)
    size = len(keys)
    total = len(tails)
    own = np.arange(len(keys))
    node = np.append(node, own)
    other = np.append(np.searchsorted(keys, heads), own)
    by_draw = np.argsort(np.abs(_xxhash64(keys, _SEED).astype(float)) * degree)
    place = np.argsort(by_draw)
    for _ in range(2):
        np.minimum.at(place, node, place[other])
    community = best = by_draw[place]
    record, idle = -1.0, 0
    for sweep in count():
        volume = np.bincount(community, degree, size).astype(np.int64)
        votes, ties = np.unique(node * size + community[other], return_counts=True)
        voter, option = np.divmod(votes, size)
        stays = option == community[voter]
        ties -= stays
        modularity = (ties[stays].sum() - float(volume @ volume) / total) / total
        idle = 0 if modularity >= record + tolerance else idle + 1
        if modularity > record:
            best, record = community, modularity
        if idle >= patience:
            return keys, keys[best]
        gain = ties - degree[voter] * ((volume[option] - stays * degree[voter]) / total)
        firsts = np.searchsorted(voter, own)
        leads = gain == np.maximum.reduceat(gain, firsts)[voter]
        choice = np.maximum.reduceat(np.where(leads, option, -1), firsts)
        community = np.where(
            _xxhash64(keys, _sweep_seed(sweep)) % 4 == 0, community, choice
        )


def _xxhash64(keys: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of eight-byte keys, as the SQL function ``xxhash64`` gives it."""
    state = (seed + _P5 + 8) ^ (_rotate_left(keys.view(np.uint64) * _P2, 31) * _P1)
    return _avalanche(_rotate_left(state, 27) * _P1 + _P4).view(np.int64)


def _sweep_seed(sweep: int) -> np.ndarray:
    """XXH64 of a four-byte number."""
    return _avalanche(
        _rotate_left((_SEED + _P5 + 4) ^ (sweep * _P1 % 2**64), 23) * _P2 + _P3
    )


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (64 - bits)


def _avalanche(words: np.ndarray) -> np.ndarray:
    words = (words ^ words >> 33) * _P2
    words = (words ^ words >> 29) * _P3
    return words ^ words >> 32
