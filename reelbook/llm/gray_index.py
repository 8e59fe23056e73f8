"""Hierarchical index for finding fingerprints within a given Hamming distance of each other.

Fingerprints that are adjacent in Gray code order tend to share many bits. Each node stores a mask of the bits shared by
its range of fingerprints, excluding those already stored by an ancestor, along with their values. The partial distance
between two nodes never decreases with depth, so their subtrees can be pruned once it exceeds the threshold. See Tang
et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIR_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    """One level of the tree. The children of node ``i`` are nodes ``2i`` and ``2i + 1`` of the next level."""

    shared: np.ndarray
    factored: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints.view(np.uint64))
        self.fingerprints = pattern = distinct[np.argsort(gray_rank(distinct))]
        shared = np.full(len(pattern), np.iinfo(np.uint64).max, np.uint64)
        self._levels: list[_Level] = []
        while len(pattern) > 1:
            left = np.arange(0, len(pattern), 2)
            right = np.minimum(left + 1, len(pattern) - 1)
            parent_mask = (
                shared[left] & shared[right] & ~(pattern[left] ^ pattern[right])
            )
            self._levels.insert(
                0,
                _Level(
                    shared, shared & ~np.repeat(parent_mask, 2)[: len(shared)], pattern
                ),
            )
            shared = parent_mask
            pattern = pattern[left] & parent_mask

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs ``a < b`` whose Hamming distance is at most ``max_distance``."""
        root = np.zeros(1, np.int64)
        stack = [(0, root, root, np.zeros(1, np.uint8))]
        while stack:
            depth, a, b, distance = stack.pop()
            if depth == len(self._levels):
                yield a[a < b], b[a < b]
                continue
            a, b, distance = _expand_child_pairs(
                self._levels[depth], a, b, distance, max_distance
            )
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((depth + 1, a[batch], b[batch], distance[batch]))

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component, using close pairs as edges."""
        root = np.arange(len(self.fingerprints))
        for a, b in self.close_pairs(max_distance):
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
        return root


def _expand_child_pairs(
    level: _Level, a: np.ndarray, b: np.ndarray, distance: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return child pairs still within ``max_distance`` after adding mismatches on bits newly known on both sides."""
    a = (2 * a + [[0], [0], [1], [1]]).ravel()
    b = (2 * b + [[0], [1], [0], [1]]).ravel()
    is_valid = (a <= b) & (b < len(level.pattern))
    a = a[is_valid]
    b = b[is_valid]
    distance = np.tile(distance, 4)[is_valid]
    new_bits_mask = (
        level.factored[a] & level.shared[b] | level.factored[b] & level.shared[a]
    )
    distance += np.bitwise_count((level.pattern[a] ^ level.pattern[b]) & new_bits_mask)
    candidates = np.flatnonzero(distance <= max_distance)
    return a[candidates], b[candidates], distance[candidates]
