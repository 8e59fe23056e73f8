"""Apply BPE merges to the bytes of each piece, lowest rank first, breaking ties by leftmost position.

A segment tree over the byte positions stores ``rank << 32 | position`` for each active token and its right neighbour,
so the root holds the next merge. Each merge updates three leaves and their ancestors. A token's id is its rank.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from reelbook.llm.texts import Texts, lengths_to_bounds

_GAP_SENTINEL = (1 << 24) - 1
_NO_MERGE = _GAP_SENTINEL << 32
_POSITION_MASK = (1 << 32) - 1

# Merging is vectorized across pieces, in batches sized to fit the CPU cache. With fewer than _MIN_VECTORIZED_ROWS
# pieces, the overhead of array operations outweighs the benefit.
_POSITION_BATCH_SIZE = 1 << 16
_MIN_VECTORIZED_ROWS = 8


class MergeTable:
    def __init__(self, byte_ids: list[int], merged_ids: dict[tuple[int, int], int]):
        self._byte_ids = np.array(byte_ids)
        self._pairs = pd.Index(
            np.array([left << 24 | right for left, right in merged_ids], np.int64)
        )
        self._ranks = np.array([*merged_ids.values(), _GAP_SENTINEL])
        self._rank_of_pair: dict[int, int] = {}

    def apply(self, pieces: Texts) -> pa.Array:
        """Return the list of token ids for each piece."""
        lengths = np.diff(pieces.bounds)
        heights = np.frexp(lengths)[1]
        tokens = self._byte_ids[pieces.data]
        for height in np.unique(heights).tolist():
            bucket = np.flatnonzero(heights == height)
            batch_size = max(_POSITION_BATCH_SIZE >> height, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                # Each piece gets a row padded with at least one gap sentinel, so no pair spans two rows.
                mask = np.arange(1 << height) < lengths[batch, None]
                positions = (pieces.bounds[batch, None] + np.arange(1 << height))[mask]
                rows = np.full(mask.size, _GAP_SENTINEL)
                rows[mask.ravel()] = tokens[positions]
                merge = (
                    self._merge_side_by_side
                    if len(batch) >= _MIN_VECTORIZED_ROWS
                    else self._merge_in_turn
                )
                tokens[positions] = merge(rows, self._trees(rows, height))[mask.ravel()]
        is_active = tokens != _GAP_SENTINEL
        return pa.LargeListArray.from_arrays(
            lengths_to_bounds(is_active)[pieces.bounds],
            tokens[is_active].astype(np.int32),
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._ranks[self._pairs.get_indexer(left << 24 | right)] << 32 | positions
        )

    def _trees(self, ids: np.ndarray, height: int) -> list[np.ndarray]:
        """Build the segment trees for all rows, as one array per level from the leaves up to one root per row."""
        levels = [self._leaves(ids, np.roll(ids, -1), np.arange(len(ids)))]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _merge_side_by_side(
        self, ids: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """Merge all rows with vectorized operations. Each iteration applies the next merge to every unfinished row."""
        prev_pos, next_pos = _neighbour_indices(len(ids))
        while len(best := levels[-1][levels[-1] < _NO_MERGE]):
            left = best & _POSITION_MASK
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                best >> 32,
                _GAP_SENTINEL,
                after,
                left,
            )
            changed = np.concatenate([before, left])
            values = np.concatenate(
                [
                    self._leaves(ids[changed], ids[next_pos[changed]], changed),
                    _NO_MERGE | right,
                ]
            )
            changed = np.concatenate([changed, right])
            for level in levels[:-1]:
                level[changed] = values
                values = np.minimum(values, level[changed ^ 1])
                changed = changed >> 1
            levels[-1][changed] = values
        return ids

    def _merge_in_turn(self, ids: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Merge one row at a time. This is the scalar equivalent of ``_merge_side_by_side``."""
        if not self._rank_of_pair:
            self._rank_of_pair = dict(
                zip(self._pairs.tolist(), self._ranks[:-1].tolist(), strict=True)
            )
        prev_pos, next_pos = map(memoryview, _neighbour_indices(len(ids)))
        tokens = memoryview(ids)
        tree = list(map(memoryview, levels))
        for row in range(len(tree[-1])):
            while (best := tree[-1][row]) < _NO_MERGE:
                left = best & _POSITION_MASK
                right = next_pos[left]
                after = next_pos[right]
                tokens[left], tokens[right], next_pos[left], prev_pos[after] = (
                    best >> 32,
                    _GAP_SENTINEL,
                    after,
                    left,
                )
                for node in (prev_pos[left], left, right):
                    rank = self._rank_of_pair.get(
                        tokens[node] << 24 | tokens[next_pos[node]], _GAP_SENTINEL
                    )
                    tree[0][node] = value = rank << 32 | node
                    for child_level, parent_level in pairwise(tree):
                        value = min(value, child_level[node ^ 1])
                        node = node >> 1
                        if parent_level[node] == value:
                            break
                        parent_level[node] = value
        return ids


def _neighbour_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.roll(np.arange(size), 1), np.roll(np.arange(size), -1)
