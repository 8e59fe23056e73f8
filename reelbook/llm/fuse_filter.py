"""A static membership filter for 64-bit keys, using about nine bits per key with a 1/256 false positive rate.

See Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters" (2022).
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """A binary fuse filter. Keys map to slots in three consecutive segments; a member's slots XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 18)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_slots = (
            max(math.ceil(len(keys) * size_factor / segment_length), 3) * segment_length
        )
        for seed in count():
            slot_indices, fingerprints = _hash_to_slots(
                keys, seed, segment_length, num_slots
            )
            if (rounds := _peel(slot_indices, num_slots)) is not None:
                break
        slots = np.zeros(num_slots, np.uint8)
        for peeled, assigned_slots in reversed(rounds):
            slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                slots[slot_indices[:, peeled]]
            )
        return cls(seed, segment_length, slots.tobytes())

    def admits(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = _hash_to_slots(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[slot_indices])
            == fingerprints
        )


def _hash_to_slots(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the 8-bit fingerprint of each key."""
    first_hash = _fmix64(_fmix64(keys.view(np.uint64)) + np.uint64(seed))
    second_hash = _fmix64(first_hash).view(np.int64)
    segment = ((first_hash >> 8) % (num_slots // segment_length - 2)).view(np.int64)
    slot_indices = [
        (segment + k) * segment_length + (second_hash >> 18 * k) % segment_length
        for k in range(3)
    ]
    return np.stack(slot_indices), first_hash.astype(np.uint8)


def _fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finalizer."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> 33) * np.uint64(factor)
    return values ^ values >> 33


def _peel(
    slot_indices: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Iteratively remove keys in singleton slots. Return each round's key indices and slots, or None if keys remain."""
    key_counts, key_index_sums = np.zeros((2, num_slots), np.int64)
    np.add.at(key_counts, slot_indices.ravel(), 1)
    np.add.at(
        key_index_sums,
        slot_indices.ravel(),
        np.tile(np.arange(slot_indices.shape[1]), 3),
    )
    rounds = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled, singleton_slots[first_indices]))
        affected_slots = slot_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return None if key_counts.any() else rounds
