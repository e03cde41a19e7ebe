"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, ESA 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MASK = 2**64 - 1


class PerfectHash:
    """Maps `n` distinct keys to slots 0 to `n - 1` without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into buckets. Each bucket stores a displacement that maps all its keys to free slots. A bucket
    with a single key stores the bitwise complement of that key's slot instead.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys).tolist()
        if not keys or len(set(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs at least one key, and distinct keys."
            )
        self.size = len(keys)
        self.displacements = np.zeros(self.size, np.int32)
        buckets: list[list[int]] = [[] for _ in keys]
        for key_hash in hashes:
            buckets[key_hash % self.size].append(key_hash)
        free_slots = set(range(self.size))
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket) > 1:
                self.displacements[bucket_index] = self._place(bucket, free_slots)
            elif bucket:
                self.displacements[bucket_index] = ~free_slots.pop()

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        displacements = self.displacements[hashes % self.size]
        displaced_slots = self._displace(
            hashes, displacements.astype(np.uint64)
        ).astype(np.int64)
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def _place(self, bucket: list[int], free_slots: set[int]) -> int:
        for displacement in count():
            slots = {self._displace(key_hash, displacement) for key_hash in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                free_slots -= slots
                return displacement

    def _displace(
        self, key_hash: int | np.ndarray, displacement: int | np.ndarray
    ) -> int | np.ndarray:
        return (
            (
                ((key_hash ^ (displacement * _HASH_MULTIPLIER)) * _HASH_MULTIPLIER)
                & _UINT64_MASK
            )
            >> 32
        ) % self.size


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
