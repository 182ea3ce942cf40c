"""Minimal perfect hashing of 64-bit keys with array operations.

Keys that are alone at their place of a bit array are settled there; the others
go on to the next, smaller array. A key's index is the number of bits set
before its own, so n keys get the indices 0 to n - 1 for about three bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROOM = 1.5
_SEED = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys ^ np.uint64((level + 1) * _SEED % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return (x ^ (x >> np.uint64(33))) % np.uint64(size)


@dataclass(frozen=True)
class PerfectHash:
    """For each level: its bits in bytes, and the number of bits set before each byte over all levels."""

    sizes: list[int]
    bits: list[np.ndarray]
    before: list[np.ndarray]

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index. A key that wasn't hashed gets that of another one, or -1: compare the stored key."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = _places(keys[left], level, size)
            byte, bit = place >> np.uint64(3), (place & np.uint64(7)).astype(np.uint8)
            value = self.bits[level][byte]
            hit = (value >> bit) & 1 == 1
            lower = value[hit] & ((np.uint8(1) << bit[hit]) - np.uint8(1))
            found[left[hit]] = self.before[level][byte[hit]] + np.bitwise_count(lower)
            left = left[~hit]
        return found


def perfect_hash(keys: np.ndarray) -> PerfectHash:
    """A hash of the different ``keys`` (uint64)."""
    sizes, bits, before, settled = [], [], [], 0
    while len(keys):
        size = max(8, int(len(keys) * _ROOM))
        place = _places(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        packed = np.packbits(alone, bitorder="little")
        counts = np.bitwise_count(packed).astype(np.int64)
        sizes.append(size)
        bits.append(packed)
        before.append(settled + np.cumsum(counts) - counts)
        settled += int(counts.sum())
        keys = keys[~alone[place]]
    return PerfectHash(sizes, bits, before)
