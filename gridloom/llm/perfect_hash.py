"""A minimal perfect hash from integer keys to 0 ... n - 1, with fingerprints.

Keys are thrown into a bit array; those that land alone are placed, the
others go on to the next, smaller array.  A key's number is the count of
set bits before its own.  The keys aren't stored: a 32-bit fingerprint under
each number tells (but for one in four billion) whether a key is present.
"""

from __future__ import annotations

import struct

import numpy as np

#: Bits in a level's array for each key that is left.
ROOM = 2


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for a set of distinct keys, as arrays that are written and read as they are."""

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray):
        self.levels, self.prints = levels, prints
        self.before = np.cumsum([0, *(int(np.bitwise_count(bits).sum()) for bits in levels)])
        self.ranks = [np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits) for bits in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys."""
        levels, left = [], keys
        while len(left):
            words = -(-ROOM * len(left) // 64)
            spot = _hash(left, len(levels)) % np.uint64(64 * words)
            alone = np.bincount(spot.astype(np.int64), minlength=64 * words)
            levels.append(np.packbits(alone == 1, bitorder="little").view("<u8"))
            left = left[alone[spot.astype(np.int64)] > 1]
        index = cls(levels, np.zeros(len(keys), "<u4"))
        index.prints[index._numbers(keys)] = _hash(keys, -1).astype(np.uint32)
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            spot = _hash(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = (spot >> np.uint64(6)).astype(np.int64), spot & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[level] + self.ranks[level][word] + below)[hit]
            left = left[~hit]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for a key that isn't present."""
        numbers = self._numbers(keys)
        if len(self.prints):
            numbers[self.prints[numbers] != _hash(keys, -1).astype(np.uint32)] = -1
        return numbers

    def to_bytes(self) -> bytes:
        """Number of levels and keys, the levels' sizes, their bits, and the fingerprints; little-endian."""
        head = struct.pack(f"<II{len(self.levels)}I", len(self.levels), len(self.prints), *map(len, self.levels))
        return head + b"".join(bits.tobytes() for bits in self.levels) + self.prints.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n_levels, n_keys = struct.unpack_from("<II", data)
        sizes, at, levels = struct.unpack_from(f"<{n_levels}I", data, 8), 8 + 4 * n_levels, []
        for size in sizes:
            levels.append(np.frombuffer(data, "<u8", size, at))
            at += 8 * size
        return cls(levels, np.frombuffer(data, "<u4", n_keys, at))
