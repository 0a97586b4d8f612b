"""Minimal perfect hashing of a fixed set of 64-bit keys.

Keys are dealt to buckets by their remainder.  Within a bucket, every key that has
a slot of a first bitmap to itself is settled; the others try a second, smaller bitmap, and so on.
The number of set bits before a key's own bit is its index, so n keys get the indexes 0 to n - 1 at a cost
of about three bits each.  `settle` builds one bucket, in a Spark task; `PerfectHash` joins buckets.
"""

from __future__ import annotations

import numpy as np

BUCKET_KEYS = 4096


def settle(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct `keys` in the order of their indexes, and the bitmap of each level."""
    ordered, levels, left = [], [], np.asarray(keys, np.int64)
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        slots = _slots(left, len(levels), np.int64(size))
        alone = np.bincount(slots, minlength=size)[slots] == 1
        bits = np.zeros(size, np.uint8)
        bits[slots[alone]] = 1
        levels.append(np.packbits(bits, bitorder="little").view("<u8"))
        ordered.append(left[alone][np.argsort(slots[alone])])
        left = left[~alone]
    return np.concatenate(ordered or [left]), levels


def _slots(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """A well-mixed slot for each key, different at each level."""
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed >> np.uint64(33)) % sizes.astype(np.uint64)).astype(np.int64)


class PerfectHash:
    """The index of each key of a set, from the settled buckets `parts`: (bucket, keys, bitmaps).

    `buckets` is the number of all buckets; keys of those that are not in `parts` have no index here.
    """

    def __init__(self, buckets: int, parts: list[tuple[int, np.ndarray, list[np.ndarray]]]):
        parts = sorted(parts, key=lambda p: p[0])
        levels = max((len(p[2]) for p in parts), default=0)
        self.buckets = buckets
        self.keys = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
        self.first = {b: (end - len(k), end) for (b, k, _), end in zip(parts, np.cumsum([len(p[1]) for p in parts]))}
        self.sizes, self.starts = np.zeros((levels, buckets), np.int64), np.zeros((levels, buckets), np.int64)
        words, at = [np.zeros(0, np.uint64)], 0
        for bucket, _, maps in parts:
            for level, bits in enumerate(maps):
                self.sizes[level, bucket], self.starts[level, bucket] = 64 * len(bits), at
                words.append(bits)
                at += 64 * len(bits)
        self.words = np.concatenate(words)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; -1 for keys that are not in the set, as each is compared with the one stored there."""
        found = np.full(len(keys), -1, np.int64)
        left, bucket = np.arange(len(keys)), keys % self.buckets
        for level in range(len(self.sizes)):
            size = self.sizes[level, bucket[left]]
            left, size = left[size > 0], size[size > 0]
            slot = self.starts[level, bucket[left]] + _slots(keys[left], level, size)
            word, bit = self.words[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[slot[hit] >> 6] + np.bitwise_count(below)
            left = left[~hit]
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found
