"""Minimal perfect hashing of integers: n different keys get the numbers 0 to n - 1.

Keys are thrown into a bit table twice as large as their number. Those that
land alone are settled; the others go on to a smaller table with another hash.
A settled key's number is the count of set bits before its own. The tables take
about seven bits a key. A key that was never put in may get any number or -1,
so callers keep the keys in the order of their numbers and compare.
"""

from __future__ import annotations

import numpy as np

#: Bits of a table for each key thrown into it.
ROOM = 2


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit hashes, different at each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Tables ``(bits, words, set bits before each word)`` for different keys, as plain arrays."""
    levels, before = [], 0
    while len(keys):
        size = max(64, ROOM * len(keys))
        spot = _mixed(keys, len(levels)) % np.uint64(size)
        alone = np.bincount(spot.astype(np.int64), minlength=-(-size // 64) * 64) == 1
        words = np.packbits(alone, bitorder="little").view("<u8")
        ones = np.bitwise_count(words).astype(np.int64)
        levels.append((size, words, before + np.cumsum(ones) - ones))
        before += int(ones.sum())
        keys = keys[~alone[spot.astype(np.int64)]]
    return levels


def numbers(levels: list[tuple[int, np.ndarray, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 where every table has an empty place for it."""
    found, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
    for level, (size, words, before) in enumerate(levels):
        spot = _mixed(keys[open_], level) % np.uint64(size)
        word, bit = (spot >> np.uint64(6)).astype(np.int64), spot & np.uint64(63)
        hit = (words[word] >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        found[open_[hit]] = (before[word] + below)[hit]
        open_ = open_[~hit]
    return found
