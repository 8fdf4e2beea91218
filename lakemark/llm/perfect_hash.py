"""Minimal perfect hash over pairs of 64-bit keys, built and probed with numpy.

Level by level, every key that lands alone in its slot is settled there and
the others go on to the next level.  A key's number is the count of settled
slots before its own, so n keys get the numbers 0 to n - 1 for about three
bits a key.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 1.6


def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = first + (second | np.uint64(1)) * np.uint64(2 * level + 1)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(size)


class PerfectHash:
    """Numbers for a fixed set of distinct key pairs; other keys get any number or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level, dtype=np.int64) - 1 + before for level, before in zip(levels, counts)]

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        levels = []
        while len(first):
            size = int(len(first) * SLOTS_PER_KEY) + 8
            slots = _slots(first, second, len(levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            rest = ~alone[slots]
            first, second = first[rest], second[rest]
        return cls(levels)

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.full(len(first), -1, np.int64)
        open_rows = np.arange(len(first))
        for number, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = _slots(first[open_rows], second[open_rows], number, len(level))
            hit = level[slots]
            found[open_rows[hit]] = ranks[slots[hit]]
            open_rows = open_rows[~hit]
        return found

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u8")
        return sizes.tobytes() + b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, "<u8", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u8", count, 8).tolist(), 8 * count + 8, []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)
