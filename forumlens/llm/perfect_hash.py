"""Minimal perfect hashes of terms: each of n terms has a slot of its own from 0 to n - 1.

Terms are placed in levels. Those that fall on a bit of their own take it; the others
go to the next level. The slot of a term is the number of bits set before its own.
Since any term falls on some slot, the terms themselves are stored to verify a hit.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The first seed to try; Spark's xxhash64 starts with it, too.
SEED = 42
# Bits of a level for each term that comes to it.
_SPARE = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def digests(terms: pa.Array, seed: int) -> np.ndarray:
    """64-bit digests of texts."""
    raw = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw))


def _places(found: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (found ^ (found >> np.uint64(31)) ^ np.uint64(level + 1)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(20)) % np.uint64(size)


class TermSlots:
    """The slots of some terms, from the ``seed``, ``sizes`` and ``bits`` that ``place_terms`` gives."""

    def __init__(self, terms: pa.Array, seed: int, sizes: Sequence[int], bits: bytes):
        self.terms, self.seed, self.sizes = terms, seed, sizes
        self.words = np.frombuffer(bits, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def _slots(self, found: np.ndarray) -> np.ndarray:
        slots = np.full(len(found), -1)
        left, start = np.arange(len(found)), 0
        for level, size in enumerate(self.sizes):
            place = _places(found[left], level, size) + np.uint64(start)
            word, bit = place >> np.uint64(6), place & np.uint64(63)
            below = np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            hit = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            slots[left[hit]] = (self.before[word] + below)[hit]
            left, start = left[~hit], start + size
        return slots

    def find(self, terms: pa.Array, found: np.ndarray | None = None) -> np.ndarray:
        """The slot of each term; -1 for those that have none.

        ``found`` are the digests of the terms by ``SEED``, where they are known.
        """
        slots = self._slots(digests(terms, self.seed) if found is None or self.seed != SEED else found)
        stored = self.terms.take(pa.array(slots, mask=slots < 0)).cast(terms.type)
        return np.where(pc.fill_null(pc.equal(stored, terms), False).to_numpy(zero_copy_only=False), slots, -1)


def place_terms(terms: pa.Array) -> TermSlots:
    """Give each of some different terms a slot."""
    terms, seed = terms.cast(pa.large_string()), SEED
    while len(np.unique(found := digests(terms, seed))) < len(found):
        seed += 1
    sizes, levels, left = [], [], found
    while len(left):
        # Whole words of 64 bits.
        size = -(-_SPARE * len(left) // 64) * 64
        place = _places(left, len(sizes), size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        levels.append(np.packbits(alone, bitorder="little"))
        left = left[~alone[place]]
    bits = np.concatenate([np.zeros(0, np.uint8), *levels]).tobytes()
    placed = TermSlots(terms, seed, sizes, bits)
    placed.terms = terms.take(pa.array(np.argsort(placed._slots(found))))
    return placed
