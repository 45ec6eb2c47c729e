"""Blocked Bloom filters as NumPy arrays.

A block is one cache line: eight 64-bit words, in each of which a key sets
one bit. A probe reads one block only. Keys are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

WORDS = 8
BLOCK_BITS = 64 * WORDS

# Odd multipliers, one for the bit of each word.
_SALTS = np.array([0x47B6137B44974D91, 0x8824AD5BA2B7289D, 0x705495C72DF1424B, 0x9EFC49475C6BFB31,
                   0x5C6BFB319EFC4947, 0x2DF1424B705495C7, 0xA2B7289D8824AD5B, 0x44974D9147B6137B], np.uint64)


def locate(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and its bit in each word of the block."""
    h = hashes.astype(np.uint64)
    block = ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    return block.astype(np.int64), np.uint64(1) << ((h[:, None] * _SALTS) >> np.uint64(58))


def add(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> None:
    order = np.argsort(block, kind="stable")
    first = np.flatnonzero(np.diff(block[order], prepend=-1))
    if len(first):
        table[block[order][first]] |= np.bitwise_or.reduceat(bits[order], first, axis=0)


def contains(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False only for keys that were never added."""
    return ((table[block] & bits) == bits).all(axis=1)
