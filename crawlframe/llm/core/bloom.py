"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in independent blocks.

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes
successive levels until one misses, so it never underestimates a level and rarely overestimates it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from crawlframe.llm.core.arrays import lengths_to_offsets, mix
from crawlframe.llm.core.buckets import assign_buckets

_LEVEL_SALTS = mix(np.arange(1, 63))
_BITS_PER_PROBE = 4


def _probe(
    keys: np.ndarray, salt: np.uint64, num_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return each key's word index within its block and its bitmask within that word.

    Each probe reads a single word, so it costs at most one cache miss.
    """
    hashes = mix(keys + salt)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return assign_buckets(hashes, num_words), masks


def build_block(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> bytes:
    """Build a filter block from 64-bit keys and their counts, which must be positive."""
    levels = np.frexp(counts)[1]
    block = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level_idx, salt in enumerate(_LEVEL_SALTS[: levels.max(initial=0)]):
        keys = keys[levels > level_idx]
        levels = levels[levels > level_idx]
        np.bitwise_or.at(block, *_probe(keys, salt, len(block)))
    return block.tobytes()


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int32)) - 0.5, 0.0)


class LogFrequencyFilter:
    """A Bloom filter stored as contiguous blocks, where block n holds the keys of bucket n."""

    def __init__(self, block_bytes: Sequence[int]) -> None:
        self.sizes = np.maximum(np.asarray(block_bytes, np.int64) // 8, 1)
        self.starts = lengths_to_offsets(self.sizes)
        self.words = np.zeros(self.starts[-1], np.uint64)

    def fill(self, bucket: int, block: bytes) -> None:
        """Copy a bucket's block into the filter."""
        self.words[self.starts[bucket] : self.starts[bucket + 1]] = np.frombuffer(
            block, np.uint64
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level. Level 0 guarantees that the key was never inserted."""
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        blocks = assign_buckets(keys, len(self.sizes))
        for salt in _LEVEL_SALTS:
            word_idx, masks = _probe(keys, salt, self.sizes[blocks])
            hits = np.flatnonzero(
                self.words[self.starts[blocks] + word_idx] & masks == masks
            )
            if not len(hits):
                break
            active_idx = active_idx[hits]
            keys = keys[hits]
            blocks = blocks[hits]
            levels[active_idx] += 1
        return levels
