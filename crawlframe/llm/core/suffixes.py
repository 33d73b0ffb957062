"""In-memory suffix sorting within a single task."""

from __future__ import annotations

import numpy as np

from crawlframe.llm.core.arrays import lengths_to_offsets, ranges, run_start_mask


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order of a byte matrix and a mask of where runs of equal rows start.

    Uses Bentley and Sedgewick's three-way string quicksort, comparing 8-byte chunks. Rows below or
    above the pivot are partitioned again on the same chunk, while equal rows advance to the next.
    Each pass processes all unsorted partitions at once. The width must be a multiple of 8.
    """
    num_rows = len(keys)
    num_chunks = keys.shape[1] // 8
    chunks = (
        np.ascontiguousarray(keys).view(">u8").T.astype(np.uint64, order="C").ravel()
    )
    order = np.arange(num_rows)
    is_run_start = np.arange(num_rows) == 0
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < num_chunks))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = ranges(starts, sizes)
        rows = order[positions]
        chunk = chunks[np.repeat(depths * num_rows, sizes) + rows]
        pivot_idx = lengths_to_offsets(sizes)[:-1] + (rng.random() * sizes).astype(
            np.int64
        )
        pivot = np.repeat(chunk[pivot_idx], sizes)
        bucket_base = np.repeat(np.arange(0, 4 * len(sizes), 4), sizes)
        bucket = bucket_base + (chunk >= pivot) + (chunk > pivot)
        packed = np.sort(bucket << 32 | rows)
        order[positions], bucket = packed & 0xFFFFFFFF, packed >> 32
        offsets = np.flatnonzero(run_start_mask(bucket))
        starts = positions[offsets]
        sizes = np.diff(offsets, append=len(bucket))
        bucket = bucket[offsets]
        depths = depths[bucket >> 2] + (bucket & 1)
        is_run_start[starts] = True
    return order, is_run_start


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array over positive token IDs, comparing only the first `depth` tokens.

    Also returns a mask of the suffixes that differ from their predecessor within that depth. Uses
    prefix doubling (Manber and Myers): each pass doubles the prefix length the ranks represent.
    """
    ranks, prefix_len = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        prefix_len = prefix_len + step
        if prefix_len == depth:
            return order, is_run_start
        ranks[order] = np.cumsum(is_run_start)
