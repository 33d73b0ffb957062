"""NumPy helpers for processing data within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    sums = np.zeros(len(lengths), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    is_run_start = run_start_mask(values)
    return values[is_run_start], run_lengths(is_run_start)


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return a column of an Arrow batch or table as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list array, which must have no nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


class HashCountTable:
    """Lookup table from 64-bit hashes to counts. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys.view(np.uint64))
        self.keys = keys.view(np.uint64)[order]
        self.counts = counts[order]
        # Prefilter on the low bits to reject most missing keys without a binary search.
        self._occupied = np.zeros(8 << len(keys).bit_length(), bool)
        self._occupied[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._occupied) - 1)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(self._occupied[self._slots(keys)])
        idx = np.searchsorted(self.keys, keys[candidates]).clip(max=len(self.keys) - 1)
        counts[candidates] = np.where(
            self.keys[idx] == keys[candidates], self.counts[idx], 0
        )
        return counts
