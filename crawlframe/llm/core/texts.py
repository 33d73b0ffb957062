"""Vectorized word tokenization and character n-gram counting, without per-token Python objects."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, octet_length, regexp_extract_all

from crawlframe.functions.columns import ColumnOrName, fill_null
from crawlframe.llm.core.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix,
    lengths_to_segment_ids,
    segment_sums,
    ranges,
    count_unique,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limits on how much text a task processes at once. An oversized text gets its own slice.
_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 1 << 10


def extract_words(text: ColumnOrName) -> Column:
    """Split a text column into words, returning an empty array for null."""
    return regexp_extract_all(fill_null(text, ""), lit(WORD_PATTERN), 0)


def readable(text: ColumnOrName) -> Column:
    """Make text safe to decode in Python by replacing null with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(fill_null(text, ""))


def total_bytes(df: DataFrame, name: str = "text") -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(name))).first()[0] or 0


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of `texts` within the byte and row limits, each holding at least one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator:
    """Split Arrow batches by applying `iter_text_slices` to their `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], max_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and lengths of string or binary values. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def to_binary_array(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap `items` as a zero-copy Arrow binary array, where value i spans `lengths[i]` items."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * items.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, data]
    )
    return values.cast(pa.binary())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix(
            (chunks[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, extra_chunks)
    offsets = 8 * ranges(1, extra_chunks)
    hashes[long_spans] += segment_sums(
        hash_chunks(starts[span] + offsets, lengths[span] - offsets), extra_chunks
    )
    return hashes


class TokenizedTexts(NamedTuple):
    """The ASCII-lowercased words of a batch of texts. `counts` holds the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_spans(self.data, self.starts, self.lengths)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free, 1-based token IDs local to this batch."""
        words = to_binary_array(
            self.data[ranges(self.starts, self.lengths)], self.lengths
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text on ASCII whitespace. Null texts produce no words."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, sizes = flatten_bytes(pc.binary_join_element_wise(lowered, "", " "))
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        data,
        starts,
        ends - starts,
        np.diff(np.searchsorted(starts, lengths_to_offsets(sizes))),
    )


class NgramFeatures(NamedTuple):
    """Sparse rows of hashed character n-grams. `sizes` holds the number of features per text."""

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with one space around each letter run, and their row indices."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    rows = lengths_to_segment_ids([len(text) for text in padded]).astype(np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = ord(chr(code_point).lower()[0] if is_letter else " ")
    code_points = lookup[code_points]
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return code_points[keep_mask], rows[keep_mask]


def count_char_ngrams(
    texts: pa.Array,
    lengths: Sequence[int],
    bits: int,
    feature_mask: np.ndarray | None = None,
) -> NgramFeatures:
    """Count the character n-grams in one slice from `iter_text_slices`, hashed to at most 22 bits.

    Case is ignored, and each run of non-letters collapses to a single space. If `feature_mask` is
    given, only the features it selects are counted.
    """
    code_points, rows = _normalize_letters(texts)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for length in range(1, max(lengths) + 1):
        hashes = hashes[:-1]
        hashes = ((hashes ^ hashes >> 15) + code_points[length - 1 :]) * np.uint32(
            GOLDEN_GAMMA >> 32
        )
        if length in lengths:
            features = hashes >> 32 - bits
            end_rows = rows[length - 1 :]
            is_valid = end_rows == rows[: len(end_rows)]
            if feature_mask is not None:
                is_valid &= feature_mask.take(features)
            keys.append((end_rows << bits | features)[is_valid])
    keys, counts = count_unique(np.concatenate(keys))
    sizes = np.diff(
        np.searchsorted(keys >> bits, np.arange(len(texts) + 1, dtype=np.uint32))
    )
    return NgramFeatures((keys & (1 << bits) - 1).view(np.int32), counts, sizes)
