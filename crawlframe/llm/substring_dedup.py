"""Deduplicate substrings across documents using a distributed suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is a position selected from the
window's own bytes (a minimiser), so identical windows have identical anchors and about a dozen
adjacent windows share one. Only suffixes at anchors are shuffled, with a few preceding bytes:

1. Use fingerprints to filter out anchors that occur in only one document.
2. Range-partition the remaining suffixes by their leading bytes, using sampled splitters.
3. Sort each bucket with multikey quicksort. Where adjacent suffixes have a long enough common
   prefix, expand them into the windows that start before the anchors and sort those as well.
4. Compare suffixes across buckets when their anchor spans a partition boundary.

All matches are verified byte by byte. Fingerprints and samples only prune and distribute the work.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when, xxhash64

from crawlframe.functions.columns import fill_null
from crawlframe.llm.core.arrays import (
    GOLDEN_GAMMA,
    HashCountTable,
    lengths_to_offsets,
    column,
    to_list_array,
    mix,
    lengths_to_segment_ids,
    segment_sums,
    ranges,
    run_start_mask,
    run_lengths,
)
from crawlframe.llm.core.buckets import (
    PACKED_SCHEMA,
    Buckets,
    assign_buckets,
    concat_into_blocks,
    pack_by_key,
    build_records,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.suffixes import multikey_quicksort
from crawlframe.llm.core.texts import (
    to_binary_array,
    flatten_bytes,
    sliding_uint64,
    slice_batches,
    iter_text_slices,
    hash_spans,
    total_bytes,
)
from crawlframe.settings import ConfigError

# Beyond this limit, ranges are sub-partitioned by hash to bound the size of the splitter broadcast.
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 32
# Process long texts in chunks of this size, since every byte in a single-letter run is an anchor.
_STRETCH_BYTES = 1 << 18

_OCCURRENCE_DTYPE = np.dtype([("fingerprint", "u4"), ("doc", "i8"), ("is_shared", "?")])

# A match covers `count` windows from `start`. If `source` is -1, they duplicate an earlier
# document. Otherwise they equal the windows at `source` in the same text and are removed if those
# are. The checksum distinguishes texts with the same doc_id.
_POSITION_FIELDS = [("doc", "i8"), ("checksum", "u4"), ("start", "i4"), ("count", "u1")]
_MATCH_DTYPE = np.dtype([*_POSITION_FIELDS, ("source", "i4")])


def cut_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove substrings of `min_bytes` from (doc_id, text) rows if they occur in a lower doc_id.

    Adds `removed`, the maximal (start, length) spans of UTF-8 bytes covered by duplicates, and
    `kept_bytes`, the remaining text. Matches are found in the original input and never span
    documents. With `whole_characters`, partially covered characters are removed entirely.

    Null text is treated as empty. Repetition within a text or between rows with the same doc_id
    does not cause removal, and rows with a null doc_id are excluded from matching. All input rows
    and columns are preserved, except that existing `removed` and `kept_bytes` columns are replaced.
    Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ConfigError("min_bytes must be at least 1")
    content = fill_null("text", "").cast("binary")
    texts = docs.select(col("doc_id").cast("long").alias("doc"), content.alias("text"))
    matches = _find_repeats(
        texts.filter(col("doc").isNotNull()), _WindowLayout(min_bytes)
    )

    @arrow_udf("removed array<struct<start: long, length: long>>, kept_bytes binary")
    def remove_spans(text: pa.Array, records: pa.Array) -> pa.Array:
        parts = (
            _remove_matched_spans(
                text[chunk], records[chunk], min_bytes, whole_characters
            )
            for chunk in iter_text_slices(text)
        )
        return pa.concat_arrays(list(parts))

    rows = docs.select(struct("*").alias("row"))
    joined = rows.join(matches, rows["row.doc_id"] == matches["doc"], "left")
    result_col = remove_spans.asNondeterministic()(
        col("row.text").cast("binary"), "records"
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("removed", "kept_bytes")
    ]
    return joined.select("row", result_col.alias("found")).select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "found.*"
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Replace each document's text with the deduplicated text from `cut_repeated_passages`.

    Partially covered characters are removed entirely. Documents emptied by deduplication are
    dropped; those whose text was already null or empty are returned unchanged.
    """
    rows = docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    deduplicated = cut_repeated_passages(rows, min_bytes, whole_characters=True)
    retained = deduplicated.filter("length(kept_bytes) > 0 OR size(removed) = 0")
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    columns = (
        text if name.lower() == "text" else col("others")[name] for name in docs.columns
    )
    return retained.select(*columns).toDF(*docs.columns)


class _WindowLayout:
    """Byte layout of windows of a fixed `length` relative to their anchors.

    An anchor is `anchor_bytes` long and starts in the first `reach` bytes of its window. A suffix
    key holds the bytes from the anchor onward, the preceding bytes, then the window range covered.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.reach = min(max(length * 2 // 5, 1), 100)
        self.anchor_bytes = length - self.reach + 1
        self.context = length + self.reach - 1
        self.suffix = np.dtype(
            [("key", "u1", (self.context + 9) // 8 * 8), *_POSITION_FIELDS]
        )
        self.window = np.dtype(
            [("key", "u1", (length + 7) // 8 * 8), *_POSITION_FIELDS]
        )

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield small batches with `checksum` and `offset` columns, chunking long texts."""
        for batch in slice_batches(batches, _STRETCH_BYTES):
            texts = [text.as_buffer() for text in batch["text"]]
            columns = dict(
                zip(batch.column_names, batch.columns),
                checksum=[*map(zlib.crc32, texts)],
            )
            if len(texts) > 1:
                yield pa.record_batch(columns | {"offset": [0] * len(texts)})
                continue
            for offset in range(0, len(texts[0]), _STRETCH_BYTES):
                chunk = texts[0][offset : offset + _STRETCH_BYTES + self.length - 1]
                yield pa.record_batch(
                    columns | {"text": [chunk.to_pybytes()], "offset": [offset]}
                )

    def anchors(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, start, count and anchor position of each same-anchor run of windows."""
        minimisers = (
            sliding_uint64(data) << max(64 - 8 * self.anchor_bytes, 0)
        ) * GOLDEN_GAMMA
        minimisers &= np.uint64(0xFFFFFFFF << 32)
        minimisers |= np.arange(len(data), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.reach - covered):
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            covered = covered + step

        offsets = lengths_to_offsets(sizes)
        is_run_start = run_start_mask(minimisers)
        is_run_start[offsets[offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
        counts = np.minimum(
            run_lengths(is_run_start), offsets[rows + 1] - self.length + 1 - starts
        )
        rows = rows[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return rows, starts, counts, minimisers[starts].view(np.int64) & 0xFFFFFFFF

    def fingerprints(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each anchor."""
        return hash_spans(data, anchors, np.full(len(anchors), self.anchor_bytes))

    def suffixes(self, texts: pa.RecordBatch) -> np.ndarray:
        """Build suffix records for anchors whose fingerprints appear in their text's `records`."""
        data, sizes = flatten_bytes(texts["text"])
        runs = self.anchors(data, sizes)
        shared_keys, record_sizes = flatten_bytes(texts["records"])
        shared_keys = lengths_to_segment_ids(
            record_sizes // 4
        ) << 32 | shared_keys.view(np.uint32)
        anchor_keys = runs[0] << 32 | self.fingerprints(data, runs[3]).astype(np.uint32)
        is_shared = (
            HashCountTable(shared_keys, np.ones(len(shared_keys), bool))[
                anchor_keys.view(np.uint64)
            ]
            > 0
        )
        rows, starts, counts, anchors = (values[is_shared] for values in runs)

        prefix_len = self.reach - 1
        first_offsets = (starts - anchors + prefix_len).astype(np.int16)
        context = sliding_window_view(
            np.pad(data, (prefix_len, self.length)), self.context
        )[anchors]
        relative_offsets = (
            np.arange(self.context, dtype=np.int32) - first_offsets[:, None]
        )
        context *= (
            relative_offsets.view(np.uint32)
            < (counts + self.length - 1).astype(np.uint32)[:, None]
        )
        keys = np.zeros((len(rows), *self.suffix["key"].shape), np.uint8)
        keys[:, : self.context] = np.roll(context, -prefix_len, axis=1)
        keys[:, self.context], keys[:, self.context + 1] = first_offsets, counts

        starts += (column(texts, "offset") - lengths_to_offsets(sizes)[:-1])[rows]
        doc_fields = {name: column(texts, name)[rows] for name in ("doc", "checksum")}
        return build_records(
            self.suffix, key=keys, start=starts, count=counts, **doc_fields
        )

    def unfold(
        self, suffixes: np.ndarray, longest_match: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each anchor offset, yield the windows that could match given `longest_match`."""
        first_offsets = suffixes["key"][:, self.context].astype(np.int64)
        last_offsets = np.minimum(
            first_offsets + suffixes["count"] - 1, longest_match - self.anchor_bytes
        )
        for offset in range(self.reach):
            indices = np.flatnonzero(
                (first_offsets <= offset) & (offset <= last_offsets)
            )
            candidates, prefix_len = suffixes.take(indices), self.reach - 1 - offset
            keys = np.zeros((len(indices), *self.window["key"].shape), np.uint8)
            keys[:, :prefix_len] = candidates["key"][
                :, self.context - prefix_len : self.context
            ]
            keys[:, prefix_len : self.length] = candidates["key"][
                :, : self.length - prefix_len
            ]
            doc_fields = {name: candidates[name] for name in ("doc", "checksum")}
            start = candidates["start"] + offset - first_offsets[indices]
            yield build_records(
                self.window, key=keys, start=start, count=1, **doc_fields
            )


@staged
def _find_repeats(texts: DataFrame, windows: _WindowLayout) -> DataFrame:
    """Return one row per `doc` that has matches, with the matches packed into `records`."""
    spark = texts.sparkSession
    occurrence_bytes = (
        2 * total_bytes(texts) / (windows.reach + 1) * _OCCURRENCE_DTYPE.itemsize
    )
    shared_anchors = _find_shared_anchors(
        texts, windows, Buckets.for_bytes(spark, occurrence_bytes)
    )
    num_suffixes = total_bytes(shared_anchors, "records") // 4
    buckets = Buckets.for_bytes(spark, num_suffixes * windows.suffix.itemsize)
    partitioner = _sample_ranges(
        texts, shared_anchors, num_suffixes, windows, buckets.count
    )
    buckets = replace(buckets, count=max(buckets.count, partitioner.bucket_count))
    broadcast_partitioner = share(spark, partitioner)

    # Matches share the suffix shuffle, using negative bucket ids partitioned by document.
    def pack_matches(matches: np.ndarray) -> pa.RecordBatch:
        return buckets.send(
            matches, ~assign_buckets(mix(matches["doc"]), buckets.count)
        )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in concat_into_blocks(
            map(windows.suffixes, windows.stretches(batches))
        ):
            keys = pa.array(_as_strings(block["key"]), pa.binary(block["key"].shape[1]))
            suffixes, matches = _deduplicate_records(
                block, keys.dictionary_encode().indices.to_numpy()
            )
            yield pack_matches(matches)
            yield buckets.send(
                suffixes, broadcast_partitioner.value.buckets(suffixes), compressed=True
            )

    def sort_bucket(bucket: int, data: np.ndarray) -> Iterator[pa.RecordBatch]:
        if bucket < 0:
            yield pack_matches(data.view(_MATCH_DTYPE))
            return
        suffixes, matches = _sort_and_deduplicate(data.view(windows.suffix))
        is_boundary = broadcast_partitioner.value.cuts(suffixes)
        interior_suffixes = suffixes.compress(~is_boundary)
        candidate_windows = windows.unfold(
            interior_suffixes,
            _longest_neighbour_prefix(interior_suffixes["key"][:, : windows.length]),
        )
        yield pack_matches(
            np.concatenate(
                [
                    matches,
                    *(_sort_and_deduplicate(block)[1] for block in candidate_windows),
                ]
            )
        )
        for block in concat_into_blocks(
            windows.unfold(suffixes.compress(is_boundary), windows.length)
        ):
            earliest_windows, matches = _sort_and_deduplicate(block)
            yield pack_matches(matches)
            yield buckets.spread(earliest_windows, _hash_rows(earliest_windows["key"]))

    def match_across_buckets(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pack_matches(_sort_and_deduplicate(records)[1])

    def group_by_document(_: int, matches: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pack_by_key("doc", matches["doc"], records=matches)

    suffixes = texts.join(shared_anchors, "doc").mapInArrow(
        partition_suffixes, PACKED_SCHEMA
    )
    bucket_results = stage(buckets.each(suffixes, np.dtype("u1"), sort_bucket))
    boundary_matches = buckets.each(
        bucket_results.filter("bucket >= 0"), windows.window, match_across_buckets
    )
    matches = bucket_results.filter("bucket < 0").unionByName(boundary_matches)
    return buckets.each(
        matches, _MATCH_DTYPE, group_by_document, "doc long, records binary"
    )


def _find_shared_anchors(
    texts: DataFrame, windows: _WindowLayout, buckets: Buckets
) -> DataFrame:
    """Return the 32-bit fingerprints each `doc` shares with another document, as `records`."""

    def hash_anchors(batch: pa.RecordBatch) -> np.ndarray:
        data, sizes = flatten_bytes(batch["text"])
        rows, _, _, anchors = windows.anchors(data, sizes)
        hashes = windows.fingerprints(data, anchors).view(np.int64)
        return np.stack([hashes, column(batch, "doc")[rows]], axis=1)

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in concat_into_blocks(map(hash_anchors, windows.stretches(batches))):
            hashes = block[:, 0].astype(np.uint64)
            doc_ids = block[:, 1]
            is_first, is_shared = _mark_first_and_shared(hashes, doc_ids)
            # Send one occurrence per block to the fingerprint's bucket. The others emitted are
            # known to be shared, so partition them by document to avoid skew from hot anchors.
            should_emit = is_first | is_shared
            partition_keys = np.where(is_first, hashes, mix(doc_ids))[should_emit]
            records = build_records(
                _OCCURRENCE_DTYPE, fingerprint=hashes, doc=doc_ids, is_shared=is_shared
            )
            yield buckets.spread(records.compress(should_emit), partition_keys)

    def filter_shared(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        is_shared = _mark_first_and_shared(
            records["fingerprint"].copy(), records["doc"]
        )[1]
        records = records.compress(is_shared | records["is_shared"])
        yield buckets.spread(records, mix(records["doc"]))

    def group_by_document(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pack_by_key("doc", records["doc"], records=records["fingerprint"])

    shared_occurrences = buckets.each(
        texts.mapInArrow(partition_occurrences, PACKED_SCHEMA),
        _OCCURRENCE_DTYPE,
        filter_shared,
    )
    return stage(
        buckets.each(
            shared_occurrences,
            _OCCURRENCE_DTYPE,
            group_by_document,
            "doc long, records binary",
        )
    )


def _mark_first_and_shared(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one row per key and for all rows whose key occurs in multiple documents."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    lengths = run_lengths(is_run_start)
    is_first, is_shared = np.empty((2, len(keys)), bool)
    is_first[order] = is_run_start
    is_shared[order] = np.repeat(
        segment_sums(run_start_mask(doc_ids[order]) & ~is_run_start, lengths) > 0,
        lengths,
    )
    return is_first, is_shared


def _as_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def _hash_rows(keys: np.ndarray) -> np.ndarray:
    count, width = keys.shape
    return hash_spans(keys.ravel(), np.arange(count) * width, np.full(count, width))


def _to_byte_rows(suffixes: np.ndarray) -> np.ndarray:
    """View suffixes as byte rows, where the trailing position fields break ties between keys."""
    return suffixes.view(np.uint8).reshape(-1, suffixes.itemsize)


class _RangePartitioner:
    """Range-partition suffixes by sorted splitters, with `fan` buckets per range."""

    def __init__(self, splitters: np.ndarray, fanout: int, anchor_bytes: int) -> None:
        self.splitters = splitters
        self.fan = fanout
        self.anchor_bytes = anchor_bytes
        self.cut_anchors = splitters.astype(f"S{anchor_bytes}")
        self.bucket_count = (len(splitters) + 1) * fanout

    def cuts(self, suffixes: np.ndarray) -> np.ndarray:
        """Flag suffixes whose anchor matches a splitter's and may therefore span buckets."""
        anchors = _as_strings(suffixes["key"][:, : self.anchor_bytes])
        if not len(self.cut_anchors):
            return np.zeros(len(anchors), bool)
        return (
            self.cut_anchors.take(self.cut_anchors.searchsorted(anchors), mode="clip")
            == anchors
        )

    def buckets(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each suffix."""
        range_ids = self.splitters.searchsorted(_as_strings(_to_byte_rows(suffixes)))
        if self.fan == 1:
            return range_ids
        hashes = _hash_rows(suffixes["key"][:, : self.anchor_bytes])
        partition_keys = np.where(self.cuts(suffixes), mix(suffixes["doc"]), hashes)
        return range_ids * self.fan + assign_buckets(partition_keys, self.fan)


def _sample_ranges(
    texts: DataFrame,
    shared_anchors: DataFrame,
    num_suffixes: int,
    windows: _WindowLayout,
    num_buckets: int,
) -> _RangePartitioner:
    """Build a range partitioner by sampling documents, then sampling their suffixes."""
    num_ranges = min(num_buckets, _MAX_RANGES)
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    doc_stride = max(shared_anchors.count() // sample_size, 1)
    suffix_stride = max(num_suffixes // (doc_stride * sample_size), 1)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in concat_into_blocks(
            map(windows.suffixes, windows.stretches(batches))
        ):
            sampled = block.compress(
                mix(mix(block["doc"]) + mix(block["start"])) % suffix_stride == 0
            )
            yield pa.record_batch(
                {"records": to_binary_array(sampled, np.ones(len(sampled), int))}
            )

    is_sampled = xxhash64("doc") % doc_stride == 0
    sampled_docs = texts.filter(is_sampled).join(
        shared_anchors.filter(is_sampled), "doc"
    )
    sample = stage(sampled_docs.mapInArrow(sample_suffixes, "records binary"))
    sample = (
        sample.orderBy(xxhash64("records")).limit(2 * sample_size).toArrow()["records"]
    )
    sample = np.sort(
        flatten_bytes(sample.combine_chunks())[0].view(f"S{windows.suffix.itemsize}")
    )
    splitters = sample[
        len(sample) * np.arange(1, num_ranges if len(sample) else 0) // num_ranges
    ]
    return _RangePartitioner(
        splitters, math.ceil(num_buckets / num_ranges), windows.anchor_bytes
    )


def _longest_neighbour_prefix(keys: np.ndarray) -> np.ndarray:
    """Return each sorted key's longest common prefix (LCP) length with an adjacent key."""
    mismatches = np.pad(keys[1:] != keys[:-1], ((1, 1), (0, 1)), constant_values=True)
    lcp = mismatches.argmax(axis=1)
    return np.maximum(lcp[1:], lcp[:-1])[: len(keys)]


def _sort_and_deduplicate(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, is_run_start = multikey_quicksort(records["key"])
    return _deduplicate_records(records.take(order), np.cumsum(is_run_start))


def _deduplicate_records(
    records: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the earliest record per group of equal keys and convert its duplicates to matches."""
    doc_ids, checksums, starts = (
        records[name].copy() for name in ("doc", "checksum", "start")
    )
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[group_ids]
    first_indices = np.full(len(min_doc_ids), len(records))
    np.minimum.at(
        first_indices, group_ids[~is_duplicate], np.flatnonzero(~is_duplicate)
    )
    first_indices = first_indices[group_ids]
    is_self_match = (checksums == checksums[first_indices]) & (
        first_indices != np.arange(len(records))
    )

    indices = np.flatnonzero(is_duplicate | is_self_match)
    source = np.where(is_duplicate, -1, starts[first_indices])[indices]
    matches = build_records(
        _MATCH_DTYPE,
        source=source,
        **{name: records[name][indices] for name, _ in _POSITION_FIELDS},
    )
    return records.compress(~(is_duplicate | is_self_match)), matches


def _remove_matched_spans(
    texts: pa.Array, records: pa.Array, length: int, whole_characters: bool
) -> pa.StructArray:
    """Apply match records to texts, returning the removed spans and the remaining bytes."""
    data, sizes = flatten_bytes(texts)
    matches, match_bytes = flatten_bytes(records)
    matches = matches.view(_MATCH_DTYPE)
    rows = lengths_to_segment_ids(match_bytes // _MATCH_DTYPE.itemsize)
    offsets = lengths_to_offsets(sizes)
    checksums = np.array([zlib.crc32(text) for text in np.split(data, offsets[1:-1])])
    counts = np.where(
        matches["checksum"] == checksums[rows], matches["count"], 0
    ).astype(np.int64)
    match_starts = ranges(offsets[rows] + matches["start"], counts)
    source_starts = ranges(offsets[rows] + matches["source"], counts)

    is_duplicate = np.zeros(len(data), bool)
    is_new_duplicate = np.repeat(matches["source"] < 0, counts)
    while is_new_duplicate.any():
        is_duplicate[match_starts[is_new_duplicate]] = True
        match_starts = match_starts[~is_new_duplicate]
        source_starts = source_starts[~is_new_duplicate]
        is_new_duplicate = is_duplicate[source_starts]

    duplicate_starts = np.flatnonzero(is_duplicate)
    rows = lengths_to_segment_ids(np.diff(np.searchsorted(duplicate_starts, offsets)))
    rows, starts, ends = _merge_spans(rows, duplicate_starts, duplicate_starts + length)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        rows, starts, ends = _merge_spans(rows, starts, ends)
    lengths = ends - starts
    span_counts = np.bincount(rows, minlength=len(sizes))
    removed = pa.StructArray.from_arrays(
        [starts - offsets[rows], lengths], ["start", "length"]
    )
    kept_bytes = to_binary_array(
        np.delete(data, ranges(starts, lengths)),
        sizes - segment_sums(lengths, span_counts),
    )
    return pa.StructArray.from_arrays(
        [to_list_array(removed, span_counts), kept_bytes], ["removed", "kept_bytes"]
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each text. Spans must be in ascending order."""
    is_run_start = run_start_mask(rows)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    return rows[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]
