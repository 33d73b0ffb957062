"""Exact Jaccard similarity self-join on word shingles, based on the pigeonhole principle.

Sets are grouped into bands by size, and each band hash-partitions the shingle space into its own
number of segments. Two similar sets differ in at most H shingles, so if a set allocates a probe
budget of H + 1 across its segments, at least one segment differs by less than its allocation. An
allocation of 1 finds sets with an identical segment, and 2 also finds those one deletion away. The
budget goes to the shortest inverted lists, which avoids boilerplate shared by many documents
(Deng, Li, Wen and Feng, 2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sha2,
    shiftright,
    struct,
)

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
    count_unique,
)
from crawlframe.llm.core.buckets import (
    KEY_COUNT_DTYPE,
    PACKED_SCHEMA,
    Buckets,
    assign_buckets,
    concat_into_blocks,
    build_records,
    sum_counts,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.similarity import (
    TileComparator,
    assign_components,
    find_links,
    deduplicate_by_content,
    salted_join,
)
from crawlframe.llm.core.staging import join_lookup_table, stage, staged
from crawlframe.llm.core.texts import (
    WORD_PATTERN,
    slice_batches,
    split_words,
    total_bytes,
)
from crawlframe.settings import ConfigError

# Maximum number of inverted list lengths to broadcast as cost estimates.
_MAX_COSTED_LISTS = 1 << 20
_MIN_COSTED_LENGTH = 8
# Cost per matched entry, and cost per probe indexed by segment size. Unrelated sets collide in the
# lists of empty segments, even when those lists are too short to appear in the cost table.
_ENTRY_COST = 64
_PROBE_COSTS = np.array([_MIN_COSTED_LENGTH * _ENTRY_COST, 8, 4, 2, 1])
# Lists at least this long are hot keys: their entries are spread over all buckets to avoid skew.
_CROWDED_LENGTH = 200
# The bitset of probed lists scales with the number of probes, from 8 MB to 64 MB.
_MIN_PROBED_BITS = 1 << 26
_MAX_PROBED_BITS = 1 << 29
_BITS_PER_PROBE = 8
_TEXT_BYTES_PER_WORD = 5

_ANSWERS, _ASKS, _CROWDED = 1, 2, 4
_ENTRY_DTYPE = np.dtype([("list", "u8"), ("id", "i8"), ("flags", "u1")])


@staged
def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_words: int = 300_000,
) -> DataFrame:
    """Group (doc_id, text) rows whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per doc_id with `n_shingles`, its set size; `component_id`, the lowest id in its
    connected component; and `n_links`, the number of other documents directly linked to it. There
    are no false negatives, and every link is verified against the actual words. `tile_words` limits
    the size of one side of a verification task.

    A-Z are lowercased. A text with fewer words than a shingle forms a single shingle; a null or
    blank text has no shingles and no links. Rows with a null doc_id are dropped, and duplicate
    doc_ids count once. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigError(
            "the threshold must be in (0, 1] and a shingle must have a word"
        )
    scheme = _SegmentationScheme(
        Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    input_df = docs.select(
        col("doc_id").cast("long").alias("id"), fill_null("text", "").alias("text")
    )
    members_df, distinct_df = deduplicate_by_content(input_df, col("text"))
    texts_df = distinct_df.filter(col("text").rlike(WORD_PATTERN))

    spark = docs.sparkSession
    word_entry_bytes = (
        total_bytes(texts_df) / _TEXT_BYTES_PER_WORD * _ENTRY_DTYPE.itemsize
    )
    segment_bytes = 2 * word_entry_bytes * max(1 / threshold - 1, 0.05)
    costs = _estimate_list_costs(
        texts_df, scheme, Buckets.for_bytes(spark, segment_bytes)
    )
    sizes_df, probed_bitset, fill_ratio = _plan_probes(texts_df, scheme, costs)
    # Each word yields one deletion neighbour, which a set bit admits even as a false positive.
    buckets = Buckets.for_bytes(spark, segment_bytes + fill_ratio * word_entry_bytes)
    units_df = _assign_verification_units(
        _find_shared_list_entries(texts_df, scheme, costs, probed_bitset, buckets)
    )
    units_df = stage(units_df.join(sizes_df, "id"))
    # Use a shuffle hash join to select the candidates without sorting every text.
    candidates_df = stage(
        texts_df.join(
            units_df.select("id").distinct().hint("shuffle_hash"), "id", "semi"
        )
    )

    # Add a fixed weight per document to cap the row count of tiles with short texts.
    weight = col("n_shingles") + tile_words // 1_000
    comparator = TileComparator(
        candidates_df,
        partial(_verify_candidate_pairs, scheme),
        partial(_jaccard_distances, scheme),
        weight,
        tile_words,
    )
    links = find_links(units_df, ["unit"], col("asks"), comparator)
    return assign_components(members_df, sizes_df, links).select(
        col("id").alias("doc_id"),
        fill_null("n_shingles", 0).alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per `jaccard_groups` component: the lowest doc_id, with all its columns."""
    representatives_df = (
        jaccard_groups(docs, **options).filter("doc_id = component_id").select("doc_id")
    )
    selected_row = min_by(struct("*"), sha2(fill_null("text", ""), 256))
    deduplicated_df = (
        docs.join(representatives_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(selected_row.alias("row"))
    )
    return deduplicated_df.select("row.*")


class _ShingleSets(NamedTuple):
    """Non-empty shingle sets concatenated into a flat array, each sorted in ascending order."""

    items: np.ndarray
    sizes: np.ndarray


class _Segments(NamedTuple):
    """Segments of a batch of sets, with each segment's set index, size and inverted list keys.

    `whole` holds the key of each full segment, and `shortened` the key after deleting each item.
    """

    owner: np.ndarray
    sizes: np.ndarray
    whole: np.ndarray
    shortened: np.ndarray


def _neighbour_list_keys(list_keys: np.ndarray) -> np.ndarray:
    """Return the keys of the lists that index segments with one more item than the given ones."""
    return ~list_keys


class _SegmentationScheme:
    """Converts texts to shingle sets and partitions each set into segments by its size band."""

    def __init__(self, threshold: Fraction, shingle_words: int) -> None:
        self.shared, self.whole = threshold.as_integer_ratio()
        self.shingle_words = shingle_words
        # A band ends at the size beyond which its smallest set cannot match, so a set's matches of
        # equal or smaller size are in its own band or the one below.
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                (upper_bounds[-1] + 1)
                * max(10 * self.whole, 11 * self.shared)
                // (10 * self.shared)
            )
        self.tops = np.array(upper_bounds)
        self.segment_counts = self.tops * (self.whole - self.shared) // self.shared + 1

    def _sets(
        self, words: np.ndarray, counts: np.ndarray, combine, finalize
    ) -> _ShingleSets:
        offsets = lengths_to_offsets(counts + self.shingle_words)
        padded = np.zeros(offsets[-1], words.dtype)
        padded[ranges(offsets[:-1], counts)] = words
        shingles = padded
        for position in range(1, self.shingle_words):
            shingles = combine(shingles[:-1], padded[position:])
        sizes = np.maximum(counts - self.shingle_words + 1, 1)
        shingles = finalize(shingles[ranges(offsets[:-1], sizes)])
        for doc_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
            doc_shingles.sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[lengths_to_offsets(sizes)[:-1]] = True
        return _ShingleSets(shingles[is_run_start], segment_sums(is_run_start, sizes))

    def hashed_sets(self, texts: pa.Array) -> _ShingleSets:
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = split_words(texts)
        return self._sets(
            words.hashes(),
            words.counts,
            lambda prefix, word: prefix * GOLDEN_GAMMA + word,
            mix,
        )

    def exact_sets(self, texts: pa.Array) -> _ShingleSets:
        """Encode shingles as collision-free, zero-based integer ids."""
        words = split_words(texts)
        word_ids = words.numbers()
        base = int(word_ids.max()) + 1

        def to_dense_ids(items: np.ndarray) -> np.ndarray:
            return np.unique(items, return_inverse=True)[1]

        def append_word(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
            return (
                prefix if int(prefix.max()) * base < 2**62 else to_dense_ids(prefix)
            ) * base + word

        return self._sets(word_ids, words.counts, append_word, to_dense_ids)

    def segments(self, sets: _ShingleSets, band_offset: int = 0) -> _Segments:
        """Partition each set into segments using its own band (offset 0) or the one below (1)."""
        bands = np.searchsorted(self.tops, sets.sizes) - band_offset
        counts = self.segment_counts[bands]
        segment_ids = assign_buckets(sets.items, np.repeat(counts, sets.sizes))
        segment_ids += np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes)
        sizes = np.bincount(segment_ids, minlength=counts.sum())
        list_keys = segment_sums(sets.items, sizes) + mix(ranges(bands << 40, counts))
        return _Segments(
            lengths_to_segment_ids(counts),
            sizes,
            list_keys,
            list_keys[segment_ids] - sets.items,
        )

    def allocate(
        self,
        sets: _ShingleSets,
        band_offset: int,
        segments: _Segments,
        costs: HashCountTable,
    ) -> np.ndarray:
        """Allocate each set's probe budget across its segments, 0 to 2 each, at minimum cost."""
        band_max_size = self.tops[np.searchsorted(self.tops, sets.sizes) - band_offset]
        max_match_size = np.minimum(sets.sizes, band_max_size)
        max_distance = (
            (sets.sizes + max_match_size)
            * (self.whole - self.shared)
            // (self.whole + self.shared)
        )
        budget = np.where(
            max_match_size * self.whole >= sets.sizes * self.shared, max_distance + 1, 0
        )

        def estimate_cost(
            list_keys: np.ndarray, segment_sizes: np.ndarray
        ) -> np.ndarray:
            return _ENTRY_COST * costs[list_keys] + _PROBE_COSTS.take(
                segment_sizes, mode="clip"
            )

        sizes = segments.sizes
        exact_cost = estimate_cost(segments.whole, sizes)
        neighbour_cost = estimate_cost(_neighbour_list_keys(segments.whole), sizes)
        neighbour_cost += segment_sums(
            estimate_cost(segments.shortened, np.repeat(sizes - 1, sizes)), sizes
        )
        marginal_costs = np.stack(
            [exact_cost, np.maximum(exact_cost, neighbour_cost)], axis=1
        )
        marginal_costs += (segments.owner << 50)[:, None]
        set_offsets = lengths_to_offsets(2 * np.bincount(segments.owner))[:-1]
        selected = np.argsort(marginal_costs.ravel(), kind="stable")[
            ranges(set_offsets, budget)
        ]
        return np.bincount(selected >> 1, minlength=len(exact_cost))

    def probes(
        self, sets: _ShingleSets, costs: HashCountTable
    ) -> Iterator[tuple[_Segments, np.ndarray]]:
        """Yield (segments, allocation) for each set's own band, then for the band below."""
        for band_offset in (0, 1):
            segments = self.segments(sets, band_offset)
            yield segments, self.allocate(sets, band_offset, segments, costs)


def _estimate_list_costs(
    texts_df: DataFrame, scheme: _SegmentationScheme, buckets: Buckets
) -> Broadcast:
    """Broadcast the lengths of the longest inverted lists. These affect performance, not results.

    Segments are counted exactly. Deletion neighbours are far more numerous, so they are counted
    only when they occur at least twice in a block of documents, as those in long lists do.
    """

    def count_list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, 1 << 22):
            segment_batches = [
                scheme.segments(scheme.hashed_sets(batch["text"]))
                for batch in slice_batches([block])
            ]
            yield buckets.send_counts(
                np.concatenate([segments.whole for segments in segment_batches])
            )
            deletion_keys = np.concatenate(
                [segments.shortened for segments in segment_batches]
            )
            yield buckets.send_counts(_neighbour_list_keys(deletion_keys), at_least=2)

    def filter_long_lists(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        list_keys, lengths = sum_counts(records)
        is_long = lengths >= _MIN_COSTED_LENGTH
        yield pa.record_batch(
            {"list": list_keys[is_long].view(np.int64), "length": lengths[is_long]}
        )

    counts_df = texts_df.select("text").mapInArrow(count_list_keys, PACKED_SCHEMA)
    lists_df = stage(
        buckets.each(
            counts_df, KEY_COUNT_DTYPE, filter_long_lists, "list long, length long"
        )
    )
    min_length = (lists_df.agg(F.sum("length")).first()[0] or 0) / _MAX_COSTED_LISTS
    longest_lists = lists_df.filter(col("length") >= min_length).toArrow()
    cost_table = HashCountTable(
        column(longest_lists, "list"), column(longest_lists, "length")
    )
    return share(texts_df.sparkSession, cost_table)


def _plan_probes(
    texts_df: DataFrame, scheme: _SegmentationScheme, costs: Broadcast
) -> tuple[DataFrame, Broadcast, float]:
    """Return `n_shingles` per text, a bitset of probed neighbour and hot lists, and its fill ratio.

    Few of those lists are ever probed, so filtering on the bitset avoids shuffling most of the
    index. Even a saturated bitset costs at most one entry per word.
    """

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = scheme.hashed_sets(batch["text"])
            list_keys = []
            probe_rows = []
            for segments, allocation in scheme.probes(sets, costs.value):
                is_hot = (allocation > 0) & (
                    costs.value[segments.whole] >= _CROWDED_LENGTH
                )
                is_hot_deletion = np.repeat(allocation == 2, segments.sizes)
                is_hot_deletion[is_hot_deletion] = (
                    costs.value[segments.shortened[is_hot_deletion]] >= _CROWDED_LENGTH
                )
                list_keys += [
                    segments.whole[is_hot],
                    _neighbour_list_keys(segments.whole[allocation == 2]),
                ]
                list_keys.append(segments.shortened[is_hot_deletion])
                probe_rows += [segments.owner[is_hot], segments.owner[allocation == 2]]
                probe_rows.append(lengths_to_segment_ids(sets.sizes)[is_hot_deletion])
            probe_rows = np.concatenate(probe_rows)
            bits = _bit_index(np.concatenate(list_keys), _MAX_PROBED_BITS)[
                np.argsort(probe_rows)
            ]
            bits = to_list_array(bits, np.bincount(probe_rows, minlength=len(batch)))
            yield pa.record_batch(
                {"id": batch["id"], "n_shingles": sets.sizes, "bits": bits}
            )

    plans_df = stage(
        texts_df.mapInArrow(
            plan_partition, "id long, n_shingles long, bits array<long>"
        )
    )
    target_bits = _BITS_PER_PROBE * (
        plans_df.agg(F.sum(F.size("bits"))).first()[0] or 0
    )
    size = min(max(1 << target_bits.bit_length(), _MIN_PROBED_BITS), _MAX_PROBED_BITS)
    bits_df = plans_df.select(explode("bits").alias("bit")).withColumn(
        "bit", col("bit") % size
    )
    bitset_words = bits_df.groupBy(shiftright("bit", 6).alias("at")).agg(
        expr("bit_or(shiftleft(1L, int(bit & 63))) AS word")
    )
    bitset_words = bitset_words.toArrow()
    probed_bitset = np.zeros(size // 64, np.int64)
    probed_bitset[column(bitset_words, "at")] = column(bitset_words, "word")
    fill_ratio = float(np.bitwise_count(probed_bitset.view(np.uint64)).sum() / size)
    return (
        plans_df.drop("bits"),
        share(texts_df.sparkSession, probed_bitset),
        fill_ratio,
    )


def _bit_index(list_keys: np.ndarray, size: int) -> np.ndarray:
    return list_keys.view(np.int64) & size - 1


def _generate_index_entries(
    batch: pa.RecordBatch,
    scheme: _SegmentationScheme,
    costs: HashCountTable,
    probed_bitset: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the index (`_ANSWERS`) and probe (`_ASKS`) entries for a batch of documents."""
    doc_ids = column(batch, "id")
    sets = scheme.hashed_sets(batch["text"])
    item_doc_ids = np.repeat(doc_ids, sets.sizes)

    def may_be_probed(list_keys: np.ndarray) -> np.ndarray:
        bits = _bit_index(list_keys, 64 * len(probed_bitset))
        return (probed_bitset[bits >> 6] >> (bits & 63) & 1).astype(bool)

    def build_entries(
        list_keys: np.ndarray, ids: np.ndarray, flags: np.ndarray
    ) -> np.ndarray:
        idx = np.flatnonzero(flags)
        is_hot = costs[list_keys[idx]] >= _CROWDED_LENGTH
        entries = build_records(
            _ENTRY_DTYPE,
            list=list_keys[idx],
            id=ids[idx],
            flags=flags[idx] + _CROWDED * is_hot,
        )
        return entries.compress(~is_hot | may_be_probed(list_keys[idx]))

    for band_offset, (segments, allocation) in enumerate(scheme.probes(sets, costs)):
        segment_doc_ids = doc_ids[segments.owner]
        is_own_band = band_offset == 0
        yield build_entries(
            segments.whole,
            segment_doc_ids,
            _ASKS * (allocation > 0) + _ANSWERS * is_own_band,
        )
        yield build_entries(
            _neighbour_list_keys(segments.whole),
            segment_doc_ids,
            _ASKS * (allocation == 2),
        )
        yield build_entries(
            segments.shortened,
            item_doc_ids,
            np.repeat(_ASKS * (allocation == 2), segments.sizes),
        )
        if is_own_band:
            neighbour_keys = _neighbour_list_keys(segments.shortened)
            yield build_entries(
                neighbour_keys, item_doc_ids, _ANSWERS * may_be_probed(neighbour_keys)
            )


def _find_shared_list_entries(
    texts_df: DataFrame,
    scheme: _SegmentationScheme,
    costs: Broadcast,
    probed_bitset: Broadcast,
    buckets: Buckets,
) -> DataFrame:
    """Return the entries of the inverted lists in which a probe can match another document."""

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_entries = (
            _generate_index_entries(batch, scheme, costs.value, probed_bitset.value)
            for batch in slice_batches(batches)
        )
        for block in concat_into_blocks(
            chunk for chunks in batch_entries for chunk in chunks
        ):
            partition_keys = np.where(
                block["flags"] & _CROWDED, mix(block["id"]), block["list"]
            )
            yield buckets.spread(block, partition_keys)

    def filter_shared_lists(_: int, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries = entries.take(np.argsort(entries["list"]))
        is_run_start = run_start_mask(entries["list"])
        lengths = run_lengths(is_run_start)
        flags = np.bitwise_or.reduceat(entries["flags"], np.flatnonzero(is_run_start))
        is_shared = (flags >= _CROWDED) | (flags == _ASKS + _ANSWERS) & (lengths > 1)
        entries = entries.compress(np.repeat(is_shared, lengths))
        yield pa.record_batch(
            {
                "list": entries["list"].astype(np.int64),
                "id": entries["id"].copy(),
                "asks": entries["flags"] & _ASKS > 0,
                "answers": entries["flags"] & _ANSWERS > 0,
            }
        )

    schema = "list long, id long, asks boolean, answers boolean"
    return stage(
        buckets.each(
            texts_df.mapInArrow(partition_entries, PACKED_SCHEMA),
            _ENTRY_DTYPE,
            filter_shared_lists,
            schema,
        )
    )


def _assign_verification_units(entries_df: DataFrame) -> DataFrame:
    """Assign each probing document to one `unit`, along with every document its probes match.

    Near-duplicates co-occur in many lists. Each is assigned to the unit keyed by the lowest id in
    its long lists, or to that document's own unit if it is lower. This co-locates them whichever
    lists their edits made them miss, so a text is shuffled a few times, not once per candidate.
    """
    lists_df = entries_df.groupBy("list").agg(
        F.min("id").alias("unit"), count("*").alias("length")
    )
    probe_entries_df = salted_join(entries_df.filter("asks"), lists_df, "list")
    probes_df = probe_entries_df.groupBy("id").agg(
        collect_list(struct("list", "unit", "length")).alias("probes"),
        F.max("length").alias("longest"),
    )
    long_lists = F.filter("probes", lambda probe: 2 * probe["length"] > col("longest"))
    unit = array_min(long_lists["unit"]).alias("unit")
    assignments_df = stage(
        probes_df.select("id", unit, col("probes.list").alias("lists"))
    )
    unit_remap_df = stage(
        assignments_df.filter("unit < id").select("id", "unit").toDF("unit", "lower")
    )
    assignments_df = join_lookup_table(
        assignments_df, unit_remap_df, ["unit"], "id"
    ).withColumn("unit", coalesce("lower", "unit"))
    probed_lists_df = assignments_df.select(
        "unit", explode("lists").alias("list")
    ).distinct()
    matches_df = salted_join(
        entries_df.filter("answers"), probed_lists_df, "list", "inner"
    )
    roles_df = assignments_df.select("unit", "id", lit(True).alias("asks")).unionByName(
        matches_df.select("unit", "id", lit(False).alias("asks"))
    )
    return roles_df.groupBy("unit", "id").agg(
        bool_or("asks").alias("asks"), bool_or(~col("asks")).alias("answers")
    )


def _verify_candidate_pairs(
    scheme: _SegmentationScheme, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in a tile that meet the similarity threshold.

    A pair is emitted only when its larger set is on the probe side, with ties broken by higher id.
    """
    asks, answers, ids = (column(tile, name) for name in ("asks", "answers", "id"))
    sets = scheme.exact_sets(tile["text"].combine_chunks())
    intersection = _intersection_sizes(sets, asks, answers)
    probe_sizes = sets.sizes[asks, None]
    indexed_sizes = sets.sizes[answers]
    is_similar = (
        intersection * scheme.whole
        >= (probe_sizes + indexed_sizes - intersection) * scheme.shared
    )
    is_canonical_order = (probe_sizes > indexed_sizes) | (
        probe_sizes == indexed_sizes
    ) & (ids[asks, None] > ids[answers])
    probe_idx, match_idx = np.nonzero(is_similar & is_canonical_order)
    return np.flatnonzero(asks)[probe_idx], np.flatnonzero(answers)[match_idx]


def _jaccard_distances(
    scheme: _SegmentationScheme, tile: pa.Table, clusters: Sequence[np.ndarray]
) -> np.ndarray:
    """Return Jaccard distances to each cluster's consensus set, relative to the max link distance.

    A consensus set holds the items found in more than half the cluster, so it excludes edits unique
    to a single near-duplicate.
    """
    sets = scheme.exact_sets(tile["text"].combine_chunks())
    offsets = lengths_to_offsets(sets.sizes)
    consensus_sets = []
    for members in clusters:
        items, counts = count_unique(
            sets.items[ranges(offsets[members], sets.sizes[members])]
        )
        consensus_sets.append(items[2 * counts > len(members)])
    items = np.concatenate([sets.items, *consensus_sets])
    sizes = np.append(sets.sizes, [len(consensus) for consensus in consensus_sets])
    intersection = np.column_stack(
        [segment_sums(np.isin(items, c, kind="table"), sizes) for c in consensus_sets]
    )
    union = sizes[:, None] + sizes[len(tile) :] - intersection
    return (
        (union - intersection)
        / union.clip(1)
        / max(1 - scheme.shared / scheme.whole, 1e-12)
    )


def _intersection_sizes(
    sets: _ShingleSets, asks: np.ndarray, answers: np.ndarray
) -> np.ndarray:
    """Count the items each probe set (`asks`) shares with every other indexed set (`answers`)."""
    is_repeated = np.bincount(sets.items) > 1
    repeated_mask = is_repeated[sets.items]
    rows = lengths_to_segment_ids(sets.sizes)[repeated_mask]
    items = (np.cumsum(is_repeated) - 1)[sets.items[repeated_mask]]
    intersection = np.zeros((asks.sum(), answers.sum()), np.int64)
    num_repeated = int(is_repeated.sum())
    chunk_size = (1 << 22) // len(asks) + 1
    for start in range(0, num_repeated, chunk_size):
        in_chunk = (items >= start) & (items < start + chunk_size)
        incidence = np.zeros(
            (len(asks), min(chunk_size, num_repeated - start)), np.float32
        )
        incidence[rows[in_chunk], items[in_chunk] - start] = 1
        intersection += (incidence[asks] @ incidence[answers].T).astype(np.int64)
    return intersection
