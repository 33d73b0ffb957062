"""Pack document pieces into as few training sequences as possible using minimum bin slack.

Each bin is seeded with the longest remaining piece. A bitset subset-sum search over the other
lengths finds the combination with the least slack, and those pieces are removed (Gupta and Ho,
1999; Fleszar and Hindi, 2002). Pieces of equal length are interchangeable, so the search needs only
the length histogram and repeats each bin pattern as often as the counts allow. Its cost depends on
the capacity rather than the corpus size, and the whole corpus is packed as a single problem.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from crawlframe.llm.core.ranks import with_rank
from crawlframe.llm.core.staging import stage, staged
from crawlframe.settings import ConfigError

# Bounds the size of the collected histogram, and therefore of the broadcast packing plan.
MAX_CAPACITY = 1 << 17


def minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of piece lengths, yielding each bin pattern and its number of bins."""
    remaining = +Counter(counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _find_minimum_slack_subset(
            lengths, remaining, capacity - longest
        ) + Counter([longest])
        remaining[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _find_minimum_slack_subset(
    lengths: list[int], remaining: Counter, max_sum: int
) -> Counter:
    """Return the available lengths with the largest sum up to `max_sum`, preferring long ones."""
    sums, mask, steps = 1, (2 << max_sum) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(min(remaining[length], max_sum // length)):
            next_sums = (sums | sums << length) & mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
        if sums >> max_sum:
            break
    subset, total = Counter(), sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            subset[length] += 1
            total -= length
    return subset


@staged
def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by `length`, adding a zero-based `sequence_id` and a contiguous `offset` within it.

    Existing columns with those names are replaced, and all others are preserved. Duplicate rows are
    treated as separate pieces, ties are broken deterministically by row hash, and empty input gives
    empty output. Raises `ConfigError` if a length is null, below 1 or above `capacity`.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ConfigError(f"the capacity must be between 1 and {MAX_CAPACITY}")
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    rows = stage(rows.withColumn("draw", xxhash64(to_json("row"))))
    if not rows.filter(~col("length").between(1, capacity).eqNullSafe(True)).isEmpty():
        raise ConfigError(f"every piece must have a length between 1 and {capacity}")

    counts = dict(rows.groupBy("length").count().collect())
    slots = broadcast(pieces.sparkSession.createDataFrame(_slots(counts, capacity)))
    index = col("_rank") - col("first_rank")
    join_condition = (
        (col("length") == col("size")) & (index >= 0) & (index < col("pieces"))
    )
    return (
        with_rank(rows, "length", "draw")
        .join(slots, join_condition)
        .select(
            "row.*",
            expr("first_sequence + (_rank - first_rank) div per_bin").alias(
                "sequence_id"
            ),
            (col("first_offset") + index % col("per_bin") * col("size")).alias(
                "offset"
            ),
        )
    )


def pack_with_ids(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Apply `pack_pieces` to (doc_id, piece, ids) rows, shuffling the token ids only once.

    The input is computed twice: once for the lengths, and again to join the ids to the assignments.
    """
    keyed = pieces.withColumn("_piece", struct("doc_id", "piece", xxhash64("ids")))
    token_ids = (
        keyed.select("_piece", "ids").repartition("_piece").dropDuplicates(["_piece"])
    )
    assignments = pack_pieces(keyed.drop("ids"), capacity)
    # Force a sort-merge join: Spark cannot estimate the ids' size and must never broadcast them.
    return assignments.join(token_ids.hint("merge"), "_piece").drop("_piece")


def _slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map piece rank ranges to sequences and offsets, with one row per bin pattern and length."""
    columns = (
        "size",
        "first_rank",
        "pieces",
        "per_bin",
        "first_sequence",
        "first_offset",
    )
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_bins in minimum_slack_bins(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slot = (
                length,
                next_rank[length],
                n_bins * count,
                count,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(columns, slot)))
            next_rank[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins
    return pa.Table.from_pylist(slots, pa.schema(dict.fromkeys(columns, pa.int64())))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids` by offset, and list its `pieces` for attention masks."""
    piece_span = struct("offset", "length", "doc_id", "piece")
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(piece_span)).alias("pieces"),
    )
