"""Stateful cache simulation in which requests update the cache as they are processed.

A miss stores its response and a hit stores nothing, so each verdict depends on all earlier ones:
with a 60-second max age, requests at 0, 40 and 80 seconds are a miss, a hit and a miss. A window
frame cannot express this, so tasks scan each key's requests sequentially.

A hot key is split into slices that are scanned in parallel, which requires their initial entries:

1. For each slice, map every possible initial entry to the resulting final entry.
2. Link each candidate final entry to the final entry that would follow it.
3. Traverse these links from the key's initial entry to find the actual final entries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import is_success
from crawlframe.operators.core.graphs import traverse_chains
from crawlframe.operators.core.timeline import (
    SLICE_COLUMN,
    Timeline,
    last_before,
    min_after,
)
from crawlframe.operators.proxy.cache import MAX_TIMESTAMP_US, freshness_cutoff, verdict
from crawlframe.sources.scratch import materialize


def simulate_cache(
    timeline: Timeline, requests: DataFrame, drop_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the cache `entry` at each request's arrival time and the resulting `verdict`.

    Requests must be deduplicated and have `ts`, `rid`, `max_age_s`, `serve_failures` and
    `response`: the entry a miss would store at `ts`, or null. An optional `entry` column of the
    same type holds the key's initial entry; without it the cache starts empty. List columns used
    only for partitioning and ordering in `drop_cols` to avoid serializing them for the scan.
    """
    if "entry" not in requests.columns:
        requests = requests.withColumn("entry", when(lit(False), col("response")))
    partition_cols = timeline.part
    if timeline.slice_number is not None:
        sliced = materialize(requests.withColumn(SLICE_COLUMN, timeline.slice_number))
        initial_entries = _initial_slice_entries(
            sliced.filter(col(SLICE_COLUMN).isNotNull()), timeline.key
        )
        # One row per slice of a hot key, so `MAX_SLICES` bounds this broadcast.
        requests = (
            sliced.join(broadcast(initial_entries), partition_cols, "left")
            .withColumn("entry", coalesce("opening", "entry"))
            .drop("opening")
        )

    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*timeline.order))
        == 1
    )
    ordered = requests.withColumns({"_opens": is_first, "_facts": _facts()})
    ordered = ordered.sortWithinPartitions(*partition_cols, *timeline.order).drop(
        *drop_cols
    )
    scanned = ordered.mapInArrow(
        _propagate_entries, requests.drop(*drop_cols).schema.toNullable()
    )
    return scanned.drop(SLICE_COLUMN).withColumn("verdict", verdict())


def _facts() -> Column:
    """Build a struct of the primitive values that the sequential scan needs.

    A request replaces a successful entry stored before the cutoff `reach_good`, or a failed entry
    stored before `reach_bad`. A missing entry is treated as stored at the minimum timestamp.
    """
    has_response = col("response").isNotNull()
    failure_cutoff = when(col("serve_failures"), freshness_cutoff()).otherwise(
        MAX_TIMESTAMP_US
    )
    return struct(
        fill_null(unix_micros("entry.stored_at"), -MAX_TIMESTAMP_US).alias("entry_at"),
        is_success("entry.status_code").alias("entry_good"),
        unix_micros("ts").alias("at"),
        is_success("response.status_code").alias("good"),
        when(has_response, freshness_cutoff())
        .otherwise(-MAX_TIMESTAMP_US)
        .alias("reach_good"),
        when(has_response, failure_cutoff)
        .otherwise(-MAX_TIMESTAMP_US)
        .alias("reach_bad"),
    )


def _propagate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Update `entry` across sorted requests. Only one entry is carried over between batches."""
    carryover, current_ts, current_ok = [], 0, False
    for batch in filter(len, batches):
        # The current entry is always a key's initial entry, a response or the carried-over entry.
        responses = batch["response"]
        candidates = pa.concat_arrays(
            [batch["entry"].cast(responses.type), responses, *carryover]
        )
        current_index, indices = 2 * len(batch), []
        columns = [batch["_opens"], *batch["_facts"].flatten()]
        inputs = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )
        for i, (
            is_first,
            entry_ts,
            entry_ok,
            ts,
            ok,
            success_cutoff,
            failure_cutoff,
        ) in enumerate(inputs):
            if is_first:
                current_index = i
                current_ts = entry_ts
                current_ok = entry_ok
            indices.append(current_index)
            if current_ts < (success_cutoff if current_ok else failure_cutoff):
                current_index = len(batch) + i
                current_ts = ts
                current_ok = ok
        carryover = [candidates.take([current_index])]
        output = batch.drop_columns(["_opens", "_facts"])
        yield output.set_column(
            output.column_names.index("entry"), "entry", candidates.take(indices)
        )


class _FinalEntryIndex:
    """Map an entry's `stored_at` to the row whose response is cached after the rest of a slice.

    Rows are added in reverse order. `rungs` is a monotonic stack of (cutoff, final row) pairs: only
    a row whose cutoff exceeds those of all earlier rows can be the first to replace an entry.
    """

    def __init__(self) -> None:
        self.rungs: list[tuple[int, int]] = []

    def add(self, cutoff: int, last_row: int) -> None:
        while self.rungs and self.rungs[-1][0] <= cutoff:
            self.rungs.pop()
        if not self.rungs or self.rungs[-1][1] != last_row:
            self.rungs.append((cutoff, last_row))

    def last_row(self, stored_at: int, unchanged: int | None) -> int | None:
        position = bisect_left(self.rungs, -stored_at, key=lambda pair: -pair[0])
        return self.rungs[position - 1][1] if position else unchanged


def _final_entry_candidates(rows: pa.Table) -> pa.Table:
    """Return a slice's candidate final entries, each with the initial entries that produce it.

    A candidate applies to entries whose success flag equals `for_good` and that were stored before
    the cutoff `reach`. The row where both are null is the result for the key's initial entry.
    """
    rows = rows.sort_by([("at", "ascending"), ("rid", "ascending")])
    timestamps, success_flags, success_cutoffs, failure_cutoffs = (
        rows[name].to_numpy().tolist()
        for name in ("at", "good", "reach_good", "reach_bad")
    )
    index_by_success = {True: _FinalEntryIndex(), False: _FinalEntryIndex()}
    for i in reversed(range(len(rows))):
        last_row = index_by_success[success_flags[i]].last_row(
            timestamps[i], unchanged=i
        )
        index_by_success[True].add(success_cutoffs[i], last_row)
        index_by_success[False].add(failure_cutoffs[i], last_row)

    candidates = [
        (ok, *pair) for ok, index in index_by_success.items() for pair in index.rungs
    ]
    initial_result = index_by_success[rows["entry_good"][0].as_py()].last_row(
        rows["entry_at"][0].as_py(), None
    )
    if initial_result is not None:
        candidates.append((None, None, initial_result))
    for_success, cutoffs, last_rows = zip(*candidates)
    return (
        rows.take(list(last_rows))
        .append_column("for_good", pa.array(for_success, pa.bool_()))
        .append_column("reach", pa.array(cutoffs, pa.int64()))
        .append_column("slice_at", pa.repeat(timestamps[0], len(candidates)))
    )


def _link_final_entries(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Link each candidate to the final entry of the first later slice that would replace it."""

    def build_event_cols(
        success_col: str, ts: Column, slice_number: Column, *extra_cols: Column
    ) -> list:
        return [
            *key,
            col(success_col).alias("kind"),
            ts.alias("at"),
            slice_number.alias("nth"),
            *extra_cols,
        ]

    # Entries sort by timestamp and slice. A replacement sorts at its cutoff, capped at the start
    # of its own slice, so it comes after exactly the entries that it could replace.
    tiebreaker = when(col("reach") > col("slice_at"), col(SLICE_COLUMN)).otherwise(-1)
    replacement = struct(SLICE_COLUMN, "reach", "rid").alias("rung")
    replacements = candidates.filter(col("reach").isNotNull()).select(
        build_event_cols(
            "for_good", least("reach", "slice_at"), tiebreaker, replacement
        )
    )
    entries = candidates.select(
        build_event_cols("good", col("at"), col(SLICE_COLUMN), col("rid"))
    )
    events = replacements.unionByName(entries, allowMissingColumns=True)
    timeline = Timeline(events, [*key, "kind"], ["at", "nth", "rid"])
    return (
        timeline.scan(events, distinct=True, first=min_after("rung"))
        .filter(col("rid").isNotNull() & col("first").isNotNull())
        .select(
            struct(*key, "rid").alias("node"), struct(*key, "first.rid").alias("next")
        )
    )


def _initial_slice_entries(hot_requests: DataFrame, key: list[str]) -> DataFrame:
    """Return each slice's initial entry as `opening`; null until the key's initial one is replaced."""
    answered = hot_requests.filter(col("response").isNotNull()).withColumn(
        "_facts", _facts()
    )
    inputs = answered.select(*key, SLICE_COLUMN, "rid", "_facts.*")
    schema = f"{inputs.schema.toNullable().toDDL()}, for_good boolean, reach bigint, slice_at bigint"
    candidates = materialize(
        inputs.groupBy(*key, SLICE_COLUMN).applyInArrow(_final_entry_candidates, schema)
    )

    start_nodes = (
        candidates.filter(col("reach").isNull())
        .groupBy(*key)
        .agg(min_by("rid", SLICE_COLUMN).alias("rid"))
        .select(struct(*key, "rid").alias("node"))
    )
    chain = traverse_chains(
        start_nodes, materialize(_link_final_entries(candidates, key))
    ).select("node.*", "steps")
    # The chain has at most one entry per slice, so `MAX_SLICES` bounds this broadcast and window.
    final_entries = (
        hot_requests.join(broadcast(chain), [*key, "rid"], "left")
        .groupBy(*key, SLICE_COLUMN)
        .agg(max_by("response", "steps").alias("exit"))
    )
    initial_entry = last_before("exit").over(col("exit"), key, [SLICE_COLUMN])
    return final_entries.select(*key, SLICE_COLUMN, initial_entry.alias("opening"))
