"""Operations on versioned records: latest record per key, as-of joins and runs of equal values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from crawlframe.operators.core.timeline import (
    Timeline,
    count_before,
    first_after,
    last_before,
)


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest record for each key, plus any extra aggregates over all its rows.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before
    the shuffle. All columns are retained, so select the required ones first.
    """
    return _select_row_per_key(max_by, df, key, order, aggs)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the earliest record for each key; see `get_latest_records`."""
    return _select_row_per_key(min_by, df, key, order, aggs)


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key))
    selected = df.groupBy(*key).agg(
        selector(payload, struct(*order)).alias("_row"), *aggs
    )
    return selected.select(*key, "_row.*", *selected.columns[len(key) + 1 :])


def as_of(
    probes: DataFrame,
    probe_time: Column,
    versions: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    with_next: bool = False,
) -> DataFrame:
    """Join each distinct probe row to its key's latest version at or before `probe_time`.

    The match is added as the struct `version`. `order` lists the versions' timestamp column, then
    any tie-breakers. If `with_next` is set, the next version's timestamp is added as `next_at`.
    Probes and versions are unioned and sorted, so the cost scales with the sum of their sizes
    rather than the product.
    """
    time_col = order[0]
    # Versions have a null `_tie`, so they sort before probes with the same timestamp.
    probe_rows = probes.select(
        *key,
        probe_time.alias(time_col),
        xxhash64("*").alias("_tie"),
        struct("*").alias("_probe"),
    )
    payload = struct(*(name for name in versions.columns if name not in key))
    latest_per_timestamp = versions.groupBy(*key, time_col).agg(
        max_by(payload, struct(*order)).alias("_version")
    )
    aggs = {"version": last_before("_version")}
    if with_next:
        aggs["next_at"] = first_after(col("_version")[time_col])

    source = probe_rows.unionByName(
        versions.select(*key, time_col), allowMissingColumns=True
    )
    merged = probe_rows.distinct().unionByName(
        latest_per_timestamp, allowMissingColumns=True
    )
    scanned = Timeline(source, key, (time_col, "_tie")).scan(merged, **aggs)
    return scanned.filter(col("_probe").isNotNull()).select("_probe.*", *aggs)


def number_runs(timeline: Timeline, df: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate rows and number the runs of equal, non-null `value_col`, from 1 for each key.

    Adds `run_no`, `starts_run`, the previous row's value as `previous`, and the next row's
    timestamp as `next_at`.
    """
    flagged = timeline.scan(
        df,
        distinct=True,
        previous=last_before(value_col),
        next_at=first_after(timeline.order[0]),
    ).withColumn("starts_run", ~col(value_col).eqNullSafe(col("previous")))
    counted = timeline.scan(
        timeline.settled(flagged), run_no=count_before(col("starts_run"))
    )
    return counted.withColumn("run_no", col("run_no") + col("starts_run").cast("int"))
