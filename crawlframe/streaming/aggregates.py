"""Streaming aggregations over log rows and pages, to be written to a `LiveTable`.

By default there is no watermark, so late rows are never dropped but on-disk state grows without
bound. Setting `lateness`, e.g. '3 days', drops rows behind the watermark and evicts expired state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when, window

from crawlframe.functions.responses import has_response, is_blocked, is_fetch
from crawlframe.keys import PAGE_ORDER
from crawlframe.operators.pages.parsing import extract_links
from crawlframe.operators.proxy.counters import (
    COUNTERS,
    count_outcomes,
    logged_outcomes,
)
from crawlframe.streaming.sinks import DELETED_COLUMN


def _deduplicate_log(log: DataFrame, lateness: str | None) -> DataFrame:
    watermarked = log.withWatermark("ts", lateness) if lateness else log
    return watermarked.dropDuplicates(["rid", "ts"])


def counter_deltas(
    log: DataFrame, period: str = "5 seconds", lateness: str | None = None
) -> DataFrame:
    """Aggregate counters per instance and event-time window. Empty windows produce no row."""
    outcomes = _deduplicate_log(logged_outcomes(log.filter(has_response())), lateness)
    counts = count_outcomes(outcomes, "instance", window("ts", period))
    logged_counters = [name for name in COUNTERS if name != "intercepted_requests"]
    return counts.select(
        "instance", col("window.end").alias("window_end"), *logged_counters
    )


def block_alerts(
    log: DataFrame,
    length: str = "10 minutes",
    every: str = "5 minutes",
    min_fetches: int = 5,
    lateness: str | None = None,
) -> DataFrame:
    """Find sliding windows in which a host blocked at least half of an instance's fetches.

    An alert invalidated by later rows is emitted again with `deleted` set.
    """
    fetches = log.filter(is_fetch()).select(
        "rid", "instance", "host", "ts", "status_code"
    )
    return (
        _deduplicate_log(fetches, lateness)
        .groupBy("instance", "host", window("ts", length, every))
        .agg(
            count("*").alias("fetches"),
            count_if(is_blocked()).alias("blocked"),
            F.min(when(is_blocked(), col("ts"))).alias("first_blocked_at"),
        )
        .filter(col("fetches") >= min_fetches)
        .select(
            "instance",
            "host",
            col("window.start").alias("window_start"),
            "fetches",
            "blocked",
            "first_blocked_at",
            (col("blocked") * 2 < col("fetches")).alias(DELETED_COLUMN),
        )
    )


def build_link_queue(pages: DataFrame) -> DataFrame:
    """Aggregate the URLs linked from incoming pages, marking those already fetched as `deleted`."""
    ok_pages = pages.filter(col("status_code") == 200).select(
        "url", *PAGE_ORDER, "body"
    )
    links = extract_links(ok_pages).select(
        col("dst_url").alias("url"), struct(*PAGE_ORDER, "src_url").alias("sighting")
    )
    return (
        links.unionByName(pages.select("url"), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.min("sighting.fetched_at").alias("first_seen_at"),
            F.min("sighting")["src_url"].alias("first_src_url"),
            F.max("sighting.fetched_at").alias("last_seen_at"),
            bool_or(col("sighting").isNull()).alias(DELETED_COLUMN),
        )
        .dropna(subset=["url", "first_seen_at"])
    )
