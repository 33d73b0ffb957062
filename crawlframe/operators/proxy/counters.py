"""The six traffic counters, their snapshots and the dashboard totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, format_number, struct, when

from crawlframe.functions import strict_json
from crawlframe.functions.columns import ColumnOrName, null_if_empty, fill_null, sum_if
from crawlframe.functions.responses import has_response, is_success
from crawlframe.functions.times import from_epoch_number, from_rfc_3339
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_latest_records

COUNTERS = (
    "requests",
    "successful_requests",
    "failed_requests",
    "intercepted_requests",
    "cache_hits",
    "cache_sets",
)


def logged_outcome() -> Column:
    """Derive the outcome of a log row. Intercepted requests are never logged."""
    return (
        when(~has_response(), "no_response")
        .when(col("cache_hit"), "hit")
        .otherwise("fetched")
    )


def logged_outcomes(log: DataFrame) -> DataFrame:
    """Project log rows to the columns `count_outcomes` needs, plus rid, instance and timestamp."""
    return log.select(
        "rid", "instance", "ts", "status_code", logged_outcome().alias("outcome")
    )


def count_outcomes(
    outcomes: DataFrame, *group_by: ColumnOrName, cache_enabled: bool = True
) -> DataFrame:
    """Aggregate the six counters and `unanswered` from a batch or streaming DataFrame.

    `requests` counts only hits and fetches, so it equals successful plus failed requests and, with
    the cache enabled, cache hits plus cache sets.
    """
    outcome = col("outcome")
    is_served = outcome.isin("hit", "fetched")
    conditions = {
        "requests": is_served,
        "successful_requests": is_served & is_success(),
        "failed_requests": is_served & ~is_success(),
        "intercepted_requests": outcome == "intercepted",
        "cache_hits": outcome == "hit",
        "cache_sets": (outcome == "fetched") & cache_enabled,
        "unanswered": outcome == "no_response",
    }
    return outcomes.groupBy(*group_by).agg(
        *(count_if(c).alias(name) for name, c in conditions.items())
    )


def _time_at(value: ColumnOrName, path: str) -> Column:
    epoch = strict_json.integer_at(value, path)
    text = strict_json.text_at(value, path)
    return coalesce(from_epoch_number(epoch), from_rfc_3339(text))


# Snapshot payload schema: maps each column to its JSON field and typed parser.
_PAYLOAD_SCHEMA = {
    "instance": ("name", strict_json.text_at),
    "instance_id": ("id", strict_json.integer_at),
    "description": ("description", strict_json.text_at),
    "features": ("features", strict_json.texts_at),
    "created_at": ("created_at", _time_at),
    "updated_at": ("updated_at", _time_at),
    **{name: (name, strict_json.integer_at) for name in COUNTERS},
}


def parse_snapshots(feed: DataFrame) -> DataFrame:
    """Parse each JSON payload into typed columns and set `reject_reason` on invalid rows."""
    fields = {
        name: parse("json", f"$.{field}")
        for name, (field, parse) in _PAYLOAD_SCHEMA.items()
    }
    fields |= {name: fill_null(fields[name], 0) for name in COUNTERS}
    reason = (
        when(~strict_json.is_object("json"), "not a JSON object")
        .when(null_if_empty("instance").isNull(), "no name")
        .when(col("updated_at").isNull(), "no readable updated_at")
    )
    parsed = strict_json.with_parsed_json(feed, json="payload").withColumns(fields)
    return parsed.withColumn("reject_reason", reason).drop("json")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per instance. A late, older snapshot never replaces a newer one."""
    return get_latest_records(snapshots, ["instance"], ["updated_at", "feed_id"])


def current_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the latest valid snapshot per instance from the parsed payloads."""
    valid = parsed.filter(col("reject_reason").isNull())
    return latest_snapshots(valid.drop("payload", "reject_reason"))


def add_to_snapshots(snapshots: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add one row of deltas per instance to the snapshot counters, using a full outer join."""
    base = snapshots.select("instance", struct(*COUNTERS).alias("base"))
    totals = {
        name: fill_null(f"base.{name}", 0) + fill_null(name, 0) for name in COUNTERS
    }
    return deltas.join(base, "instance", "full").withColumns(totals).drop("base")


def dashboard_totals(snapshots: DataFrame, flushes: DataFrame) -> DataFrame:
    """Sum each instance's snapshot and the flushes that it does not include yet.

    An unacknowledged flush carries its counts over to the next flush, so it contributes to the
    totals only while it is the latest.
    """
    cutoffs = snapshots.select("instance", "updated_at")
    joined = SaltedLookup(flushes, ["instance"]).join(
        flushes.distinct(), cutoffs, spread_by="flush_id"
    )
    is_new = fill_null(col("flushed_at") > col("updated_at"), True)
    acked_totals = struct(
        *(sum_if(is_new & col("acked"), name).alias(name) for name in COUNTERS)
    )
    latest = get_latest_records(
        joined, ["instance"], ["flushed_at", "flush_id"], acked_totals.alias("sent")
    )
    is_pending = is_new & ~col("acked")
    delta_cols = [
        (col("sent")[c] + fill_null(when(is_pending, col(c)), 0)).alias(c)
        for c in COUNTERS
    ]
    deltas = latest.select("instance", *delta_cols, is_pending.alias("has_pending"))
    return add_to_snapshots(snapshots, deltas).withColumns(
        {
            "has_pending": fill_null("has_pending", False),
            "requests_text": format_number("requests", 0),
        }
    )
