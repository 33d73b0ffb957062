"""The response cache: a versioned table where the latest version of each key is its entry.

Cache decisions use narrow rows. An entry is a struct of `rid`, `stored_at`, `status_code` and any
extra columns; headers and bodies are joined in only when replies are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from crawlframe.functions.columns import ColumnOrName, as_column
from crawlframe.functions.responses import has_response, is_success
from crawlframe.functions.times import DAY_US, SECOND_US
from crawlframe.keys import CACHE_KEY, RESULT_ORDER, VERSION_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import (
    as_of,
    get_latest_records,
    get_earliest_records,
)

PROTOCOL_COLUMNS = ("proto", "status", "transfer_encoding")
CONTENT_COLUMNS = (
    "response_headers",
    "response_length",
    "response_body",
    *PROTOCOL_COLUMNS,
)
LOOKUP_COLUMNS = ("rid", *CACHE_KEY, "ts", "max_age_s", "serve_failures")

# About 70,000 years: exceeds any real age without overflowing microsecond timestamp arithmetic.
_UNLIMITED_AGE_S = 2**41
MAX_TIMESTAMP_US = 2**62


def first_responses(results: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return the earliest result for each rid, excluding transport errors."""
    responses = results.filter(has_response()).select(
        "rid", *RESULT_ORDER, "status_code", *extra_cols
    )
    return get_earliest_records(responses, ["rid"], RESULT_ORDER)


def with_responses(
    requests: DataFrame, results: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Deduplicate requests by rid and left join them to `first_responses`."""
    # Deduplicating by rid leaves the rows partitioned and sorted on the join key.
    return requests.dropDuplicates(["rid"]).join(
        first_responses(results, *extra_cols), "rid", "left"
    )


def as_entry(stored_at: str, *extra_cols: str) -> Column:
    """Build a cache entry timestamped `stored_at` from a row's response; null if it has none."""
    entry = struct("rid", col(stored_at).alias("stored_at"), "status_code", *extra_cols)
    return when(has_response(), entry)


def current_entries(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest `entry` per key. A failure never falls back to an older version."""
    projected = versions.select(*CACHE_KEY, *VERSION_ORDER, "status_code", *extra_cols)
    latest = get_latest_records(projected, CACHE_KEY, VERSION_ORDER)
    return latest.select(*CACHE_KEY, as_entry("stored_at", *extra_cols).alias("entry"))


def entries_for(
    requests: DataFrame, versions: DataFrame, job_versions: DataFrame | None
) -> DataFrame:
    """Return the `entry` per requested key, preferring the running job's versions to stored ones."""
    columns = [*CACHE_KEY, *VERSION_ORDER, "status_code"]
    all_versions = versions.select(*columns, lit(False).alias("is_own"))
    if job_versions is not None:
        all_versions = all_versions.union(job_versions.select(*columns, lit(True)))
    # When few keys are requested, Spark filters down to their versions before the shuffle.
    latest = get_latest_records(all_versions, CACHE_KEY, ["is_own", *VERSION_ORDER])
    requested = latest.join(
        requests.select(*CACHE_KEY).distinct(), list(CACHE_KEY), "semi"
    )
    return requested.select(*CACHE_KEY, as_entry("stored_at").alias("entry"))


def freshness_cutoff() -> Column:
    """Return the earliest `stored_at`, in epoch microseconds, that a request accepts as fresh."""
    # `least` skips nulls, so a null `max_age_s` is treated as unlimited.
    max_age = greatest(
        least("max_age_s", lit(_UNLIMITED_AGE_S)), lit(-_UNLIMITED_AGE_S)
    )
    cutoff = unix_micros("ts") - max_age * SECOND_US
    return when(col("max_age_s") == 0, MAX_TIMESTAMP_US).otherwise(cutoff)


def verdict(entry: ColumnOrName = "entry") -> Column:
    """Return 'hit' or the cache miss reason: 'forced', 'absent', 'stale' or 'failure'."""
    entry = as_column(entry)
    return (
        when(col("max_age_s") == 0, "forced")
        .when(entry.isNull(), "absent")
        .when(unix_micros(entry["stored_at"]) < freshness_cutoff(), "stale")
        .when(~(is_success(entry["status_code"]) | col("serve_failures")), "failure")
        .otherwise("hit")
    )


def look_up(requests: DataFrame, versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate requests and add `entry` and `verdict`, evaluating each request independently."""
    entries = current_entries(versions, *extra_cols)
    joined = SaltedLookup(requests, CACHE_KEY).join(requests.distinct(), entries)
    return joined.withColumn("verdict", verdict())


def look_up_as_of(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the version of each lookup's gid at `as_of` (latest if null) and when it was replaced."""
    probes = lookups.filter(col("gid").isNotNull()).select(
        "lookup_id", *CACHE_KEY, "as_of"
    )
    lookup_ts = coalesce("as_of", timestamp_micros(lit(MAX_TIMESTAMP_US)))
    projected = versions.select(*CACHE_KEY, *VERSION_ORDER, "status_code")
    return as_of(
        probes, lookup_ts, projected, CACHE_KEY, VERSION_ORDER, with_next=True
    ).select(
        "lookup_id",
        col("version.rid").alias("version_rid"),
        "version.stored_at",
        "version.status_code",
        col("next_at").alias("replaced_at"),
    )


def as_versions(exchanges: DataFrame, stored_at: str) -> DataFrame:
    """Project request/response pairs onto the cache table schema."""
    stored_at_col = col(stored_at).alias("stored_at")
    return exchanges.select(
        "rid", *CACHE_KEY, "host", stored_at_col, "status_code", *CONTENT_COLUMNS
    )


def fetched_versions(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Build a cache version for every request with a response, regardless of method or status."""
    exchanges = with_responses(requests, results, *CONTENT_COLUMNS)
    return as_versions(exchanges.filter(has_response()), "response_ts")


def store_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each key's entry `after` a write and whether it was inserted, updated or unchanged."""
    existing = before.select("rid", lit(True).alias("known")).distinct()
    flagged = after.select(*CACHE_KEY, *VERSION_ORDER, "status_code").join(
        existing, "rid", "left"
    )
    counts = [count("*").alias("versions"), count("known").alias("known_versions")]
    action = (
        when(col("known_versions") == 0, "inserted")
        .when(col("known").isNull(), "updated")
        .otherwise("unchanged")
    )
    return get_latest_records(flagged, CACHE_KEY, VERSION_ORDER, *counts).select(
        *CACHE_KEY,
        "rid",
        "stored_at",
        "status_code",
        "versions",
        action.alias("action"),
    )


def compact(versions: DataFrame, retention_days: int = 7) -> DataFrame:
    """Keep the distinct versions needed for as-of lookups in the table's last `retention_days` days."""
    stored_at_us = unix_micros("stored_at")
    cutoff = versions.agg(F.max(stored_at_us)).scalar() - retention_days * DAY_US
    # Each recent version forms its own group, while all older versions of a key share one.
    grouped = versions.withColumn("_recent", when(stored_at_us > cutoff, col("rid")))
    return get_latest_records(grouped, [*CACHE_KEY, "_recent"], VERSION_ORDER).select(
        *versions.columns
    )
