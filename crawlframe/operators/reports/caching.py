"""Reports on cache effectiveness, cache contents and consistency with the request log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from crawlframe.functions import headers, strict_json
from crawlframe.functions.columns import null_if_empty, sum_if
from crawlframe.functions.responses import (
    body_digest,
    has_response,
    is_fetch,
    content_length_or_zero,
)
from crawlframe.functions.times import micros_between
from crawlframe.keys import CACHE_KEY, REQUEST_ORDER, VERSION_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, last_before
from crawlframe.operators.core.versions import as_of, get_latest_records, number_runs
from crawlframe.operators.proxy.captures import fingerprint_headers
from crawlframe.operators.proxy.live_cache import simulate_cache
from crawlframe.sources.scratch import materialize


def freshness_sweep(log: DataFrame, limits_s: Sequence[int]) -> DataFrame:
    """Simulate cache hits and bytes saved per instance for each max-age limit.

    Rows are exploded by limit only after their single shuffle. Only rows for hot keys, which are
    processed in slices, are materialized and shuffled again.
    """
    max_age = explode(lit(list(limits_s)).cast("array<bigint>")).alias("max_age_s")
    response = struct(col("ts").alias("stored_at"), "status_code", "response_length")
    # Fingerprints for the same host share a prefix, so sorting by a hash first is much faster.
    key_hash = xxhash64(*CACHE_KEY).alias("key_hash")
    responses = log.filter(has_response()).select(
        key_hash, *CACHE_KEY, *REQUEST_ORDER, response.alias("response")
    )

    def simulate_limits(timeline: Timeline, df: DataFrame) -> DataFrame:
        trials = timeline.distinct(df).select(
            "*", max_age, lit(False).alias("serve_failures")
        )
        return simulate_cache(
            timeline.finer("max_age_s"), trials, ["key_hash", "gid", "rid"]
        )

    splits = Timeline(responses, ["key_hash", *CACHE_KEY], REQUEST_ORDER).apart(
        responses
    )
    is_hit = col("verdict") == "hit"
    return (
        reduce(DataFrame.unionByName, (simulate_limits(*split) for split in splits))
        .groupBy("instance", "max_age_s")
        .agg(
            count("*").alias("requests"),
            count_if(is_hit).alias("hits"),
            sum_if(is_hit, content_length_or_zero("entry.response_length")).alias(
                "bytes_saved"
            ),
        )
    )


def fingerprint_splits(requests: DataFrame) -> DataFrame:
    """Find equivalent requests with multiple fingerprints and list the headers that differ."""
    group_keys = ["instance", "method", "url", "body_sha256"]
    variant_keys = [*group_keys, "gid", "ua_type", "headers"]
    normalized = requests.withColumns(
        {
            "body_sha256": body_digest("body"),
            "headers": sort_array(fingerprint_headers()),
        }
    )
    variants = materialize(
        normalized.groupBy(*variant_keys).agg(count_distinct("rid").alias("count"))
    )
    splits = (
        variants.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("requests"),
            count_distinct("gid").alias("gids"),
            count_distinct("ua_type").alias("ua_types"),
        )
        .filter(col("gids") > 1)
    )
    header_stats = (
        variants.select(*group_keys, "count", inline_outer("headers"))
        .groupBy(*group_keys, "name")
        .agg(
            F.sum("count").alias("senders"),
            (F.min("value") != F.max("value")).alias("differs"),
        )
    )
    varying = when(col("differs") | (col("senders") < col("requests")), col("name"))
    return (
        SaltedLookup(variants, group_keys)
        .join(header_stats, splits, "inner", spread_by="name")
        .groupBy(*splits.columns)
        .agg(
            array_join(sort_array(collect_list(varying)), ",").alias("varying_headers")
        )
    )


def cross_session_hits(log: DataFrame) -> DataFrame:
    """Find cache hits that served one session's response, including cookies, to another caller."""
    is_hit = col("cache_hit")
    cookie_count = when(
        is_hit, size(headers.get_logged_header_values("response_headers", "Set-Cookie"))
    )
    responses = log.filter(is_hit | has_response()).select(
        *CACHE_KEY,
        *REQUEST_ORDER,
        "cache_hit",
        null_if_empty("session_id").alias("session_id"),
        cookie_count.alias("cookies_exposed"),
    )
    fetch = when(~is_hit, struct(*REQUEST_ORDER, "session_id"))
    source_session = col("source.session_id")
    return (
        Timeline(log, CACHE_KEY, REQUEST_ORDER)
        .scan(responses, distinct=True, source=last_before(fetch))
        .filter(
            is_hit
            & source_session.isNotNull()
            & ~source_session.eqNullSafe(col("session_id"))
        )
        .select(
            "rid",
            "instance",
            "session_id",
            col("source.rid").alias("source_rid"),
            source_session.alias("source_session_id"),
            micros_between("source.ts", "ts").alias("age_us"),
            "cookies_exposed",
        )
    )


def content_versions(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return versions with status 200, replacing each body with its `body_sha256` digest."""
    digest = body_digest("response_body").alias("body_sha256")
    ok_versions = versions.filter(col("status_code") == 200)
    return ok_versions.select(*CACHE_KEY, *VERSION_ORDER, digest, *extra_cols)


def content_changes(versions: DataFrame) -> DataFrame:
    """Return each key's periods of unchanged content and the bytes wasted on refetches."""
    timeline = Timeline(versions, CACHE_KEY, VERSION_ORDER)
    return (
        number_runs(
            timeline, content_versions(versions, "response_length"), "body_sha256"
        )
        .groupBy(*CACHE_KEY, col("run_no").alias("period_no"), "body_sha256")
        .agg(
            F.min("stored_at").alias("valid_from"),
            max_by("next_at", struct(*VERSION_ORDER)).alias("valid_to"),
            count("*").alias("versions"),
            sum_if(~col("starts_run"), content_length_or_zero()).alias("wasted_bytes"),
        )
    )


def audit_cache(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Find uncached fetches, unlogged versions, and hits with a missing or mismatched entry."""
    digest = body_digest("response_body").alias("digest")
    hits = log.filter("cache_hit").select(
        *CACHE_KEY, *REQUEST_ORDER, "status_code", digest
    )
    stored = versions.select(*CACHE_KEY, *VERSION_ORDER, "status_code", digest)
    matches = struct("version.status_code", "version.digest") == struct(
        "status_code", "digest"
    )
    hit_finding = when(col("version").isNull(), "hit_without_entry").when(
        ~matches, "hit_differs"
    )
    inconsistent_hits = (
        as_of(hits, col("ts"), stored, CACHE_KEY, VERSION_ORDER)
        .select("rid", hit_finding.alias("finding"), *CACHE_KEY)
        .filter(col("finding").isNotNull())
    )

    def find_missing(target: DataFrame, source: DataFrame, finding: str) -> DataFrame:
        deduplicated = source.select(
            "rid", lit(finding).alias("finding"), *CACHE_KEY
        ).dropDuplicates(["rid"])
        return deduplicated.join(target.select("rid").distinct(), "rid", "anti")

    since_log_start = versions.filter(col("stored_at") >= log.agg(F.min("ts")).scalar())
    not_stored = find_missing(versions, log.filter(is_fetch()), "not_stored")
    return inconsistent_hits.union(not_stored).union(
        find_missing(log, since_log_start, "not_logged")
    )


def json_responses(versions: DataFrame) -> DataFrame:
    """Return the current cache entries that have a JSON content type and status 200."""
    media_type = headers.media_type(
        headers.get_first_header("response_headers", "Content-Type")
    )
    is_json = (col("status_code") == 200) & (media_type == "application/json")
    # Shuffle only JSON bodies. The other rows are still needed to determine the latest version.
    content = when(is_json, struct("response_body")).alias("content")
    latest = get_latest_records(
        versions.select(*CACHE_KEY, *VERSION_ORDER, content), CACHE_KEY, VERSION_ORDER
    )
    return latest.filter(col("content").isNotNull()).select(
        *CACHE_KEY, "rid", "content.*"
    )


def _parsed_body() -> Column:
    return strict_json.parse(try_validate_utf8(col("response_body").cast("string")))


def unreadable_json(responses: DataFrame) -> DataFrame:
    """Return the `json_responses` rows that cannot be parsed, with a `reject_reason`."""
    reason = when(col("response_body").isNull(), "no body").otherwise("malformed JSON")
    return responses.filter(_parsed_body().isNull()).withColumn("reject_reason", reason)


def extract_api_items(responses: DataFrame) -> DataFrame:
    """Explode the `items` array in each `json_responses` body into one row per element."""
    items = posexplode(strict_json.list_at(_parsed_body(), "$.items")).alias(
        "pos", "item"
    )
    return responses.select(*CACHE_KEY, "rid", items).select(
        *CACHE_KEY,
        (col("pos") + 1).alias("pos"),
        "rid",
        strict_json.text_at("item", "$.sku").alias("sku"),
        strict_json.integer_at("item", "$.cents").alias("cents"),
        array_join(strict_json.texts_at("item", "$.tags"), "|").alias("tags"),
    )
