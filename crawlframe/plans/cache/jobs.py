"""Jobs that query, populate, compact and audit the response cache."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe.functions.responses import body_size
from crawlframe.keys import CACHE_KEY, VERSION_ORDER
from crawlframe.operators.core.timeline import Timeline, count_after
from crawlframe.operators.proxy import cache, outcomes, repair
from crawlframe.operators.reports import caching
from crawlframe.plans import output_folder
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table


def cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each queued request in the cache and report a hit or the reason for a miss.

    Only the latest version of each key is considered. Each request specifies its own max age and
    whether it accepts a cached failure.
    """
    requests, versions = read_tables(
        spark, data_dir, "queued_requests", "cache_versions"
    )
    lookups = cache.look_up(requests.select(*cache.LOOKUP_COLUMNS), versions)
    entry_rid = col("entry.rid").alias("entry_rid")
    return lookups.select("rid", *CACHE_KEY, "verdict", entry_rid, "entry.status_code")


def cache_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run point-in-time cache lookups to help debug scraper failures.

    Each lookup with a gid returns the version valid at its timestamp and when it was superseded.
    """
    return cache.look_up_as_of(
        *read_tables(spark, data_dir, "log_lookups", "cache_versions")
    )


def cache_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the cache with fetched responses appended as new versions.

    Older versions are retained and the write is idempotent. Returns each key's current entry and
    whether it is new, replaced or unchanged.
    """
    versions, requests, results = read_tables(
        spark, data_dir, "cache_versions", "queued_requests", "fetch_results"
    )
    existing_rids = versions.select("rid").distinct()
    new_versions = cache.fetched_versions(requests, results).join(
        existing_rids, "rid", "anti"
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/cache_versions")
    table.append_new(versions.unionByName(new_versions), ["rid"])
    return cache.store_report(versions, table.read())


def cache_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_days: int = 7,
) -> DataFrame:
    """Write a compacted cache that still supports any lookup within its last `keep_days` days.

    At least one version is retained per key, and the input table is not modified. Returns the
    retained versions.
    """
    table = Table(spark, f"{output_folder(spark, output_dir)}/compacted_cache")
    retained = table.replace(
        cache.compact(read_table(spark, data_dir, "cache_versions"), keep_days)
    )
    with_sizes = retained.select(
        "rid", *CACHE_KEY, "stored_at", body_size("response_body").alias("body_bytes")
    )
    ranked = Timeline(retained, CACHE_KEY, VERSION_ORDER).scan(
        with_sizes, newer=count_after()
    )
    is_current = (col("newer") == 0).alias("is_current")
    return ranked.select("rid", *CACHE_KEY, "stored_at", is_current, "body_bytes")


def fresh_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant fetches in a crawl archive that a cache would have avoided.

    A request is marked as a duplicate and linked to its source if the last retained response for
    its fingerprint still met its cache requirements.
    """
    return outcomes.mark_fresh_duplicates(
        *read_tables(spark, data_dir, "queued_requests", "fetch_results")
    )


def freshness_sweep(
    spark: SparkSession,
    data_dir: str,
    limits_s: Sequence[int] = (60, 3_600, 86_400, 604_800),
) -> DataFrame:
    """Replay logged traffic under several max-age limits to help tune the cache.

    Returns one row per instance and limit, with the hit count and bytes saved.
    """
    return caching.freshness_sweep(read_table(spark, data_dir, "request_log"), limits_s)


def fingerprint_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why seemingly identical requests do not share a cache entry.

    Returns the differing headers for each method, URL and body that has multiple fingerprints.
    """
    return caching.fingerprint_splits(read_table(spark, data_dir, "queued_requests"))


def cross_session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits where the shared cache leaked one session's response to another caller.

    Each hit includes its source fetch and the number of cookies exposed.
    """
    return caching.cross_session_hits(read_table(spark, data_dir, "request_log"))


def content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the content of each cached page changed.

    Returns one row per run of identical bodies, with its time range and bytes wasted on refetches.
    """
    return caching.content_changes(read_table(spark, data_dir, "cache_versions"))


def cache_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the cache and the request log after a crash.

    Reports fetches missing from the cache, versions missing from the log, and hits with a missing
    or mismatched cache entry.
    """
    return caching.audit_cache(
        *read_tables(spark, data_dir, "request_log", "cache_versions")
    )


def cache_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the cache from the log after a crash, so that hits replay complete responses.

    Restores missing fetches and backfills protocol, status text and transfer encoding on stored
    ones. The repaired `cache_versions` table is committed atomically and can be read by any job.
    Missing responses with unparseable headers are quarantined. Returns one row per version.
    """
    out_dir = output_folder(spark, output_dir)
    result = repair.repair_cache(
        *read_tables(spark, data_dir, "cache_versions", "request_log")
    )
    Table(spark, f"{out_dir}/unrestorable_responses").replace(result.unreadable)
    repaired = Table(spark, f"{out_dir}/cache_versions").replace(result.mended)
    return repair.repair_report(repaired, result.actions)


def api_items_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract items from cached JSON responses without calling the endpoints again.

    Returns one row per element of `items` in each current entry. Unparseable bodies are written
    to a quarantine table.
    """
    responses = materialize(
        caching.json_responses(read_table(spark, data_dir, "cache_versions"))
    )
    quarantine = Table(
        spark, f"{output_folder(spark, output_dir)}/unreadable_responses"
    )
    quarantine.replace(caching.unreadable_json(responses))
    return caching.extract_api_items(responses)
