"""Streaming jobs backfilled from stored tables. Each returns its output table's final state."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.functions.responses import body_digest
from crawlframe.functions.urls import host_of
from crawlframe.keys import CACHE_KEY, SESSION_KEY
from crawlframe.operators.proxy import captures, counters
from crawlframe.plans import output_folder
from crawlframe.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_STREAM,
    ProxySettings,
    StreamSettings,
)
from crawlframe.sources.config import Identities, load_identities, load_rules
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.streaming import aggregates
from crawlframe.streaming.backfill import Backfill
from crawlframe.streaming.cache import CurrentEntries, LiveCache
from crawlframe.streaming.pairing import DEFAULT_LATENESS, ResponsePairing
from crawlframe.streaming.proxy import ProxyJob
from crawlframe.streaming.sessions import LiveSessions
from crawlframe.streaming.sinks import LiveTable
from crawlframe.streaming.totals import LiveTotals

# Large payload columns that only the end-to-end proxy job needs.
_CONTENT_COLUMNS = """headers body request_headers request_body options_json session_json response_headers
    response_body""".split()


def _run_windowed_aggregate(
    spark: SparkSession,
    table: LiveTable,
    data_dir: str,
    stream: StreamSettings,
    aggregate: Callable[..., DataFrame],
) -> DataFrame:
    """Stream the full log through a windowed aggregation into `table` and return its contents."""

    def build_writer(log: DataFrame) -> DataStreamWriter:
        return table.follow(aggregate(log, lateness=stream.lateness))

    backfill = Backfill(spark, data_dir, table.output_dir, stream)
    if stream.lateness:
        # Replay in event-time order so that file layout does not cause rows to be treated as late.
        backfill.in_order({"request_log": col("ts")}, build_writer, _CONTENT_COLUMNS)
    else:
        backfill.in_any_order("request_log", build_writer, _CONTENT_COLUMNS)
    return table.read()


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
    with_sessions: bool = False,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Run the proxy on a stream of captures and return each instance's counters.

    Responses fetched in one micro-batch are cached for later ones. `with_sessions` also loads the
    configured proxies and user agents and maintains sessions, as in `serve_requests`.
    """
    rules, versions = read_tables(spark, data_dir, "intercept_rules", "cache_versions")
    out_dir = output_folder(spark, output_dir)
    if with_sessions:
        identities = load_identities(read_table(spark, data_dir, "config_lines"))
    else:
        identities = Identities()
        settings = replace(settings, sessions_enabled=False)
    job = ProxyJob(spark, out_dir, load_rules(rules), identities, settings)
    read_results = partial(read_table, spark, data_dir, "fetch_results")
    build_writer = partial(job.follow, versions=versions, read_results=read_results)
    event_times = {"raw_requests": captures.capture_time()}
    load_tasks = [partial(job.load_entries, versions)]
    Backfill(spark, data_dir, out_dir, stream).in_order(
        event_times, build_writer, meanwhile=load_tasks
    )
    return job.totals()


def stream_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Look up incoming requests in a read-through cache.

    The cache is initialized from stored versions and filled on misses. Returns one verdict per rid.
    """
    out_dir = output_folder(spark, output_dir)
    versions = read_table(spark, data_dir, "cache_versions")
    cache = LiveCache(spark, out_dir)
    read_results = partial(read_table, spark, data_dir, "fetch_results")
    build_writer = partial(cache.follow, versions=versions, read_results=read_results)
    event_times = {"queued_requests": col("ts")}
    load_tasks = [partial(cache.entries.start_from, versions)]
    Backfill(spark, data_dir, out_dir, stream).in_order(
        event_times, build_writer, _CONTENT_COLUMNS, meanwhile=load_tasks
    )
    return cache.verdicts.read().select("rid", *CACHE_KEY, "verdict", "entry_rid")


def stream_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Upsert a stream of cache versions, keeping the latest version per cache key.

    Out-of-order and duplicate rows do not affect the result.
    """
    out_dir = output_folder(spark, output_dir)
    entries = CurrentEntries(spark, out_dir)
    Backfill(spark, data_dir, out_dir, stream).in_any_order(
        "cache_versions", entries.follow
    )
    return entries.table.read().select(
        *CACHE_KEY,
        "rid",
        "stored_at",
        "status_code",
        "response_length",
        body_digest("response_body").alias("body_sha256"),
        "first_stored_at",
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Assign each request its session's proxy and cookies, keeping state across micro-batches."""
    identities = load_identities(read_table(spark, data_dir, "config_lines"))
    out_dir = output_folder(spark, output_dir)
    sessions = LiveSessions(spark, out_dir, identities, seed)
    read_results = partial(read_table, spark, data_dir, "fetch_results")
    build_writer = partial(sessions.follow, read_results=read_results)
    event_times = {"queued_requests": col("ts")}
    Backfill(spark, data_dir, out_dir, stream).in_order(
        event_times, build_writer, without=_CONTENT_COLUMNS
    )
    proxy_host = host_of("proxy_url").alias("proxy_host")
    return sessions.requests.read().select(
        "rid", *SESSION_KEY, "seq", "creator_rid", "created_at", "cookie", proxy_host
    )


def stream_log_attach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Join the stream of requests to the stream of fetch results.

    Each request is logged once, either with its first response within 120 seconds or as timed out.
    Logged rows are final, so a rerun with the same output directory rejects changed input.
    """
    out_dir = output_folder(spark, output_dir)
    pairing = ResponsePairing(spark, out_dir)
    event_times = {"queued_requests": col("ts"), "fetch_results": col("response_ts")}
    backfill = Backfill(spark, data_dir, out_dir, stream)
    backfill.refuse_changes(*event_times)
    if not pairing.is_closed():
        build_writer = partial(
            pairing.follow, lateness=stream.lateness or DEFAULT_LATENESS
        )
        backfill.in_order(event_times, build_writer, without=_CONTENT_COLUMNS)
        pairing.close(*read_tables(spark, data_dir, *event_times))
    return pairing.pairs.read()


def stream_counter_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Count incoming log rows per instance in five-second event-time windows.

    A late row updates its window unless its delay exceeds `stream.lateness`.
    """
    deltas = LiveTable(
        spark, output_folder(spark, output_dir), ["instance", "window_end"]
    )
    return _run_windowed_aggregate(
        spark, deltas, data_dir, stream, aggregates.counter_deltas
    )


def stream_counter_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Update each instance's cumulative counters as log rows arrive.

    The snapshots loaded on the first run are the baseline.
    """
    out_dir = output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "instance_feed")
    totals = LiveTotals(spark, out_dir)
    snapshots = counters.current_snapshots(counters.parse_snapshots(feed))
    build_writer = partial(totals.follow, snapshots=snapshots)
    Backfill(spark, data_dir, out_dir, stream).in_any_order(
        "request_log", build_writer, _CONTENT_COLUMNS
    )
    return totals.read()


def stream_block_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Alert when a host is blocking most of an instance's fetches.

    Uses ten-minute windows that slide every five minutes. Late rows can retract an alert.
    """
    key_cols = ["instance", "host", "window_start"]
    alerts = LiveTable(spark, output_folder(spark, output_dir), key_cols)
    return _run_windowed_aggregate(
        spark, alerts, data_dir, stream, aggregates.block_alerts
    )


def stream_link_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Maintain a crawl queue of URLs from the links on incoming pages.

    A URL is removed from the queue when its page arrives.
    """
    queue = LiveTable(spark, output_folder(spark, output_dir), ["url"])
    backfill = Backfill(spark, data_dir, queue.output_dir, stream)
    backfill.in_any_order(
        "crawled_pages", lambda pages: queue.follow(aggregates.build_link_queue(pages))
    )
    return queue.read()
