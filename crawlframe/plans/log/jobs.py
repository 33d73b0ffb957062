"""Jobs that search, read and maintain the request log."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crawlframe.actions import run_concurrently
from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import body_digest, body_size
from crawlframe.functions.urls import host_of
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.log import browse, entries, reproduce, search, views
from crawlframe.operators.log.search import PAGE_SIZE, LogFilter
from crawlframe.plans import output_folder
from crawlframe.session import small_files_conf
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.request_log import DAY_KEY, RequestLog, compute_daily_counts
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table

# Default filter for `log_search`: small wiki pages fetched on a cache miss.
WIKI_FETCH_FILTER = LogFilter.parse(
    from_time="2024-03-11T00:00:00Z",
    to_time="2024-03-28T12:00:00+02:00",
    from_length="0",
    to_length="50000",
    url="/wiki/",
    code="!404",
    cache="MISS",
    method="GET",
)
CACHE_MISS_FILTER = LogFilter(cache_hit=False)


def _ingest_new_files(
    log: RequestLog,
    earlier: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append rows to `log` from the source files of `earlier` that have not been ingested yet."""
    if (
        not (new_rows := log.source_files.untaken(earlier)).isEmpty()
        or not log.rows.exists()
    ):
        log.append_new(transform(new_rows) if transform else new_rows, like=new_rows)
        log.source_files.take(earlier)


def log_search(
    spark: SparkSession, data_dir: str, filters: LogFilter = WIKI_FETCH_FILTER
) -> DataFrame:
    """Return all logged attempts that match a `LogFilter`.

    Predicates are pushed down to the file scan, and no row limit is applied.
    """
    matches = search.search(read_table(spark, data_dir, "request_log"), filters)
    return matches.select(
        "rid", "instance", "ts", "url", "status_code", "response_length"
    ).distinct()


def log_page(
    spark: SparkSession,
    data_dir: str,
    filters: LogFilter = CACHE_MISS_FILTER,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Build a pagination index for each instance's filtered log, newest first.

    Each page includes the cursors that `log_cursor_page` needs to fetch the adjacent pages.
    """
    return search.page_index(
        search.search(read_table(spark, data_dir, "request_log"), filters), size
    )


def log_cursor_page(
    spark: SparkSession,
    data_dir: str,
    filters: LogFilter = LogFilter(),
    instance: str = "default",
    start_after: str | None = None,
    end_before: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of an instance's filtered log, or the newest page if no cursor is given.

    Use the page's `start_after` cursor for newer rows and its `end_before` cursor for older rows.
    """
    log = read_table(spark, data_dir, "request_log").filter(
        col("instance") == str(instance)
    )
    output_cols = (
        "rid ts gid session_id cache_hit method url status_code response_length".split()
    )
    cursors = (None if rid is None else str(rid) for rid in (start_after, end_before))
    return search.fetch_page(
        search.search(log, filters).select(output_cols), *cursors, size
    )


def log_browse(spark: SparkSession, data_dir: str, size: int = PAGE_SIZE) -> DataFrame:
    """Run a batch of log searches and return one page of results for each.

    Each search has its own filters and cursor. `has_more` indicates whether another page follows.
    """
    return browse.browse(
        *read_tables(spark, data_dir, "log_lookups", "request_log"), size
    )


def log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the log for display.

    Each attempt gets a short name, a short fingerprint, a human-readable size and time, and a
    summary line.
    """
    return views.listing(read_table(spark, data_dir, "request_log"))


def log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up attempts by rid and parse the main fields from their JSON columns.

    Malformed JSON yields empty values instead of an error. Unknown rids are marked as not found.
    """
    return views.get_log_details(
        *read_tables(spark, data_dir, "log_lookups", "request_log")
    )


def log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all headers and session cookies of the attempts looked up by rid.

    Returns one row per value so that blocked and successful requests can be compared. Cookie names
    are prefixed with their host.
    """
    return views.header_rows(
        *read_tables(spark, data_dir, "log_lookups", "request_log")
    )


def attempt_reproduce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the attempts looked up by rid so that they can be replayed exactly.

    The written requests include headers, body, cookies and the full proxy URL. The result includes
    all nine options and the session identity, but no credentials. Unmatched lookups are written to
    a separate table.
    """
    out_dir = output_folder(spark, output_dir)
    join_keys = ["instance", "rid"]
    lookups, log = read_tables(spark, data_dir, "log_lookups", "request_log")
    rid_lookups = lookups.filter(col("rid").isNotNull()).select("lookup_id", *join_keys)
    rebuilt = Table(spark, f"{out_dir}/rebuilt_requests").replace(
        reproduce.rebuild_attempts(log, rid_lookups)
    )
    redacted = rebuilt.select(
        *join_keys,
        "method",
        "url",
        body_digest("body").alias("body_sha256"),
        *reproduce.OPTIONS,
        "user_agent",
        host_of("proxy_url").alias("proxy_host"),
        "created_at",
        "cookie",
    )
    join = partial(
        SaltedLookup(rid_lookups, join_keys).join,
        rid_lookups,
        redacted,
        spread_by="lookup_id",
    )
    Table(spark, f"{out_dir}/attempts_not_found").replace(join("anti"))
    return join("inner").select("lookup_id", *redacted.columns[1:])


def log_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_2xx: bool = False,
) -> DataFrame:
    """Aggregate the log by host and status for triage.

    Also writes the attempts that failed or have no response. With `only_2xx`, redirects and 404
    count as failures too.
    """
    log = read_table(spark, data_dir, "request_log")
    problems_table = Table(
        spark, f"{output_folder(spark, output_dir)}/problem_attempts"
    )
    problems_table.replace(views.problem_attempts(log, only_2xx))
    return views.triage(log, only_2xx)


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's sequence number, previous status and time since the previous attempt.

    These are computed both per fingerprint and per session.
    """
    return views.attempt_history(read_table(spark, data_dir, "request_log"))


def content_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored responses byte for byte so that a failed scrape can be reproduced.

    A lookup selects either a specific attempt or the latest response for a fingerprint. Unmatched
    lookups are written to a separate table.
    """
    out_dir = output_folder(spark, output_dir)
    lookups, log = read_tables(spark, data_dir, "log_lookups", "request_log")
    selected = materialize(views.select_responses(lookups, log))
    is_matched = col("rid").isNotNull()
    exported, _ = run_concurrently(
        spark,
        partial(
            Table(spark, f"{out_dir}/content").replace,
            views.export_content(log, selected),
        ),
        partial(
            Table(spark, f"{out_dir}/not_found").replace,
            selected.filter(~is_matched).drop("rid"),
        ),
    )
    body_stats = {"body_bytes": body_size("body"), "body_sha256": body_digest("body")}
    return exported.withColumns(body_stats).drop("headers", "transfer_encoding", "body")


def log_attach_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill responses that arrived after their attempt was logged.

    Operates on a persisted copy of the log and never modifies rows that already have a response.
    Daily partitions that gain a response are rewritten, and new rows are completed during
    ingestion. Returns the status of each rid: kept, completed, failed or still pending.
    """
    source_log, results = read_tables(spark, data_dir, "request_log", "fetch_results")
    log = RequestLog(
        spark, f"{output_folder(spark, output_dir)}/request_log", share_folders=True
    )
    if log.rows.exists():
        completed = materialize(entries.completed_rows(log.read(), results))
        if not completed.isEmpty():
            log.complete(completed)
    _ingest_new_files(
        log, source_log, partial(entries.with_completions, results=results)
    )
    return entries.completion_report(source_log, results)


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_days: int = 14,
) -> DataFrame:
    """Expire all but the last `keep_days` days from a persisted copy of the log.

    Counts for expired days are retained permanently, and their files are listed in `expired_files`
    for the storage owner to delete. Returns every day with its counts and the number of rows still
    readable.
    """
    out_dir = output_folder(spark, output_dir)
    log = RequestLog(spark, f"{out_dir}/request_log")
    _ingest_new_files(log, read_table(spark, data_dir, "request_log"))
    with small_files_conf(spark):
        Table(spark, f"{out_dir}/expired_files").replace(log.expire(keep_days))
        daily_counts = materialize(compute_daily_counts(log.read())).withColumn(
            "rows_left", col("attempts")
        )
    if log.expired_counts.exists():
        daily_counts = daily_counts.unionByName(
            log.expired_counts.read(), allowMissingColumns=True
        )
    count_cols = ("attempts", "hits", "problems", "rows_left")
    return daily_counts.groupBy(*DAY_KEY).agg(
        (count("rows_left") == 0).alias("expired"),
        *(fill_null(F.sum(name), 0).alias(name) for name in count_cols),
    )
