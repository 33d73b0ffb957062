"""Human-readable views of the request log: listing, detail, stored content, triage and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    rpad,
    size,
    struct,
    transform,
    when,
)

from crawlframe.functions import display, headers, strict_json, urls
from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import format_status, has_response, is_success
from crawlframe.functions.times import micros_between, utc_text
from crawlframe.keys import CACHE_KEY, REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, count_before, last_before
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.operators.proxy.cookies import cookie_lines, has_session
from crawlframe.operators.proxy.sessions import snapshot_cookies, snapshot_fields
from crawlframe.sources.pruning import lookup_rows

_ROW_KEY = ["instance", "rid"]


def listing(log: DataFrame) -> DataFrame:
    """Return one row per attempt, formatted for display."""
    columns = (
        "rid ts gid session_id cache_hit method url status_code response_length".split()
    )
    cache_status = when(col("cache_hit"), "HIT").otherwise("MISS")
    summary = concat_ws(
        " ", rpad(cache_status, 4, " "), "gid", "method", "url", "status_code"
    )
    return (
        log.select(*columns)
        .distinct()
        .select(
            "rid",
            "status_code",
            "method",
            "session_id",
            display.short_name("url").alias("short_name"),
            display.short_gid("gid").alias("short_gid"),
            cache_status.alias("cache"),
            display.size_text("response_length").alias("size_text"),
            utc_text("ts").alias("time_text"),
            when(has_response(), summary).alias("summary"),
        )
    )


def decode(log: DataFrame) -> DataFrame:
    """Parse the log's JSON fields into typed columns, omitting proxy credentials."""

    def get_string(column: str, path: str) -> Column:
        return fill_null(strict_json.text_at(column, path), "")

    def get_flag(path: str) -> Column:
        return fill_null(strict_json.boolean_at("options", path), False)

    encodings = strict_json.texts_at(strict_json.parse("transfer_encoding"))
    return strict_json.with_parsed_json(
        log, options="options_json", session="session_json"
    ).select(
        *_ROW_KEY,
        "url",
        "status_code",
        headers.get_first_logged_header("request_headers", "User-Agent").alias(
            "user_agent"
        ),
        headers.get_first_logged_header("response_headers", "Content-Type").alias(
            "content_type"
        ),
        get_string("options", "$.UaType").alias("ua_type"),
        get_string("options", "$.CacheFreshness").alias("freshness"),
        get_flag("$.ForceUA").alias("force_ua"),
        get_flag("$.StickyCookies").alias("sticky_cookies"),
        urls.host_of(get_string("session", "$.ProxyURL")).alias("proxy_host"),
        size(snapshot_cookies(col("session"))).alias("cookie_count"),
        array_join(encodings, ",").alias("transfer_encoding"),
    )


def with_session(log: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` along with each session snapshot's created_at, cookies and proxy_host."""
    parsed = strict_json.with_parsed_json(log, session="session_json")
    is_valid = strict_json.is_object("session").alias("readable")
    return parsed.select(*columns, is_valid, *snapshot_fields("session")).select(
        *columns,
        "created_at",
        when(col("readable"), cookie_lines("cookies")).alias("cookies"),
        urls.host_of("proxy_url").alias("proxy_host"),
    )


def get_log_details(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Return the decoded log row for each rid lookup. `found` is true if its instance has it."""
    rid_lookups = lookups.filter(col("rid").isNotNull()).select("lookup_id", *_ROW_KEY)
    decoded = decode(lookup_rows(log, rid_lookups.select(_ROW_KEY)))
    joined = SaltedLookup(rid_lookups, _ROW_KEY).join(
        rid_lookups, decoded, spread_by="lookup_id"
    )
    is_found = col("url").isNotNull().alias("found")
    return joined.select(
        "lookup_id", "rid", is_found, *decoded.columns[len(_ROW_KEY) :]
    )


def header_rows(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per request header, response header and session cookie of each lookup rid."""

    def tag_entries(part: str, entries: Column) -> Column:
        return transform(
            entries,
            lambda entry, index: struct(
                lit(part).alias("part"),
                (index + 1).alias("pos"),
                entry["name"].alias("name"),
                entry["value"].alias("value"),
            ),
        )

    cookies = transform(
        snapshot_cookies(strict_json.parse("session_json")),
        lambda cookie: cookie.withField(
            "name", concat_ws(" ", cookie["host"], cookie["name"])
        ),
    )
    all_entries = concat(
        tag_entries("request", headers.from_json("request_headers")),
        tag_entries("response", headers.from_json("response_headers")),
        tag_entries("cookie", cookies),
    )
    log_rows = lookup_rows(log, lookups.select(_ROW_KEY).dropna())
    return log_rows.select("rid", "instance", inline(all_entries))


def select_responses(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Resolve each requested rid or gid (`asked`) to the `rid` of its latest response, or null."""
    responses = log.filter(has_response())

    def resolve_by(id_column: str) -> DataFrame:
        join_key = ["instance", "asked"]
        id_lookups = lookups.select(
            "lookup_id", "instance", col(id_column).alias("asked")
        ).dropna()
        candidates = responses.select(
            "instance", col(id_column).alias("asked"), *REQUEST_ORDER
        )
        lookup_keys = id_lookups.select(join_key).distinct()
        latest = get_latest_records(candidates, join_key, REQUEST_ORDER).join(
            lookup_keys, join_key, "semi"
        )
        joined = SaltedLookup(id_lookups, join_key).join(
            id_lookups, latest, spread_by="lookup_id"
        )
        return joined.select(
            "lookup_id", "instance", lit(id_column).alias("kind"), "asked", "rid"
        )

    return resolve_by("rid").unionByName(resolve_by("gid"))


def export_content(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored response for each (instance, rid): status line, headers and raw body."""
    path = concat(lit("/requests/"), "rid", lit("/content"), urls.relative_part("url"))
    return lookup_rows(log, keys.select(_ROW_KEY)).select(
        "rid",
        "instance",
        path.alias("content_path"),
        concat_ws(" ", fill_null("proto", ""), fill_null("status", "")).alias(
            "status_line"
        ),
        headers.from_json("response_headers").alias("headers"),
        strict_json.texts_at(strict_json.parse("transfer_encoding")).alias(
            "transfer_encoding"
        ),
        col("response_body").alias("body"),
    )


def triage_label(only_2xx: bool = False) -> Column:
    """Label a row 'success', 'failure' or 'no_response'. `only_2xx` limits success to 200-299."""
    response_label = when(is_success(only_2xx=only_2xx), "success").otherwise("failure")
    return when(has_response(), response_label).otherwise("no_response")


def problem_attempts(log: DataFrame, only_2xx: bool = False) -> DataFrame:
    """Return the attempts that failed or received no response, with their `label`."""
    columns = (
        "rid instance ts gid session_id cache_hit method url host status_code".split()
    )
    unsuccessful = log.filter(~is_success(only_2xx=only_2xx))
    return unsuccessful.select(
        *columns, triage_label(only_2xx).alias("label")
    ).distinct()


def triage(log: DataFrame, only_2xx: bool = False) -> DataFrame:
    """Aggregate counts, time range and the latest rid per instance, host and status code."""
    group_key = ["instance", "host", "status_code"]
    return (
        log.select(*group_key, *REQUEST_ORDER, "gid", "cache_hit")
        .distinct()
        .groupBy(*group_key)
        .agg(
            format_status().alias("code"),
            triage_label(only_2xx).alias("label"),
            count("*").alias("attempts"),
            count_if("cache_hit").alias("from_cache"),
            count_distinct("gid").alias("gids"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("rid", struct(*REQUEST_ORDER)).alias("last_rid"),
        )
        .drop("status_code")
    )


def attempt_history(log: DataFrame) -> DataFrame:
    """Return each attempt's number, previous status and time gap, by fingerprint and by session."""
    attempt = struct("ts", "status_code")
    rows = log.select(*CACHE_KEY, "session_id", *REQUEST_ORDER, "status_code")
    rows = Timeline(log, CACHE_KEY, REQUEST_ORDER).scan(
        rows, distinct=True, attempts=count_before(), attempt=last_before(attempt)
    )
    by_session = Timeline(log, SESSION_KEY, REQUEST_ORDER)
    rows = by_session.scan(
        by_session.settled(rows),
        steps=count_before(),
        step=last_before(when(has_session(), attempt)),
    )
    return rows.select(
        "rid",
        (col("attempts") + 1).alias("attempt_no"),
        col("attempt.status_code").alias("prev_status"),
        micros_between("attempt.ts", "ts").alias("gap_us"),
        when(has_session(), col("steps") + 1).alias("session_step"),
        col("step.status_code").alias("session_prev_status"),
        micros_between("step.ts", "ts").alias("session_gap_us"),
    )
