"""Sticky sessions: requests with the same session ID share a proxy, user agent and cookie jar.

The scraper assigns the session ID, and the session lasts until it is expired. Only cache misses
create or update a session.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from crawlframe.functions import strict_json
from crawlframe.functions.columns import bind, null_if_empty, fill_null
from crawlframe.functions.times import JSON_TIMESTAMP_OPTIONS, from_rfc_3339
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import (
    Timeline,
    count_after,
    count_before,
    min_before,
)
from crawlframe.operators.core.versions import get_latest_records, get_earliest_records
from crawlframe.operators.proxy import cache, cookies
from crawlframe.operators.proxy.cookies import has_session
from crawlframe.operators.proxy.identity import choose_user_agent, with_assigned_proxy
from crawlframe.sources.config import Identities
from crawlframe.sources.scratch import materialize

IDENTITY_OPTIONS = ("force_ua", "ua_type", "sticky_ua", "use_proxy")
EXCHANGE_COLUMNS = (
    *cookies.JAR_KEY,
    *REQUEST_ORDER,
    *IDENTITY_OPTIONS,
    "sticky_cookies",
)
MISS_OUTCOMES = ("fetched", "no_response")

_IDENTITY_COLUMNS = ("creator_rid", "created_at", "user_agent", "proxy_url")
_LAST_USE_COLUMNS = ("last_used_at", "last_rid")


class SessionState(NamedTuple):
    """Persisted session state.

    `identities` has each session's creator_rid, created_at, user_agent, proxy_url, last_used_at,
    last_rid and request count; `cookies` has cookie writes.
    """

    identities: DataFrame
    cookies: DataFrame


def find_session_creators(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each cache miss with its session's first miss and its own sequence number."""
    pins_user_agent = (col("force_ua") & col("sticky_ua")).alias("pins")
    projected = requests.select(*cache.LOOKUP_COLUMNS, "session_id", pins_user_agent)
    misses = cache.look_up(projected, versions).filter(col("verdict") != "hit")
    current_request = struct(*REQUEST_ORDER, "pins")
    df = Timeline(projected, SESSION_KEY, REQUEST_ORDER).scan(
        misses, first=min_before(current_request), earlier=count_before()
    )
    creator = when(has_session(), coalesce("first", current_request))
    return df.select(
        "rid",
        "instance",
        null_if_empty("session_id").alias("session_id"),
        creator["rid"].alias("creator_rid"),
        creator["ts"].alias("created_at"),
        creator["pins"].alias("ua_pinned"),
        when(has_session(), col("earlier") + 1).alias("seq"),
    )


def snapshot_cookies(session: Column) -> Column:
    """Extract a sorted array of (host, name, value) cookies from a parsed session snapshot."""

    def parse_host_cookies(field: Column) -> Column:
        cookie_objects = F.filter(
            strict_json.list_at(field["value"]), strict_json.is_object
        )
        return transform(
            cookie_objects,
            lambda cookie: struct(
                field["key"].alias("host"),
                fill_null(strict_json.text_at(cookie, "$.Name"), "").alias("name"),
                fill_null(strict_json.text_at(cookie, "$.Value"), "").alias("value"),
            ),
        )

    all_cookies = flatten(
        transform(strict_json.fields_at(session, "$.Cookies"), parse_host_cookies)
    )
    return sort_array(coalesce(all_cookies, array()))


def snapshot_fields(session_col: str) -> list[Column]:
    """Extract user_agent, proxy_url, created_at and cookies from a parsed session snapshot."""
    return [
        null_if_empty(strict_json.text_at(session_col, "$.UserAgent")).alias(
            "user_agent"
        ),
        null_if_empty(strict_json.text_at(session_col, "$.ProxyURL")).alias(
            "proxy_url"
        ),
        from_rfc_3339(strict_json.text_at(session_col, "$.CreatedAt")).alias(
            "created_at"
        ),
        snapshot_cookies(col(session_col)).alias("cookies"),
    ]


def restore_sessions(log: DataFrame) -> DataFrame:
    """Restore each session from its latest parseable snapshot in the log.

    `last_used_at` is the time of that snapshot or of the last cache miss, whichever is later.
    """
    session = strict_json.parse("session_json")
    df = log.filter(has_session()).select(
        *SESSION_KEY,
        *REQUEST_ORDER,
        "cache_hit",
        "session_json",
        strict_json.is_object(session).alias("readable"),
    )
    last_miss = F.max(when(~col("cache_hit"), col("ts"))).alias("last_miss")
    latest = get_latest_records(
        df, SESSION_KEY, ["readable", *REQUEST_ORDER], last_miss
    ).filter("readable")
    return latest.withColumn("session", session).select(
        *SESSION_KEY,
        col("rid").alias("last_rid"),
        *snapshot_fields("session"),
        greatest("ts", "last_miss").alias("last_used_at"),
    )


def as_state(restored: DataFrame) -> SessionState:
    """Convert restored sessions to the initial state for new requests."""
    identities = restored.select(
        *SESSION_KEY,
        lit(None).cast("string").alias("creator_rid"),
        "created_at",
        "user_agent",
        "proxy_url",
        "last_used_at",
        "last_rid",
        lit(0).cast("long").alias("requests"),
    )
    # A null timestamp sorts these writes before those of any request.
    writes = restored.select(
        *SESSION_KEY,
        lit(None).cast("timestamp").alias("ts"),
        col("last_rid").alias("rid"),
        posexplode(_collapse_duplicate_cookies(col("cookies"))).alias("pos", "cookie"),
        lit(False).alias("deletes"),
    )
    return SessionState(identities, writes.select("*", "cookie.*").drop("cookie"))


def _collapse_duplicate_cookies(jar: Column) -> Column:
    """Deduplicate sorted cookies by host and name. Keep the first, with other values in `twins`."""

    def has_same_key(left: Column, right: Column) -> Column:
        return fill_null(
            (left["host"] == right["host"]) & (left["name"] == right["name"]), False
        )

    def keep_first(cookie: Column, i: Column) -> Column:
        later_values = F.filter(
            jar, lambda other, j: (j > i) & has_same_key(cookie, other)
        )["value"]
        duplicates = when(has_same_key(cookie, get(jar, i + 1)), later_values)
        return when(
            ~has_same_key(cookie, get(jar, i - 1)),
            cookie.withField("twins", duplicates),
        )

    return array_compact(transform(jar, keep_first))


def as_sessions(state: SessionState) -> DataFrame:
    """Convert saved state to the `restore_sessions` format: one row per session, with cookies."""
    writes = collect_list(struct("host", "name", "value", "twins"))
    jar = cookies.sorted_jar(writes, "host", "name").alias("cookies")
    jars = state.cookies.filter(~col("deletes")).groupBy(*SESSION_KEY).agg(jar)
    joined = state.identities.drop("creator_rid", "requests").join(
        jars, list(SESSION_KEY), "left"
    )
    return joined.withColumn("cookies", coalesce("cookies", array()))


def apply_identities(state: SessionState, resolved: DataFrame) -> SessionState:
    """Update the state with the user agents and proxies from `resolve_session_identities`."""
    overrides = resolved.select(
        *SESSION_KEY, struct("kept_agent", "kept_proxy").alias("kept")
    )
    identities = state.identities.join(
        overrides, list(SESSION_KEY), "left"
    ).withColumns(
        {
            name: when(isnull("kept"), col(name)).otherwise(col("kept")[field])
            for name, field in (
                ("user_agent", "kept_agent"),
                ("proxy_url", "kept_proxy"),
            )
        }
    )
    return SessionState(identities.drop("kept"), state.cookies)


def cache_miss_exchanges(
    outcomes: DataFrame, requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Materialize a replay's cache misses that have a session, as input for `advance_state`."""
    misses = outcomes.filter(col("outcome").isin(*MISS_OUTCOMES)).select(
        "rid", "outcome", "planned"
    )
    exchanges = cookies.with_set_cookies(
        requests.filter(has_session()).select(*EXCHANGE_COLUMNS), results
    )
    set_cookies = when(col("outcome") == "fetched", col("set_cookies")).alias(
        "set_cookies"
    )
    return materialize(
        exchanges.join(misses, "rid").select(*EXCHANGE_COLUMNS, "planned", set_cookies)
    )


def exchanges_from_replies(replies: DataFrame) -> DataFrame:
    """Like `cache_miss_exchanges`, but for stored rows with the request, outcome and response."""
    misses = replies.filter(col("outcome").isin(*MISS_OUTCOMES) & has_session())
    return misses.select(*EXCHANGE_COLUMNS, cookies.set_cookies())


def advance_state(
    exchanges: DataFrame, saved_state: SessionState | None, pools: Identities, seed: int
) -> SessionState:
    """Apply `exchanges` and return the updated state of the affected sessions.

    `exchanges` are distinct requests that have a session, with `EXCHANGE_COLUMNS` and
    `set_cookies`. `saved_state` is the previous state of those sessions only. Saved identities are
    preserved, except that a restored session's missing proxy is filled in. Cookie writes keep
    their timestamps, so a late-arriving request never overwrites a newer value.
    """
    projected = exchanges.select(*SESSION_KEY, *REQUEST_ORDER, *IDENTITY_OPTIONS)
    aggs = count("*").alias("requests"), F.max(struct(*REQUEST_ORDER)).alias("last")
    first_requests = get_earliest_records(projected, SESSION_KEY, REQUEST_ORDER, *aggs)
    identities = with_assigned_proxy(first_requests, pools.proxies, seed).select(
        *SESSION_KEY,
        col("rid").alias("creator_rid"),
        col("ts").alias("created_at"),
        when(col("sticky_ua"), choose_user_agent(pools.agents, seed)).alias(
            "user_agent"
        ),
        "proxy_url",
        col("last.ts").alias("last_used_at"),
        col("last.rid").alias("last_rid"),
        "requests",
    )
    writes = cookies.cookie_writes(exchanges)
    if saved_state is None:
        return SessionState(identities, writes)

    existing = saved_state.identities.withColumn("new", lit(0))
    combined = existing.unionByName(identities.withColumn("new", lit(1)))
    aggs = F.sum("requests").alias("total"), F.max(struct(*_LAST_USE_COLUMNS)).alias(
        "last"
    )
    fallback_proxy = when(isnull("creator_rid"), col("any_proxy"))
    merged = get_earliest_records(
        combined, SESSION_KEY, ["new"], *aggs, F.max("proxy_url").alias("any_proxy")
    )
    merged = merged.withColumn("proxy_url", coalesce("proxy_url", fallback_proxy))
    return SessionState(
        merged.select(
            *SESSION_KEY, *_IDENTITY_COLUMNS, "last.*", col("total").alias("requests")
        ),
        saved_state.cookies.unionByName(writes),
    )


def with_session_context(
    exchanges: DataFrame, state: SessionState, all_hosts: bool = False
) -> DataFrame:
    """Add each request's `seq`, session identity and outgoing `cookie` header.

    `state` is the result of `advance_state` for these exchanges. Also adds `cookies`, the jar as of
    the request, limited to the request's host unless `all_hosts` is set.
    """
    timeline = Timeline(exchanges, SESSION_KEY, REQUEST_ORDER)
    with_jars = cookies.with_whole_jars if all_hosts else cookies.with_jars
    with_cookies = timeline.settled(with_jars(exchanges, state.cookies))
    host_cookies = cookies.cookies_for_host("cookies") if all_hosts else col("cookies")
    return (
        SaltedLookup(exchanges, SESSION_KEY)
        .join(
            timeline.scan(with_cookies, later=count_after()), state.identities, "inner"
        )
        .withColumn("seq", col("requests") - col("later"))
        .withColumn(
            "cookie", cookies.cookie_header(when(col("sticky_cookies"), host_cookies))
        )
        .drop("requests", "later")
    )


def get_state_updates(exchanges: DataFrame) -> SessionState:
    """Derive updates to the saved state from the output of `with_session_context`."""
    sessions = exchanges.groupBy(*SESSION_KEY, *_IDENTITY_COLUMNS, *_LAST_USE_COLUMNS)
    return SessionState(
        sessions.agg(F.max("seq").alias("requests")), cookies.cookie_writes(exchanges)
    )


def session_snapshots(exchanges: DataFrame, state: SessionState) -> DataFrame:
    """Like `with_session_context`, with the full session after each request as `session_json`."""
    snapshot = struct(
        col("session_id").alias("ID"),
        fill_null("user_agent", "").alias("UserAgent"),
        fill_null("proxy_url", "").alias("ProxyURL"),
        bind(cookies.apply_response_cookies("cookies"), _group_cookies_by_host).alias(
            "Cookies"
        ),
        col("created_at").alias("CreatedAt"),
    )
    df = with_session_context(exchanges, state, all_hosts=True)
    return df.withColumn(
        "session_json", to_json(snapshot, JSON_TIMESTAMP_OPTIONS)
    ).drop("cookies")


def _group_cookies_by_host(jar: Column) -> Column:
    """Build a map of host to cookie list by splitting a sorted jar at host boundaries."""

    def is_boundary(i: Column) -> Column:
        return ~get(jar, i)["host"].eqNullSafe(get(jar, i - 1)["host"])

    def build_entry(start: Column, end: Column) -> Column:
        host_cookies = transform(
            F.slice(jar, start + 1, end - start), lambda c: c.dropFields("host")
        )
        renamed = host_cookies.cast("array<struct<Name: string, Value: string>>")
        return struct(get(jar, start)["host"].alias("host"), renamed.alias("cookies"))

    def build_entries(boundaries: Column) -> Column:
        num_hosts = greatest(size(boundaries) - 1, lit(0))
        return zip_with(
            F.slice(boundaries, 1, num_hosts),
            F.slice(boundaries, 2, num_hosts),
            build_entry,
        )

    return map_from_entries(
        bind(F.filter(sequence(lit(0), size(jar)), is_boundary), build_entries)
    )
