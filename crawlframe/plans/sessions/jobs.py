"""Jobs that assign proxies, user agents and cookies to requests and restore sessions on restart."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from crawlframe.actions import run_concurrently
from crawlframe.functions.times import DAY_S, SECOND_US
from crawlframe.functions.urls import host_of
from crawlframe.keys import SESSION_KEY
from crawlframe.operators.proxy import cookies, identity, sessions
from crawlframe.operators.proxy.browser_cookies import (
    attach_browser_cookies,
    browser_cookie_headers,
)
from crawlframe.plans import output_folder
from crawlframe.settings import UA_TYPES, raise_if_invalid
from crawlframe.sources.config import load_pools, read_proxy_file
from crawlframe.sources.inputs import find_table, read_table, read_tables
from crawlframe.sources.scratch import materialize
from crawlframe.sources.session_store import RESTORED_SESSIONS_TABLE, SessionStore


def proxy_assign(
    spark: SparkSession, data_dir: str, proxy_file: str | None = None, seed: int = 0
) -> DataFrame:
    """Distribute queued requests across upstream proxies, using one proxy per session.

    Proxies are read from `proxy_file`, falling back to the configured 'proxies' list. An empty
    list raises `ConfigError`; if there is no list, no proxies are assigned.
    """
    requests, config_lines = read_tables(
        spark, data_dir, "queued_requests", "config_lines"
    )
    if proxy_file or config_lines.filter(col("list_name") == "proxies").isEmpty():
        pool = read_proxy_file(spark, proxy_file)
    else:
        pool = load_pools(config_lines, "proxies")[0].required()
    assignments = identity.assign_proxies(requests, pool, seed)
    return assignments.select(
        "rid", "basis", "line_id", host_of("proxy_url").alias("proxy_host")
    )


def user_agent_assign(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign a user agent to each queued request.

    The user agent is supplied by the caller, sampled from the pool for its type, or pinned by the
    session's first request. Requests with an unknown type are marked as rejected.
    """
    requests, config_lines = read_tables(
        spark, data_dir, "queued_requests", "config_lines"
    )
    return identity.assign_user_agents(
        requests, load_pools(config_lines, *UA_TYPES), seed
    )


def sticky_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cache miss to the request that created its session.

    The first miss pins the session's proxy and, optionally, its user agent. Cache hits never
    affect a session.
    """
    return sessions.find_session_creators(
        *read_tables(spark, data_dir, "queued_requests", "cache_versions")
    )


def cookie_jar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final cookies for each session and host.

    The latest write for each cookie name wins; a write that expires immediately deletes the cookie.
    """
    return cookies.final_jars(
        *read_tables(spark, data_dir, "queued_requests", "fetch_results")
    )


def cookie_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Cookie header for each queued request.

    A request gets the cookies set by responses to earlier requests with the same session and host.
    """
    return cookies.attach_cookies(
        *read_tables(spark, data_dir, "queued_requests", "fetch_results")
    )


def _read_public_suffixes(
    spark: SparkSession, data_dir: str, suffix_file: str | None
) -> DataFrame | None:
    if suffix_file:
        return spark.read.text(suffix_file).toDF("entry")
    return find_table(spark, data_dir, "public_suffixes")


def cookie_jar_full(
    spark: SparkSession, data_dir: str, suffix_file: str | None = None
) -> DataFrame:
    """Build the Cookie header that a real browser would send.

    Unlike `cookie_attach`, this honours domains, paths, expiry, the secure flag and public
    suffixes. Returns one row per request for each `source` ('queued' and 'browser'). Cookies are
    not shared between sources.

    The Public Suffix List is read from `suffix_file`, falling back to the `public_suffixes` table.
    If neither is available, all cookies are treated as host-only.
    """
    suffixes = _read_public_suffixes(spark, data_dir, suffix_file)

    def build_cookie_headers(source: str, *table_names: str) -> DataFrame:
        cookie_headers = browser_cookie_headers(
            *read_tables(spark, data_dir, *table_names), suffixes
        )
        return cookie_headers.select(lit(source).alias("source"), "*")

    queued_headers, browser_headers = run_concurrently(
        spark,
        partial(build_cookie_headers, "queued", "queued_requests", "fetch_results"),
        partial(build_cookie_headers, "browser", "browser_requests", "browser_results"),
    )
    return queued_headers.union(browser_headers)


def browser_cookie_attach(
    spark: SparkSession, data_dir: str, suffix_file: str | None = None
) -> DataFrame:
    """Like `cookie_jar_full`, but for browser requests with a cookie jar; adds session and site."""
    tables = read_tables(spark, data_dir, "browser_requests", "browser_results")
    return attach_browser_cookies(
        *tables, _read_public_suffixes(spark, data_dir, suffix_file)
    )


def _redact_credentials(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        *SESSION_KEY,
        "last_rid",
        "user_agent",
        host_of("proxy_url").alias("proxy_host"),
        "created_at",
        cookies.cookie_lines("cookies").alias("cookies"),
    )


def session_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore sessions from the request log so that they stay signed in after a restart.

    Each session is restored from its latest readable snapshot. Proxy credentials are kept only in
    the persisted store, which restart jobs can use as their initial state.
    """
    store = SessionStore(
        spark, f"{output_folder(spark, output_dir)}/{RESTORED_SESSIONS_TABLE}"
    )
    log = read_table(spark, data_dir, "request_log")
    store.replace(materialize(sessions.restore_sessions(log)))
    return _redact_credentials(store.sessions())


def session_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idle_limit_s: int = 7 * DAY_S,
    clock: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Evict sessions idle for longer than `idle_limit_s` to bound the size of the store.

    Only cache misses count as session activity. The store is rebuilt from the log unless
    `store_dir` points to an existing one. Jobs that resume from it start evicted sessions afresh.
    `clock` is an RFC 3339 timestamp and defaults to the latest one in the log or the given store.
    Returns every session, including expired ones, joined with its stored state after eviction.
    """
    now_us = _validate_expiry_args(idle_limit_s, clock)
    if store_dir is None:
        log = read_table(spark, data_dir, "request_log")
        all_sessions = materialize(sessions.restore_sessions(log))
        timestamps = log.select("ts")
    else:
        store = SessionStore.checked(spark, store_dir)
        all_sessions = materialize(store.read().identities)
        timestamps = all_sessions.select(col("last_used_at").alias("ts"))
    if now_us is None:
        now_us = timestamps.agg(unix_micros(F.max("ts"))).first()[0] or 0
    is_expired = unix_micros("last_used_at") < max(
        now_us - idle_limit_s * SECOND_US, -(2**63)
    )

    if store_dir is None:
        store = SessionStore(
            spark, f"{output_folder(spark, output_dir)}/{RESTORED_SESSIONS_TABLE}"
        )
        store.replace(all_sessions.filter(~is_expired))
    else:
        store.drop(is_expired)
    expiry_status = all_sessions.select(
        *SESSION_KEY, "last_used_at", is_expired.alias("expired")
    )
    return expiry_status.join(
        _redact_credentials(store.sessions()), list(SESSION_KEY), "left"
    )


def _validate_expiry_args(idle_limit_s: int, clock: str | None) -> int | None:
    """Validate the arguments and return `clock` in epoch microseconds, or None if it is unset."""
    errors, now_us = [], None
    if type(idle_limit_s) is not int or idle_limit_s < 0:
        errors.append("idle_limit_s must be a whole number of seconds, 0 or more")
    if clock is not None:
        try:
            since_epoch = datetime.fromisoformat(clock) - datetime.fromtimestamp(0, UTC)
            now_us = since_epoch // timedelta(microseconds=1)
        except (TypeError, ValueError):
            errors.append(f"clock must be a time with its offset, not {clock!r}")
    raise_if_invalid("expiry settings", errors)
    return now_us
