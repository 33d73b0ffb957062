"""Reports on blocking and throttling by host, proxy, user agent and session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from crawlframe.functions import headers, strict_json
from crawlframe.functions.columns import null_if_empty, sum_if
from crawlframe.functions.responses import (
    has_response,
    is_blocked,
    is_fetch,
    is_success,
)
from crawlframe.functions.times import SECOND_US
from crawlframe.functions.urls import host_of
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import (
    Timeline,
    count_after,
    first_after,
    sum_before,
)
from crawlframe.operators.proxy.cookies import has_session
from crawlframe.sources.scratch import materialize


def logged_proxy() -> Column:
    """Extract the proxy URL from a log row's session, or null if missing or malformed."""
    return null_if_empty(
        strict_json.text_at(strict_json.parse("session_json"), "$.ProxyURL")
    )


def logged_agent() -> Column:
    """Extract the user agent from a log row, or null if missing or malformed."""
    return null_if_empty(
        headers.get_first_logged_header("request_headers", "User-Agent")
    )


def block_episodes(log: DataFrame, min_fetches: int = 3) -> DataFrame:
    """Find runs of consecutive blocked fetches per instance and host, with their recovery times."""
    site_key = ("instance", "host")
    fetches = log.filter(is_fetch()).select(*site_key, *REQUEST_ORDER, "status_code")
    # Gaps and islands: fetches in the same run have the same number of later unblocked fetches.
    scanned = Timeline(log, site_key, REQUEST_ORDER).scan(
        fetches,
        distinct=True,
        run=count_after(~is_blocked()),
        recovered_at=first_after(when(is_success(), col("ts"))),
    )
    return (
        scanned.filter(is_blocked())
        .groupBy(*site_key, "run", "recovered_at")
        .agg(
            min_by("rid", struct(*REQUEST_ORDER)).alias("first_rid"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("fetches"),
        )
        .filter(col("fetches") >= min_fetches)
        .select(
            "first_rid", *site_key, "started_at", "ended_at", "fetches", "recovered_at"
        )
    )


def proxy_bans(log: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find proxies with an ongoing streak of blocks from a host that still served other proxies."""
    pair_key = ("proxy_host", "host")
    fetches = materialize(
        log.filter(is_fetch() & col("session_json").isNotNull())
        .select(
            host_of(logged_proxy()).alias("proxy_host"),
            "host",
            *REQUEST_ORDER,
            "status_code",
        )
        .distinct()
    )
    df = fetches.filter(col("proxy_host").isNotNull())
    df = Timeline(fetches, ["host"], REQUEST_ORDER).scan(
        df, successes=count_after(is_success())
    )
    df = Timeline(fetches, pair_key, REQUEST_ORDER).scan(
        df, unblocked=count_after(~is_blocked())
    )
    # Every fetch in a proxy's final streak is blocked, so any later success is from another proxy.
    return (
        df.filter(is_blocked() & (col("unblocked") == 0))
        .groupBy(*pair_key)
        .agg(
            count("*").alias("streak"),
            F.min("ts").alias("banned_since"),
            F.max("ts").alias("last_tried_at"),
            F.max("successes").alias("other_successes"),
        )
        .filter((col("streak") >= min_streak) & (col("other_successes") > 0))
    )


def proxy_health(log: DataFrame, pool: DataFrame) -> DataFrame:
    """Summarize attempt outcomes per proxy. `pool` contains the `proxy_url`s currently in use."""
    attempts = (
        log.filter(~col("cache_hit") & col("session_json").isNotNull())
        .select(
            "rid",
            *SESSION_KEY,
            "status_code",
            host_of(logged_proxy()).alias("proxy_host"),
        )
        .distinct()
    )
    pool_hosts = pool.select(host_of("proxy_url").alias("proxy_host"))
    is_attempt = col("rid").isNotNull()
    return (
        attempts.unionByName(pool_hosts, allowMissingColumns=True)
        .filter(col("proxy_host").isNotNull())
        .groupBy("proxy_host")
        .agg(
            bool_or(~is_attempt).alias("in_pool"),
            count_if(is_attempt).alias("attempts"),
            count_if(is_success()).alias("successes"),
            count_if(is_blocked()).alias("blocked"),
            count_if(is_attempt & ~has_response()).alias("unanswered"),
            count_distinct("instance", null_if_empty("session_id")).alias("sessions"),
        )
        .withColumn("success_rate", try_divide("successes", "attempts"))
    )


def user_agent_health(log: DataFrame) -> DataFrame:
    """Compare each user agent's blocked fetches with the count expected from host block rates."""
    fetches = log.filter(is_fetch()).select(
        "rid", "host", logged_agent().alias("user_agent"), is_blocked().alias("blocked")
    )
    aggs = [count("*").alias("fetches"), count_if("blocked").alias("blocked")]
    pair_counts = materialize(
        fetches.distinct().groupBy("user_agent", "host").agg(*aggs)
    ).dropna()
    block_rates = pair_counts.groupBy("host").agg(
        (F.sum("blocked") / F.sum("fetches")).alias("rate")
    )
    return (
        SaltedLookup(pair_counts, ["host"])
        .join(pair_counts, block_rates, "inner", spread_by="user_agent")
        .groupBy("user_agent")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("blocked").alias("blocked"),
            count("*").alias("hosts"),
            F.sum(col("fetches") * col("rate")).alias("expected_blocked"),
        )
        .withColumn("block_ratio", try_divide("blocked", "expected_blocked"))
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Summarize each session's traffic and whether it used at most one proxy and user agent."""
    is_miss = ~col("cache_hit")
    df = log.filter(has_session()).select(
        *SESSION_KEY,
        *REQUEST_ORDER,
        "host",
        "url",
        "cache_hit",
        "status_code",
        when(is_miss, logged_proxy()).alias("proxy"),
        when(is_miss, logged_agent()).alias("agent"),
    )
    return (
        df.distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if("cache_hit").alias("hits"),
            count_if(~is_success()).alias("problems"),
            count_distinct("host").alias("hosts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("url", struct(*REQUEST_ORDER)).alias("last_url"),
            count_distinct("proxy").alias("proxies"),
            count_distinct("agent").alias("user_agents"),
        )
        .withColumn("stayed_sticky", greatest("proxies", "user_agents") <= 1)
    )


def host_peak_rate(
    log: DataFrame, window_s: int = 60, load_threshold: int = 10
) -> DataFrame:
    """Report each host's peak sliding-window load and its throttled attempt counts.

    An attempt is "fast" if the load in its trailing window exceeds `load_threshold`, else "slow".
    """
    attempts = log.filter(~col("cache_hit")).select(
        "host", *REQUEST_ORDER, "status_code"
    )
    # Each attempt increments the load at its timestamp and decrements it one window later.
    deltas = attempts.distinct().withColumn("step", explode(lit([1, -1])))
    is_arrival = col("step") > 0
    event_time = timestamp_micros(
        unix_micros("ts") + when(is_arrival, 0).otherwise(window_s * SECOND_US)
    )
    deltas_by_ts = deltas.groupBy("host", event_time.alias("ts")).agg(
        F.sum("step").alias("change"),
        count_if(is_arrival).alias("attempts"),
        count_if(is_arrival & (col("status_code") == 429)).alias("throttled"),
    )
    load = col("before") + col("change")
    return (
        Timeline(log, ["host"], ["ts"])
        .scan(deltas_by_ts, before=sum_before("change"))
        .filter(col("attempts") > 0)
        .groupBy("host")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max(load).alias("peak_load"),
            min_by("ts", struct(-load, "ts")).alias("peak_at"),
            sum_if(load > load_threshold, "attempts").alias("fast_attempts"),
            sum_if(load > load_threshold, "throttled").alias("fast_throttled"),
            sum_if(load <= load_threshold, "throttled").alias("slow_throttled"),
        )
    )
