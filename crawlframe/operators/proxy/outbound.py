"""Build the proxy's outbound requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crawlframe.functions import headers
from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import body_size
from crawlframe.keys import SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.proxy import identity
from crawlframe.operators.proxy.cookies import JAR_KEY, cookie_header
from crawlframe.operators.proxy.sessions import MISS_OUTCOMES
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import Identities

_SESSION_CONTEXT_SCHEMA = """creator_rid string, created_at timestamp, cookie string, user_agent string,
    proxy_url string"""


def forwarded_headers(settings: ProxySettings, replaces_agent: Column) -> Column:
    """Drop a request's proxy control headers, and its User-Agent if that is being replaced."""

    def should_drop(name: Column) -> Column:
        is_proxy_header = name.startswith(settings.headers.prefix.lower()) | (
            name == "proxy-connection"
        )
        return is_proxy_header | ((name == "user-agent") & replaces_agent)

    return headers.drop_headers("headers", should_drop)


def outbound_headers(settings: ProxySettings, agent: Column, cookie: Column) -> Column:
    """Build all headers sent upstream. Session cookies are appended after the caller's cookies."""
    all_cookies = concat_ws(
        "; ", headers.get_header_values("headers", "Cookie"), cookie
    )
    with_agent = headers.with_header(
        forwarded_headers(settings, lit(False)), "User-Agent", agent
    )
    return headers.with_header(with_agent, "Cookie", when(cookie != "", all_cookies))


def prepare_fetches(
    planned: DataFrame,
    sessions: DataFrame,
    pools: Identities,
    settings: ProxySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build fetcher input rows from deduplicated planned requests and the restored sessions.

    Restored sessions keep their cookies; see `resolve_session_identities` for agents and proxies.
    """
    jars = (
        sessions.select(*SESSION_KEY, inline("cookies"))
        .groupBy(*JAR_KEY)
        .agg(sort_array(collect_list(struct("name", "value"))).alias("cookies"))
    )
    session_identities = identity.resolve_session_identities(
        planned, sessions, pools, settings.seed
    )
    enriched = identity.with_assigned_proxy(planned, pools.proxies, settings.seed)
    for join_key, lookup_table in ((SESSION_KEY, session_identities), (JAR_KEY, jars)):
        enriched = SaltedLookup(planned, join_key).join(enriched, lookup_table)

    agent = coalesce(
        "kept_agent", identity.choose_user_agent(pools.agents, settings.seed)
    )
    proxy = coalesce("kept_proxy", "proxy_url")
    return enriched.select(
        "rid",
        "instance",
        "gid",
        "method",
        "url",
        forwarded_headers(settings, col("force_ua")).alias("headers"),
        "body",
        body_size("body").alias("content_length"),
        cookie_header(when(col("sticky_cookies"), col("cookies"))).alias("cookie"),
        when(col("force_ua"), agent).alias("user_agent"),
        when(col("use_proxy"), proxy).alias("proxy_url"),
    )


def as_sent_requests(
    replies: DataFrame, session_context: DataFrame | None, pools: Identities, seed: int
) -> DataFrame:
    """Return the proxy job's cache misses as sent, given its `with_session_context` rows, if any.

    `basis` is 'none' for a miss without a session, otherwise 'restored' or 'new'.
    """
    session_schema = StructType.fromDDL(_SESSION_CONTEXT_SCHEMA)
    misses = replies.filter(col("outcome").isin(*MISS_OUTCOMES))
    enriched = identity.with_assigned_proxy(misses, pools.proxies, seed)
    if session_context is None:
        enriched = enriched.withColumn("session", lit(None).cast(session_schema))
    else:
        sessions = session_context.select(
            "rid", struct(*session_schema.names).alias("session")
        )
        enriched = enriched.join(sessions, "rid", "left")
    basis = when(isnull("session"), "none").when(
        isnull("session.creator_rid"), "restored"
    )
    agent = coalesce(
        "session.user_agent", identity.choose_user_agent(pools.agents, seed)
    )
    return enriched.select(
        "rid",
        *SESSION_KEY,
        "outcome",
        basis.otherwise("new").alias("basis"),
        "session.created_at",
        fill_null("session.cookie", "").alias("cookie"),
        when(col("force_ua"), agent).alias("user_agent"),
        when(col("use_proxy"), coalesce("session.proxy_url", "proxy_url")).alias(
            "proxy_url"
        ),
    )
