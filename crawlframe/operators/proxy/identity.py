"""Assign a proxy and user agent to each outbound request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, get, isnull, lit, struct, when

from crawlframe.functions import headers
from crawlframe.functions.columns import typed_literal
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_earliest_records
from crawlframe.operators.proxy.cookies import has_session
from crawlframe.sources.config import Identities, Pool


def with_assigned_proxy(requests: DataFrame, pool: Pool, seed: int) -> DataFrame:
    """Add the `line_id` and `proxy_url` of each request's proxy, null if it uses none.

    All requests in a session hash to the same pool entry, so session affinity needs no shuffle.
    """
    hash_key = when(has_session(), col("session_id")).otherwise(col("rid"))
    slot = when(col("use_proxy"), pool.draw(seed, "instance", hash_key))
    proxies = pool.table(requests.sparkSession).withColumnRenamed("entry", "proxy_url")
    return requests.withColumn("slot", slot).join(proxies, "slot", "left").drop("slot")


def choose_user_agent(pools: Sequence[Pool], seed: int) -> Column:
    """Sample a user agent from the `ua_type` pool (default: the first); null unless `force_ua`."""

    def sample_agent(pool: Pool) -> Column:
        return get(typed_literal(pool.entries, "array<string>"), pool.draw(seed, "rid"))

    agent = when(~col("force_ua"), lit(None).cast("string"))
    for pool in pools[1:]:
        agent = agent.when(col("ua_type") == pool.name, sample_agent(pool))
    return agent.otherwise(sample_agent(pools[0]))


def has_unknown_agent_type(pools: Sequence[Pool]) -> Column:
    """Return whether a request requires a user agent type that matches no pool."""
    return col("force_ua") & ~col("ua_type").isin([pool.name for pool in pools])


def assign_proxies(requests: DataFrame, pool: Pool, seed: int = 0) -> DataFrame:
    """Return each rid's `line_id`, `proxy_url` and assignment `basis`: none, session or request."""
    basis = (
        when(isnull("line_id"), "none")
        .when(has_session(), "session")
        .otherwise("request")
    )
    projected = requests.select("rid", *SESSION_KEY, "use_proxy").distinct()
    assigned = with_assigned_proxy(projected, pool, seed)
    return assigned.select("rid", basis.alias("basis"), "line_id", "proxy_url")


def pinned_agents(requests: DataFrame, pools: Sequence[Pool], seed: int) -> DataFrame:
    """Return `pinned_agent` and the `pinned_by` rid for sessions whose first assignment was sticky."""
    eligible = requests.filter(
        has_session() & col("force_ua") & ~has_unknown_agent_type(pools)
    )
    agent = choose_user_agent(pools, seed).alias("pinned_agent")
    projected = eligible.select(*SESSION_KEY, *REQUEST_ORDER, "sticky_ua", agent)
    earliest = get_earliest_records(projected, SESSION_KEY, REQUEST_ORDER).filter(
        "sticky_ua"
    )
    return earliest.select(*SESSION_KEY, "pinned_agent", col("rid").alias("pinned_by"))


def resolve_session_identities(
    planned: DataFrame, restored: DataFrame, pools: Identities, seed: int
) -> DataFrame:
    """Resolve `kept_agent` and `kept_proxy` for each session in a restart's planned requests.

    A restored session keeps its saved identity and is assigned a proxy if it has none. A new
    session keeps its first proxy and, if that assignment was sticky, its first user agent,
    regardless of the type requested later.
    """
    eligible = planned.filter(has_session() & ~has_unknown_agent_type(pools.agents))
    active_sessions = eligible.groupBy(*SESSION_KEY).agg(
        F.min("rid").alias("rid"), bool_or("use_proxy").alias("use_proxy")
    )
    saved = restored.select(
        *SESSION_KEY, struct("user_agent", "proxy_url").alias("saved")
    )
    agent = when(isnull("saved"), col("pinned_agent")).otherwise(
        col("saved.user_agent")
    )
    proxy = coalesce("saved.proxy_url", "proxy_url")
    return (
        with_assigned_proxy(active_sessions, pools.proxies, seed)
        .join(pinned_agents(eligible, pools.agents, seed), list(SESSION_KEY), "left")
        .join(saved, list(SESSION_KEY), "left")
        .select(*SESSION_KEY, agent.alias("kept_agent"), proxy.alias("kept_proxy"))
    )


def assign_user_agents(
    requests: DataFrame, pools: Sequence[Pool], seed: int = 0
) -> DataFrame:
    """Return each rid's `user_agent` and assignment `basis`: caller, rejected, session or drawn.

    Raises an error if a request requires an empty pool.
    """
    for pool in pools:
        pool_requests = requests.filter(col("force_ua") & (col("ua_type") == pool.name))
        if not pool.lines and not pool_requests.isEmpty():
            pool.required()

    caller_agent = when(
        ~col("force_ua"), headers.get_first_header("headers", "User-Agent")
    ).alias("own")
    projected = requests.select(
        "rid", *SESSION_KEY, "force_ua", "ua_type", caller_agent
    ).distinct()
    basis = (
        when(~col("force_ua"), "caller")
        .when(has_unknown_agent_type(pools), "rejected")
        .when(col("pinned_by") != col("rid"), "session")
        .otherwise("drawn")
    )
    pinned = when(col("basis") == "session", col("pinned_agent"))
    agent = coalesce(
        "own", pinned, when(col("basis") == "drawn", choose_user_agent(pools, seed))
    )
    return (
        SaltedLookup(requests, SESSION_KEY)
        .join(projected, pinned_agents(requests, pools, seed))
        .withColumn("basis", basis)
        .select("rid", "basis", agent.alias("user_agent"))
    )
