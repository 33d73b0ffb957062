"""Diagnostic jobs for analyzing crawl blocks and failures and queuing retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.reports import blocking, failures
from crawlframe.plans import output_folder
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import list_entries
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.tables import Table


def block_episodes(
    spark: SparkSession, data_dir: str, min_fetches: int = 3
) -> DataFrame:
    """Find periods in which a host repeatedly returned 403 or 429 to an instance.

    An episode is at least `min_fetches` consecutive blocked fetches. Its recovery time is included.
    """
    return blocking.block_episodes(
        read_table(spark, data_dir, "request_log"), min_fetches
    )


def proxy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each configured or logged upstream proxy by its attempt outcomes."""
    log, config_lines = read_tables(spark, data_dir, "request_log", "config_lines")
    return blocking.proxy_health(
        log, list_entries(config_lines, "proxies").toDF("proxy_url")
    )


def proxy_bans(spark: SparkSession, data_dir: str, min_streak: int = 3) -> DataFrame:
    """Detect proxies that a host has banned.

    A proxy is considered banned if the host blocked its last `min_streak` or more fetches and has
    since served another proxy.
    """
    return blocking.proxy_bans(read_table(spark, data_dir, "request_log"), min_streak)


def user_agent_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user agents with elevated block rates.

    Observed blocks are compared with the number expected for the hosts the agent visited, so a
    ratio above 1 suggests that the agent itself is the cause.
    """
    return blocking.user_agent_health(read_table(spark, data_dir, "request_log"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic per session and flag sessions whose proxy or user agent changed."""
    return blocking.session_summary(read_table(spark, data_dir, "request_log"))


def host_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether high request rates lead to throttling.

    Returns one row per host with its peak minute and the 429s among high- and low-rate attempts.
    """
    return blocking.host_peak_rate(read_table(spark, data_dir, "request_log"))


def retry_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a retry queue of requests whose latest attempt failed.

    The written requests include headers and bodies, and instruct the proxy to bypass the cache.
    """
    queue = failures.retry_queue(read_table(spark, data_dir, "request_log"), settings)
    table = Table(spark, f"{output_folder(spark, output_dir)}/retry_queue")
    return table.replace(queue).drop("headers", "body")


def failure_postmortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed attempt to the last good response and the next successful fetch.

    This shows the state of the page before the failure and the time to recovery.
    """
    return failures.failure_postmortem(
        *read_tables(spark, data_dir, "request_log", "cache_versions")
    )


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a host's failure rate spiked relative to the preceding week.

    Each spike includes its most common failure status.
    """
    return failures.failure_spikes(read_table(spark, data_dir, "request_log"))


def failure_sample(
    spark: SparkSession, data_dir: str, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample failed attempts for manual review, stratified by host and status.

    Sampling is uniform within each group and deterministic for a given `seed`.
    """
    return failures.sample_failures(
        read_table(spark, data_dir, "request_log"), per_group, seed
    )


def crawl_week_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests that appeared, disappeared, broke, recovered or changed in the last week."""
    return failures.week_diff(read_table(spark, data_dir, "request_log"))
