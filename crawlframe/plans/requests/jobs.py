"""Jobs that validate, fingerprint and filter requests before they are served."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lower, size

from crawlframe.actions import run_concurrently
from crawlframe.functions import headers
from crawlframe.functions.responses import body_size
from crawlframe.operators.proxy import captures, outcomes, robots, rules
from crawlframe.plans import output_folder
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import load_pools, load_rules
from crawlframe.sources.inputs import read_files, read_table, read_tables
from crawlframe.sources.tables import Table


def request_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest valid captures as requests and quarantine invalid ones with a rejection reason.

    Reads `raw_requests.parquet` or `raw_requests.json`, and returns one row per capture from the
    two output tables. Reloading the same files is idempotent.
    """
    out_dir = output_folder(spark, output_dir)
    path = f"{data_dir}/raw_requests.{file_format}"
    validated = captures.validate_captures(
        read_files(spark, path, "raw_requests", file_format)
    )
    accepted = Table(spark, f"{out_dir}/requests")
    quarantine = Table(spark, f"{out_dir}/quarantine")
    run_concurrently(
        spark,
        partial(accepted.append_new, captures.accepted_requests(validated), ["rid"]),
        partial(
            quarantine.append_new, captures.rejected_captures(validated), ["capture_id"]
        ),
    )
    header_names = array_distinct(headers.normalize_headers("headers", lower)["name"])
    size_cols = {"header_names": size(header_names), "body_length": body_size("body")}
    valid_df = accepted.read().withColumns(size_cols).drop("headers", "body")
    rejected_df = quarantine.read().select("rid", "instance", "ts", "reject_reason")
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def request_options(
    spark: SparkSession, data_dir: str, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve the effective proxy options for each capture.

    Returns one row per rid with the options after control headers override the defaults, and the
    number of remaining headers.
    """
    raw_requests = read_table(spark, data_dir, "raw_requests")
    option_cols = (
        "ua_type session_id sticky_ua sticky_cookies serve_failures max_age_s".split()
    )
    parsed = captures.parse_options(raw_requests, settings)
    return parsed.select(
        "rid", *option_cols, size("headers").alias("headers_left")
    ).distinct()


def request_fingerprint(
    spark: SparkSession, data_dir: str, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the cache key of each valid capture.

    The `gid` covers method, URL, user agent type, headers and body, so identical requests share it
    regardless of session.
    """
    validated = captures.validate_captures(read_table(spark, data_dir, "raw_requests"))
    return (
        captures.build_queued_requests(validated, settings)
        .select("rid", "instance", "gid")
        .distinct()
    )


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict a crawl to its allowed hosts and URL patterns.

    Returns the in-scope queued requests and why each was allowed. Deny patterns take precedence.
    """
    requests, seeds, config_lines = read_tables(
        spark, data_dir, "queued_requests", "crawl_starts", "config_lines"
    )
    allowlist, denylist = load_pools(config_lines, "allow", "deny")
    return rules.filter_in_scope(
        requests.select("rid", "host", "url"),
        rules.allowed_hosts(seeds),
        allowlist.entries,
        denylist.entries,
    )


def robots_filter(spark: SparkSession, data_dir: str, agent: str = "*") -> DataFrame:
    """Check queued requests against their site's robots.txt.

    Returns one row per rid with the decision and the rule that applied. All requests are allowed
    for sites without a readable robots.txt.
    """
    return robots.check_robots(
        *read_tables(spark, data_dir, "queued_requests", "crawled_pages"), agent
    )


def intercept_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ProxySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stub out queued requests that should not be sent upstream.

    Writes the stub responses and returns each matching request with its highest-priority rule.
    """
    requests, rules_df = read_tables(
        spark, data_dir, "queued_requests", "intercept_rules"
    )
    stubs = outcomes.as_replies(
        outcomes.intercept(requests, load_rules(rules_df)), settings
    )
    saved_stubs = Table(
        spark, f"{output_folder(spark, output_dir)}/stub_replies"
    ).replace(stubs)
    body_length = col("response_length").alias("body_length")
    return saved_stubs.select(
        "rid", "gid", "priority", "rule_name", "status_code", body_length
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the interception rules against logged traffic.

    Returns one row per rule with how often it matches, how often it takes precedence and the bytes
    it would save. This helps identify unused and shadowed rules.
    """
    log, rules_df = read_tables(spark, data_dir, "request_log", "intercept_rules")
    return rules.rule_usage(log, load_rules(rules_df))
