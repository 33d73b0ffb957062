"""Jobs that compute estimates from bounded-size sketches and predictions from fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe.models import (
    block_risk,
    challenge_pages,
    change_rate,
    fetch_time,
    forecast,
)
from crawlframe.models.host_clusters import cluster_hosts
from crawlframe.operators.core.ranges import in_last_days
from crawlframe.operators.reports import sketches, url_patterns
from crawlframe.plans import output_folder
from crawlframe.sources.config import load_rules
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.model_store import save_model
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table


def approx_distinct_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each instance's distinct request count per day, per week and to date.

    Daily sketches are saved and merged to cover longer periods without rescanning the log.
    """
    daily_sketches = sketches.daily_summaries(
        read_table(spark, data_dir, "request_log")
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/daily_summaries")
    return sketches.estimate_distinct_requests(table.replace(daily_sketches))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's median, 90th and 99th percentile of response size."""
    return sketches.size_quantiles(read_table(spark, data_dir, "request_log"))


def hot_urls(spark: SparkSession, data_dir: str, one_in: int = 1_000) -> DataFrame:
    """Find URLs with at least 1/`one_in` of all attempts, the best candidates for stubbing."""
    return sketches.hot_urls(read_table(spark, data_dir, "request_log"), one_in)


def cache_membership_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the cache keys and probe it with the queued requests.

    The filter uses under two bytes per key and lets fetchers skip the cache lookup for definite
    misses.
    """
    versions, requests = read_tables(
        spark, data_dir, "cache_versions", "queued_requests"
    )
    table = Table(spark, f"{output_folder(spark, output_dir)}/key_filter")
    return sketches.probe_key_filter(
        requests, table.replace(sketches.build_key_filter(versions))
    )


def instance_overlap(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.1
) -> DataFrame:
    """Find pairs of instances that visit the same URLs and could share a cache."""
    return sketches.instance_overlap(
        read_table(spark, data_dir, "request_log"), min_overlap
    )


def url_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules from the URL templates in the log.

    Returns one row per site and template with its traffic, a matching pattern and a suggested
    action (stub, deny or keep).
    """
    log, rules = read_tables(spark, data_dir, "request_log", "intercept_rules")
    return url_patterns.discover_url_patterns(log, load_rules(rules))


def block_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which fetches will be blocked, based on client identity and recent activity.

    Fits and saves a model, holding out the last seven days of the log. Returns scores for the
    holdout set.
    """
    log = read_table(spark, data_dir, "request_log")
    features = block_risk.build_fetch_features(log)
    is_holdout = in_last_days(log, "ts", 7)
    model = block_risk.fit_block_risk(features.filter(~is_holdout))
    save_model(spark, model, f"{output_folder(spark, output_dir)}/block_risk_model")
    return block_risk.score_block_risk(model, features.filter(is_holdout))


def challenge_page_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bot challenge pages served with status 200.

    Fits and saves a model on hand-labelled pages, holding out the last seven days. Returns scores
    for all pages with status 200.
    """
    pages = read_table(spark, data_dir, "crawled_pages")
    ok_pages = pages.filter(col("status_code") == 200)
    ok_pages = ok_pages.withColumn("held_out", in_last_days(pages, "fetched_at", 7))
    model = challenge_pages.fit_challenge_classifier(ok_pages.filter(~col("held_out")))
    save_model(spark, model, f"{output_folder(spark, output_dir)}/challenge_page_model")
    scoring_input = ok_pages.select("page_id", "url", "held_out", "body")
    return challenge_pages.score_challenges(model, scoring_input).distinct()


def fetch_time_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fetch latency for queued requests.

    Fits and saves a model, holding out the last day. Returns predicted and actual latencies for
    the holdout set.
    """
    requests, results = read_tables(spark, data_dir, "queued_requests", "fetch_results")
    labelled = materialize(
        fetch_time.with_latency(fetch_time.add_request_features(requests), results)
    )
    is_holdout = in_last_days(requests, "ts", 1)
    table = Table(spark, f"{output_folder(spark, output_dir)}/fetch_time_model")
    model = table.replace(fetch_time.fit_fetch_time(labelled.filter(~is_holdout)))
    predictions = fetch_time.predict_fetch_time(model, labelled.filter(is_holdout))
    return predictions.select("rid", "host", "actual_s", "predicted_s")


def change_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many times a day each host's content changes.

    `max_age_s` is the TTL at which 90% of cached responses are still up to date.
    """
    return change_rate.estimate_change_rates(
        read_table(spark, data_dir, "cache_versions")
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each instance's fetches over the next seven days for proxy capacity planning."""
    return forecast.forecast_fetches(read_table(spark, data_dir, "request_log"))


def host_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster hosts with similar behaviour so they can share retry and cache settings."""
    return cluster_hosts(read_table(spark, data_dir, "request_log"), clusters)
