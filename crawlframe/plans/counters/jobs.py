"""Jobs for counter snapshots, dashboard totals and traffic volume reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe.actions import run_concurrently
from crawlframe.operators.proxy import counters
from crawlframe.operators.reports import traffic
from crawlframe.plans import output_folder
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table


def instance_snapshot_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert instances and their lifetime counters from a feed of JSON snapshots.

    Timestamps may be epoch seconds, epoch milliseconds or RFC 3339 strings. The latest snapshot is
    kept regardless of arrival order, and invalid payloads are quarantined.
    """
    out_dir = output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "instance_feed")
    instances = Table(spark, f"{out_dir}/instances")
    parsed = counters.parse_snapshots(feed)
    latest = counters.current_snapshots(parsed)
    if instances.exists():
        latest = counters.latest_snapshots(instances.read().unionByName(latest))
    rejected = parsed.filter(col("reject_reason").isNotNull()).select(
        *feed.columns, "reject_reason"
    )
    run_concurrently(
        spark,
        partial(instances.replace, latest),
        partial(
            Table(spark, f"{out_dir}/unusable_payloads").append_new,
            rejected,
            ["feed_id"],
        ),
    )
    return instances.read().drop("features")


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's current counter totals for the dashboard.

    Flushes after the latest snapshot are added to it, with resent flushes deduplicated.
    """
    feed, flushes = read_tables(spark, data_dir, "instance_feed", "counter_flushes")
    snapshots = materialize(counters.current_snapshots(counters.parse_snapshots(feed)))
    return counters.dashboard_totals(snapshots, flushes)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each instance's reported counters against its request log.

    Returns one row per instance and day, with both sets of counts and the cumulative difference.
    """
    return traffic.reconcile_counters(
        *read_tables(spark, data_dir, "counter_flushes", "request_log")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged traffic at four levels: day, host, instance and grand total.

    Distinct fingerprint counts are exact at every level.
    """
    return traffic.traffic_rollup(read_table(spark, data_dir, "request_log"))


def bandwidth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bandwidth usage by instance and media type.

    Includes both bytes fetched and bytes saved by the cache.
    """
    return traffic.bandwidth_report(read_table(spark, data_dir, "request_log"))


def fetch_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each host's latency and the load that the crawl puts on it.

    Returns one row per host, with exact latency percentiles, timeout count and peak concurrency.
    """
    return traffic.fetch_timing(
        *read_tables(spark, data_dir, "queued_requests", "fetch_results")
    )
