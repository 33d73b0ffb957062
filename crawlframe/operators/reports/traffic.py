"""Reports on traffic volume, bandwidth and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_divide, when

from crawlframe.functions import headers
from crawlframe.functions.columns import all_of, null_if_empty, fill_null, sum_if
from crawlframe.functions.responses import has_response, content_length_or_zero
from crawlframe.functions.times import SECOND_US, micros_between, utc_day
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, sum_after, sum_before
from crawlframe.operators.proxy.cache import with_responses
from crawlframe.operators.proxy.counters import count_outcomes, logged_outcome
from crawlframe.sources.scratch import materialize

FETCH_TIMEOUT_S = 120


def _logged_outcomes(log: DataFrame, *extra_cols: str) -> DataFrame:
    day = utc_day("ts").alias("dt")
    outcome = logged_outcome().alias("outcome")
    return log.select(
        "rid", "instance", day, outcome, "status_code", *extra_cols
    ).distinct()


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Aggregate request counts by instance, host and day, with subtotals and a grand total."""
    dims = ["instance", "host", "dt"]
    count_cols = [
        "requests",
        "unanswered",
        "successful_requests",
        "failed_requests",
        "cache_hits",
    ]
    aggs = [fill_null(F.sum(name), 0).alias(name) for name in count_cols]
    aggs.append(count_distinct("gid").alias("gids"))
    per_gid = count_outcomes(_logged_outcomes(log, "host", "gid"), *dims, "gid")
    subtotals = per_gid.groupingSets([dims, dims[:2], dims[:1]], *dims).agg(*aggs)
    level = (
        when(col("dt").isNotNull(), "day")
        .when(col("host").isNotNull(), "host")
        .when(col("instance").isNotNull(), "instance")
        .otherwise("all")
    )
    return subtotals.unionByName(per_gid.agg(*aggs), allowMissingColumns=True).select(
        level.alias("level"),
        "*",
        try_divide("cache_hits", "requests").alias("hit_rate"),
    )


def bandwidth_report(log: DataFrame) -> DataFrame:
    """Sum bytes fetched and bytes saved by the cache, per instance and media type."""
    media_type = headers.media_type(
        headers.get_first_logged_header("response_headers", "Content-Type")
    )
    responses = log.filter(has_response()).select(
        "rid",
        "instance",
        fill_null(null_if_empty(media_type), "unknown").alias("media_type"),
        "cache_hit",
        "response_length",
    )
    is_hit = col("cache_hit")
    media_stats = materialize(
        responses.distinct()
        .groupBy("instance", "media_type")
        .agg(
            count_if(~is_hit).alias("fetches"),
            count_if(is_hit).alias("hits"),
            sum_if(~is_hit, content_length_or_zero()).alias("bytes_fetched"),
            sum_if(is_hit, content_length_or_zero()).alias("bytes_saved"),
            count_if(fill_null("response_length", -1) < 0).alias("unknown_lengths"),
        )
    )
    totals = media_stats.groupBy("instance").agg(F.sum("bytes_fetched").alias("total"))
    return (
        SaltedLookup(media_stats, ["instance"])
        .join(media_stats, totals, "inner", spread_by="media_type")
        .select(
            *media_stats.columns, try_divide("bytes_fetched", "total").alias("share")
        )
    )


def reconcile_counters(flushes: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile reported counters against the request log, per instance and day."""
    metrics = {
        "requests": "requests",
        "failed": "failed_requests",
        "hits": "cache_hits",
    }

    def prefix_counters(counts: DataFrame, prefix: str) -> DataFrame:
        renamed = [
            col(counter).alias(f"{prefix}_{name}") for name, counter in metrics.items()
        ]
        return counts.select("instance", "dt", *renamed)

    acked = flushes.filter("acked").distinct().withColumn("dt", utc_day("flushed_at"))
    logged = count_outcomes(
        _logged_outcomes(log.filter(has_response())), "instance", "dt"
    )
    count_cols = [
        f"{prefix}_{name}" for name in metrics for prefix in ("reported", "logged")
    ]
    daily_counts = (
        prefix_counters(acked, "reported")
        .unionByName(prefix_counters(logged, "logged"), allowMissingColumns=True)
        .groupBy("instance", "dt")
        .agg(*(fill_null(F.sum(name), 0).alias(name) for name in count_cols))
    )
    # Window partitions stay small: one row per day for each instance.
    cumulative_window = Window.partitionBy("instance").orderBy("dt")
    diffs = {name: col(f"reported_{name}") - col(f"logged_{name}") for name in metrics}
    return daily_counts.withColumns(
        {
            "agrees": all_of(diff == 0 for diff in diffs.values()),
            "running_gap": F.sum(diffs["requests"]).over(cumulative_window),
        }
    )


def fetch_timing(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and peak fetch concurrency per host."""
    latency = micros_between("ts", "response_ts").alias("latency")
    timings = with_responses(requests, results).select(
        "host", "ts", "response_ts", latency
    )
    fetches = materialize(timings.filter(col("latency") > 0))
    return _latency_percentiles(fetches).join(_peak_in_flight(fetches), "host")


def _latency_percentiles(fetches: DataFrame) -> DataFrame:
    def percentile(percent: int) -> Column:
        cumulative_count = col("faster") + col("count")
        reaches_rank = (
            cumulative_count * 100 >= (cumulative_count + col("slower")) * percent
        )
        return F.min(when(reaches_rank, col("latency"))).alias(f"p{percent}_us")

    histogram = fetches.groupBy("host", "latency").count()
    return (
        Timeline(fetches, ["host"], ["latency"])
        .scan(histogram, faster=sum_before("count"), slower=sum_after("count"))
        .groupBy("host")
        .agg(
            F.sum("count").alias("fetches"),
            percentile(50),
            percentile(95),
            sum_if(col("latency") > FETCH_TIMEOUT_S * SECOND_US, "count").alias(
                "over_timeout"
            ),
        )
    )


def _peak_in_flight(fetches: DataFrame) -> DataFrame:
    events = fetches.selectExpr(
        "host", "stack(2, ts, 1, response_ts, -1) AS (ts, step)"
    )
    deltas = events.groupBy("host", "ts").agg(F.sum("step").alias("change"))
    return (
        Timeline(fetches, ["host"], ["ts"])
        .scan(deltas, before=sum_before("change"))
        .groupBy("host")
        .agg(F.max(col("before") + col("change")).alias("peak_in_flight"))
    )
