"""Reports on failed requests, failure trends and retry candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from crawlframe.functions import headers
from crawlframe.functions.columns import fill_null, sum_if
from crawlframe.functions.responses import (
    body_digest,
    format_status,
    has_response,
    is_success,
)
from crawlframe.functions.times import micros_between, utc_day
from crawlframe.keys import CACHE_KEY, REQUEST_ORDER, VERSION_ORDER
from crawlframe.operators.core.ranges import end_of_last_day, in_days_before
from crawlframe.operators.core.timeline import (
    Timeline,
    count_after,
    first_after,
    max_before,
)
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings


def retry_queue(
    log: DataFrame, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cache-bypassing retry request for each key whose latest attempt failed."""
    attempts = log.select(*CACHE_KEY, *REQUEST_ORDER, "status_code")
    since_last_success = (
        Timeline(log, CACHE_KEY, REQUEST_ORDER)
        .scan(attempts, distinct=True, successes=count_after(is_success()))
        .filter(col("successes") == 0)
    )
    latest_failures = get_latest_records(
        since_last_success,
        CACHE_KEY,
        REQUEST_ORDER,
        count_if(~is_success()).alias("failures"),
        F.min(when(~is_success(), col("ts"))).alias("failing_since"),
        F.max(when(is_success(), col("ts"))).alias("last_success_at"),
    ).filter(col("failures") > 0)
    failed_requests = log.filter(~is_success()).select(
        "rid", "method", "url", "request_headers", "request_body"
    )
    logged_headers = headers.from_json("request_headers")
    return latest_failures.join(failed_requests.dropDuplicates(["rid"]), "rid").select(
        *CACHE_KEY,
        col("rid").alias("last_rid"),
        "method",
        "url",
        col("status_code").alias("last_status"),
        "failures",
        "failing_since",
        "last_success_at",
        headers.with_header(
            logged_headers, settings.headers.max_age_s, lit("now")
        ).alias("headers"),
        col("request_body").alias("body"),
    )


def failure_postmortem(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Match each failure to the last successful cached response and the next successful fetch."""
    # Drop successful cache hits: they are neither failures nor recoveries, and dominate polled keys.
    filtered_log = log.filter(~(col("cache_hit") & is_success()))
    attempts = filtered_log.select(*CACHE_KEY, *REQUEST_ORDER, "status_code")
    # Versions get a null `rid`, so they sort before attempts with the same timestamp.
    successful_versions = versions.filter(is_success()).select(
        *CACHE_KEY,
        col("stored_at").alias("ts"),
        struct(*VERSION_ORDER).alias("version"),
    )
    events = attempts.unionByName(successful_versions, allowMissingColumns=True)
    scanned = Timeline(events, CACHE_KEY, REQUEST_ORDER).scan(
        events,
        distinct=True,
        last_good=max_before("version"),
        recovery=first_after(when(is_success(), struct(*REQUEST_ORDER))),
    )
    return scanned.filter(col("rid").isNotNull() & ~is_success()).select(
        "rid",
        *CACHE_KEY,
        "status_code",
        col("last_good.rid").alias("last_good_rid"),
        col("last_good.stored_at").alias("last_good_at"),
        col("recovery.rid").alias("recovered_rid"),
        micros_between("ts", "recovery.ts").alias("recovery_us"),
    )


def failure_spikes(
    log: DataFrame,
    min_attempts: int = 5,
    min_baseline: int = 10,
    min_increase_pct: int = 25,
) -> DataFrame:
    """Find days when a host's failure rate spiked above its baseline for the prior seven days."""
    day = utc_day("ts").alias("dt")
    attempts = (
        log.filter(~col("cache_hit"))
        .select("rid", "host", day, "status_code")
        .distinct()
    )
    code_sort_key = when(
        ~is_success(), struct(-col("count"), format_status().alias("code"))
    )
    daily_counts = (
        attempts.groupBy("host", "dt", "status_code")
        .count()
        .groupBy("host", "dt")
        .agg(
            F.sum("count").alias("attempts"),
            sum_if(~is_success(), "count").alias("bad"),
            F.min(code_sort_key)["code"].alias("top_code"),
        )
    )
    # Window partitions stay small: one row per day for each host.
    prior_week = (
        Window.partitionBy("host").orderBy(unix_date("dt")).rangeBetween(-7, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            f"base_{name}": fill_null(F.sum(name).over(prior_week), 0)
            for name in ("attempts", "bad")
        }
    )
    count_cols = ("attempts", "bad", "base_attempts", "base_bad")
    total, failed, base_total, base_failed = (
        col(name).cast("decimal(16,0)") for name in count_cols
    )
    is_spike = (
        failed * base_total - base_failed * total
    ) * 100 >= total * base_total * min_increase_pct
    spikes = with_baseline.filter(
        (total >= min_attempts) & (base_total >= min_baseline) & is_spike
    )
    return spikes.select("host", "dt", *count_cols, "top_code")


def sample_failures(log: DataFrame, per_group: int = 5, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of failed attempts for each host and status code."""
    group_keys = ["host", "code"]
    failed = log.filter(~is_success()).select(
        "rid", "host", format_status().alias("code"), "url"
    )
    failed = failed.distinct()
    # Spark applies the rank limit in each task before the shuffle, so large groups cause no skew.
    sample_window = Window.partitionBy(*group_keys).orderBy(
        xxhash64(lit(seed), "rid"), "rid"
    )
    ranked = failed.withColumn("draw", row_number().over(sample_window))
    sampled = ranked.filter(col("draw") <= per_group)
    group_sizes = failed.groupBy(*group_keys).agg(count("*").alias("group_size"))
    return sampled.join(group_sizes, group_keys).select(
        "rid", *group_keys, "url", "group_size"
    )


def week_diff(log: DataFrame) -> DataFrame:
    """Compare the log's last two weeks and label keys as new, gone, broken, fixed or changed."""
    end = end_of_last_day(log, "ts")
    response = struct(
        *REQUEST_ORDER, "status_code", body_digest("response_body").alias("digest")
    )
    latest_by_week = (
        log.filter(has_response() & in_days_before(end, "ts", 14))
        .select(
            *CACHE_KEY,
            in_days_before(end, "ts", 7).alias("is_new"),
            response.alias("response"),
        )
        .groupBy(*CACHE_KEY)
        .agg(
            F.max(when(~col("is_new"), col("response"))).alias("old"),
            F.max(when(col("is_new"), col("response"))).alias("new"),
        )
    )
    was_successful = is_success("old.status_code")
    is_successful = is_success("new.status_code")
    change_type = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "gone")
        .when(was_successful & ~is_successful, "broken")
        .when(~was_successful & is_successful, "fixed")
        .when(is_successful & (col("old.digest") != col("new.digest")), "changed")
    )
    return latest_by_week.select(
        *CACHE_KEY,
        change_type.alias("difference"),
        col("old.status_code").alias("old_status"),
        col("new.status_code").alias("new_status"),
    ).filter(col("difference").isNotNull())
