"""Estimate each host's content change rate from refetches (Cho and Garcia-Molina, 2003).

If changes follow a Poisson process with rate r, a refetch after g days differs with probability
1 - exp(-r g). At the maximum likelihood estimate of r, the sum of g / (exp(r g) - 1) over changed
pairs equals the sum of g over unchanged pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    expm1,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from crawlframe.functions.columns import sum_if
from crawlframe.functions.times import DAY_S, DAY_US, micros_between
from crawlframe.keys import CACHE_KEY, VERSION_ORDER
from crawlframe.operators.core.timeline import Timeline, last_before
from crawlframe.operators.reports.caching import content_versions

# Refetch intervals are grouped into bins about 0.1% wide, each approximated by two points with the
# same mean and variance. This bounds the per-host summary, with a relative rate error below 1e-9.
_BINS_PER_LOG_UNIT = 1_024
_BISECTION_ITERATIONS = 50


def _sum_over_bins(bins: Column, term: Callable[[Column], Column]) -> Column:
    def add_bin(acc: Column, stats: Column) -> Column:
        point_sum = term(stats["mean"] - stats["spread"]) + term(
            stats["mean"] + stats["spread"]
        )
        return acc + stats["pairs"] * point_sum / 2

    return aggregate(bins, lit(0.0), add_bin)


def _max_likelihood_rate() -> Column:
    """Solve for the rate by bisection on a log scale.

    The initial bounds follow from 1/r - g/2 <= g/(e^rg - 1) <= 1/r.
    """
    bins = col("bins")
    unchanged_days = col("unchanged_days")

    def bisect_step(bounds: Column, _: Column) -> Column:
        mid = sqrt(bounds[0] * bounds[1])
        too_low = (
            _sum_over_bins(bins, lambda gap: gap / expm1(mid * gap)) > unchanged_days
        )
        return when(too_low, array(mid, bounds[1])).otherwise(array(bounds[0], mid))

    lower_bound = col("changed") / (
        unchanged_days + _sum_over_bins(bins, lambda gap: gap) / 2
    )
    initial = array(lower_bound, col("changed") / unchanged_days)
    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), initial, bisect_step
    )[0]


def estimate_change_rates(
    versions: DataFrame, unchanged_probability: float = 0.9
) -> DataFrame:
    """Estimate `changes_per_day` and `max_age_s` for each host.

    `max_age_s` is the age at which content is still unchanged with the given probability.
    """
    version_pairs = Timeline(versions, CACHE_KEY, VERSION_ORDER).scan(
        content_versions(versions, "host"),
        distinct=True,
        before=last_before(struct("stored_at", "body_sha256")),
    )
    gap = micros_between("before.stored_at", "stored_at") / DAY_US
    differs = col("body_sha256") != col("before.body_sha256")
    is_changed = col("bin").isNotNull()
    host_stats = (
        version_pairs.filter(gap > 0)
        .groupBy(
            "host", when(differs, floor(log(gap) * _BINS_PER_LOG_UNIT)).alias("bin")
        )
        .agg(
            count("*").alias("pairs"),
            avg(gap).alias("mean"),
            stddev_pop(gap).alias("spread"),
        )
        .groupBy("host")
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_if(is_changed, "pairs").alias("changed"),
            sum_if(~is_changed, col("pairs") * col("mean")).alias("unchanged_days"),
            collect_list(when(is_changed, struct("pairs", "mean", "spread"))).alias(
                "bins"
            ),
        )
    )
    has_unchanged = col("changed") < col("pairs")
    rate = when(col("changed") == 0, 0.0).when(has_unchanged, _max_likelihood_rate())
    max_age = try_divide(
        lit(-math.log(unchanged_probability) * DAY_S), "changes_per_day"
    )
    rates = host_stats.select("host", "pairs", "changed", rate.alias("changes_per_day"))
    return rates.withColumn("max_age_s", max_age)
