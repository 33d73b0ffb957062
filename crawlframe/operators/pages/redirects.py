"""Resolve recorded redirect chains and detect broken links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    element_at,
    least,
    lit,
    size,
    when,
)

from crawlframe.functions import urls
from crawlframe.functions.columns import null_if_empty
from crawlframe.functions.responses import REDIRECT_STATUSES
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.pages.parsing import (
    current_pages,
    extract_links,
    readable_pages,
)
from crawlframe.sources.scratch import materialize

MAX_REQUESTS = 10


def _is_redirect() -> Column:
    return col("status_code").isin(*REDIRECT_STATUSES)


def page_states(pages: DataFrame) -> DataFrame:
    """Return each `url` with its latest `status_code` and redirect target (`next_url`), if any."""
    next_url = when(_is_redirect(), urls.resolve("url", null_if_empty("redirect_to")))
    return current_pages(pages, "redirect_to").select(
        "url", "status_code", next_url.alias("next_url")
    )


def resolve_redirects(states: DataFrame, max_requests: int = MAX_REQUESTS) -> DataFrame:
    """Resolve each redirecting URL to its final URL, status and outcome.

    `states` is the materialized output of `page_states`. Uses pointer jumping: each iteration
    extends every chain with the chain of its last URL, doubling its length.
    """
    redirects = states.filter(_is_redirect())
    chains = redirects.select(
        "url", array_compact(array("url", "next_url")).alias("chain")
    )
    for _ in range((max_requests - 1).bit_length()):
        prefixes = chains.withColumn("last", element_at("chain", -1))
        suffixes = chains.select(
            col("url").alias("last"), F.slice("chain", 2, max_requests).alias("rest")
        )
        extended = F.slice(
            coalesce(concat("chain", "rest"), "chain"), 1, max_requests + 1
        )
        joined = SaltedLookup(prefixes, ["last"]).join(
            prefixes, suffixes, spread_by="url"
        )
        chains = materialize(joined.select("url", extended.alias("chain")))

    # Once a chain revisits a URL it is in a cycle, so no new URLs can follow.
    distinct_count = size(array_distinct("chain"))
    request_count = least(distinct_count, lit(max_requests))
    has_cycle = distinct_count < size("chain")
    abort_reason = when(has_cycle, "loop").when(
        distinct_count > max_requests, "too_long"
    )
    chain_ends = chains.select(
        "url",
        abort_reason.alias("result"),
        request_count.alias("requests"),
        element_at("chain", request_count).alias("final_url"),
    )
    status_lookup = states.select(col("url").alias("final_url"), "status_code")
    outcome = (
        when(col("status_code").isNull(), "missing")
        .when(_is_redirect(), "no_location")
        .otherwise("resolved")
    )
    return (
        SaltedLookup(chain_ends, ["final_url"])
        .join(chain_ends, status_lookup, spread_by="url")
        .withColumn("result", coalesce("result", outcome))
        .select(*chain_ends.columns, col("status_code").alias("final_status"))
    )


def find_broken_links(pages: DataFrame) -> DataFrame:
    """Find links that end in an HTTP error after any redirects, or in a broken redirect chain."""
    states = materialize(page_states(pages))
    direct_targets = states.filter(~_is_redirect()).select(
        "url", col("url").alias("final_url"), col("status_code").alias("final_status")
    )
    problem = (
        when(col("result").isin("loop", "too_long", "no_location"), col("result"))
        .when(col("final_status").isin(404, 410), "gone")
        .when(col("final_status") >= 400, "error")
    )
    broken_targets = (
        resolve_redirects(states)
        .unionByName(direct_targets, allowMissingColumns=True)
        .select(
            col("url").alias("dst_url"),
            problem.alias("problem"),
            "final_url",
            "final_status",
        )
        .filter(col("problem").isNotNull())
    )
    links = materialize(
        extract_links(readable_pages(pages)).select("src_url", "dst_url")
    )
    return (
        SaltedLookup(links, ["dst_url"])
        .join(links, broken_targets, "inner", spread_by="src_url")
        .groupBy("src_url", *broken_targets.columns)
        .agg(count("*").alias("occurrences"))
    )
