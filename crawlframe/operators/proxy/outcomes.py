"""Resolve each request's outcome: stub response, cache hit, fetch or no response.

Outcome rows contain `outcome`, `status_code` and the response source: `rule_no` for a stub,
otherwise `source_rid`, which references a cache version if `from_cache` and a fetch result if not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, struct, when

from crawlframe.functions import headers
from crawlframe.functions.columns import typed_literal, sum_if
from crawlframe.functions.responses import content_length_or_zero
from crawlframe.keys import CACHE_KEY, REQUEST_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import (
    Timeline,
    count_after,
    count_before,
    min_before,
)
from crawlframe.operators.proxy import cache
from crawlframe.operators.proxy.live_cache import simulate_cache
from crawlframe.operators.proxy.rules import get_rule_field, with_first_matching_rule
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import Rule

_MISS_VERDICTS = ("forced", "absent", "stale", "failure")


def _select_with_rule(
    requests: DataFrame, rules: Sequence[Rule], *extra_cols: str
) -> DataFrame:
    return with_first_matching_rule(requests, rules, *cache.LOOKUP_COLUMNS, *extra_cols)


def _with_response(
    requests: DataFrame, results: DataFrame, stored_at_col: str
) -> DataFrame:
    joined = cache.with_responses(requests, results)
    return joined.select(
        *requests.columns, cache.as_entry(stored_at_col).alias("response")
    )


def _is_miss() -> Column:
    return col("rule_no").isNull() & (col("verdict") != "hit")


def resume_report(
    requests: DataFrame, rules: Sequence[Rule], versions: DataFrame
) -> DataFrame:
    """Count intercepted requests, cache misses, cache hits and bytes saved per host."""
    looked_up = cache.look_up(
        _select_with_rule(requests, rules, "host"), versions, "response_length"
    )
    verdict = when(col("rule_no").isNull(), col("verdict"))
    return looked_up.groupBy("host").agg(
        count("*").alias("total"),
        count("rule_no").alias("intercepted"),
        *(count_if(verdict == name).alias(name) for name in _MISS_VERDICTS),
        count_if(verdict == "hit").alias("hits"),
        sum_if(verdict == "hit", content_length_or_zero("entry.response_length")).alias(
            "bytes_saved"
        ),
    )


def resume_plan(
    requests: DataFrame, rules: Sequence[Rule], versions: DataFrame
) -> DataFrame:
    """Return the requests to fetch on restart: the first miss per key and all forced misses.

    Other misses reuse the first miss's response and are counted in its `folded` column.
    """
    misses = cache.look_up(
        _select_with_rule(requests, rules, "method", "url"), versions
    ).filter(_is_miss())
    is_forced = col("verdict") == "forced"
    is_first = col("earlier") == 0
    return (
        Timeline(requests, CACHE_KEY, REQUEST_ORDER)
        .scan(misses, earlier=count_before(), foldable=count_after(~is_forced))
        .filter(is_first | is_forced)
        .select(
            "rid",
            *CACHE_KEY,
            "method",
            "url",
            col("verdict").alias("reason"),
            when(is_first, col("foldable")).otherwise(0).alias("folded"),
        )
    )


def _build_outcomes(
    df: DataFrame,
    rules: Sequence[Rule],
    hit_entry: Column,
    fetched_entry: Column,
    from_cache: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Build outcome rows from each request's `hit_entry` and `fetched_entry`, both nullable."""
    is_intercepted = col("rule_no").isNotNull()
    outcome = (
        when(is_intercepted, "intercepted")
        .when(hit_entry.isNotNull(), "hit")
        .when(fetched_entry.isNotNull(), "fetched")
        .otherwise("no_response")
    )
    source = when(~is_intercepted, coalesce(hit_entry, fetched_entry))
    return df.select(
        "rid",
        *CACHE_KEY,
        outcome.alias("outcome"),
        coalesce(get_rule_field(rules, "status_code"), source["status_code"]).alias(
            "status_code"
        ),
        source["rid"].alias("source_rid"),
        from_cache.alias("from_cache"),
        "rule_no",
        *extra_cols,
    )


def replay(
    requests: DataFrame, rules: Sequence[Rule], versions: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the outcome of each request after the `resume_plan` has been fetched.

    The stored cache is not updated. A deduplicated request is a hit if the response to its key's
    first miss passes its own cache check; otherwise it has no response and belongs in the next
    plan. `planned` flags the requests in the current plan.
    """
    exchanges = _with_response(
        _select_with_rule(requests, rules), results, "response_ts"
    )
    looked_up = SaltedLookup(requests, CACHE_KEY).join(
        exchanges, cache.current_entries(versions)
    )
    timeline = Timeline(requests, CACHE_KEY, REQUEST_ORDER)
    with_verdict = timeline.settled(looked_up.withColumn("verdict", cache.verdict()))
    miss = when(_is_miss(), struct(*REQUEST_ORDER, "response"))
    df = timeline.scan(with_verdict, first=min_before(miss))
    is_stored_hit = col("verdict") == "hit"
    is_dedup_hit = cache.verdict("first.response") == "hit"
    hit_entry = when(is_stored_hit, col("entry")).when(
        is_dedup_hit, col("first.response")
    )
    is_planned = _is_miss() & (col("first").isNull() | (col("verdict") == "forced"))
    fetched_entry = when(is_planned, col("response"))
    return _build_outcomes(
        df, rules, hit_entry, fetched_entry, is_stored_hit, is_planned.alias("planned")
    )


def apply_read_through_cache(
    requests: DataFrame,
    results: DataFrame,
    initial_entries: DataFrame | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Simulate a read-through cache, returning each distinct request's `entry` and `verdict`.

    The cache is seeded with `initial_entries`, which are preserved as `first_entry`. Intercepted
    requests do not write to the cache.
    """
    df = _with_response(_select_with_rule(requests, rules), results, "ts")
    df = df.withColumn("response", when(col("rule_no").isNull(), col("response")))
    if initial_entries is not None:
        df = SaltedLookup(requests, CACHE_KEY).join(df, initial_entries)
        df = df.withColumn("first_entry", col("entry"))
    return simulate_cache(Timeline(requests, CACHE_KEY, REQUEST_ORDER), df)


def serve_in_order(
    requests: DataFrame,
    rules: Sequence[Rule],
    initial_entries: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Return the outcome of each request, caching fetched responses for later requests."""
    df = apply_read_through_cache(requests, results, initial_entries, rules)
    is_hit = col("verdict") == "hit"
    from_cache = is_hit & col("entry").eqNullSafe(col("first_entry"))
    return _build_outcomes(
        df, rules, when(is_hit, col("entry")), col("response"), from_cache
    )


def mark_fresh_duplicates(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Flag archived requests that would have been cache hits on the last retained response."""
    is_hit = col("verdict") == "hit"
    served_by = when(is_hit, col("entry.rid"))
    return apply_read_through_cache(requests, results).select(
        "rid", *CACHE_KEY, (~is_hit).alias("kept"), served_by.alias("served_by_rid")
    )


def attach_content(
    outcomes: DataFrame, rules: Sequence[Rule], versions: DataFrame, results: DataFrame
) -> DataFrame:
    """Add the response headers, length and body to materialized outcome rows."""

    def select_referenced(responses: DataFrame, from_cache: bool) -> DataFrame:
        # When few responses are referenced, Spark applies the semi join before shuffling bodies.
        sources = outcomes.filter(col("from_cache") == from_cache)
        rids = sources.select(col("source_rid").alias("rid")).distinct()
        return responses.join(rids, "rid", "semi").select(
            col("rid").alias("source_rid"),
            lit(from_cache).alias("from_cache"),
            *cache.CONTENT_COLUMNS,
        )

    cached = select_referenced(versions.dropDuplicates(["rid"]), True)
    fetched = select_referenced(
        cache.first_responses(results, *cache.CONTENT_COLUMNS), False
    )
    lookup = SaltedLookup(outcomes, ["source_rid", "from_cache"])
    joined = lookup.join(outcomes, cached.unionByName(fetched))
    is_intercepted = col("rule_no").isNotNull()
    return joined.withColumns(
        {
            name: when(is_intercepted, value).otherwise(col(name))
            for name, value in _stub_content(rules).items()
        }
    )


def with_requests(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Join outcome rows to their requests on `rid`, keeping all request columns."""
    return requests.dropDuplicates(["rid"]).join(outcomes.drop(*CACHE_KEY), "rid")


def _stub_content(rules: Sequence[Rule]) -> dict[str, Column]:
    lengths = typed_literal(
        [len(rule.response_body or b"") for rule in rules], "array<bigint>"
    )
    return {
        "response_headers": get_rule_field(rules, "response_headers"),
        "response_length": get(lengths, "rule_no"),
        "response_body": get_rule_field(rules, "response_body"),
    }


def intercept(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the distinct requests that match a rule, with the rule's name and stub response."""
    matched = with_first_matching_rule(requests, rules, "rid", *CACHE_KEY)
    rule_cols = {
        name: get_rule_field(rules, name)
        for name in ("priority", "rule_name", "status_code")
    }
    return (
        matched.filter(col("rule_no").isNotNull())
        .distinct()
        .withColumns({**rule_cols, **_stub_content(rules)})
        .drop("rule_no")
    )


def as_replies(
    responses: DataFrame, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `reply_headers`: the response headers plus the gid a scraper uses for later lookups."""
    headers_with_gid = headers.with_header(
        "response_headers", settings.headers.gid, col("gid")
    )
    has_reply = col("status_code").isNotNull()
    return responses.withColumn("reply_headers", when(has_reply, headers_with_gid))
