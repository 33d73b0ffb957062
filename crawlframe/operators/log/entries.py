"""Build log rows from resolved requests, and backfill late-arriving responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from crawlframe.functions import headers
from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import has_response, status_text
from crawlframe.keys import RESULT_ORDER
from crawlframe.operators.core.versions import get_earliest_records
from crawlframe.operators.proxy.cache import CONTENT_COLUMNS, first_responses
from crawlframe.operators.proxy.captures import MAX_AGE_ALIASES
from crawlframe.operators.proxy.identity import choose_user_agent
from crawlframe.operators.proxy.outbound import outbound_headers
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import Identities
from crawlframe.sources.inputs import SCHEMAS


def _options_json() -> Column:
    freshness = when(col("max_age_s").isNull(), "any")
    for alias, max_age in MAX_AGE_ALIASES.items():
        freshness = freshness.when(col("max_age_s") == max_age, alias)
    options = struct(
        col("force_ua").alias("ForceUA"),
        col("ua_type").alias("UaType"),
        col("use_proxy").alias("UseProxy"),
        fill_null("session_id", "").alias("SessionID"),
        col("sticky_cookies").alias("StickyCookies"),
        col("sticky_ua").alias("StickyUA"),
        array().cast("array<string>").alias("IgnoreInterceptions"),
        lit(False).alias("IgnoreAllInterceptions"),
        freshness.otherwise(col("max_age_s").cast("string")).alias("CacheFreshness"),
        col("serve_failures").alias("CacheServeFailures"),
    )
    return to_json(options)


def _logged_response() -> dict[str, Column]:
    return {
        "status": coalesce("status", status_text()),
        "response_headers": when(has_response(), headers.to_json("response_headers")),
    }


def build_log_entries(
    resolved_requests: DataFrame,
    snapshots: DataFrame | None,
    identities: Identities,
    settings: ProxySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build log rows from requests with their outcome and content, excluding intercepted requests.

    A cache miss is logged as it was sent, with its `session_snapshots` row if it has one. A cache
    hit is never sent upstream, so it is assigned neither a user agent nor a session.
    """
    null_string = lit(None).cast("string")
    rows = resolved_requests.filter(col("outcome") != "intercepted")
    session_columns = ("user_agent", "cookie", "session_json")
    if snapshots is None:
        rows = rows.withColumns(dict.fromkeys(session_columns, null_string))
    else:
        rows = rows.join(snapshots.select("rid", *session_columns), "rid", "left")
    is_hit = col("outcome") == "hit"
    user_agent = coalesce(
        "user_agent", choose_user_agent(identities.agents, settings.seed)
    )
    sent_headers = outbound_headers(
        settings, when(col("force_ua") & ~is_hit, user_agent), col("cookie")
    )
    columns = {
        "cache_hit": is_hit,
        "request_headers": headers.to_json(sent_headers),
        "request_body": col("body"),
        "options_json": _options_json(),
        **_logged_response(),
    }
    return rows.withColumns(columns).select(
        StructType.fromDDL(SCHEMAS["request_log"]).names
    )


def _backfill_pending_rows(log: DataFrame, results: DataFrame) -> DataFrame:
    """Deduplicate log rows that have no response and backfill any responses received since."""
    columns = ("status_code", *CONTENT_COLUMNS)
    pending = log.filter(~has_response())
    responses = first_responses(results, *CONTENT_COLUMNS).withColumns(
        _logged_response()
    )
    # With few pending rows, the semi join lets Spark filter responses before shuffling any bodies.
    matched_responses = responses.join(pending.select("rid"), "rid", "semi")
    joined = pending.dropDuplicates(["rid"]).join(
        matched_responses.select("rid", struct(*columns).alias("response")),
        "rid",
        "left",
    )
    response = coalesce("response", struct(*columns))
    return joined.withColumns({name: response[name] for name in columns}).select(
        log.columns
    )


def completed_rows(log: DataFrame, results: DataFrame) -> DataFrame:
    """Return the pending log rows whose response has since arrived, with it backfilled."""
    return _backfill_pending_rows(log, results).filter(has_response())


def with_completions(log: DataFrame, results: DataFrame) -> DataFrame:
    """Return the log with pending rows replaced by their `completed_rows` where available."""
    return log.filter(has_response()).union(_backfill_pending_rows(log, results))


def completion_report(log: DataFrame, results: DataFrame) -> DataFrame:
    """Report whether each log row is unchanged ('kept'), backfilled ('attached') or incomplete.

    A row still without a response is 'error' if its fetch was reported as failed, else 'pending'.
    """
    metadata = results.select("rid", *RESULT_ORDER, "status_code", "response_length")
    preferred_results = get_earliest_records(
        metadata.withColumn("failed", ~has_response()),
        ["rid"],
        ["failed", *RESULT_ORDER],
    )
    rows = log.select("rid", "instance", "status_code", "response_length")
    state = (
        when(has_response(), "attached")
        .when(col("failed"), "error")
        .otherwise("pending")
    )
    pending = (
        rows.filter(~has_response()).select("rid", "instance").dropDuplicates(["rid"])
    )
    backfill_states = pending.join(preferred_results, "rid", "left").select(
        "rid",
        "instance",
        state.alias("state"),
        "status_code",
        when(has_response(), col("response_length")).alias("response_length"),
        when(has_response(), col("result_id")).alias("result_id"),
    )
    unchanged = rows.filter(has_response()).distinct().withColumn("state", lit("kept"))
    return backfill_states.unionByName(unchanged, allowMissingColumns=True)
