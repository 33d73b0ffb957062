"""Reconstruct logged attempts so that they can be replayed exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, when

from crawlframe.functions import headers, strict_json
from crawlframe.functions.columns import fill_null
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, last_before
from crawlframe.operators.proxy.cookies import (
    cookie_header,
    cookies_for_host,
    has_session,
)
from crawlframe.operators.proxy.sessions import snapshot_fields
from crawlframe.sources.pruning import prune_files_by_keys, lookup_rows
from crawlframe.sources.scratch import materialize

_ROW_KEY = ["instance", "rid"]


def _boolean_option(path: str) -> Column:
    return fill_null(strict_json.boolean_at("options", path), False)


def _string_option(path: str) -> Column:
    return fill_null(strict_json.text_at("options", path), "")


def _list_option(path: str) -> Column:
    return array_join(strict_json.texts_at("options", path), ",")


# Maps each option to its JSON field in the log and its parser.
OPTIONS = {
    "force_ua": ("ForceUA", _boolean_option),
    "ua_type": ("UaType", _string_option),
    "use_proxy": ("UseProxy", _boolean_option),
    "sticky_cookies": ("StickyCookies", _boolean_option),
    "sticky_ua": ("StickyUA", _boolean_option),
    "ignore_interceptions": ("IgnoreInterceptions", _list_option),
    "ignore_all_interceptions": ("IgnoreAllInterceptions", _boolean_option),
    "cache_freshness": ("CacheFreshness", _string_option),
    "cache_serve_failures": ("CacheServeFailures", _boolean_option),
}


def rebuild_attempts(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Rebuild the request for each (instance, rid): headers, body, options, identity and cookie.

    A snapshot holds the session state after its attempt, so cookies come from the previous one.
    """
    log_rows = lookup_rows(log.drop("response_body"), keys.select(_ROW_KEY))
    parsed = strict_json.with_parsed_json(
        log_rows, options="options_json", session="session_json"
    )
    attempts = parsed.select(
        *SESSION_KEY,
        "rid",
        "host",
        "method",
        "url",
        headers.from_json("request_headers").alias("headers"),
        col("request_body").alias("body"),
        *(
            parser(f"$.{field}").alias(name)
            for name, (field, parser) in OPTIONS.items()
        ),
        *snapshot_fields("session"),
    )
    attempts = materialize(attempts.drop("cookies"))
    prior_cookies = _cookies_before(
        attempts.filter(has_session() & col("sticky_cookies")), log
    )
    rebuilt = attempts.join(prior_cookies, "rid", "left")
    return rebuilt.withColumn(
        "cookie", cookie_header(cookies_for_host("cookies"))
    ).drop("cookies")


def _cookies_before(attempts: DataFrame, log: DataFrame) -> DataFrame:
    """For each rid, return the `cookies` from its session's latest valid preceding snapshot."""
    sessions = attempts.select(*SESSION_KEY)
    log = prune_files_by_keys(log, sessions)
    session_rows = SaltedLookup(log, SESSION_KEY).join(log, sessions.distinct(), "semi")
    snapshots = strict_json.with_parsed_json(
        session_rows, session="session_json"
    ).select(*SESSION_KEY, *REQUEST_ORDER, *snapshot_fields("session"))
    # Run the window over ids only, then look up cookies for the few snapshots that are needed.
    valid_rid = when(isnotnull("created_at"), col("rid")).alias("readable")
    snapshot_ids = materialize(
        snapshots.select(*SESSION_KEY, *REQUEST_ORDER, valid_rid)
    )
    previous_ids = Timeline(snapshot_ids, SESSION_KEY, REQUEST_ORDER).scan(
        snapshot_ids, distinct=True, source_rid=last_before("readable")
    )
    rid_map = previous_ids.join(attempts, "rid", "semi").select(
        "rid", "instance", "source_rid"
    )
    rid_map = materialize(rid_map.dropna())
    source_keys = rid_map.select("instance", col("source_rid").alias("rid"))
    sources = lookup_rows(log, source_keys).select(
        col("rid").alias("source_rid"), "session_json"
    )
    cookie_jars = strict_json.with_parsed_json(sources, session="session_json")
    cookie_jars = cookie_jars.select("source_rid", *snapshot_fields("session"))
    return (
        SaltedLookup(rid_map, ["source_rid"])
        .join(rid_map, cookie_jars, "inner")
        .select("rid", "cookies")
    )
