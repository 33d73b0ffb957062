"""Validate captured requests, parse their options and compute their fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    when,
)

from crawlframe.functions import headers
from crawlframe.functions.columns import any_of, bind, fill_null
from crawlframe.functions.responses import body_digest
from crawlframe.functions.times import floor_div
from crawlframe.functions.urls import host_of
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.inputs import CORRUPT_RECORD_COLUMN

# Aliases accepted in the freshness header, mapped to their max age in seconds.
MAX_AGE_ALIASES = {"now": 0, "hour": 3_600, "day": 86_400, "week": 604_800}

# Control header values that parse as true. Any other value is false.
_TRUE_VALUES = ("1", "t", "T", "true", "True", "TRUE")

_VALIDATION_PATTERNS = {
    "method": r"[A-Za-z]+",
    "scheme": r"https?",
    "host": r"([A-Za-z0-9._-]+|\[[0-9A-Fa-f:]+\])(:[0-9]+)?",
    "target": r"/[^\x00-\x20\x7f]*",
}


def _scheme() -> Column:
    return when(col("tunnelled"), "https").otherwise(lower("scheme"))


def capture_time() -> Column:
    """Return the capture timestamp, rounded down to the microsecond."""
    return timestamp_micros(floor_div("ts_ns", 1000))


def validate_captures(captures: DataFrame) -> DataFrame:
    """Add `ts` and `reject_reason`, which names the first failed check and is null on valid rows."""
    corrupt_conditions = [col(name).isNull() for name in ("rid", "instance", "ts_ns")]
    if CORRUPT_RECORD_COLUMN in captures.columns:
        corrupt_conditions.append(col(CORRUPT_RECORD_COLUMN).isNotNull())
    reason = when(any_of(corrupt_conditions), "unreadable")
    for field, pattern in _VALIDATION_PATTERNS.items():
        value = _scheme() if field == "scheme" else col(field)
        reason = reason.when(~fill_null(value.rlike(rf"\A{pattern}\z"), False), field)
    return captures.withColumns({"ts": capture_time(), "reject_reason": reason})


def request_url() -> Column:
    """Build the absolute URL of a valid capture. Tunnelled requests always use https."""
    return concat(_scheme(), lit("://"), "host", "target")


def accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the valid captures as request rows."""
    return validated.filter(col("reject_reason").isNull()).select(
        "rid",
        "instance",
        "ts",
        "method",
        request_url().alias("url"),
        host_of("host").alias("host"),
        "headers",
        "body",
    )


def rejected_captures(validated: DataFrame) -> DataFrame:
    """Return the invalid captures with a `capture_id`: the rid, or a row checksum if it is null."""
    capture_id = coalesce("rid", body_digest(to_json(struct("*"))))
    return validated.filter(col("reject_reason").isNotNull()).withColumn(
        "capture_id", capture_id
    )


def _parse_max_age(value: Column) -> Column:
    seconds = when(value.rlike(r"\A[0-9]{1,9}\z"), value.cast("long"))
    for alias, max_age in MAX_AGE_ALIASES.items():
        seconds = seconds.when(value == alias, max_age)
    return seconds


def _parse_flag(value: Column) -> Column:
    return value.isin(*_TRUE_VALUES)


_OPTION_PARSERS = {
    "ua_type": lambda value: value,
    "session_id": lambda value: value,
    "sticky_ua": _parse_flag,
    "sticky_cookies": _parse_flag,
    "max_age_s": _parse_max_age,
    "serve_failures": _parse_flag,
}


def parse_options(
    requests: DataFrame, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add one column per option from the control headers, falling back to the defaults.

    A control header is applied and removed only if its first value is non-empty. A freshness
    value that is neither a known alias nor a number means no age limit.
    """
    names = {
        option: getattr(settings.headers, option).lower() for option in _OPTION_PARSERS
    }
    control_headers = F.filter(
        "headers", lambda header: lower(header["name"]).isin(*names.values())
    )

    def get_first_values(header_list: Column) -> Column:
        values = {
            option: headers.get_first_header(header_list, name)
            for option, name in names.items()
        }
        return struct(*(value.alias(option) for option, value in values.items()))

    raw_values = {option: col("_sent")[option] for option in names}
    options = {
        name: lit(getattr(settings.defaults, name))
        for name in ("force_ua", "use_proxy")
    }
    for option, parse in _OPTION_PARSERS.items():
        default = getattr(settings.defaults, option)
        options[option] = when(
            raw_values[option] != "", parse(raw_values[option])
        ).otherwise(default)

    def is_consumed(header: Column) -> Column:
        return fill_null(
            any_of((header == names[o]) & (raw_values[o] != "") for o in names), False
        )

    return (
        requests.withColumn("_sent", bind(control_headers, get_first_values))
        .withColumns(
            {**options, "headers": headers.drop_headers("headers", is_consumed)}
        )
        .drop("_sent")
    )


def fingerprint_headers() -> Column:
    """Return the headers included in the request fingerprint, one entry per lower-cased name.

    The user agent is included only if the proxy forwards it.
    """

    def is_ignored(name: Column) -> Column:
        return (name == "proxy-connection") | ((name == "user-agent") & col("force_ua"))

    return headers.joined(headers.drop_headers("headers", is_ignored))


def add_fingerprint(requests: DataFrame) -> DataFrame:
    """Add `gid`, the fingerprint used for cache lookups, to requests with parsed options.

    Session and freshness options are excluded, so sessions share cache entries.
    """
    header_text = array_join(
        sort_array(headers.format_header_lines(fingerprint_headers())), "\n"
    )
    parts = ["method", "url", "ua_type", body_digest(header_text), body_digest("body")]
    gid = concat_ws("-", "host", body_digest(concat_ws("\n", *parts)))
    return requests.withColumn("gid", gid)


def build_queued_requests(
    validated: DataFrame, settings: ProxySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build `queued_requests` rows by adding options and a fingerprint to the valid captures."""
    return add_fingerprint(parse_options(accepted_requests(validated), settings))
