"""Session cookie jars: one per session and exact host, with last-write-wins per cookie name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from crawlframe.functions import headers
from crawlframe.functions.columns import ColumnOrName, bind, fill_null
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.timeline import (
    Timeline,
    count_after,
    count_before,
    first_after,
)
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.operators.proxy.cache import with_responses
from crawlframe.sources.scratch import materialize

JAR_KEY = (*SESSION_KEY, "host")
WRITE_ORDER = (*REQUEST_ORDER, "pos")

_NAME_VALUE_PATTERN = r"\A([^;=]*)=([^;]*)"
_IMMEDIATE_EXPIRY_PATTERN = r"(?i); *max-age *= *(-[0-9]+|\+?0+) *(;|\z)"

# Requests are matched to cookies in buckets of 2**5 consecutive requests per jar.
_GROUP_BITS = 5


def has_session() -> Column:
    """Return whether a request has a non-empty session ID."""
    return col("session_id").isNotNull() & (col("session_id") != "")


def uses_jar() -> Column:
    """Return whether a request reads and writes its session's cookies."""
    return has_session() & col("sticky_cookies")


def set_cookies() -> Column:
    """Extract the Set-Cookie values of a row's response as the `set_cookies` column."""
    return headers.get_header_values("response_headers", "Set-Cookie").alias(
        "set_cookies"
    )


def with_set_cookies(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Deduplicate requests and add the Set-Cookie values of their responses as `set_cookies`."""
    return with_responses(requests, results, set_cookies()).select(
        *requests.columns, "set_cookies"
    )


def parse_write(text: Column) -> Column:
    """Parse a Set-Cookie value into a struct of `name`, `value` and a `deletes` flag."""
    return struct(
        trim(regexp_extract(text, _NAME_VALUE_PATTERN, 1)).alias("name"),
        trim(regexp_extract(text, _NAME_VALUE_PATTERN, 2)).alias("value"),
        text.rlike(_IMMEDIATE_EXPIRY_PATTERN).alias("deletes"),
    )


def _parse_set_cookies() -> Column:
    header_values = coalesce(when(uses_jar(), col("set_cookies")), array())
    return F.filter(
        transform(header_values, parse_write), lambda write: write["name"] != ""
    )


def cookie_writes(exchanges: DataFrame) -> DataFrame:
    """Return one row per well-formed Set-Cookie value received by a request with sticky cookies.

    `twins` is null here. It holds the extra values when a snapshot has duplicate cookie names.
    """
    exploded = posexplode(_parse_set_cookies()).alias("pos", "write")
    writes = exchanges.select(*JAR_KEY, *REQUEST_ORDER, exploded)
    extra_values = lit(None).cast("array<string>").alias("twins")
    return writes.select(*JAR_KEY, *WRITE_ORDER, "write.*", extra_values)


def latest_cookie_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per cookie, keeping tombstones so late data cannot undo a delete."""
    return get_latest_records(writes, [*JAR_KEY, "name"], WRITE_ORDER)


def live_cookies(writes: DataFrame) -> DataFrame:
    """Return the cookies that remain after applying all writes."""
    return latest_cookie_writes(writes).filter(~col("deletes"))


def with_active_cookies(
    requests: DataFrame,
    writes: DataFrame,
    jar_key: Sequence[str],
    cookie_key: Sequence[str],
) -> DataFrame:
    """Add to deduplicated requests the `cookies` set in their jar by strictly earlier requests.

    Requests are numbered within each jar, giving each write a span of requests it is visible to.
    Spans are then matched to requests in small buckets of consecutive numbers, so even a heavily
    skewed session is spread over many tasks and the cost stays proportional to the output size.
    """
    cookie = struct(
        *(name for name in writes.columns if name not in (*jar_key, *WRITE_ORDER))
    )
    events = requests.select(
        *jar_key, *REQUEST_ORDER, struct("*").alias("request")
    ).unionByName(
        writes.select(*jar_key, *WRITE_ORDER, *cookie_key, cookie.alias("cookie")), True
    )
    # A request has a null `pos`, so it sorts before the writes from its own response.
    is_request = col("pos").isNull()
    seq_num = col("number")
    jar_timeline = Timeline(events, jar_key, REQUEST_ORDER)
    numbered = jar_timeline.scan(
        events,
        then_by=["pos"],
        number=count_before(is_request),
        left=count_after(is_request),
    )
    cookie_timeline = Timeline(events, [*jar_key, *cookie_key], WRITE_ORDER)
    span_end = when(is_request, seq_num).otherwise(
        coalesce("replaced", seq_num + col("left")) - 1
    )
    spans = (
        cookie_timeline.scan(
            cookie_timeline.settled(numbered), replaced=first_after("number")
        )
        .select(
            *jar_key,
            "request",
            "cookie",
            seq_num.alias("first"),
            span_end.alias("last"),
        )
        .filter(~fill_null("cookie.deletes", False) & (col("first") <= col("last")))
    )
    if jar_timeline.slice_number is not None:
        spans = _split_spans(spans, 3 * _GROUP_BITS).repartition(*jar_key, "group")

    def contains_request(span: Column) -> Column:
        return col("first").between(span["first"], span["last"])

    is_write = col("request").isNull()
    return (
        _split_spans(spans, _GROUP_BITS)
        .groupBy(*jar_key, "group")
        .agg(
            collect_list(when(~is_write, struct("request", "first"))).alias("requests"),
            collect_list(when(is_write, struct("cookie", "first", "last"))).alias(
                "spans"
            ),
        )
        .select("spans", inline("requests"))
        .select(
            "request.*", F.filter("spans", contains_request)["cookie"].alias("cookies")
        )
    )


def _split_spans(spans: DataFrame, bits: int) -> DataFrame:
    """Split spans into one row per bucket (`group`) of 2**`bits` request numbers."""
    buckets = sequence(shiftright("first", bits), shiftright("last", bits))
    start = shiftleft("group", bits)
    return spans.withColumn("group", explode(buckets)).withColumns(
        {"first": greatest("first", start), "last": least("last", start + 2**bits - 1)}
    )


def sorted_jar(writes: ColumnOrName, *cookie_key: str) -> Column:
    """Convert an array of writes to sorted cookies with the `cookie_key` fields and one `value` each."""

    def expand_write(write: Column) -> Column:
        key_fields = [write[name].alias(name) for name in cookie_key]
        values = concat(array(write["value"]), coalesce(write["twins"], array()))
        return transform(
            values, lambda value: struct(*key_fields, value.alias("value"))
        )

    return sort_array(flatten(transform(writes, expand_write)))


def _with_cookies(
    requests: DataFrame, writes: DataFrame, jar_key: Sequence[str], *cookie_key: str
) -> DataFrame:
    projected = writes.select(
        *JAR_KEY, *WRITE_ORDER, "name", "value", "twins", "deletes"
    )
    enriched = with_active_cookies(requests, projected, jar_key, cookie_key)
    return enriched.withColumn("cookies", sorted_jar("cookies", *cookie_key))


def with_jars(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Add to deduplicated requests the sorted (name, value) `cookies` for their host."""
    return _with_cookies(requests, writes, JAR_KEY, "name")


def with_whole_jars(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Add to deduplicated requests the sorted (host, name, value) `cookies` of their session."""
    return _with_cookies(requests, writes, SESSION_KEY, "host", "name")


def cookies_for_host(session_cookies: ColumnOrName) -> Column:
    """Filter a session's cookies to those matching the request's `host`."""
    return F.filter(session_cookies, lambda cookie: cookie["host"] == col("host"))


def apply_response_cookies(session_cookies: ColumnOrName) -> Column:
    """Apply the writes from a request's response to its session's cookies and sort the result."""

    def apply_writes(writes: Column) -> Column:
        def is_final_upsert(write: Column, position: Column) -> Column:
            later_names = F.slice(writes["name"], position + 2, size(writes))
            return ~write["deletes"] & ~array_contains(later_names, write["name"])

        def is_unmodified(cookie: Column) -> Column:
            is_written = array_contains(writes["name"], cookie["name"])
            return (cookie["host"] != col("host")) | ~is_written

        def to_cookie(write: Column) -> Column:
            return struct(
                "host", write["name"].alias("name"), write["value"].alias("value")
            )

        upserts = transform(F.filter(writes, is_final_upsert), to_cookie)
        return sort_array(concat(F.filter(session_cookies, is_unmodified), upserts))

    return bind(_parse_set_cookies(), apply_writes)


def cookie_lines(session_cookies: ColumnOrName) -> Column:
    """Format a session's cookies as sorted 'host name=value' lines."""

    def format_line(cookie: Column) -> Column:
        return concat(
            cookie["host"], lit(" "), cookie["name"], lit("="), cookie["value"]
        )

    return array_join(sort_array(transform(session_cookies, format_line)), "\n")


def cookie_header(cookies: ColumnOrName) -> Column:
    """Format cookies as a Cookie header value, or '' if there are none."""
    pairs = transform(
        cookies, lambda cookie: concat_ws("=", cookie["name"], cookie["value"])
    )
    return concat_ws("; ", pairs)


def _jar_exchanges(requests: DataFrame, results: DataFrame) -> DataFrame:
    jar_requests = requests.filter(uses_jar()).select(
        *JAR_KEY, *REQUEST_ORDER, "sticky_cookies"
    )
    return with_set_cookies(jar_requests, results)


def final_jars(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return each session's final cookies, each with the rid whose response set it."""
    return live_cookies(cookie_writes(_jar_exchanges(requests, results))).select(
        *JAR_KEY,
        col("name").alias("cookie_name"),
        col("value").alias("cookie_value"),
        col("rid").alias("set_by_rid"),
    )


def attach_cookies(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the outbound Cookie header and cookie count for each request."""
    exchanges = materialize(_jar_exchanges(requests, results))
    jar_requests = with_jars(
        exchanges.select(*JAR_KEY, *REQUEST_ORDER), cookie_writes(exchanges)
    )
    other_requests = requests.filter(~uses_jar()).select("rid").distinct()
    return jar_requests.unionByName(other_requests, allowMissingColumns=True).select(
        "rid",
        cookie_header("cookies").alias("cookie"),
        fill_null(array_size("cookies"), 0).alias("cookie_count"),
    )
