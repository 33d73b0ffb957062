"""Session cookies with browser semantics (RFC 6265): domain, path, expiry and the Secure flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_position,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    when,
    zip_with,
)

from crawlframe.functions import urls
from crawlframe.functions.columns import bind, null_if_empty, fill_null
from crawlframe.functions.times import SECOND_US
from crawlframe.keys import REQUEST_ORDER, SESSION_KEY
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, last_before
from crawlframe.operators.proxy import cookies
from crawlframe.operators.proxy.cache import MAX_TIMESTAMP_US
from crawlframe.sources.scratch import materialize

_SITE_JAR_KEY = (*SESSION_KEY, "site")
_COOKIE_KEY = ("domain", "path", "name")

# About 30,000 years: outlasts any request without overflowing a microsecond timestamp.
_MAX_COOKIE_AGE_S = 1e12

# Token delimiters and component patterns for parsing cookie dates.
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE_DELIMITERS = r"[\x09\x20-\x2F\x3B-\x40\x5B-\x60\x7B-\x7E]+"
_DATE_PARTS = {
    "time": r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?![0-9])",
    "day": r"[0-9]{1,2}(?![0-9])",
    "month": f"(?i:{'|'.join(_MONTHS)})",
    "year": r"[0-9]{2,4}(?![0-9])",
}


def resolve_sites(hosts: DataFrame, suffix_lines: DataFrame | None) -> DataFrame:
    """Return each distinct `host` with its `site` and whether it is a public suffix (`is_public`).

    A site is the registrable domain (eTLD+1), based on the Public Suffix List lines in the `entry`
    column of `suffix_lines`. Without a list, no domain is known to have a single owner, so all are
    treated as public suffixes.
    """
    host = col("host")
    if suffix_lines is None:
        return hosts.withColumns({"site": host, "is_public": lit(True)})
    rule = lower(regexp_extract("entry", r"\A\S*", 0))
    rules = suffix_lines.filter((rule != "") & ~rule.startswith("//")).select(
        rule.startswith("!").alias("excepts"),
        _reversed_labels(ltrim(rule, lit("!"))).alias("rule"),
        regexp_replace(rule, r"\A!?(.*\*\.?)?", "").alias("tail"),
    )

    def label_matches(rule_label: Column, host_label: Column) -> Column:
        return rule_label.isNull() | (
            host_label.isNotNull() & rule_label.isin("*", host_label)
        )

    # Join on the labels after each rule's last wildcard, then check the full rule.
    suffixes = hosts.withColumn("tail", explode(_domain_suffixes(host, shortest=0)))
    rule_matches = forall(
        zip_with("rule", _reversed_labels(host), label_matches), lambda x: x
    )
    rule_length = when(rule_matches, size("rule"))
    suffix_length = coalesce(
        F.max(when(col("excepts"), rule_length - 1)), F.max(rule_length), lit(1)
    )
    site = when(_is_ip_address(host), host).otherwise(
        _last_labels(host, suffix_length + 1)
    )
    is_public = suffix_length >= size(_reversed_labels(host))
    candidate_rules = SaltedLookup(suffixes, ["tail"]).join(
        suffixes, rules, spread_by="host"
    )
    return candidate_rules.groupBy("host").agg(
        site.alias("site"), is_public.alias("is_public")
    )


def _resolve_cookie_domains(
    hosts: DataFrame, suffix_lines: DataFrame | None
) -> DataFrame:
    """Return each distinct host's non-public suffixes as `domains` and the shortest as `site`.

    Two hosts can share a cookie only if they have the same site.
    """
    suffixes = hosts.select(
        col("host").alias("of"), explode(_domain_suffixes("host")).alias("host")
    )
    sites = resolve_sites(suffixes.select("host").distinct(), suffix_lines)
    non_public_domain = when(~col("is_public"), col("host"))
    shortest_domain = coalesce(min_by("host", length(non_public_domain)), "of")
    return (
        SaltedLookup(suffixes, ["host"])
        .join(suffixes, sites, spread_by="of")
        .groupBy("of")
        .agg(
            collect_list(non_public_domain).alias("domains"),
            shortest_domain.alias("site"),
        )
        .withColumnRenamed("of", "host")
    )


def _reversed_labels(domain: Column | str) -> Column:
    return reverse(split(domain, r"\."))


def _last_labels(domain: Column | str, count: Column) -> Column:
    return call_function("substring_index", domain, lit("."), -count)


def _domain_suffixes(domain: Column | str, shortest: int = 1) -> Column:
    label_counts = sequence(lit(shortest), size(_reversed_labels(domain)))
    return transform(label_counts, lambda count: _last_labels(domain, count))


def _is_ip_address(host: Column) -> Column:
    return host.rlike(r":|\A[0-9.]+\z")


def _domain_matches(host: Column, domain: Column) -> Column:
    return (host == domain) | (
        host.endswith(concat(lit("."), domain)) & ~_is_ip_address(host)
    )


def _attributes(name: str) -> Column:
    """Extract an attribute's trimmed values from the Set-Cookie header in the `text` column.

    An attribute that appears without a value yields ''.
    """
    pattern = rf"(?i);[ \t]*{name}[ \t]*(?:=([^;]*))?(?=;|\z)"
    return transform(
        regexp_extract_all("text", lit(pattern)), lambda value: _trim_whitespace(value)
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t"))


def _last_non_null(values: Column) -> Column:
    return try_element_at(array_compact(values), lit(-1))


def _parse_cookie_date(text: Column) -> Column:
    """Parse a cookie date in any common format to epoch microseconds, or null if invalid.

    Each token fills the first unset date component whose pattern it matches.
    """

    def consume_token(parts: Column, token: Column) -> Column:
        updated = parts
        for name, pattern in reversed(_DATE_PARTS.items()):
            value = regexp_substr(token, lit(rf"\A{pattern}"))
            should_set = parts[name].isNull() & value.isNotNull()
            updated = when(should_set, parts.withField(name, value)).otherwise(updated)
        return updated

    def to_epoch_micros(parts: Column) -> Column:
        year = parts["year"].cast("int")
        day = parts["day"].cast("int")
        year = year + when(year < 70, 2000).when(year < 100, 1900).otherwise(0)
        month = array_position(lit(list(_MONTHS)), lower(parts["month"])).cast("int")
        time_parts = [get(split(parts["time"], ":"), i).cast("int") for i in range(3)]
        timestamp = try_make_timestamp(year, month, day, *time_parts, lit("UTC"))
        return when((year > 1600) & (time_parts[2] < 60), unix_micros(timestamp))

    empty_parts = struct(
        *(lit(None).cast("string").alias(name) for name in _DATE_PARTS)
    )
    return aggregate(
        split(text, _DATE_DELIMITERS), empty_parts, consume_token, to_epoch_micros
    )


def _expiry() -> Column:
    """Return the expiry of the cookie in `text` in epoch microseconds. Max-Age overrides Expires."""

    def max_age_to_expiry(seconds: Column) -> Column:
        max_age = greatest(
            least(seconds.cast("double"), lit(_MAX_COOKIE_AGE_S)), lit(0)
        )
        expires_at = unix_micros("ts") + max_age.cast("long") * SECOND_US
        return when(seconds.rlike(r"\A-?[0-9]+\z"), expires_at)

    return coalesce(
        _last_non_null(transform(_attributes("max-age"), max_age_to_expiry)),
        _last_non_null(transform(_attributes("expires"), _parse_cookie_date)),
        lit(MAX_TIMESTAMP_US),
    )


def _scoped_writes(exchanges: DataFrame) -> DataFrame:
    """Return the cookies a browser would accept from each response, with their scope and expiry."""
    host = col("host")
    requested_domain = col("asked")
    cookie_pair = substring_index("text", ";", 1)
    domain_attr = _last_non_null(
        transform(_attributes("domain"), lambda value: null_if_empty(value))
    )
    is_domain_cookie = fill_null(
        array_contains("domains", requested_domain)
        & _domain_matches(host, requested_domain),
        False,
    )
    default_path = fill_null(
        null_if_empty(regexp_replace("request_path", r"/[^/]*\z", "")), "/"
    )
    path = bind(
        _last_non_null(_attributes("path")),
        lambda attr: when(attr.startswith("/"), attr),
    )
    name, value = (_trim_whitespace(get(split(cookie_pair, "=", 2), i)) for i in (0, 1))
    return (
        exchanges.select("*", posexplode("set_cookies").alias("pos", "text"))
        .withColumn(
            "asked", null_if_empty(lower(regexp_replace(domain_attr, r"\A\.", "")))
        )
        .filter(
            (name != "")
            & value.isNotNull()
            & (
                requested_domain.isNull()
                | (requested_domain == host)
                | is_domain_cookie
            )
        )
        .select(
            *_SITE_JAR_KEY,
            *cookies.WRITE_ORDER,
            name.alias("name"),
            value.alias("value"),
            coalesce(requested_domain, host).alias("domain"),
            (~is_domain_cookie).alias("host_only"),
            coalesce(path, default_path).alias("path"),
            (size(_attributes("secure")) > 0).alias("secure"),
            _expiry().alias("ends"),
        )
        .withColumn("deletes", col("ends") <= unix_micros("ts"))
    )


def _with_creation(writes: DataFrame) -> DataFrame:
    """Add a `created` column identifying the write that created each cookie.

    A write that overwrites an unexpired cookie inherits its `created` value.
    """
    history = Timeline(writes, [*_SITE_JAR_KEY, *_COOKIE_KEY], cookies.WRITE_ORDER)
    is_overwrite = fill_null(col("old_ends") > unix_micros("ts"), False)
    rows = history.scan(writes, old_ends=last_before("ends"))
    rows = rows.withColumn("created", when(~is_overwrite, struct(*cookies.WRITE_ORDER)))
    rows = history.scan(history.settled(rows), inherited=last_before("created"))
    return rows.select(
        *writes.columns, coalesce("created", "inherited").alias("created")
    )


def _should_send_cookie(cookie: Column) -> Column:
    host, path = col("host"), col("request_path")
    host_only_match = when(cookie["host_only"], host == cookie["domain"])
    is_subpath = path.startswith(regexp_replace(cookie["path"], r"(?<!/)\z", "/"))
    return (
        host_only_match.otherwise(_domain_matches(host, cookie["domain"]))
        & ((path == cookie["path"]) | is_subpath)
        & (col("encrypted") | ~cookie["secure"])
        & (unix_micros("ts") < cookie["ends"])
    )


def attach_browser_cookies(
    requests: DataFrame, results: DataFrame, suffix_lines: DataFrame | None
) -> DataFrame:
    """Build the Cookie header a browser would send for each request that uses sticky cookies.

    Cookies are sorted by longest path, then earliest creation. See `resolve_sites` for
    `suffix_lines`.
    """
    jar_requests = requests.filter(cookies.uses_jar()).select(
        *SESSION_KEY,
        *REQUEST_ORDER,
        "host",
        urls.path_of("url").alias("request_path"),
        col("url").ilike("https:%").alias("encrypted"),
    )
    domains = _resolve_cookie_domains(
        jar_requests.select("host").distinct(), suffix_lines
    )
    jar_requests = SaltedLookup(jar_requests, ["host"]).join(jar_requests, domains)
    exchanges = materialize(cookies.with_set_cookies(jar_requests, results))
    writes = materialize(_with_creation(materialize(_scoped_writes(exchanges))))
    jar_reads = exchanges.drop("set_cookies", "domains")
    requests_with_cookies = cookies.with_active_cookies(
        jar_reads, writes, _SITE_JAR_KEY, _COOKIE_KEY
    )

    def to_sortable_struct(cookie: Column) -> Column:
        fields = (cookie[field].alias(field) for field in ("created", "name", "value"))
        return struct(-length(cookie["path"]), *fields)

    cookies_to_send = sort_array(
        transform(F.filter("cookies", _should_send_cookie), to_sortable_struct)
    )
    return requests_with_cookies.withColumn("cookies", cookies_to_send).select(
        "rid",
        *_SITE_JAR_KEY,
        cookies.cookie_header("cookies").alias("cookie"),
        fill_null(array_size("cookies"), 0).alias("cookie_count"),
    )


def browser_cookie_headers(
    requests: DataFrame, results: DataFrame, suffix_lines: DataFrame | None
) -> DataFrame:
    """Return `cookie` and `cookie_count` for every request, or '' and 0 if it uses no cookie jar."""
    jar_headers = attach_browser_cookies(requests, results, suffix_lines)
    empty_headers = (
        requests.filter(~cookies.uses_jar()).select("rid", lit(""), lit(0)).distinct()
    )
    return jar_headers.select("rid", "cookie", "cookie_count").union(empty_headers)
