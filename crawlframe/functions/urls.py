"""URL parsing and relative URL resolution.

Spark's `parse_url` rejects many crawled URLs, such as those with spaces or with underscores in the
host, so these helpers use the permissive grammar of RFC 3986, appendix B.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from crawlframe.functions.columns import ColumnOrName, as_column, bind

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_AUTHORITY = rf"\A((?:{_SCHEME})?//)?(?:[^/?#]*@)?((\[[^\]/?#]*\]|[^:/?#]*)[^/?#]*)"
_ROOT_PATH_QUERY = rf"(?s)\A((?:{_SCHEME})?(?://[^/?]*)?)([^?]*)(.*)"


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host, without credentials, port or brackets."""
    return lower(btrim(regexp_extract(url, _AUTHORITY, 3), lit("[]")))


def host_and_port(url: ColumnOrName) -> Column:
    """Extract the host and optional port without normalizing them."""
    return regexp_extract(url, _AUTHORITY, 2)


def origin_of(url: ColumnOrName) -> Column:
    """Extract the scheme, host and optional port without normalizing them."""
    return concat(regexp_extract(url, _AUTHORITY, 1), host_and_port(url))


def relative_part(url: ColumnOrName) -> Column:
    """Extract the path, query and fragment."""
    return regexp_replace(url, _AUTHORITY, "")


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the fragment, starting at the first '#'."""
    return substring_index(url, "#", 1)


def request_target(url: ColumnOrName) -> Column:
    """Return the HTTP request target (path and query), using '/' for an empty path."""
    return regexp_replace(strip_fragment(url), _AUTHORITY + "/?", "/")


def path_of(url: ColumnOrName) -> Column:
    """Return the path of the HTTP request target."""
    return substring_index(request_target(url), "?", 1)


def is_http_url(url: ColumnOrName) -> Column:
    """Return whether the URL uses the http or https scheme."""
    return as_column(url).rlike(r"(?i)\Ahttps?://")


def resolve(base: ColumnOrName, reference: ColumnOrName) -> Column:
    """Resolve a reference against a base URL per RFC 3986, section 5.2, dropping the fragment."""
    base = strip_fragment(base)
    reference = strip_fragment(reference)
    base_without_query = substring_index(base, "?", 1)
    root = regexp_extract(base, _ROOT_PATH_QUERY, 1)
    prefix = (
        when(reference.rlike(rf"\A{_SCHEME}"), "")
        .when(reference.startswith("//"), regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(reference.startswith("/"), root)
        .when(base_without_query == root, concat(root, lit("/")))
        .otherwise(regexp_extract(base_without_query, r"(?s)\A.*/", 0))
    )
    return (
        when(reference == "", base)
        .when(reference.startswith("?"), concat(base_without_query, reference))
        .otherwise(bind(concat(prefix, reference), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    root, path, query = (
        regexp_extract(url, _ROOT_PATH_QUERY, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return when(
        url.contains("/."), concat(root, array_join(resolved_segments, "/"), query)
    ).otherwise(url)


def resolve_link(base: str, href: str) -> str | None:
    """Resolve a single link, as a pure-Python counterpart of `resolve` for parse callbacks.

    Return None for fragment-only links and non-HTTP(S) URLs.
    """
    base, href = base.partition("#")[0], href.strip(" \t\n\f\r")
    reference, (root, path, _) = (
        href.partition("#")[0],
        re.match(_ROOT_PATH_QUERY, base).groups(),
    )
    if reference[:1] in ("", "?"):
        url = root + path + reference if reference else base
    else:
        if re.match(_SCHEME, reference):
            prefix = ""
        elif reference.startswith("/"):
            prefix = root.partition("//")[0] if reference.startswith("//") else root
        else:
            prefix = root + path.rpartition("/")[0] + "/"
        root, path, query = re.match(_ROOT_PATH_QUERY, prefix + reference).groups()
        resolved_segments = []
        for segment in (path + "/" * path.endswith(("/.", "/.."))).split("/"):
            if segment == "..":
                del resolved_segments[max(len(resolved_segments) - 1, 1) :]
            elif segment != ".":
                resolved_segments.append(segment)
        url = root + "/".join(resolved_segments) + query
    return url if re.match("(?ai)https?://", url) and not href.startswith("#") else None
