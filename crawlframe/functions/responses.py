"""Column expressions for HTTP status codes, content lengths and bodies."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from crawlframe.functions.columns import (
    ColumnOrName,
    as_column,
    typed_literal,
    fill_null,
)

BLOCKED_STATUSES = (403, 429)
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def is_success(status: ColumnOrName = "status_code", only_2xx: bool = False) -> Column:
    """Return whether the status is 200-399, or 404, which a retry would not change.

    A null status returns false rather than null. `only_2xx` restricts success to 200-299.
    """
    status = as_column(status)
    is_success_code = (
        status.between(200, 299)
        if only_2xx
        else status.between(200, 399) | (status == 404)
    )
    return status.isNotNull() & is_success_code


def is_blocked(status: ColumnOrName = "status_code") -> Column:
    """Return whether the site blocked or rate-limited the crawler; false for a null status."""
    status = as_column(status)
    return status.isNotNull() & status.isin(*BLOCKED_STATUSES)


def has_response() -> Column:
    """Return whether a row has a response."""
    return col("status_code").isNotNull()


def is_fetch() -> Column:
    """Return whether a logged request missed the cache and received an upstream response."""
    return ~col("cache_hit") & has_response()


def format_status(status: ColumnOrName = "status_code") -> Column:
    """Format the status code as a string, or 'none' if it is null."""
    return fill_null(as_column(status).cast("string"), "none")


def status_text(status: ColumnOrName = "status_code") -> Column:
    """Format the status code with its standard reason phrase, such as '200 OK'."""
    code = as_column(status).cast("string")
    phrases = typed_literal(
        {s.value: s.phrase for s in HTTPStatus}, "map<string,string>"
    )
    return when(code.isNotNull(), concat_ws(" ", code, try_element_at(phrases, code)))


def content_length_or_zero(length: ColumnOrName = "response_length") -> Column:
    """Return the declared content length, or 0 if it is unknown (null or negative)."""
    return greatest(as_column(length), lit(0))


def body_size(body: ColumnOrName) -> Column:
    """Return the body size in bytes, or 0 for a null body."""
    return fill_null(octet_length(body), 0).cast("long")


def body_digest(body: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of a binary body or UTF-8 string, treating null as empty."""
    return sha2(fill_null(as_column(body).cast("binary"), b""), 256)
