"""HTTP headers as (name, value) arrays in wire order. Names are case-insensitive and may repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    initcap,
    lit,
    lower,
    map_from_entries,
    split,
    struct,
    substring_index,
    transform,
    trim,
)

from crawlframe.functions import strict_json
from crawlframe.functions.columns import ColumnOrName, bind, fill_null

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"


def _header_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def normalize_headers(
    headers: ColumnOrName,
    normalize_name: Callable[[Column], Column] = lambda name: name,
) -> Column:
    """Drop unnamed headers, apply `normalize_name`, and default null arrays and values to empty."""
    named = F.filter(headers, lambda header: header["name"] != "")
    normalized = transform(
        named,
        lambda h: _header_struct(normalize_name(h["name"]), fill_null(h["value"], "")),
    )
    return coalesce(normalized, array().cast(HEADERS_SCHEMA))


def get_header_values(headers: ColumnOrName, name: str) -> Column:
    """Return all values of a header in their original order."""
    return normalize_headers(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower())
    )["value"]


def get_first_header(headers: ColumnOrName, name: str) -> Column:
    """Return the first value of a header, or null if it is absent."""
    return get(get_header_values(headers, name), 0)


def drop_headers(
    headers: ColumnOrName, should_drop: Callable[[Column], Column]
) -> Column:
    """Drop unnamed headers and those whose lowercase name satisfies `should_drop`."""
    return F.filter(
        normalize_headers(headers), lambda header: ~should_drop(lower(header["name"]))
    )


def with_header(headers: ColumnOrName, name: str, value: Column) -> Column:
    """Set a header to a single value, keeping any existing values if `value` is null."""
    other_headers = drop_headers(
        headers, lambda header_name: (header_name == name.lower()) & value.isNotNull()
    )
    new_headers = F.filter(
        array(_header_struct(lit(name), value)), lambda h: h["value"].isNotNull()
    )
    return concat(other_headers, new_headers)


def group_headers(
    headers: ColumnOrName, normalize_name: Callable[[Column], Column] = lower
) -> Column:
    """Group headers into one (name, values) entry per normalized name, lowercase by default."""

    def group_by_name(entries: Column) -> Column:
        return transform(
            array_distinct(entries["name"]),
            lambda name: struct(
                name.alias("name"),
                F.filter(entries, lambda header: header["name"] == name)["value"].alias(
                    "values"
                ),
            ),
        )

    return bind(normalize_headers(headers, normalize_name), group_by_name)


def joined(headers: ColumnOrName) -> Column:
    """Merge headers into one entry per lowercase name, with comma-separated values."""
    return transform(
        group_headers(headers),
        lambda h: _header_struct(h["name"], array_join(h["values"], ",")),
    )


def format_header_lines(headers: ColumnOrName) -> Column:
    """Format each header as a 'name:value' string."""
    return transform(
        headers, lambda header: concat_ws(":", header["name"], header["value"])
    )


def to_json(headers: ColumnOrName) -> Column:
    """The log's encoding: a JSON object from names like 'Content-Type' to lists of values."""

    def canonicalize_name(name: Column) -> Column:
        return array_join(transform(split(name, "-"), lambda word: initcap(word)), "-")

    return F.to_json(map_from_entries(group_headers(headers, canonicalize_name)))


def from_json(text: ColumnOrName) -> Column:
    """Parse log-format JSON into headers, preserving order. Malformed JSON gives an empty array."""

    def field_to_headers(field: Column) -> Column:
        values = strict_json.texts_at(field["value"])
        return transform(values, lambda value: _header_struct(field["key"], value))

    return normalize_headers(
        flatten(transform(strict_json.fields_in_order(text), field_to_headers))
    )


def get_first_logged_header(text: ColumnOrName, name: str) -> Column:
    """Return the first value of a header from log-format JSON."""
    return strict_json.text_at(strict_json.parse(text), f"$['{name}'][0]")


def get_logged_header_values(text: ColumnOrName, name: str) -> Column:
    """Return all values of a header from log-format JSON."""
    return strict_json.texts_at(strict_json.parse(text), f"$['{name}']")


def media_type(content_type: Column) -> Column:
    """A Content-Type value without its parameters, in lower case."""
    return lower(trim(substring_index(content_type, ";", 1)))
