"""Strict JSON parsing into Spark variants.

`from_json` returns the leading fields of truncated input and coerces numbers to strings. These
helpers return no fields for malformed input and treat a field of the wrong type as missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    concat,
    from_json,
    inline_outer,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from crawlframe.functions.columns import ColumnOrName, as_column, bind

_END_SENTINEL = uuid.uuid4().hex


def parse(text: ColumnOrName) -> Column:
    """Parse JSON into a variant, or null if it is malformed. Duplicate keys keep their last value.

    Spark accepts duplicate keys only in a session set up by `build_session` or
    `session.configure_session`.
    """
    # The parser ignores anything after the first value, so wrap the input in an array with a random
    # sentinel. The sentinel is the second element if and only if the input is exactly one value.
    wrapped = try_parse_json(
        concat(lit("["), as_column(text), lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(values: Column) -> Column:
        is_single_value = try_variant_get(values, "$[1]", "string") == _END_SENTINEL
        return when(is_single_value, value_at(values, "$[0]"))

    return bind(wrapped, unwrap)


def with_parsed_json(df: DataFrame, **json_columns: str) -> DataFrame:
    """Add a variant column per JSON column, parsing each once however many fields are read."""
    parsed = struct(*(parse(text).alias(name) for name, text in json_columns.items()))
    # Use a generator, since Spark inlines a projected expression into every filter that uses it.
    return df.select("*", inline_outer(array(parsed)))


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the value of any type at a JSON path such as '$.items[0]'."""
    return try_variant_get(value, path, "variant")


def _scalar_at(value: ColumnOrName, path: str, sql_type: str) -> Column:
    return bind(
        value_at(value, path),
        lambda variant: when(
            schema_of_variant(variant) == sql_type, variant.cast(sql_type)
        ),
    )


def text_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the string at `path`."""
    return _scalar_at(value, path, "STRING")


def integer_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the 64-bit integer at `path`."""
    return _scalar_at(value, path, "BIGINT")


def boolean_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the boolean at `path`."""
    return _scalar_at(value, path, "BOOLEAN")


def list_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the array at `path`, or an empty array if it is missing."""
    elements = try_variant_get(value, path, "array<variant>")
    return coalesce(elements, array().cast("array<variant>"))


def texts_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the string elements of the array at `path`, or an empty array if it is missing."""
    return array_compact(
        transform(list_at(value, path), lambda element: text_at(element))
    )


def fields_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the (key, value) pairs of the object at `path`, or null if there is no object."""
    return map_entries(try_variant_get(value, path, "map<string,variant>"))


def fields_in_order(text: ColumnOrName) -> Column:
    """Parse a JSON object into (key, value) pairs in source order rather than sorted by key."""
    valid_json = when(is_object(parse(text)), as_column(text))

    def deduplicate_keys(fields: Column) -> Column:
        def is_last_occurrence(field: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(fields["key"], index + 2, size(fields)), field["key"]
            )

        return F.filter(fields, is_last_occurrence)

    return bind(
        map_entries(from_json(valid_json, "map<string,variant>")), deduplicate_keys
    )


def is_object(value: ColumnOrName) -> Column:
    """Return whether a parsed value is a JSON object."""
    return fields_at(value).isNotNull()
