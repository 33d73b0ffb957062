"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    nullif,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with a literal default."""
    return coalesce(value, lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(text), lit(""))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return _tree_reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return _tree_reduce(or_, list(conditions) or [lit(False)])


def _tree_reduce(op: Callable[[Column, Column], Column], cols: list[Column]) -> Column:
    """Reduce columns as a balanced tree, since planning time is quadratic in expression depth."""
    mid = len(cols) // 2
    return (
        op(_tree_reduce(op, cols[:mid]), _tree_reduce(op, cols[mid:]))
        if mid
        else cols[0]
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value of any size as a single literal of type `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_text(value: str) -> str:
    """Hex-encode a string as a SQL constant unaffected by quotes, escapes or parser settings."""
    return f"string(X'{value.encode().hex()}')"


def is_in_strings(expression: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for a SQL expression and many strings with a single JVM call."""
    in_list = ", ".join(map(sql_text, sorted(values)))
    return expr(f"{expression} IN ({in_list})") if in_list else lit(False)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return fill_null(F.sum(when(condition, as_column(value))), 0)
