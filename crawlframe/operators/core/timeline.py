"""Skew-resistant ordered window functions that split each hot key across tasks.

A hot key's rows are range-partitioned into slices, and a regular window runs within each slice. A
second window over one summary row per slice computes the carry-over from the other slices, and the
two results are combined. Other keys, and tables without hot keys, need only the first window.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from crawlframe.functions.columns import ColumnOrName, as_column, bind, fill_null
from crawlframe.functions.times import JSON_TIMESTAMP_OPTIONS
from crawlframe.operators.core.skew import sample_slices
from crawlframe.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a key."""

    kind: str
    value: Column
    looks_ahead: bool

    def over(self, value: Column, key: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate of `value` as a window expression."""
        # Spark recomputes an unbounded following frame for every row, so reverse the sort instead.
        order = [desc(name) for name in order] if self.looks_ahead else order
        frame = (
            Window.partitionBy(*key)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.kind == "nearest":
            return last(value, ignorenulls=True).over(frame)
        return _AGGREGATES[self.kind](value).over(frame)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, to carry over to other slices."""
        if self.kind == "nearest":
            agg_func = min_by if self.looks_ahead else max_by
            return agg_func(self.value, when(self.value.isNotNull(), struct(*order)))
        return _AGGREGATES[self.kind](self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        """Combine the result within the row's slice with the carry-over from other slices."""
        if self.kind == "sum":
            return fill_null(local, 0) + fill_null(carry, 0)
        return {"min": least, "max": greatest, "nearest": coalesce}[self.kind](
            local, carry
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over preceding rows, or return 0 if there are none."""
    return RunningAggregate("sum", as_column(value), looks_ahead=False)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over following rows, or return 0 if there are none."""
    return RunningAggregate("sum", as_column(value), looks_ahead=True)


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count preceding rows, optionally only those matching `condition`."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def count_after(condition: Column | None = None) -> RunningAggregate:
    """Count following rows, optionally only those matching `condition`."""
    return sum_after(lit(1) if condition is None else condition.cast("int"))


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Return the previous non-null value. For a struct this is equivalent to `lag`."""
    return RunningAggregate("nearest", as_column(value), looks_ahead=False)


def first_after(value: ColumnOrName) -> RunningAggregate:
    """Return the next non-null value. For a struct this is equivalent to `lead`."""
    return RunningAggregate("nearest", as_column(value), looks_ahead=True)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over preceding rows."""
    return RunningAggregate("min", as_column(value), looks_ahead=False)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate("min", as_column(value), looks_ahead=True)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over preceding rows."""
    return RunningAggregate("max", as_column(value), looks_ahead=False)


class Timeline:
    """A window partitioned by `key` and sorted by `order`, with hot keys split into slices.

    `source` is sampled for slice boundaries. It should be cheap to read and distributed like the
    DataFrame passed to `scan`, such as that DataFrame's input table. `slice_number` numbers a hot
    key's slices in order and is null for other keys; it is None if there are no hot keys.
    """

    def __init__(
        self, source: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        key_hash = xxhash64(*self.key)
        sort_key = struct(key_hash.alias("key_hash"), *self.order)
        boundaries = _sample_slice_boundaries(source, sort_key)
        self._is_hot = key_hash.isin(
            list({boundary.key_hash for boundary in boundaries})
        )
        self._has_hot_copies = len(set(boundaries)) < len(boundaries)
        self.slice_number: Column | None = None
        if boundaries:
            json_array = lit(
                "[" + ",".join(boundary.text for boundary in boundaries) + "]"
            )
            schema = source.select(array(sort_key)).schema[0].dataType
            boundary_array = sort_array(
                from_json(json_array, schema, JSON_TIMESTAMP_OPTIONS)
            )
            index = bind(
                sort_key,
                lambda value: _bisect_right(value, boundary_array, len(boundaries)),
            )
            self.slice_number = when(self._is_hot, index)

    @property
    def part(self) -> list[str]:
        """The partition columns: the key, plus the slice number if any key is hot."""
        return self.key if self.slice_number is None else [*self.key, SLICE_COLUMN]

    def finer(self, *columns: str) -> Timeline:
        """Return a copy with additional key columns and the same slice boundaries."""
        timeline = copy(self)
        timeline.key = [*self.key, *columns]
        return timeline

    def apart(self, df: DataFrame) -> list[tuple[Timeline, DataFrame]]:
        """Split `df` into regular keys with an unsliced timeline and any hot keys with this one."""
        if self.slice_number is None:
            return [(self, df)]
        unsliced = copy(self)
        unsliced.slice_number = None
        return [(unsliced, df.filter(~self._is_hot)), (self, df.filter(self._is_hot))]

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if any key is hot, as `scan` then reads it twice."""
        return df if self.slice_number is None else materialize(df)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows in a shuffle that also partitions by key, and by slice for hot keys."""
        return self._sliced(df, distinct=True).drop(SLICE_COLUMN)

    def _sliced(self, df: DataFrame, distinct: bool) -> DataFrame:
        if self.slice_number is not None:
            df = df.withColumn(SLICE_COLUMN, self.slice_number)
        if not distinct:
            return df
        # Duplicates always land in the same slice, so heavy duplication needs a separate shuffle.
        if self._has_hot_copies:
            return df.distinct().repartition(*self.part)
        return df.repartition(*self.part).distinct()

    def scan(
        self,
        df: DataFrame,
        then_by: Sequence[str] = (),
        distinct: bool = False,
        **values: RunningAggregate,
    ) -> DataFrame:
        """Add one column per running aggregate.

        `then_by` lists tie-breaker columns. `distinct` deduplicates the rows first, reusing the
        window's shuffle.
        """
        order = [*self.order, *then_by]
        part_cols = self.part
        df = self._sliced(df, distinct)
        local = {
            name: agg.over(agg.value, part_cols, order) for name, agg in values.items()
        }
        if self.slice_number is None:
            return df.withColumns(
                {n: r.combine(local[n], lit(None)) for n, r in values.items()}
            )

        summaries = (
            df.filter(self._is_hot)
            .groupBy(*part_cols)
            .agg(*(agg.summary(order).alias(name) for name, agg in values.items()))
        )
        carry = [
            r.over(col(name), self.key, [SLICE_COLUMN]).alias(name)
            for name, r in values.items()
        ]
        # One row per slice of a hot key, so `MAX_SLICES` bounds this broadcast.
        carry_df = summaries.select(
            struct(*part_cols).alias("_part"), struct(*carry).alias("_far")
        )
        return (
            df.withColumns(local)
            .withColumn("_part", struct(*part_cols))
            .join(broadcast(carry_df), "_part", "left")
            .withColumns(
                {
                    name: r.combine(col(name), col("_far")[name])
                    for name, r in values.items()
                }
            )
            .drop("_part", "_far", SLICE_COLUMN)
        )


def _sample_slice_boundaries(source: DataFrame, sort_key: Column) -> list[Row]:
    """Return the slice boundaries of hot keys as rows of `key_hash` and JSON `text`."""
    sample = sample_slices(source)
    if sample is None:
        return []
    row_index = row_number().over(Window.partitionBy("cut.key_hash").orderBy("cut")) - 1
    return (
        sample.rows.select(sort_key.alias("cut"))
        .withColumn("earlier", row_index)
        .filter((col("earlier") > 0) & (col("earlier") % sample.stride == 0))
        .select("cut.key_hash", to_json("cut", JSON_TIMESTAMP_OPTIONS).alias("text"))
        .collect()
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""
    steps = lit([2**bit for bit in reversed(range(size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
