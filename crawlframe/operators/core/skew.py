"""Detect hot keys and salt joins so that no hot key is processed by a single task.

One polled URL, session or host can account for a third of all traffic. A bounded sample identifies
keys with too many rows for one task, and these are split into slices. Sampling only affects the
query plan: results are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crawlframe.sources.folders import input_bytes

SLICE_ROWS_CONFIG_KEY = "spark.crawlframe.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# The slice size grows if a table would exceed this many slices. This bounds the sample, the list of
# hot keys and every per-slice summary, regardless of table size.
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 16

# Assumed row size, used to skip counting a table whose input bytes fit in one slice.
_SMALL_ROW_BYTES = 64

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Return the row count, cached per DataFrame. For a Parquet scan this reads the footers."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


class Sample(NamedTuple):
    """A sample in which every `stride` rows represent one slice of the table."""

    rows: DataFrame
    stride: int


def sample_slices(df: DataFrame) -> Sample | None:
    """Sample `df` for hot key detection, or return None if it fits in one slice."""
    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_CONFIG_KEY, str(DEFAULT_SLICE_ROWS))
    )
    if input_bytes(df) <= slice_rows * _SMALL_ROW_BYTES or row_count(df) <= slice_rows:
        return None
    slice_rows = max(slice_rows, math.ceil(row_count(df) / MAX_SLICES))
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    return Sample(df.sample(fraction=stride / slice_rows, seed=1), stride)


class SaltedLookup:
    """Joins a large DataFrame to a lookup table with few rows per key, salting hot keys.

    Adaptive query execution only splits a skewed join between two plain shuffles, which excludes
    the usual case here: a lookup table that was just aggregated by the join key.

    `source` is sampled for hot keys. It should be cheap to scan and have the same keys as the
    DataFrame being joined, such as that DataFrame's input table.
    """

    def __init__(self, source: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        self._salts = self._count_salts(source)

    def _count_salts(self, source: DataFrame) -> DataFrame | None:
        sample = sample_slices(source)
        if sample is None:
            return None
        key_counts = sample.rows.groupBy(xxhash64(*self.key)).count()
        hot_keys = key_counts.filter(col("count") > sample.stride).collect()
        if not hot_keys:
            return None
        salt_counts = {
            "_key_hash": [key_hash for key_hash, _ in hot_keys],
            "_salts": [math.ceil(count / sample.stride) for _, count in hot_keys],
        }
        return broadcast(source.sparkSession.createDataFrame(pa.table(salt_counts)))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        spread_by: str = "rid",
    ) -> DataFrame:
        """Join `df` to `lookup` with a left, inner, semi or anti join.

        Hot keys are salted with a hash of the `spread_by` column, or of all columns for '*'.
        """
        if self._salts is None:
            return df.join(lookup, self.key, how)
        n_salts = coalesce("_salts", lit(1))
        # Equal values of different types hash differently, so cast both sides to the types in `df`.
        schema = df.schema.toNullable()
        key_hash = xxhash64(
            *(col(name).cast(schema[name].dataType) for name in self.key)
        )
        hashed = df.withColumn("_salt", xxhash64(spread_by))
        salted = self._with_salt(hashed, key_hash, pmod("_salt", n_salts))
        replicated = self._with_salt(
            lookup, key_hash, explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self.key, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, key_hash: Column, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash)
            .join(self._salts, "_key_hash", "left")
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )
