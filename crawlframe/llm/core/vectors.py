"""Integer-quantised vectors with exact inner products that are reproducible across machines."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from crawlframe.llm.core.arrays import (
    column,
    flatten_list_array,
    lengths_to_segment_ids,
    ranges,
)
from crawlframe.llm.core.staging import stage

MAX_SCORE = 2**63 - 1

# Bounds are widened by this fraction of the underlying norms, well above any rounding error.
FLOAT_TOLERANCE = 1e-5

# Approximate limit on the elements in one matrix in a task. Also caps the k-means training sample.
MAX_CELLS = 1 << 21

_INTEGER_TYPES = {"short": 2**15 - 1, "int": 2**31 - 1, "long": math.inf}


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each component x of the `embedding` column to the 64-bit integer floor(scale * x).

    Drops rows whose embedding is null or contains a null or non-finite value.
    """
    values = col("embedding").cast("array<double>")
    quantised = transform(values, lambda value: floor(value * scale))
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return embeddings.filter(is_finite).withColumn("embedding", quantised)


class StagedVectors(NamedTuple):
    """Staged (id, vector, norm) `rows`, with the row count and maximum vector dimension."""

    rows: DataFrame
    count: int
    width: int


def stage_vectors(embeddings: DataFrame, *extra_cols: str) -> StagedVectors:
    """Stage quantised (vec_id, embedding) rows and cast to the narrowest integer type that fits.

    Drops rows with a null vec_id and deduplicates by vec_id, keeping the vector that sorts first.
    """
    record = struct(col("embedding").cast("array<long>").alias("vector"), *extra_cols)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    staged_df = stage(
        embeddings.filter(isnotnull("vec_id"))
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(record).alias("own"))
        .select("id", "own.*")
        .withColumn("norm", sqrt(squared_norm))
    )
    count, width, max_norm = staged_df.agg(
        F.count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    int_type = next(
        name for name, limit in _INTEGER_TYPES.items() if (max_norm or 0) <= limit
    )
    downcast_df = staged_df.withColumn(
        "vector", col("vector").cast(f"array<{int_type}>")
    )
    return StagedVectors(downcast_df, count, width or 1)


class VectorMatrix(NamedTuple):
    """An integer matrix with one vector per row, and the L2 norm of each vector."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, width: int) -> VectorMatrix:
        """Build from Arrow `vector` and `norm` columns, truncating or zero-padding to `width`."""
        values, lengths = flatten_list_array(batch["vector"])
        if (lengths != width).any():
            padded = np.zeros((len(lengths), width), values.dtype)
            positions = ranges(0, lengths)
            in_bounds = positions < width
            padded[lengths_to_segment_ids(lengths)[in_bounds], positions[in_bounds]] = (
                values[in_bounds]
            )
            values = padded
        return cls(values.reshape(-1, width), column(batch, "norm"))

    def take(self, indices: np.ndarray | slice) -> VectorMatrix:
        """Select the vectors at the given row indices."""
        return VectorMatrix(self.values[indices], self.norms[indices])

    def directions(self) -> np.ndarray:
        """Return the vectors scaled to unit norm. Zero vectors stay zero."""
        return self.values / self.norms.clip(1)[:, None]

    def products(self, other: VectorMatrix) -> np.ndarray:
        """Compute exact pairwise inner products with `other`, in a dtype wide enough for them."""
        # Partial sums are bounded by the product of the norms, and float64 is exact up to 2**53.
        upper_bound = self.norms.max(initial=0) * other.norms.max(initial=0)
        dtype = (
            np.float64
            if upper_bound < 2**52
            else np.int64 if upper_bound < 2**62 else object
        )
        return self.values.astype(dtype) @ other.values.astype(dtype).T

    def scores(self, other: VectorMatrix) -> np.ndarray:
        """Return `products` as 64-bit integers, clamped to [-MAX_SCORE, MAX_SCORE]."""
        products = self.products(other)
        if products.dtype == object:
            products = products.clip(-MAX_SCORE, MAX_SCORE)
        return products.astype(np.int64)


def sample_by_hash(
    df: DataFrame, num_rows: int, sample_size: int, seed: int = 0
) -> pa.Table:
    """Sample up to `sample_size` of `num_rows` rows by hashing `id`, ordered by that hash."""
    id_hash = xxhash64("id", lit(seed))
    # Pre-filter so that each task does not send `sample_size` rows to the final merge.
    filtered_df = df.filter(
        pmod(id_hash, lit(max(num_rows // (2 * sample_size + 64), 1))) == 0
    )
    return filtered_df.orderBy(id_hash, "id").limit(sample_size).toArrow()


def sample_vectors(vectors: StagedVectors, sample_size: int) -> VectorMatrix:
    """Sample up to `sample_size` vectors in random order, capped at `MAX_CELLS` elements."""
    sample_size = max(min(sample_size, MAX_CELLS // vectors.width), 1)
    return VectorMatrix.of(
        sample_by_hash(vectors.rows, vectors.count, sample_size), vectors.width
    )


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_sq_norms = (centres**2).sum(axis=1) / 2
    step = MAX_CELLS // len(centres) + 1
    blocks = (points[start : start + step] for start in range(0, len(points), step))
    return np.concatenate(
        [(block @ centres.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def fit_centres(sample: np.ndarray, k: int, iterations: int = 4) -> np.ndarray:
    """Fit up to `k` distinct k-means centres to a shuffled sample, or one if the sample is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centres = np.unique(sample[:k], axis=0)
    for _ in range(iterations):
        assignments = nearest_centres(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centres))
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[[pa.RecordBatch], tuple],
    cells_per_row: int,
) -> DataFrame:
    """Append the columns in `schema_ddl` by calling `compute` on slices of each Arrow batch."""
    fields = StructType.fromDDL(schema_ddl)
    step = MAX_CELLS // cells_per_row + 1
    names = [*df.columns, *fields.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                yield pa.record_batch([*chunk.columns, *compute(chunk)], names)

    return df.mapInArrow(append_columns, StructType([*df.schema, *fields]).toNullable())
