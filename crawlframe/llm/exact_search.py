"""Exact top-k maximum inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (iDistance; Jagadish et
al., 2005), so a range of the sorted index is an annulus around one pivot. The triangle inequality
bounds the distance, and hence the score, between a query and any vector in an annulus. A query
visits annuli in descending order of upper bound and stops when none can reach its k-th best score.

On clustered data, most annuli are pruned. No exact index can prune much on uniformly distributed
high-dimensional data, where the search degrades to blockwise brute force.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crawlframe.llm.core.arrays import column, ranges, run_start_mask, run_lengths
from crawlframe.llm.core.search import (
    TopK,
    SearchStrategy,
    TilingConfig,
    build_unbounded_bands,
    partition_into_zones,
    search,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import stage
from crawlframe.llm.core.vectors import (
    MAX_CELLS,
    FLOAT_TOLERANCE,
    VectorMatrix,
    sample_vectors,
    fit_centres,
    nearest_centres,
    stage_vectors,
    with_computed_columns,
)
from crawlframe.settings import ConfigError

_SAMPLES_PER_PIVOT = 8


class _Annuli(NamedTuple):
    """Index ranges, each with its pivot, inner and outer radius, and maximum vector norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: VectorMatrix, pivots: VectorMatrix) -> np.ndarray:
        """Compute an upper bound on the score of each query (row) in each annulus (column)."""
        unique_pivots, inverse = np.unique(self.pivot, return_inverse=True)
        pivot_scores = queries.products(pivots.take(unique_pivots)).astype(float)[
            :, inverse
        ]
        query_norm = queries.norms[:, None]
        pivot_norm = pivots.norms[self.pivot]
        margin = FLOAT_TOLERANCE * (query_norm + pivot_norm + self.longest)
        distance = np.sqrt((query_norm**2 + pivot_norm**2 - 2 * pivot_scores).clip(0))
        # |q - x| >= ||q - p| - |x - p||, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
        gap = (np.maximum(distance - self.outer, self.inner - distance) - margin).clip(
            0
        )
        triangle_bound = (
            (query_norm**2 + self.longest**2) * (1 + FLOAT_TOLERANCE) - gap**2
        ) / 2
        # q.x = q.p + q.(x - p) gives a tighter bound when the norms of q and x differ widely.
        return np.minimum(
            triangle_bound, pivot_scores + query_norm * (self.outer + margin)
        )


@dataclass(frozen=True)
class DistanceIndex:
    """A reusable search index over staged `entries`, sorted by pivot and distance.

    `directory` has one annulus per (zone, pivot), so its size is at most pivots plus zones.
    """

    entries: DataFrame
    pivots: VectorMatrix
    directory: pa.Table
    tiling: TilingConfig

    def top_scores(
        self,
        queries: DataFrame,
        k: int = 10,
        annulus_rows: int = 128,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top `k` (query_id, rank, vec_id, score) per quantised (vec_id, embedding) row.

        Ties are broken by the smaller vec_id, and entries with the query's own ID are excluded. If
        there are fewer than `k` candidates, all are returned. Queries follow the input rules of
        `build_index`. The `scored` accumulator counts the inner products computed after pruning.
        """
        if min(k, annulus_rows) < 1:
            raise ConfigError("k and annulus_rows must be 1 or more")
        zone_ids = column(self.directory, "zone")
        width = self.pivots.values.shape[1]
        starts = np.flatnonzero(run_start_mask(zone_ids))
        annuli = _Annuli(*(column(self.directory, name) for name in _Annuli._fields))
        shared_index = share(queries.sparkSession, (self.pivots, annuli, starts))

        def compute_zone_bounds(batch: pa.RecordBatch) -> np.ndarray:
            pivots, annuli, starts = shared_index.value
            return np.maximum.reduceat(
                annuli.bounds(VectorMatrix.of(batch, width), pivots), starts, 1
            )

        def search_shard(block: pa.Table, shard: pa.Table, top_k: TopK) -> None:
            count = _search_annuli(
                VectorMatrix.of(block, width),
                shard,
                shared_index.value[0],
                annulus_rows,
                top_k,
            )
            if scored is not None:
                scored.add(count)

        strategy = SearchStrategy(
            self.entries,
            zone_ids[starts],
            compute_zone_bounds,
            4 * len(zone_ids) + width,
            search_shard,
        )
        queries_df = stage_vectors(queries).rows
        results_df = search(
            queries_df,
            build_unbounded_bands(queries_df),
            k,
            strategy,
            self.tiling.rows(width),
            self.tiling.growth,
        )
        return results_df.select("query_id", "rank", col("id").alias("vec_id"), "score")


def build_index(
    embeddings: DataFrame,
    max_pivots: int = 4_096,
    tiling: TilingConfig = TilingConfig(),
) -> DistanceIndex:
    """Build a pivot-distance index over the (vec_id, embedding) rows produced by `quantise`.

    Uses sqrt(row count) k-means centres as pivots, capped at `max_pivots` and fitted on a sample
    of eight rows per pivot. The choice of pivots affects performance but never the results.

    Short and empty vectors are zero-padded, and scores are clamped to the 64-bit range. Rows with a
    null vec_id are dropped, and duplicate vec_ids keep the vector that sorts first. Other columns
    are ignored, and searching an empty index returns no rows.
    """
    vectors = stage_vectors(embeddings)
    num_pivots = max(min(math.isqrt(vectors.count), max_pivots), 1)
    width = vectors.width
    sample = sample_vectors(vectors, _SAMPLES_PER_PIVOT * num_pivots).values.astype(
        float
    )
    # Integer pivots make each query's bounds, and therefore its zone order, deterministic.
    centres = fit_centres(sample, num_pivots).round().clip(-(2.0**62), 2.0**62)
    shared_centres = share(embeddings.sparkSession, centres)

    def compute_index_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = VectorMatrix.of(batch, width).values.astype(float)
        pivot = nearest_centres(points, shared_centres.value)
        return pivot, np.linalg.norm(points - shared_centres.value[pivot], axis=1)

    keyed_df = stage(
        with_computed_columns(
            vectors.rows, "pivot long, distance double", compute_index_keys, width
        )
    )
    entries_df = partition_into_zones(
        keyed_df, vectors.count, tiling.rows(width), "pivot", "distance"
    )
    directory_df = entries_df.groupBy("zone", "pivot").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("norm").alias("longest"),
    )
    pivots = VectorMatrix(centres.astype(np.int64), np.linalg.norm(centres, axis=1))
    return DistanceIndex(
        entries_df, pivots, directory_df.toArrow().sort_by("zone"), tiling
    )


def _search_annuli(
    queries: VectorMatrix,
    shard: pa.Table,
    pivots: VectorMatrix,
    annulus_rows: int,
    top_k: TopK,
) -> int:
    """Search a shard's annuli by descending bound per query. Return the number of pairs scored."""
    shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids, pivot, distance = (column(shard, name) for name in ("id", "pivot", "distance"))
    vectors = VectorMatrix.of(shard, pivots.values.shape[1])
    starts = np.flatnonzero(
        ranges(0, run_lengths(run_start_mask(pivot))) % annulus_rows == 0
    )
    ends = np.append(starts[1:], len(shard))
    max_norms = np.maximum.reduceat(vectors.norms, starts)
    annuli = _Annuli(pivot[starts], distance[starts], distance[ends - 1], max_norms)

    query_idx = np.arange(len(queries.norms))
    num_scored = 0
    for group in np.array_split(
        query_idx, math.ceil(4 * len(query_idx) * len(starts) / MAX_CELLS)
    ):
        bounds = annuli.bounds(queries.take(group), pivots)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        # Each round covers 8x more annuli. Queries visiting an annulus share one matrix product.
        for rank_limit in 8 ** np.arange(math.ceil(math.log(len(starts), 8)) + 2):
            should_scan = (
                (rank_limit // 8 <= ranks)
                & (ranks < rank_limit)
                & top_k.could_gain(group, bounds)
            )
            if not should_scan.any():
                break
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                active_idx = group[should_scan[:, annulus]]
                rows = slice(starts[annulus], ends[annulus])
                scores = queries.take(active_idx).scores(vectors.take(rows))
                top_k.offer(active_idx, ids[rows], scores)
                num_scored += scores.size
    return num_scored
