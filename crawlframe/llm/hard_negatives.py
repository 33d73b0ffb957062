"""Mine hard negatives for contrastive training: other-label rows that score close to a positive.

Anchors are clustered by direction (MAXIMUS; Abuzaid et al., 2019). The angle between a cluster
member and a candidate is at least the centroid's angle to that candidate minus the cluster's
angular radius, which gives an upper bound on the score. Each cluster sorts a candidate shard once
by this bound, and all its members scan the same sorted list. An anchor terminates early once the
bound drops below its k-th best score, so the results are exact.

Tight clusters prune well. Uniformly distributed, high-dimensional anchors degrade to a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, floor, isnotnull

from crawlframe.llm.core.arrays import column
from crawlframe.llm.core.search import (
    TopK,
    SearchStrategy,
    TilingConfig,
    build_unbounded_bands,
    partition_into_zones,
    search,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.vectors import (
    FLOAT_TOLERANCE,
    VectorMatrix,
    StagedVectors,
    sample_vectors,
    fit_centres,
    nearest_centres,
    stage_vectors,
    with_computed_columns,
)
from crawlframe.settings import raise_if_invalid

_SAMPLES_PER_CLUSTER = 32

# Sized so that a batch of scores stays in CPU cache while it is compared with the top-k thresholds.
_SCORES_PER_STEP = 1 << 16
_MIN_STEP = 64


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining and anchor clustering.

    Each anchor gets up to `positives` positives, and each positive up to `negatives` negatives
    scoring between `low_percent` and `high_percent` of its score. One cluster is created per
    `cluster_rows` anchors, up to `max_clusters`, fitted on a sample of 32 anchors per cluster.
    `stride` is the initial batch size of a candidate scan. These last three settings affect only
    performance, never the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    cluster_rows: int = 32
    max_clusters: int = 256
    stride: int = 64

    def __post_init__(self) -> None:
        counts = (
            self.positives,
            self.negatives,
            self.cluster_rows,
            self.max_clusters,
            self.stride,
        )
        is_valid_range = 0 <= self.low_percent <= self.high_percent <= 100
        checks = {
            "counts must be 1 or more": min(counts) < 1,
            "percentages must rise from 0 to at most 100": not is_valid_range,
        }
        raise_if_invalid(
            "mining settings", (message for message, failed in checks.items() if failed)
        )


@staged
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
    scored: Accumulator | None = None,
) -> DataFrame:
    """Mine hard negatives for the anchors in the (vec_id, embedding, label) output of `quantise`.

    An anchor's positives are the top other rows with the same label, ranked by inner product with
    ties broken by smaller vec_id. For each positive, the top rows with a different label inside its
    score band are returned as (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). A positive that scores below zero has no negatives. `scored` accumulates the
    number of inner products computed after pruning.

    Rows with a null vec_id or label are dropped, and duplicate vec_ids keep the lowest vector.
    Shorter and empty vectors are zero-padded, and scores saturate at the 64-bit limits. Other
    columns are ignored, and empty input gives empty output.
    """
    labelled_df = embeddings.filter(isnotnull("label")).select(
        "vec_id", "embedding", "label", is_anchor.alias("is_anchor")
    )
    vectors = stage_vectors(labelled_df, "label", "is_anchor")
    anchors_df = vectors.rows.filter("is_anchor").drop("is_anchor")
    find_top_k = _build_cluster_search(
        vectors,
        StagedVectors(anchors_df, anchors_df.count(), vectors.width),
        mining,
        tiling,
    )

    positives_df = find_top_k(
        build_unbounded_bands(anchors_df), mining.positives, True, scored
    )
    score = col("score").cast("decimal(20, 0)")
    bands_df = positives_df.select(
        "query_id",
        col("id").alias("band"),
        col("score").alias("positive_score"),
        ceil(score * mining.low_percent / 100).cast("long").alias("low"),
        floor(score * mining.high_percent / 100).cast("long").alias("high"),
    )
    negatives_df = find_top_k(bands_df, mining.negatives, False, scored)
    return negatives_df.join(bands_df, ["query_id", "band"]).select(
        col("query_id").alias("anchor_id"),
        col("band").alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _build_cluster_search(
    vectors: StagedVectors,
    anchors: StagedVectors,
    mining: MiningConfig,
    tiling: TilingConfig,
) -> Callable[[DataFrame, int, bool, Accumulator | None], DataFrame]:
    """Cluster the anchors and return a per-band top-k search over same- or other-label rows."""
    width = vectors.width
    shard_rows = tiling.rows(vectors.width)
    num_clusters = min(
        math.ceil(anchors.count / mining.cluster_rows), mining.max_clusters
    )
    sample = sample_vectors(anchors, _SAMPLES_PER_CLUSTER * num_clusters)
    centroids = share(
        vectors.rows.sparkSession,
        _fit_cluster_centres(sample.directions(), num_clusters),
    )

    def assign_clusters(batch: pa.RecordBatch) -> tuple[np.ndarray]:
        return (
            nearest_centres(
                VectorMatrix.of(batch, width).directions(), centroids.value
            ),
        )

    clustered_df = stage(
        with_computed_columns(anchors.rows, "cluster long", assign_clusters, width)
    )
    # Order candidates by descending norm so that an anchor can also terminate early between shards.
    candidates_df = partition_into_zones(
        vectors.rows.drop("is_anchor"), vectors.count, shard_rows, desc("norm")
    )
    zones = (
        candidates_df.groupBy("zone")
        .agg(F.max("norm").alias("longest"))
        .toArrow()
        .sort_by("zone")
    )
    max_norms = column(zones, "longest") * (1 + FLOAT_TOLERANCE)

    def compute_zone_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return np.outer(column(batch, "norm"), max_norms)

    def find_top_k(
        bands_df: DataFrame, k: int, same_label: bool, scored: Accumulator | None
    ) -> DataFrame:
        def scan_shard(block: pa.Table, shard: pa.Table, top_k: TopK) -> None:
            num_scored = _scan_candidate_lists(
                block, shard, width, same_label, mining.stride, top_k
            )
            if scored is not None:
                scored.add(num_scored)

        strategy = SearchStrategy(
            candidates_df,
            column(zones, "zone"),
            compute_zone_bounds,
            len(zones) + width,
            scan_shard,
        )
        return search(clustered_df, bands_df, k, strategy, shard_rows, tiling.growth)

    return find_top_k


def _fit_cluster_centres(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids with farthest-first seeding.

    A cluster's angular radius determines its bound, so a cluster spanning two topics prunes
    nothing. This seeding gives every topic a centroid before any gets a second (Gonzalez, 1985).
    """
    seeds, squared_norms = [], (sample**2).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    for _ in range(min(num_clusters, len(sample))):
        seeds.append(seed := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists,
            squared_norms + squared_norms[seed] - 2 * (sample @ sample[seed]),
        )
    return fit_centres(np.vstack([sample[seeds], sample]), num_clusters)


def _iter_doubling_batches(
    indices: np.ndarray, initial_size: int, max_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of `indices` that double in size up to `max_size`.

    Batches are small while the top-k thresholds rise quickly, and large once few candidates pass.
    """
    start, batch_size = 0, min(initial_size, max_size)
    while start < len(indices):
        yield indices[start : start + batch_size]
        start = start + batch_size
        batch_size = min(2 * batch_size, max_size)


def _angular_bounds(
    members: VectorMatrix, directions: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each candidate's score against any unit-normalized member."""
    member_directions = members.directions()
    centroid = member_directions.sum(axis=0)
    # If the members cancel out, use a zero centroid: every angle is 90 degrees and nothing is pruned.
    centroid = (
        centroid / norm
        if (norm := np.linalg.norm(centroid)) > FLOAT_TOLERANCE
        else 0 * centroid
    )
    angular_radius = np.arccos((member_directions @ centroid).clip(-1, 1)).max()
    min_angles = (np.arccos((directions @ centroid).clip(-1, 1)) - angular_radius).clip(
        0
    )
    return norms * (np.cos(min_angles) + FLOAT_TOLERANCE)


def _scan_candidate_lists(
    block: pa.Table,
    shard: pa.Table,
    width: int,
    same_label: bool,
    stride: int,
    top_k: TopK,
) -> int:
    """Scan a shard in descending bound order for each anchor cluster in a block.

    Updates `top_k` in place and returns the number of scores computed.
    """
    anchors = VectorMatrix.of(block, width)
    candidates = VectorMatrix.of(shard, width)
    ids = column(shard, "id")
    clusters = column(block, "cluster")
    directions = candidates.directions()
    all_labels = pa.concat_arrays([*block["label"].chunks, *shard["label"].chunks])
    anchor_labels, candidate_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(block)]
    )

    num_scored = 0
    for members in (
        np.flatnonzero(clusters == cluster) for cluster in np.unique(clusters)
    ):
        bounds = _angular_bounds(anchors.take(members), directions, candidates.norms)
        candidate_idx = np.flatnonzero(
            np.isin(candidate_labels, anchor_labels[members]) | (not same_label)
        )
        candidate_idx = candidate_idx[np.argsort(-bounds[candidate_idx])]
        for batch_idx in _iter_doubling_batches(
            candidate_idx, stride, max(_SCORES_PER_STEP // len(members), _MIN_STEP)
        ):
            remaining_bounds = anchors.norms[members, None] * bounds[batch_idx[0]]
            members = members[top_k.could_gain(members, remaining_bounds).ravel()]
            if not len(members):
                break
            scores = anchors.take(members).scores(candidates.take(batch_idx))
            label_mask = (
                anchor_labels[members, None] == candidate_labels[batch_idx]
            ) == same_label
            top_k.offer(members, ids[batch_idx], scores, label_mask)
            num_scored += scores.size
    return num_scored
