"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is its nearest pivots in order of distance, and it is posted to the inverted
lists of the first few (Amato and Savino, 2008). Vectors that share a list and enough pivots form
candidate pairs, which become links only after their exact cosine similarity is verified.

In dense regions, similar vectors may have different nearest pivots. Ground-truth links are
therefore computed for a sample first, and the index is coarsened until it meets the recall target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    exists,
    forall,
    least,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from crawlframe.llm.core.arrays import (
    column,
    to_list_array,
    flatten_list_array,
    mix,
    lengths_to_segment_ids,
    ranges,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.similarity import (
    TileComparator,
    assign_components,
    find_links,
    deduplicate_by_content,
)
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.vectors import sample_by_hash
from crawlframe.operators.core.skew import row_count
from crawlframe.settings import ConfigError

# Limits on the elements in the broadcast pivot matrix and the distances a task holds in memory.
_MAX_PIVOT_VALUES = 1 << 23
_MAX_DISTANCES = 1 << 22

# Links sampled per probe, and the minimum links needed to measure a label's recall separately.
_LINKS_PER_PROBE = 8
_MIN_LINKS = 20
_WEIGHT_COLUMNS = ("by_link", "by_probe")

# For angles near zero, arccos loses half the significant digits of the cosine.
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class PivotIndexConfig:
    """Configuration for the pivot-permutation index.

    A vector's signature holds `described` pivots, and it is indexed under the nearest `listed`.
    Candidate pairs share at least `min_shared` signature pivots. Pivots are a sample of at most
    `max_pivots` vectors, scaling with the square root of the largest label's row count. Inverted
    lists longer than `tile_rows` are split into tiles and still compared in full.

    Up to `probes` vectors are sampled by hash and compared with every row of the same label.
    `min_shared`, then the pivot count, is halved until recall on their links reaches `min_recall`.
    """

    described: int = 16
    listed: int = 8
    min_shared: int = 4
    max_pivots: int = 65_536
    tile_rows: int = 1_000
    probes: int = 2_048
    min_recall: float = 0.97

    def __post_init__(self) -> None:
        if not (
            0 < self.listed <= self.described and 0 < self.min_shared <= self.described
        ):
            raise ConfigError("listed and min_shared must be between 1 and described")


@staged
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Group (vec_id, embedding, label) rows into components linked by cosine >= `min_cosine`.

    Returns one row per vec_id with `n_links` (the number of directly linked vectors),
    `component_id` (the smallest ID in its connected component) and `kept` (true for that ID).
    The index may miss links but produces no false positives.

    Vectors are compared only within the same non-null label and dimension. Vectors that are null,
    empty, zero or contain a null or non-finite value are never linked. Rows with a null vec_id are
    dropped, and duplicate vec_ids count once. Other columns are ignored, and empty input produces
    empty output.
    """
    embedding = col("embedding").cast("array<double>")
    input_df = vectors.select(
        col("vec_id").cast("long").alias("id"), "label", embedding.alias("embedding")
    )
    members_df, distinct_df = deduplicate_by_content(
        input_df, to_json(struct("label", "embedding"))
    )
    valid_df = distinct_df.filter(
        col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )

    pivots = _choose_pivots(valid_df, index, min_cosine)
    true_links = _sample_links(valid_df, pivots.shape[1], index.probes, min_cosine)
    pivots, index = _tune_index_for_recall(pivots, index, true_links)
    signatures_df = stage(_with_nearest_pivots(valid_df, pivots, index))
    postings_df = signatures_df.select(
        "id",
        "label",
        size("embedding").alias("dimensions"),
        posexplode(F.slice("pivots", 1, index.listed)).alias("place", "pivot"),
        lit(True).alias("asks"),
        lit(True).alias("answers"),
    )
    comparator = TileComparator(
        signatures_df.drop("label"),
        partial(_search_inverted_list, index, min_cosine),
        partial(_angular_distances, min_cosine),
        lit(1),
        index.tile_rows,
    )
    links = find_links(
        postings_df, ["label", "dimensions", "pivot"], col("place") == 0, comparator
    )
    return assign_components(members_df, signatures_df.select("id"), links).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a matrix of unit vectors, zero-padding or wrapping each to `width`."""
    values, lengths = flatten_list_array(embeddings)
    flat_idx = lengths_to_segment_ids(lengths) * width + ranges(0, lengths) % width
    matrix = (
        np.bincount(flat_idx, values, len(lengths) * width)
        .reshape(-1, width)
        .astype(float)
    )
    tiny = np.finfo(float).tiny
    matrix /= np.abs(matrix).max(axis=1, keepdims=True).clip(tiny)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(tiny)


def _choose_pivots(
    vectors: DataFrame, index: PivotIndexConfig, min_cosine: float
) -> np.ndarray:
    stats_df = vectors.groupBy("label").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("width")
    )
    max_rows, width = (
        value or 1 for value in stats_df.agg(F.max("rows"), F.max("width")).first()
    )
    num_pivots = min(
        8 * math.isqrt(max_rows), index.max_pivots, max(_MAX_PIVOT_VALUES // width, 1)
    )
    sample = sample_by_hash(vectors, row_count(vectors), num_pivots)
    pivots = _to_unit_vectors(sample["embedding"], width).astype(np.float32)
    # Drop near-duplicate pivots, which would fill a signature without distinguishing vectors.
    is_distinct = [
        not (pivots[:i] @ pivot >= min_cosine).any() for i, pivot in enumerate(pivots)
    ]
    return pivots[np.array(is_distinct, bool)]


def _sample_links(
    vectors: DataFrame, width: int, num_probes: int, min_cosine: float
) -> pa.Table:
    """Sample ground-truth links for each probe, as (label, one, other) rows with two weights.

    `by_link` weights all probe links equally; `by_probe` weights all probes with links equally.
    """
    label_hash = xxhash64("label", size("embedding")).alias("label")
    labelled_df = vectors.select("id", label_hash, "embedding")
    num_probes = max(min(num_probes, _MAX_DISTANCES // (width * _LINKS_PER_PROBE)), 1)
    probes = sample_by_hash(labelled_df, row_count(vectors), num_probes, seed=1)
    probe_data = (
        column(probes, "id"),
        column(probes, "label"),
        _to_unit_vectors(probes["embedding"], width),
    )
    shared_probes = share(vectors.sparkSession, probe_data)

    def find_probe_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, unit_vectors = shared_probes.value
        for chunk in (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        ):
            is_link = (
                unit_vectors @ _to_unit_vectors(chunk["embedding"], width).T
                >= min_cosine
            )
            probe_idx = np.flatnonzero(is_link.any(axis=1))
            is_link = is_link[probe_idx] & (
                labels[probe_idx, None] == column(chunk, "label")
            )
            is_link &= ids[probe_idx, None] != column(chunk, "id")
            pair_hashes = (
                np.outer(mix(ids[probe_idx]) | 1, mix(column(chunk, "id")) | 1)
                * is_link
                >> 1
            )
            sampled = {
                "probe": probe_idx,
                "links": is_link.sum(axis=1),
                "draw": pair_hashes.max(axis=1).view(np.int64),
                "id": chunk["id"].take(pair_hashes.argmax(axis=1)),
            }
            yield pa.record_batch(sampled).filter(sampled["links"] > 0)

    matches_df = stage(
        labelled_df.mapInArrow(
            find_probe_links, "probe long, links long, draw long, id long"
        )
    )
    if not row_count(matches_df):
        return pa.table({})
    rank = row_number().over(Window.partitionBy("probe").orderBy(desc("draw")))
    sampled_df = matches_df.withColumn("place", rank).filter(
        col("place") <= _LINKS_PER_PROBE
    )
    probe_weight = 1 / least(count("*"), lit(_LINKS_PER_PROBE))
    weights_df = matches_df.groupBy("probe").agg(
        probe_weight.alias("by_probe"), (F.sum("links") * probe_weight).alias("by_link")
    )
    # Only a few rows remain per probe, which bounds both the broadcast and the collected table.
    sampled_df = broadcast(sampled_df.select("probe", "id").join(weights_df, "probe"))
    links = (
        labelled_df.withColumnRenamed("embedding", "other")
        .join(sampled_df, "id")
        .toArrow()
    )
    return links.append_column("one", probes["embedding"].take(links["probe"]))


def _tune_index_for_recall(
    pivots: np.ndarray, index: PivotIndexConfig, links: pa.Table
) -> tuple[np.ndarray, PivotIndexConfig]:
    """Return the most selective index that meets `min_recall` overall and per well-sampled label.

    Always terminates: with at most `index.listed` pivots, every pair is a candidate.
    """
    if not len(links):
        return pivots, index
    endpoints = [
        _to_unit_vectors(links[name], pivots.shape[1]) for name in ("one", "other")
    ]
    _, label_idx, counts = np.unique(
        column(links, "label"), return_inverse=True, return_counts=True
    )
    group_ids = np.where(counts[label_idx] >= _MIN_LINKS, label_idx + 1, 0)
    while len(pivots) > index.listed:
        left, right = (
            _nearest_pivots(endpoint, pivots, index.described) for endpoint in endpoints
        )
        same_pivot = left[:, :, None] == right[:, None, :]
        is_recalled = same_pivot[:, : index.listed, : index.listed].any(axis=(1, 2))
        is_recalled &= same_pivot.sum(axis=(1, 2)) >= min(index.min_shared, len(pivots))
        margins = (
            column(links, name) * (is_recalled - index.min_recall)
            for name in _WEIGHT_COLUMNS
        )
        if all((np.bincount(group_ids, margin) >= 0).all() for margin in margins):
            break
        if index.min_shared > 2:
            index = replace(index, min_shared=index.min_shared // 2)
        else:
            pivots = pivots[: len(pivots) // 2]
    return pivots, index


def _nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, signature_size: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, in ascending order of distance."""
    k = min(signature_size, len(pivots))
    step = _MAX_DISTANCES // len(pivots) + 1
    chunks = []
    for start in range(0, len(unit_vectors), step):
        distances = -unit_vectors[start : start + step].astype(np.float32) @ pivots.T
        nearest = np.argpartition(distances, k - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, 1))
        chunks.append(np.take_along_axis(nearest, order, 1).astype(np.int32))
    return np.concatenate(chunks)


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndexConfig
) -> DataFrame:
    """Add a `pivots` column with the indices of each vector's nearest pivots, nearest first."""
    shared_pivots = share(vectors.sparkSession, pivots)
    step = _MAX_DISTANCES // pivots.shape[1] + 1

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), step):
                chunk = batch.slice(start, step)
                unit_vectors = _to_unit_vectors(
                    chunk["embedding"], shared_pivots.value.shape[1]
                )
                nearest = _nearest_pivots(
                    unit_vectors, shared_pivots.value, index.described
                )
                lengths = np.full(len(chunk), nearest.shape[1])
                yield chunk.append_column(
                    "pivots", to_list_array(nearest.ravel(), lengths)
                )

    schema = vectors.withColumn("pivots", lit(None).cast("array<int>")).schema
    return vectors.mapInArrow(add_signatures, schema)


def _search_inverted_list(
    index: PivotIndexConfig, min_cosine: float, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the row indices of linked pairs within one tile of an inverted list."""
    ids = column(tile, "id")
    posting_ranks = column(tile, "place")
    query_idx, target_idx = (
        np.flatnonzero(column(tile, side)) for side in ("asks", "answers")
    )
    unique_pivots, signatures = np.unique(
        flatten_list_array(tile["pivots"])[0], return_inverse=True
    )
    signatures = signatures.reshape(len(tile), -1)
    signature_size = signatures.shape[1]
    pivot_ranks = np.full(
        (len(unique_pivots), len(target_idx)), signature_size, np.int16
    )
    pivot_ranks[signatures[target_idx], np.arange(len(target_idx))[:, None]] = (
        np.arange(signature_size)
    )

    # A pair can share several lists. Emit it only from the one nearest to its lower-ID vector.
    owns_pair = ids[query_idx, None] < ids[target_idx]
    num_shared = np.zeros(owns_pair.shape, np.int16)
    for rank in range(signature_size):
        target_ranks = pivot_ranks[signatures[query_idx, rank]]
        num_shared += target_ranks < signature_size
        if rank < index.listed:
            owns_pair &= (target_ranks >= index.listed) | (
                rank >= posting_ranks[query_idx, None]
            )
    is_candidate = owns_pair & (num_shared >= min(index.min_shared, signature_size))

    unit_vectors = _to_unit_vectors(tile["embedding"], tile["dimensions"][0].as_py())
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    query_idx = query_idx[row_mask]
    target_idx = target_idx[col_mask]
    cosines = unit_vectors[query_idx] @ unit_vectors[target_idx].T
    left, right = np.nonzero(
        is_candidate[row_mask][:, col_mask] & (cosines >= min_cosine)
    )
    return query_idx[left], target_idx[right]


def _angular_distances(
    min_cosine: float, tile: pa.Table, clusters: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute angles to each cluster's mean direction, relative to the maximum link angle."""
    unit_vectors = _to_unit_vectors(tile["embedding"], len(tile["embedding"][0]))
    sums = np.stack([unit_vectors[rows].sum(axis=0) for rows in clusters])
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    # Vectors that cancel out get a zero centre. Every angle to it is 90 degrees and uninformative.
    centres = np.divide(sums, norms, out=np.zeros_like(sums), where=norms > 0.5)
    angles = np.arccos((np.vstack([unit_vectors, centres]) @ centres.T).clip(-1, 1))
    max_angle = max(math.acos(np.clip(min_cosine, -1, 1)), _ANGLE_MARGIN)
    return (angles + _ANGLE_MARGIN) / max_angle
