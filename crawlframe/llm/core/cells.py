"""Triangle-inequality pruning of pairwise comparisons in large groups of near-duplicates.

A few centres are chosen from a sample of the group, such as the consensus of each version of a
page. A *cell* is a ring around one centre. The radii of two cells and the distance between their
centres determine whether all their row pairs match (`linked`), none do, or the pairs are unresolved
(`open`) and must be compared.

Distances are normalised so that the match threshold is 1. The sample affects performance only,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from crawlframe.llm.core.arrays import column, to_list_array, lengths_to_segment_ids

SAMPLE_ROWS = 32

# Each cell is one bit of a 64-bit integer, so a set of cells is a bitmask.
_CENTRES, _RINGS = 7, 8
# Rows within this distance never need separate centres.
_MIN_CLUSTER_RADIUS = 0.25
_MARGIN = 1e-9

CENTRES_SCHEMA = "id long, centre long, gaps array<double>"
CELL_ASSIGNMENT_SCHEMA = (
    "id long, copies long, family long, cell long, linked long, open long"
)

# Takes a table and clusters of row indices, each defining a centre. Returns a distance matrix with
# one column per centre, and one row per table row followed by one row per centre.
DistanceFunction = Callable[[pa.Table, Sequence[np.ndarray]], np.ndarray]


def choose_centres(sample: pa.Table, distance_fn: DistanceFunction) -> pa.Table:
    """Greedily cluster a sample, starting with the densest neighbourhood.

    Returns each clustered row's `centre` and that centre's distances to all centres (`gaps`).
    """
    sample, num_rows = sample.sort_by("id"), len(sample)
    pairwise_dists = distance_fn(sample, np.arange(num_rows)[:, None])[:num_rows]
    nearest_dists = np.sort(pairwise_dists, axis=1)[:, :2].max(axis=1)
    is_near = pairwise_dists <= max(2 * np.median(nearest_dists), _MIN_CLUSTER_RADIUS)
    clusters = []
    while is_near.any() and len(clusters) < _CENTRES:
        clusters.append(np.flatnonzero(is_near[is_near.sum(axis=1).argmax()]))
        is_near[:, clusters[-1]] = False

    # Symmetrise the matrix so rounding cannot classify a cell pair differently in each direction.
    centre_dists = np.triu(distance_fn(sample, clusters)[num_rows:], 1)
    labels = lengths_to_segment_ids([len(cluster) for cluster in clusters])
    centre_dists = to_list_array(
        (centre_dists + centre_dists.T)[labels].ravel(),
        np.full(len(labels), len(clusters)),
    )
    ids = sample["id"].take(np.concatenate(clusters))
    return pa.table({"id": ids, "centre": labels, "gaps": centre_dists})


def assign_cells(tile: pa.Table, distance_fn: DistanceFunction) -> pa.Table:
    """Assign each probe row (`asks`) a `cell` and bitmasks of its `linked` and `open` cells.

    The tile must contain all rows returned by `choose_centres`. Rows beyond the match threshold of
    every centre have no cell and are omitted.
    """
    labels = tile["centre"].fill_null(-1).to_numpy()
    clusters = [np.flatnonzero(labels == label) for label in range(labels.max() + 1)]
    centre_dists = tile["gaps"].take([cluster[0] for cluster in clusters]).to_pylist()
    centre_dists = np.kron(centre_dists, np.ones((_RINGS, _RINGS)))
    radii = np.tile(np.arange(1, _RINGS + 1) / _RINGS, len(clusters))
    radius_sums = radii[:, None] + radii
    bits = 1 << np.arange(len(radii))
    is_linked = centre_dists + radius_sums <= 1
    is_unresolved = ~is_linked & (centre_dists - radius_sums <= 1)

    dists = distance_fn(tile, clusters)[: len(tile)] + _MARGIN
    has_cell = column(tile, "asks") & (dists.min(axis=1) < 1)
    cell_idx = dists[has_cell].argmin(axis=1) * _RINGS + (
        dists[has_cell].min(axis=1) * _RINGS
    ).astype(int)
    columns = {name: tile[name].filter(has_cell) for name in ("id", "copies", "family")}
    masks = {"cell": bits, "linked": is_linked @ bits, "open": is_unresolved @ bits}
    return pa.table(
        columns | {name: values[cell_idx] for name, values in masks.items()}
    )
