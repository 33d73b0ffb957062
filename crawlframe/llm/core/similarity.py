"""Similarity join framework: exact deduplication, tiled comparison and connected components.

Matching pairs (links) are never materialised as Spark rows. Each tile emits a link count and one
connected row per input row, so a group of n near-duplicates produces O(n) rows rather than O(n^2).
Large groups are also partitioned into `cells`. When the triangle inequality resolves a pair of
cells, their links are counted from the cell sizes without comparing their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_union,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from crawlframe.functions.columns import fill_null, sum_if
from crawlframe.llm.core import cells
from crawlframe.llm.core.arrays import column
from crawlframe.llm.core.staging import join_lookup_table, stage
from crawlframe.operators.core.graphs import connected_components
from crawlframe.operators.core.skew import SaltedLookup, row_count

_LINKS_SCHEMA = "id long, n_links long, leader long"

# Cell bitmasks for rows outside every cell of a group's main family, and for all rows.
_OUTSIDERS, _EVERYONE = -(2**63), -1


class DeduplicatedRows(NamedTuple):
    """`members` has (id, representative, copies); `distinct` has the representatives' rows."""

    members: DataFrame
    distinct: DataFrame


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join staged rows to a lookup table that grows with the corpus, salting hot keys by `id`.

    The lookup table is staged too, leaving two plain shuffles whose remaining skew Spark handles.
    """
    return SaltedLookup(rows, [key]).join(rows, stage(lookup_df), how, spread_by="id")


def deduplicate_by_content(rows: DataFrame, content: Column) -> DeduplicatedRows:
    """Deduplicate rows by the SHA-256 of their non-null `content`, keeping the lowest `id`.

    Rows with a null id are dropped. If several rows share an id, the one with the lowest digest is
    used.
    """
    rows = rows.filter(col("id").isNotNull()).withColumn(
        "digest", unhex(sha2(content, 256))
    )
    digests = stage(rows.groupBy("id").agg(F.min("digest").alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("representative"), count("*").alias("copies")
    )
    members = stage(salted_join(digests, groups, "digest"))
    representatives = members.filter("id = representative").drop("representative")
    distinct_df = rows.join(representatives, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )
    return DeduplicatedRows(members.drop("digest"), stage(distinct_df.drop("digest")))


class TileComparator(NamedTuple):
    """Defines how a tile's rows are compared after being joined to `content` on id.

    `links` returns the row indices of matching pairs. `distances` must be a metric under which rows
    match at a distance of at most 1. `limit` is the target total `weight` for each side of a tile.
    """

    content: DataFrame
    links: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    distances: cells.DistanceFunction
    weight: Column
    limit: int


def find_links(
    rows: DataFrame, key: Sequence[str], is_home: Column, how: TileComparator
) -> DataFrame:
    """Compare probe rows (`asks`) with build rows (`answers`) in each group of staged rows.

    Returns link summaries for `assign_components`. `is_home` must select at most one group per id:
    the group in which that id can be assigned a cell.
    """
    assignments = _assign_oversized_groups_to_cells(rows.filter(is_home), key, how)
    find_pairs = how.links

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = find_pairs(tile)
        family, cell, linked = (
            column(tile, name) for name in ("family", "cell", "linked")
        )
        is_new = (family[left] != family[right]) | (linked[left] & cell[right] == 0)
        return summarise_links(tile, left[is_new], right[is_new])

    if assignments is None:
        rows = rows.withColumns(
            dict.fromkeys(["family", "cell", "linked", "part"], lit(0))
        )
    else:
        assignments, resolved_links = _resolve_cell_links(assignments)
        rows = _partition_unresolved_pairs(rows, key, assignments, how)
    tiles = in_tiles(rows, [*key, "part"], how.weight, how.limit).join(
        how.content, "id"
    )
    tile_links = tiles.groupBy(*key, "part", "tile").applyInArrow(
        compare_tile, _LINKS_SCHEMA
    )
    return tile_links if assignments is None else tile_links.union(resolved_links)


def _assign_oversized_groups_to_cells(
    rows: DataFrame, key: Sequence[str], how: TileComparator
) -> DataFrame | None:
    """Assign cells to rows in groups too large for one tile. `family` is the group's lowest id."""
    # The sample must fit on one side of a single tile.
    sample_size = least(floor(how.limit / F.max(how.weight)), lit(cells.SAMPLE_ROWS))
    groups = rows.groupBy(*key).agg(
        F.min("id").alias("family"),
        F.sum(how.weight).alias("_weight"),
        greatest(sample_size, lit(1)).alias("_draws"),
    )
    oversized_groups = stage(groups.filter(col("_weight") > how.limit))
    distance_fn = how.distances
    if not row_count(oversized_groups):
        return None

    def cluster_sample(sample: pa.Table) -> pa.Table:
        return cells.choose_centres(sample, distance_fn)

    def assign_tile_cells(tile: pa.Table) -> pa.Table:
        return cells.assign_cells(tile, distance_fn)

    members = stage(join_lookup_table(rows, oversized_groups, key, "id", "inner"))
    sample_buckets = members.groupBy(
        "family", pmod(xxhash64("id"), "_draws").alias("_lot")
    )
    sample = stage(
        sample_buckets.agg(min_by("id", struct(F.hash("id"), "id")).alias("id"))
    )
    centres = (
        sample.join(how.content, "id")
        .groupBy("family")
        .applyInArrow(cluster_sample, cells.CENTRES_SCHEMA)
    )
    side_flags = {"asks": lit(True), "answers": isnotnull("centre")}
    members = members.join(stage(centres), "id", "left").withColumns(side_flags)
    tiles = in_tiles(members, ["family"], how.weight, how.limit).join(how.content, "id")
    return stage(
        tiles.groupBy("family", "tile").applyInArrow(
            assign_tile_cells, cells.CELL_ASSIGNMENT_SCHEMA
        )
    )


def _contains_cell(cell_mask: Column, cell: Column) -> Column:
    return cell_mask.bitwiseAND(cell) != 0


def _resolve_cell_links(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return assignments with `open` limited to non-empty cells, and links from `linked` cells."""
    cell_stats = assignments.groupBy("family", "cell", "linked").agg(
        F.sum("copies").alias("size"), F.min("id").alias("first")
    )
    family_window = Window.partitionBy("family")
    family_cells = collect_list(struct("cell", "size", "first")).over(family_window)
    linked_cells = F.filter(
        "others", lambda other: _contains_cell(col("linked"), other["cell"])
    )
    cell_stats = stage(
        cell_stats.withColumn("others", family_cells).select(
            "family",
            "cell",
            "first",
            bit_or("cell").over(family_window).alias("occupied"),
            aggregate(
                linked_cells["size"], lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("reach"),
            linked_cells["first"].alias("leaders"),
        )
    )
    summary = cell_stats.withColumn("leader", array_min("leaders")).drop(
        "leaders", "first"
    )
    assignments = stage(
        join_lookup_table(assignments, summary, ["family", "cell"], "id")
    )
    self_link_count = when(
        _contains_cell(col("linked"), col("cell")), col("copies")
    ).otherwise(0)
    row_links = assignments.dropna(subset="leader").select(
        "id", col("reach") - self_link_count, "leader"
    )
    cell_links = cell_stats.select("first", lit(0), explode("leaders"))
    unresolved_mask = col("open").bitwiseAND(col("occupied")).alias("open")
    return assignments.select(
        "id", "family", "cell", "linked", unresolved_mask
    ), row_links.union(cell_links)


def _partition_unresolved_pairs(
    rows: DataFrame, key: Sequence[str], assignments: DataFrame, how: TileComparator
) -> DataFrame:
    """Partition each group to skip pairs already resolved within its most common family.

    Each `part` is a cell bitmask. Rows in those cells form its build side, and rows with exactly
    those cells unresolved form its probe side. Parts with too few probe rows to fill a tile are
    merged to reduce row replication.
    """
    rows = stage(rows.join(assignments, "id", "left"))
    main_families = (
        rows.dropna(subset="family")
        .groupBy(*key)
        .agg(mode("family", True).alias("_main"))
    )
    rows = join_lookup_table(rows, stage(main_families), key, "id")
    in_main_family = col("family") == col("_main")
    probe_mask = when(in_main_family, col("open").bitwiseOR(_OUTSIDERS)).otherwise(
        _EVERYONE
    )
    probe_groups = rows.filter(col("asks") & isnotnull("_main")).groupBy(
        *key, probe_mask.alias("part")
    )
    part = col("part")
    is_full = col("weight") >= how.limit
    merged_mask = bit_or(when(~is_full, part))
    part_masks = array_compact(
        array_append(collect_list(when(is_full, part)), merged_mask)
    )
    parts = probe_groups.agg(F.sum(how.weight).alias("weight")).groupBy(*key)
    parts = stage(
        parts.agg(
            array_distinct(part_masks).alias("_parts"), merged_mask.alias("_pooled")
        )
    )

    group_parts = coalesce("_parts", array(lit(_EVERYONE)))
    probe_part = when(array_contains(group_parts, probe_mask), probe_mask).otherwise(
        col("_pooled")
    )
    row_cell = when(in_main_family, col("cell")).otherwise(_OUTSIDERS)
    side_flags = {
        "asks": col("asks") & (part == probe_part),
        "answers": col("answers") & _contains_cell(part, row_cell),
    }
    rows = (
        join_lookup_table(rows, parts, key, "id")
        .withColumn("part", explode(group_parts))
        .withColumns(side_flags)
    )
    rows = rows.filter("asks OR answers").drop("_main", "_parts", "_pooled", "open")
    return stage(rows.fillna(0, ["family", "cell", "linked"]))


def in_tiles(
    rows: DataFrame, key: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Split each group of staged rows into numbered tiles with about `limit` weight per side.

    Rows need an `id` and the flags `asks` (probe side) and `answers` (build side). Each probe/build
    pair in a group appears in exactly one `tile` with the respective flags set. An oversized group
    with no probe rows or no build rows produces no tiles.
    """
    # A row cannot be split, so cap its weight at the capacity of one side of a tile.
    weight = least(weight, lit(limit))
    grid_sizes = rows.groupBy(*key).agg(
        ceil(sum_if(col("asks"), weight) / limit).alias("_down"),
        ceil(sum_if(col("answers"), weight) / limit).alias("_across"),
    )
    height = fill_null("_down", 1)
    width = fill_null("_across", 1)
    oversized_groups = stage(grid_sizes.filter(greatest(height, width) > 1))
    rows = join_lookup_table(rows, oversized_groups, key, "id").filter(
        height * width > 0
    )
    grid_row = pmod(xxhash64("id"), height)
    grid_col = pmod(xxhash64("id"), width)
    empty_array = array().cast("array<long>")
    probe_tiles = when(
        col("asks"), sequence(grid_row * width, grid_row * width + width - 1)
    )
    build_tiles = when(col("answers"), sequence(grid_col, height * width - 1, width))
    tiles = array_union(
        probe_tiles.otherwise(empty_array), build_tiles.otherwise(empty_array)
    )
    side_flags = {
        "asks": col("asks") & (floor(col("tile") / width) == grid_row),
        "answers": col("answers") & (col("tile") % width == grid_col),
    }
    return (
        rows.withColumn("tile", explode(tiles))
        .withColumns(side_flags)
        .drop("_down", "_across")
    )


def summarise_links(tile: pa.Table, indices: np.ndarray, other: np.ndarray) -> pa.Table:
    """Aggregate matching pairs of row indices into (id, n_links, leader) rows.

    The tile needs `id` and `copies` columns. `leader` is the lowest id in the row's connected
    component within the tile.
    """
    ids = column(tile, "id")
    copies = column(tile, "copies")
    src = np.concatenate([indices, other])
    dst = np.concatenate([other, indices])
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)

    id_order = np.argsort(ids)
    id_ranks = np.argsort(id_order)
    parents = np.arange(len(ids))
    src, dst = id_ranks[src], id_ranks[dst]
    while len(src):
        np.minimum.at(parents, src, dst)
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    links = {"id": ids, "n_links": n_links, "leader": ids[id_order][parents[id_ranks]]}
    return pa.table({name: values[n_links > 0] for name, values in links.items()})


def assign_components(
    members: DataFrame, comparable_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each member's `n_links` and `component_id`, the lowest id in its connected component.

    `comparable_df` has the `id` of each representative eligible for matching, plus any metrics to
    pass through. Exact duplicates of these representatives link to each other; duplicates of all
    others remain singleton components.
    """
    links = stage(links)
    edges = links.select(col("id").alias("src"), col("leader").alias("dst"))
    nodes = stage(connected_components(edges).withColumnRenamed("node", "id"))
    component_ids = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    representatives = (
        comparable_df.join(
            salted_join(nodes, component_ids, "component").drop("component"),
            "id",
            "left",
        )
        .join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
        .withColumns(
            {
                "component_id": coalesce("component_id", "id"),
                "n_links": fill_null("n_links", 0),
            }
        )
    )
    representatives = representatives.withColumnRenamed("id", "representative")
    return salted_join(members, representatives, "representative").withColumns(
        {
            "n_links": fill_null(col("n_links") + col("copies") - 1, 0),
            "component_id": coalesce("component_id", "id"),
        }
    )
