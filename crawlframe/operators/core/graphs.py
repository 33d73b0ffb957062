"""Graph traversals that need only a logarithmic number of joins, even for long paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from crawlframe.operators.core.skew import SaltedLookup, row_count
from crawlframe.sources.scratch import materialize, materialize_concurrently


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every node reachable from each start node, with its distance in `steps`.

    `edges` has one (node, next) row per node with a successor. `start_nodes` has `node` and any
    columns that identify the traversal. A chain ends at a node with no successor or on closing a
    cycle. Uses pointer jumping: each iteration doubles the path length and the hops per edge.
    """
    visited = materialize(
        start_nodes.distinct().withColumn("steps", lit(0).cast("long"))
    )
    for iteration in count():
        frontier = _advance_nodes(visited, "node", edges).withColumn(
            "steps", col("steps") + 2**iteration
        )
        grouped = visited.unionByName(frontier).groupBy(*start_nodes.columns)
        previous_count = row_count(visited)
        expanded = grouped.agg(F.min("steps").alias("steps"))
        visited, edges = materialize_concurrently(
            expanded, _advance_nodes(edges, "next", edges)
        )
        if row_count(visited) == previous_count:
            return visited


def _advance_nodes(
    df: DataFrame, column: str, edges: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace each node in `column` with its successor. A left join keeps nodes without one."""
    targets = edges.select(col("node").alias(column), col("next").alias("_target"))
    joined = SaltedLookup(df, [column]).join(df, targets, how, spread_by="*")
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (node, component) row per node of undirected (src, dst) edges, ignoring self-loops.

    Each component is labelled with an arbitrary member. Uses randomised contraction (Boegeholz,
    Brand and Todor, 2020): every node merges into the neighbour with the lowest hash, shrinking the
    graph by a constant factor per iteration; the merges are then composed in reverse order.
    Alternate iterations use the lowest node ID instead, contracting a star around it in one step.
    """
    merges = []
    edges = _normalize_edges(edges)
    while not merges or not edges.isEmpty():
        endpoints = array("src", "dst")
        neighbours = edges.select(
            explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        neighbours = neighbours.select("node", explode("ends").alias("near"))
        order = xxhash64(lit(len(merges)), "near") if len(merges) % 2 else "near"
        representative = min_by("near", order)
        merge = materialize(
            neighbours.groupBy("node").agg(representative.alias("next"))
        )
        edges = _normalize_edges(
            _advance_nodes(_advance_nodes(edges, "src", merge), "dst", merge)
        )
        merges.append(merge)

    components = merges.pop()
    while merges:
        components = _advance_nodes(merges.pop(), "next", components, "left")
    return components.select("node", col("next").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return materialize(
        edges.filter(col("src") != col("dst")).select(*ordered).distinct()
    )
