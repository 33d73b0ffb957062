"""Link graph analysis of stored pages: PageRank and connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
)

from crawlframe.functions.columns import fill_null
from crawlframe.operators.core.graphs import connected_components
from crawlframe.operators.core.skew import SaltedLookup, row_count
from crawlframe.operators.pages.parsing import extract_links, readable_pages
from crawlframe.operators.pages.redirects import page_states
from crawlframe.sources.scratch import materialize, materialize_concurrently

_STEPS_PER_WRITE = 5


def link_edges(pages: DataFrame, follow_redirects: bool = False) -> DataFrame:
    """Return the distinct (src_url, dst_url) edges from current pages, excluding self-loops."""
    edges = extract_links(readable_pages(pages)).select("src_url", "dst_url")
    if follow_redirects:
        edges = edges.union(page_states(pages).select("url", "next_url"))
    # Filter via explode, since Spark would resolve the URL again for each reference in a where().
    other_urls = F.filter(array("dst_url"), lambda url: url != col("src_url"))
    return edges.select("src_url", explode(other_urls).alias("dst_url")).distinct()


def _build_indexed_graph(
    pages: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored URLs with numeric `node` ids, and the (src, dst) edges between them."""
    # Sort so that the ids are deterministic across task retries.
    urls = pages.select("url").distinct().sortWithinPartitions("url")
    indexed_urls = urls.withColumn("node", monotonically_increasing_id())
    nodes, edges = materialize_concurrently(indexed_urls, edges)
    dst_nodes = nodes.toDF("dst_url", "dst")
    joined = SaltedLookup(edges, ["dst_url"]).join(
        edges, dst_nodes, "inner", spread_by="src_url"
    )
    return nodes, joined.join(nodes.toDF("src_url", "src"), "src_url").select(
        "src", "dst"
    )


def link_rank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of every stored URL over a fixed number of iterations.

    Each iteration propagates scores along links, then distributes the remaining rank mass evenly
    so that scores sum to 1. Propagation is linear, so a score of 1 per page is propagated
    repeatedly without waiting for intermediate totals, and the steps are combined in a weighted
    sum at the end.
    """
    nodes, edges = _build_indexed_graph(pages, link_edges(pages))
    adjacency = edges.groupBy(col("src").alias("node")).agg(
        collect_list("dst").alias("targets")
    )
    adjacency = materialize(adjacency)

    scores = nodes.select("node", lit(1.0).alias("value"), lit(0).alias("step"))
    batches, pending = [scores], []
    for step in range(1, iterations + 1):
        contribution = (col("value") * damping / size("targets")).alias("value")
        scores = (
            scores.join(adjacency, "node")
            .select(explode("targets").alias("node"), contribution)
            .groupBy("node")
            .agg(F.sum("value").alias("value"), lit(step).alias("step"))
        )
        pending.append(scores)
        if step % _STEPS_PER_WRITE == 0 or step == iterations:
            batches.append(materialize(reduce(DataFrame.union, pending)))
            scores = batches[-1].filter(col("step") == step)
            pending = []
    step_scores = reduce(DataFrame.union, batches)

    totals = dict(step_scores.groupBy("step").sum("value").collect())
    # weights[k] is the rank mass distributed evenly to each page k iterations ago.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * totals.get(lag, 0) for lag, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated) / max(row_count(nodes), 1))

    metrics = [
        step_scores.select(
            "node", (col("value") * get(lit(weights), "step")).alias("score")
        ),
        adjacency.select(explode("targets").alias("node"), lit(1).alias("in_links")),
        adjacency.select("node", size("targets").alias("out_links")),
    ]
    sums = [
        fill_null(F.sum(name), 0).alias(name)
        for name in ("score", "in_links", "out_links")
    ]
    merged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    return nodes.join(merged.groupBy("node").agg(*sums), "node").drop("node")


def link_islands(pages: DataFrame, crawl_starts: DataFrame) -> DataFrame:
    """Return each stored URL's connected component (`island`) and whether it contains a seed.

    Both links and redirects count as edges.
    """
    nodes, edges = _build_indexed_graph(pages, link_edges(pages, follow_redirects=True))
    seeds = crawl_starts.select(
        col("start_url").alias("url"), lit(True).alias("seeded")
    ).distinct()
    members = materialize(
        nodes.join(seeds, "url", "left")
        .join(connected_components(edges), "node", "left")
        .select("url", "seeded", coalesce("component", "node").alias("component"))
    )
    components = members.groupBy("component").agg(
        F.min("url").alias("island"),
        count("*").alias("island_size"),
        (count("seeded") > 0).alias("seeded"),
    )
    joined = SaltedLookup(members, ["component"]).join(
        members.drop("seeded"), components, "inner", "url"
    )
    return joined.select("url", "island", "island_size", "seeded")
