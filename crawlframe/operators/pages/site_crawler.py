"""Crawl entire sites over stored pages, with no depth limit.

One join per BFS level would scan all links once for every page of a long paginated listing.
Instead, the link graph is partitioned into blocks (a host, or a slice of a large host), and each
iteration fully traverses every block that a crawl has entered. A URL is reopened if a later
iteration finds a shorter path to it, which keeps depths exact. The number of iterations depends on
the hops between blocks rather than on crawl depth.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_size, col, lit, xxhash64

from crawlframe.functions.columns import fill_null
from crawlframe.functions.urls import host_of
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline
from crawlframe.operators.core.versions import get_earliest_records
from crawlframe.operators.pages.link_graph import link_edges
from crawlframe.operators.pages.parsing import current_pages
from crawlframe.sources.folders import fingerprint_inputs
from crawlframe.sources.tables import Table

_REQUEST_KEY = ["crawl_id", "callback", "url"]
_REACHED_SCHEMA = (
    "crawl_id long, callback string, url string, depth int, data string, via long"
)


def crawl_sites(
    seeds: DataFrame, pages: DataFrame, links: Table, progress: Table
) -> DataFrame:
    """Return every URL each crawl reaches within its allowed hosts, with its minimum `depth`.

    Edges are written to `links` once and each iteration is committed to `progress`, so an
    interrupted crawl resumes from its last commit. It restarts if the pages or seeds have changed.
    """
    version = fingerprint_inputs(seeds, pages)
    if not links.has(version):
        links.replace(link_edges(pages, follow_redirects=True), version)
    edges = links.read().selectExpr(
        "'' AS callback",
        "src_url AS url",
        "'' AS dst_callback",
        "dst_url",
        "'' AS data",
    )
    visited = follow_links(seeds, "", edges, progress, version)
    joined = SaltedLookup(progress.read(), ["url"]).join(
        visited, current_pages(pages), "left", "crawl_id"
    )
    return joined.select("crawl_id", "url", "depth", "status_code")


def follow_links(
    seeds: DataFrame,
    first_callback: str,
    edges: DataFrame,
    progress: Table,
    version: str,
) -> DataFrame:
    """Return each crawl's allowed (callback, url) requests with their minimum (`depth`, `data`).

    An edge connects (callback, url) to (dst_callback, dst_url) and propagates its own `data`, or
    the source request's if that is null. Seeds start with ''. The traversal resumes from
    `progress` if it was written with the same `version`.
    """
    slice_number = Timeline(
        edges.withColumn("host", host_of("url")), ["host"], ["url"]
    ).slice_number

    def with_block(rows: DataFrame) -> DataFrame:
        block_id = xxhash64("host", *([] if slice_number is None else [slice_number]))
        return (
            rows.withColumn("host", host_of("url"))
            .withColumn("block", block_id)
            .drop("host")
        )

    if not progress.has(version):
        seed_requests = seeds.filter(_is_allowed("start_url")).withColumnRenamed(
            "start_url", "url"
        )
        seed_requests = seed_requests.withColumns(
            {"callback": lit(first_callback), "data": lit("")}
        )
        progress.replace(
            seed_requests.selectExpr(
                *_REQUEST_KEY, "0 AS depth", "data", "true AS open"
            ),
            version,
        )
    edges = with_block(edges)
    block_lookup = SaltedLookup(edges, ["block"])

    while not (
        frontier := progress.read(progress.commits()[-1:]).filter("open")
    ).isEmpty():
        active_blocks = with_block(frontier).select("crawl_id", "block").distinct()
        crawls = active_blocks.join(
            seeds.select("crawl_id", "allowed_hosts"), "crawl_id"
        )
        allowed_edges = block_lookup.join(edges, crawls, "inner", "dst_url").filter(
            _is_allowed("dst_url")
        )
        visited = with_block(progress.read().drop("open")).join(
            active_blocks, active_blocks.columns, "semi"
        )
        block_inputs = allowed_edges.drop("allowed_hosts").unionByName(
            with_block(frontier), True
        )
        grouped = block_inputs.unionByName(visited, True).groupBy(active_blocks.columns)
        reached = with_block(grouped.applyInArrow(_traverse_block, _REACHED_SCHEMA))
        # Break ties in favor of existing rows, then of requests that were already expanded.
        candidates = reached.selectExpr(
            *_REQUEST_KEY, "depth", "data", "block != via AS open", "true AS new"
        )
        combined = candidates.unionByName(progress.read().withColumn("new", lit(False)))
        best_paths = get_earliest_records(
            combined, _REQUEST_KEY, ["depth", "data", "new", "open"]
        )
        progress.append(best_paths.filter("new").drop("new"))
    return get_earliest_records(
        progress.read().drop("open"), _REQUEST_KEY, ["depth", "data"]
    )


def _is_allowed(url_col: str) -> Column:
    hosts = col("allowed_hosts")
    return (fill_null(array_size(hosts), 0) == 0) | array_contains(
        hosts, host_of(url_col)
    )


def _traverse_block(rows: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from one crawl's frontier over the edges of one block.

    Return the requests that are newly discovered or reached with a lower (depth, data) cost.
    """
    adjacency = defaultdict(list)
    best_costs = {}
    heap = []
    updates = {}
    columns = ("callback", "url", "dst_callback", "dst_url", "depth", "data", "open")
    for callback, url, *target, depth, data, is_open in zip(
        *(rows[c].to_pylist() for c in columns)
    ):
        request = callback, url
        if depth is None:
            adjacency[request].append((tuple(target), data))
        else:
            best_costs[request] = min(
                (depth, data), best_costs.get(request, (math.inf,))
            )
            if is_open:
                heapq.heappush(heap, (depth, data, request))
    while heap:
        depth, source_data, request = heapq.heappop(heap)
        for target, data in adjacency.pop(request, ()):
            cost = depth + 1, source_data if data is None else data
            if cost < best_costs.get(target, (math.inf,)):
                best_costs[target] = updates[target] = cost
                heapq.heappush(heap, (*cost, target))
    return pa.table(
        {
            "crawl_id": pa.repeat(rows["crawl_id"][0], len(updates)),
            "callback": pa.array((callback for callback, _ in updates), pa.string()),
            "url": pa.array((url for _, url in updates), pa.string()),
            "depth": pa.array((depth for depth, _ in updates.values()), pa.int32()),
            "data": pa.array((data for _, data in updates.values()), pa.string()),
            "via": pa.repeat(rows["block"][0], len(updates)),
        }
    )
