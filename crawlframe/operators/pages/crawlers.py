"""Crawlers that run over stored pages: paginated listings and the crawl frontier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crawlframe.functions.markup import Element
from crawlframe.functions.selectors import Selector
from crawlframe.functions.urls import host_of
from crawlframe.operators.core.graphs import traverse_chains
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_earliest_records
from crawlframe.operators.pages.link_graph import link_edges
from crawlframe.operators.pages.parsing import link_target, map_pages, readable_pages
from crawlframe.operators.pages.records import DETAIL_NAME_SELECTOR, detail_records
from crawlframe.operators.proxy.rules import allowed_hosts
from crawlframe.sources.scratch import materialize

# CSS selectors for a listing page's items and its next-page link.
LISTING_ITEM_SELECTOR = "ul[class=repo-list] > div h3 > a"
NEXT_PAGE_SELECTOR = "a[class=next_page]"

_LEVELS_PER_WRITE = 3


def _expand_levels(
    level: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    num_levels: int,
) -> DataFrame:
    """Expand several BFS levels in one query plan so that the edges are shuffled only once."""
    levels = []
    for _ in range(num_levels):
        level = expand(level)
        levels.append(level)
    return get_earliest_records(reduce(DataFrame.unionByName, levels), key, ["depth"])


def find_frontier(
    crawl_starts: DataFrame, pages: DataFrame, max_depth: int = 6
) -> DataFrame:
    """Return the allowed, unfetched URLs within `max_depth` links of any seed."""
    seeds = crawl_starts.select(
        lit(None).cast("string").alias("parent_url"), col("start_url").alias("url")
    )
    links = seeds.union(materialize(link_edges(pages))).withColumn(
        "host", host_of("url")
    )
    allowed = SaltedLookup(links, ["host"]).join(
        links, allowed_hosts(crawl_starts), "semi", spread_by="*"
    )
    edges = materialize(allowed.drop("host"))

    def expand(level: DataFrame, visited: DataFrame) -> DataFrame:
        parents = level.select(
            col("url").alias("parent_url"), (col("depth") + 1).alias("depth")
        )
        children = edges.join(parents, "parent_url")
        return get_earliest_records(children, ["url"], ["parent_url"]).join(
            visited, "url", "anti"
        )

    visited = (
        edges.filter(col("parent_url").isNull()).distinct().withColumn("depth", lit(0))
    )
    for depth in range(0, max_depth, _LEVELS_PER_WRITE):
        level = visited.filter(col("depth") == depth)
        num_levels = min(_LEVELS_PER_WRITE, max_depth - depth)
        discovered = _expand_levels(
            level, partial(expand, visited=visited), ["url"], num_levels
        )
        visited = materialize(discovered).unionByName(visited)
    unfetched = visited.join(pages.select("url").distinct(), "url", "anti")
    return unfetched.select("url", "depth", "parent_url")


def scrape_listings(
    crawl_starts: DataFrame,
    pages: DataFrame,
    item_css: str = LISTING_ITEM_SELECTOR,
    next_css: str = NEXT_PAGE_SELECTOR,
) -> DataFrame:
    """Return each crawl's listing items with the first `page_no` they appear on and their details.

    The detail fields are null for an item that has no readable detail page.
    """
    item_selector = Selector(item_css)
    next_selector = Selector(next_css)

    def extract_hrefs(url: str, document: Element) -> Sequence[tuple]:
        matches = [(False, element) for element in item_selector.select(document)]
        matches += [(True, element) for element in next_selector.select(document)[:1]]
        return [(is_next, element.attribute("href")) for is_next, element in matches]

    hrefs = map_pages(
        readable_pages(pages, item_css, next_css),
        extract_hrefs,
        "is_next boolean, href string",
    )
    links = materialize(
        hrefs.select(
            "is_next",
            col("url").alias("node"),
            link_target("url", "href").alias("next"),
        )
    ).dropna()
    listings = traverse_chains(
        crawl_starts.select("crawl_id", col("start_url").alias("node")),
        links.filter("is_next").drop("is_next"),
    )
    items = materialize(
        SaltedLookup(listings, ["node"])
        .join(listings, links.filter(~col("is_next")), "inner", spread_by="crawl_id")
        .groupBy("crawl_id", col("next").alias("repo_url"))
        .agg((F.min("steps") + 1).cast("int").alias("page_no"))
    )
    detail_urls = items.select(col("repo_url").alias("url")).distinct()
    records = detail_records(
        readable_pages(pages, DETAIL_NAME_SELECTOR).join(detail_urls, "url", "semi")
    )
    joined = SaltedLookup(items, ["repo_url"]).join(
        items, records, spread_by="crawl_id"
    )
    return joined.select(*items.columns, *records.columns[1:])
