"""Scraping and crawling jobs that run on stored pages instead of live sites."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from crawlframe.actions import run_concurrently
from crawlframe.functions.responses import body_digest, body_size
from crawlframe.functions.selectors import Field
from crawlframe.functions.urls import host_of
from crawlframe.operators.pages import crawlers, link_graph, parsing, records, redirects
from crawlframe.operators.pages.site_crawler import crawl_sites
from crawlframe.operators.pages.spiders import SITE_SPIDER, Spider, SpiderRun
from crawlframe.plans import output_folder
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.page_files import write_files
from crawlframe.sources.record_store import RecordStore
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table


def _load_readable_pages(
    spark: SparkSession, data_dir: str, *selectors: str
) -> DataFrame:
    return parsing.readable_pages(
        read_table(spark, data_dir, "crawled_pages"), *selectors
    )


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from the current pages, in order, with anchor text and absolute target URL.

    Same-page fragment links and non-HTTP(S) links have no target.
    """
    return parsing.extract_links(
        _load_readable_pages(spark, data_dir), with_anchor=True
    )


def record_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[Field] = records.OUTLINE_FIELDS,
) -> DataFrame:
    """Scrape one record from each raw page using a list of `Field` selectors.

    Records are saved as JSON. In the returned DataFrame, list fields are joined with '|'.
    """
    pages = read_table(spark, data_dir, "pages").withColumnRenamed("html", "body")
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/page_records", file_format="json"
    )
    return records.join_list_fields(
        table.replace(parsing.extract_records(pages, fields))
    )


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape owner, name, description, tags, counts and last commit from project pages."""
    pages = _load_readable_pages(spark, data_dir, records.DETAIL_NAME_SELECTOR)
    return records.join_list_fields(records.detail_records(pages))


def quote_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrape one record per quote block from the current pages and save the records as JSON."""
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/quotes", file_format="json"
    )
    pages = _load_readable_pages(spark, data_dir, records.QUOTE_BLOCK_SELECTOR)
    return records.join_list_fields(table.replace(records.quotes(pages)))


def custom_page_parser(
    spark: SparkSession,
    data_dir: str,
    callback: Callable[[parsing.Page], Iterable] = records.parse_paragraphs,
    record_schema: str = records.PARAGRAPH_SCHEMA,
) -> DataFrame:
    """Run a custom parse callback on stored pages without network access.

    The callback takes a `Page` and yields `Follow` requests and mappings matching `record_schema`.
    Returns one row per yielded item, or an error row for a page on which the callback failed.
    Record fields are prefixed with 'record_' to avoid column name collisions.
    """
    results = parsing.run_callback(
        _load_readable_pages(spark, data_dir), callback, record_schema
    )
    field_names = results.schema["record"].dataType.names
    record_cols = (col("record")[name].alias(f"record_{name}") for name in field_names)
    return results.select("url", "pos", "kind", *record_cols, "follow_url", "error")


def record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the version history (SCD Type 2) of each project page's record across fetches.

    Each fetch is parsed once and its record is stored, so a late-arriving fetch can still split an
    existing version. The written history includes all fields.
    """
    store = RecordStore(spark, output_folder(spark, output_dir))
    store.merge(read_table(spark, data_dir, "crawled_pages"))
    return store.versions().select(
        "repo_url",
        "version_no",
        "valid_from",
        "valid_to",
        "fetches",
        "star_count",
        "changed_fields",
    )


def selector_drift(spark: SparkSession, data_dir: str, min_empty: int = 5) -> DataFrame:
    """Detect selectors broken by a site redesign.

    A host and field are reported when a previously populated field is empty in the latest
    `min_empty` or more consecutive records.
    """
    fetched = materialize(
        records.fetched_records(read_table(spark, data_dir, "crawled_pages"))
    )
    return records.detect_selector_drift(fetched, min_empty)


def page_files_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each host's numbered pages to HTML files, one per page number.

    Uses the latest fetch for each file and returns the file metadata.
    """
    files = materialize(
        records.numbered_page_files(read_table(spark, data_dir, "crawled_pages"))
    )
    write_files(files, f"{output_folder(spark, output_dir)}/page_files")
    return files.select(
        concat_ws("/", "folder", "name").alias("file_path"),
        "url",
        "page_id",
        body_size("body").alias("file_bytes"),
        body_digest("body").alias("file_sha256"),
        "overwritten",
    )


def site_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crawl entire sites from their seed URLs, following links and redirects among stored pages.

    Returns each crawl's URLs with their depth. Progress is checkpointed under `output_dir`, and a
    rerun with the same directory and input resumes the crawl.
    """
    out_dir = output_folder(spark, output_dir)
    seeds, pages = read_tables(spark, data_dir, "crawl_starts", "crawled_pages")
    links = Table(spark, f"{out_dir}/crawl_links")
    progress = Table(spark, f"{out_dir}/crawl_progress")
    visited = crawl_sites(seeds.filter(col("kind") == "site"), pages, links, progress)
    return Table(spark, f"{out_dir}/visited_urls").replace(visited)


def spider_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spider: Spider = SITE_SPIDER,
) -> DataFrame:
    """Run a spider's chained parse callbacks on stored pages until no requests remain.

    Each site crawl starts with the spider's first callback and is restricted to its allowed hosts.
    Each callback's records are saved as JSON, and requests without a readable page are saved for
    fetching. Returns one row per record. An interrupted run resumes from `output_dir`.
    """
    out_dir = output_folder(spark, output_dir)
    seeds, pages = read_tables(spark, data_dir, "crawl_starts", "crawled_pages")
    run = SpiderRun(spider, seeds.filter(col("kind") == "site"), pages, out_dir)

    def write_records(name: str) -> DataFrame:
        return Table(spark, f"{out_dir}/{name}_records", file_format="json").replace(
            run.records(name)
        )

    callback_names = [
        name for name, callback in spider.callbacks.items() if callback.record_schema
    ]
    outputs = run_concurrently(
        spark,
        *(partial(write_records, name) for name in callback_names),
        partial(Table(spark, f"{out_dir}/requests_to_fetch").replace, run.unread()),
        partial(Table(spark, f"{out_dir}/callback_errors").replace, run.errors()),
    )
    run.finish()
    return run.summary(dict(zip(callback_names, outputs)))


def listing_scrape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crawl paginated listings and scrape each item's project page.

    Records are saved as JSON without duplicates. Items with no record go to a separate table.
    """
    out_dir = output_folder(spark, output_dir)
    seeds, pages = read_tables(spark, data_dir, "crawl_starts", "crawled_pages")
    items = materialize(
        crawlers.scrape_listings(seeds.filter(col("kind") == "listing"), pages)
    )
    scraped = items.filter(col("repo_name").isNotNull())
    key_cols = ["crawl_id", "repo_url"]
    failed = items.filter(col("repo_name").isNull()).select(*key_cols, "page_no")
    run_concurrently(
        spark,
        partial(
            Table(spark, f"{out_dir}/listed_records", file_format="json").append_new,
            scraped,
            key_cols,
        ),
        partial(Table(spark, f"{out_dir}/items_without_record").replace, failed),
    )
    return records.join_list_fields(scraped)


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
) -> DataFrame:
    """Compute the crawl frontier: missing pages within `max_depth` links of a seed.

    The frontier is written as a batch of requests, each with its depth and referring page.
    """
    seeds, pages = read_tables(spark, data_dir, "crawl_starts", "crawled_pages")
    frontier = crawlers.find_frontier(seeds, pages, max_depth)
    requests = frontier.withColumns({"method": lit("GET"), "host": host_of("url")})
    table = Table(spark, f"{output_folder(spark, output_dir)}/next_requests")
    return table.replace(requests).select(frontier.columns)


def redirect_resolve(
    spark: SparkSession, data_dir: str, max_requests: int = redirects.MAX_REQUESTS
) -> DataFrame:
    """Resolve each redirect chain to its final URL, as an HTTP client would.

    A chain either resolves or stops at a missing page, a missing Location header, a loop or the
    `max_requests` limit.
    """
    states = materialize(
        redirects.page_states(read_table(spark, data_dir, "crawled_pages"))
    )
    return redirects.resolve_redirects(states, max_requests)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that lead to an error, along with their source pages.

    Links to pages that were never fetched are not considered broken.
    """
    return redirects.find_broken_links(read_table(spark, data_dir, "crawled_pages"))


def link_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Score stored pages by PageRank so that important pages can be refreshed first."""
    return link_graph.link_rank(
        read_table(spark, data_dir, "crawled_pages"), iterations
    )


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link graph's connected components and identify those unreachable from any seed."""
    return link_graph.link_islands(
        *read_tables(spark, data_dir, "crawled_pages", "crawl_starts")
    )
