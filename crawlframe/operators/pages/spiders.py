"""Run a spider of chained parse callbacks to completion over stored pages.

A level-by-level traversal would scan the pages once per link in the longest chain. Instead, each
page is parsed once and passed to every callback. The follow-up requests form a narrow edge table
that the crawler traverses, and the records are then joined to the requests it reached.
"""

from __future__ import annotations

import hashlib
import marshal
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from types import FunctionType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from crawlframe.actions import run_concurrently
from crawlframe.functions.markup import Element
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.pages.crawlers import (
    LISTING_ITEM_SELECTOR,
    NEXT_PAGE_SELECTOR,
)
from crawlframe.operators.pages.parsing import (
    Follow,
    Page,
    make_callback_reader,
    link_target,
    map_pages,
    readable_pages,
)
from crawlframe.operators.pages.records import (
    DETAIL_FIELDS,
    DETAIL_NAME_SELECTOR,
    QUOTE_BLOCK_SELECTOR,
    QUOTE_FIELDS,
)
from crawlframe.operators.pages.redirects import page_states, resolve_redirects
from crawlframe.operators.pages.site_crawler import follow_links
from crawlframe.settings import raise_if_invalid
from crawlframe.sources.folders import Folder, fingerprint_inputs
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table

REQUEST_COLUMNS = ("crawl_id", "callback", "url", "depth", "data")

_CALLBACK_OUTPUT_SCHEMA = """callback string, kind string, number int, href string, follow_with string,
    data string, error string"""


class Callback(NamedTuple):
    """A spider callback and its output schema.

    `parse` takes a `Page` and yields `Follow` requests and mappings matching `record_schema`.
    `shown` maps the spider's summary columns to the record fields that populate them.
    """

    parse: Callable[[Page], Iterable[Mapping | Follow]]
    record_schema: str = ""
    shown: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Spider:
    """Named parse callbacks, the first of which handles the seed URLs.

    `data_name` is the summary column name for the data passed between callbacks.
    """

    callbacks: Mapping[str, Callback]
    data_name: str = "data"

    def __post_init__(self) -> None:
        invalid_names = [
            name
            for name in self.callbacks
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name)
        ]
        errors = [
            f"{name!r} must be lower-case letters, digits and '_'"
            for name in invalid_names
        ]
        raise_if_invalid(
            "spider", errors if self.callbacks else ["it needs a callback"]
        )

    def version(self) -> str:
        """Return a fingerprint of the callbacks' names, code and record schemas.

        It changes on every call if any callback has a closure or positional defaults, or is not a
        plain function.
        """

        def fingerprint_code(parse: Callable) -> bytes:
            is_plain_function = type(parse) is FunctionType and not (
                parse.__closure__ or parse.__defaults__
            )
            return (
                marshal.dumps(parse.__code__, 2)
                if is_plain_function
                else uuid.uuid4().bytes
            )

        parts = [
            (name, fingerprint_code(c.parse), c.record_schema)
            for name, c in self.callbacks.items()
        ]
        return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


class SpiderRun:
    """A spider run that checkpoints each step to a directory.

    If interrupted before `finish`, it is resumed by a run with the same pages, seeds and callbacks.
    `requests` has one row per crawl and (callback, url), with the minimum depth and the minimum
    data passed at that depth. `page_url` is the readable page reached after any redirects, or null.
    """

    def __init__(
        self, spider: Spider, seeds: DataFrame, pages: DataFrame, checkpoint_dir: str
    ) -> None:
        spark = pages.sparkSession
        self._finished = Folder(spark, f"{checkpoint_dir}/finished_runs")
        run_number = len(self._finished.names())
        self._version = version = (
            f"{fingerprint_inputs(seeds, pages)}_{spider.version()}_{run_number}"
        )
        table_names = ("parsed_pages", "readable_urls", "follow_ups", "spider_progress")
        parsed, readable, follow_ups, progress = (
            Table(spark, f"{checkpoint_dir}/{n}") for n in table_names
        )

        def load_or_compute(
            table: Table, compute: Callable[[], DataFrame]
        ) -> DataFrame:
            return (
                table.read()
                if table.has(version)
                else table.replace(compute(), version)
            )

        self.spider = spider
        self._parsed, resolved_urls = run_concurrently(
            spark,
            partial(load_or_compute, parsed, partial(_run_callbacks, pages, spider)),
            partial(load_or_compute, readable, partial(_readable_urls, pages)),
        )
        edges = load_or_compute(
            follow_ups, partial(_build_edges, resolved_urls, self._parsed)
        )
        visited = follow_links(
            seeds, next(iter(spider.callbacks)), edges, progress, version
        )
        url_lookup = SaltedLookup(progress.read(), ["url"])
        self.requests = materialize(
            url_lookup.join(visited, resolved_urls, spread_by="crawl_id")
        )
        self._by_page = SaltedLookup(self.requests, ["callback", "page_url"])

        invalid_follow_ups = self._yielded(
            self._parsed.filter(~col("dst_callback").isin(*spider.callbacks))
        )
        unknown_callbacks = (
            invalid_follow_ups.select("dst_callback").distinct().limit(20).collect()
        )
        raise_if_invalid(
            "follow-ups",
            (f"no callback is named {name!r}" for (name,) in unknown_callbacks),
        )

    def records(self, name: str) -> DataFrame:
        """Return each `record` of a callback with its request and a 1-based `pos` per request."""
        record_rows = self._parsed.filter(
            (col("callback") == name) & (col("kind") == "record")
        )
        return self._yielded(record_rows).select(
            *REQUEST_COLUMNS, "pos", col(f"record_{name}").alias("record")
        )

    def errors(self) -> DataFrame:
        """Return the requests whose callback failed, with the `error` message."""
        return self._yielded(self._parsed.filter(col("kind") == "error")).select(
            *REQUEST_COLUMNS, "error"
        )

    def unread(self) -> DataFrame:
        """Return the requests that have no stored page with status 200 and still need fetching."""
        return self.requests.filter(isnull("page_url")).select(*REQUEST_COLUMNS)

    def summary(self, records: Mapping[str, DataFrame]) -> DataFrame:
        """Union the `records` of all callbacks, selecting each callback's `shown` fields."""
        common_cols = ["crawl_id", "callback", "url", "pos", "depth", "data"]
        dfs = [self.requests.withColumn("pos", lit(0)).select(common_cols).limit(0)]
        for name, df in records.items():
            aliases = (self.spider.callbacks[name].shown or {}).items()
            dfs.append(
                df.select(
                    *common_cols,
                    *(col("record")[field].alias(alias) for alias, field in aliases),
                )
            )
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return combined.withColumnRenamed("data", self.spider.data_name)

    def finish(self) -> None:
        """Mark the run complete so the next one recomputes, as callback helpers may have changed."""
        self._finished.create_text(self._version, "")

    def _yielded(self, parsed: DataFrame) -> DataFrame:
        return self._by_page.join(
            self.requests, parsed.drop("data"), "inner", spread_by="*"
        )


def _run_callbacks(pages: DataFrame, spider: Spider) -> DataFrame:
    """Apply every callback to every readable page and return all output rows."""
    schemas = {
        name: c.record_schema or "none int" for name, c in spider.callbacks.items()
    }
    readers = {
        n: make_callback_reader(c.parse, schemas[n])
        for n, c in spider.callbacks.items()
    }

    def extract_rows(url: str, document: Element) -> Iterator[Mapping]:
        for name, reader in readers.items():
            record_count = 0
            for row in reader(url, document):
                record_count += row["kind"] == "record"
                callback_fields = {
                    "callback": name,
                    "number": record_count,
                    f"record_{name}": row.get("record"),
                }
                yield row | callback_fields

    records_ddl = ", ".join(
        f"record_{name} struct<{schema}>" for name, schema in schemas.items()
    )
    rows = map_pages(
        readable_pages(pages), extract_rows, f"{_CALLBACK_OUTPUT_SCHEMA}, {records_ddl}"
    )
    is_follow_up = col("kind") == "follow"
    return (
        rows.withColumns(
            {
                "pos": col("number"),
                "dst_url": link_target("url", "href"),
                "dst_callback": when(is_follow_up, coalesce("follow_with", "callback")),
            }
        )
        .withColumnRenamed("url", "page_url")
        .drop("number", "href", "follow_with")
    )


def _readable_urls(pages: DataFrame) -> DataFrame:
    """Map each `url` that resolves to status 200, directly or via redirects, to its `page_url`."""
    states = materialize(page_states(pages))
    direct = states.filter(col("status_code") == 200).select(
        "url", col("url").alias("page_url")
    )
    redirected = resolve_redirects(states).filter(
        "result = 'resolved' AND final_status = 200"
    )
    return direct.union(redirected.select("url", "final_url"))


def _build_edges(reads: DataFrame, parsed: DataFrame) -> DataFrame:
    edge_cols = ["callback", "dst_callback", "dst_url", "data"]
    follow_ups = (
        parsed.filter(isnotnull("dst_url")).select("page_url", *edge_cols).distinct()
    )
    return (
        SaltedLookup(reads, ["page_url"])
        .join(reads, follow_ups, "inner", "url")
        .select("url", *edge_cols)
    )


def _parse_index(page: Page) -> Iterator[Follow]:
    for href, url in page.links():
        callback = (
            "listing" if "/search?" in url else "quotes" if "/page/" in url else "index"
        )
        yield Follow(href, callback, data=url)


def _parse_listing(page: Page) -> Iterator[Follow]:
    for link in page.select(NEXT_PAGE_SELECTOR)[:1]:
        yield Follow(link.attribute("href"))
    for link in page.select(LISTING_ITEM_SELECTOR):
        yield Follow(link.attribute("href"), "detail")


def _parse_quotes(page: Page) -> Iterator[Mapping | Follow]:
    for block in page.select(QUOTE_BLOCK_SELECTOR):
        yield {field.name: field.read(block) for field in QUOTE_FIELDS}
    yield from (Follow(href) for href, url in page.links() if "/page/" in url)


def _parse_detail(page: Page) -> Iterator[Mapping]:
    if page.select(DETAIL_NAME_SELECTOR):
        record = {field.name: field.read(page.document) for field in DETAIL_FIELDS}
        yield record | {"repo_url": page.url}


# Discovers a site's listings and quotes from its home page, recording the link that led to each.
SITE_SPIDER = Spider(
    {
        "index": Callback(_parse_index),
        "listing": Callback(_parse_listing),
        "quotes": Callback(
            _parse_quotes,
            ", ".join(field.column for field in QUOTE_FIELDS),
            {"title": "quote_text", "author": "author"},
        ),
        "detail": Callback(
            _parse_detail,
            ", ".join(["repo_url string", *(field.column for field in DETAIL_FIELDS)]),
            {"title": "repo_name", "author": "owner"},
        ),
    },
    data_name="section",
)
