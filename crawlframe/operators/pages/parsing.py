"""Parse stored pages into rows. HTML parsing runs in Python; everything else runs in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crawlframe.functions import urls
from crawlframe.functions.columns import all_of, any_of, bind, fill_null
from crawlframe.functions.markup import Element, parse_html
from crawlframe.functions.selectors import Field, Selector
from crawlframe.keys import PAGE_ORDER
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.sources.folders import repartition_across_cores


def current_pages(pages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the latest fetch of each `url`, with its status code and `extra_cols`."""
    return get_latest_records(
        pages.select("url", *PAGE_ORDER, "status_code", *extra_cols),
        ["url"],
        PAGE_ORDER,
    )


def may_match(*selectors: str) -> Column:
    """Build a cheap regex prefilter on `body` that excludes pages no selector can match."""
    return any_of(
        all_of(map(col("body").rlike, Selector(selector).required_patterns()))
        for selector in selectors
    )


def readable_pages(pages: DataFrame, *selectors: str) -> DataFrame:
    """Return the `url` and `body` of each page whose latest fetch has status 200.

    If selectors are given, pages that cannot match any are excluded without shuffling their bodies.
    """
    is_candidate = (col("status_code") == 200) & (
        may_match(*selectors) if selectors else True
    )
    latest_pages = current_pages(
        pages, when(is_candidate, fill_null("body", "")).alias("body")
    )
    return latest_pages.where(col("body").isNotNull()).select("url", "body")


def link_target(page_url: str, href: str) -> Column:
    """Resolve a link to an absolute URL, or null for fragment-only and non-HTTP(S) links."""
    trimmed = btrim(href, lit(" \t\n\f\r"))
    target = when(~trimmed.startswith("#"), urls.resolve(page_url, trimmed))
    return bind(target, lambda url: when(urls.is_http_url(url), url))


def map_pages(
    pages: DataFrame,
    extract_rows: Callable[[str, Element], Iterable[tuple | Mapping]],
    schema: str,
) -> DataFrame:
    """Apply `extract_rows(url, document)` to each page to produce rows matching `schema`.

    Each row also gets a 1-based `pos` within its page and every input column except `body`.
    Streaming DataFrames are supported.
    """
    row_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(row_schema)
    page_schema = pages.drop("body").schema

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_indices, positions, rows = [], [], []
            bodies = batch["body"].cast(pa.binary())
            for page_index, (url, body) in enumerate(zip(batch["url"], bodies)):
                document = parse_html((body.as_py() or b"").decode(errors="replace"))
                for position, row in enumerate(
                    extract_rows(url.as_py(), document), start=1
                ):
                    page_indices.append(page_index)
                    positions.append(position)
                    rows.append(row)
            passthrough = batch.drop_columns("body").take(
                pa.array(page_indices, pa.int32())
            )
            new_cols = [
                pa.array(positions, pa.int32()),
                *pa.array(rows, row_type).flatten(),
            ]
            yield pa.record_batch(
                [*passthrough.columns, *new_cols],
                [*page_schema.names, "pos", *row_schema.names],
            )

    output_schema = StructType(
        [*page_schema, *StructType.fromDDL("pos int"), *row_schema]
    )
    return repartition_across_cores(pages).mapInArrow(parse_batches, output_schema)


def extract_records(
    pages: DataFrame, fields: Sequence[Field], required: str | None = None
) -> DataFrame:
    """Extract one record per page, limited to pages matching the `required` selector if given."""
    required_selector = None if required is None else Selector(required)

    def extract_rows(url: str, document: Element) -> Iterator[tuple]:
        if required_selector is None or required_selector.select(document):
            yield tuple(field.read(document) for field in fields)

    candidates = (
        pages if required_selector is None else pages.where(may_match(required))
    )
    return map_pages(
        candidates, extract_rows, ", ".join(field.column for field in fields)
    ).drop("pos")


def extract_blocks(
    pages: DataFrame, block_selector: str, fields: Sequence[Field]
) -> DataFrame:
    """Extract one record per element matching `block_selector`, with `fields` scoped to it."""
    selector = Selector(block_selector)

    def extract_rows(url: str, document: Element) -> list[tuple]:
        return [
            tuple(field.read(block) for field in fields)
            for block in selector.select(document)
        ]

    schema = ", ".join(field.column for field in fields)
    return map_pages(pages.where(may_match(block_selector)), extract_rows, schema)


def extract_links(pages: DataFrame, with_anchor: bool = False) -> DataFrame:
    """Extract one row per link with `src_url`, `pos`, `dst_url` and optional `anchor` text."""

    def extract_rows(url: str, document: Element) -> Iterator[tuple]:
        for element in document.descendants("a"):
            if (href := element.attribute("href")) is not None:
                yield (element.text(), href) if with_anchor else (href,)

    schema = "anchor string, href string" if with_anchor else "href string"
    return (
        map_pages(pages.where(may_match("a[href]")), extract_rows, schema)
        .withColumn("dst_url", link_target("url", "href"))
        .withColumnRenamed("url", "src_url")
        .drop("href")
    )


class Page(NamedTuple):
    """A parsed page passed to a parse callback."""

    url: str
    document: Element

    def select(self, selector: str) -> list[Element]:
        """Return the elements that match `selector`."""
        return Selector(selector).select(self.document)

    def links(self) -> list[tuple[str, str]]:
        """Return an (href, absolute URL) pair for each HTTP(S) link."""
        hrefs = (
            element.attribute("href") for element in self.document.descendants("a")
        )
        resolved = (
            (href, urls.resolve_link(self.url, href))
            for href in hrefs
            if href is not None
        )
        return [(href, url) for href, url in resolved if url]


class Follow(NamedTuple):
    """A parse callback's request to fetch another page. `href` may be relative.

    In a spider, `callback` names the callback for that page and `data` is propagated to its
    records. Both default to the current request's values.
    """

    href: str | None
    callback: str | None = None
    data: str | None = None


def make_callback_reader(
    callback: Callable[[Page], Iterable[Mapping | Follow]], record_schema: str
) -> Callable[[str, Element], list[Mapping]]:
    """Wrap a callback for `map_pages`, emitting one row per result or one error row on failure."""
    record_type = to_arrow_type(StructType.fromDDL(record_schema))

    def to_row(result: Mapping | Follow) -> Mapping:
        if isinstance(result, Mapping):
            return {"kind": "record", "record": result}
        fields = {
            "href": result.href,
            "follow_with": result.callback,
            "data": result.data,
        }
        return {"kind": "follow"} | {
            k: str(v) for k, v in fields.items() if v is not None
        }

    def extract_rows(url: str, document: Element) -> list[Mapping]:
        try:
            rows = [to_row(result) for result in callback(Page(url, document)) or ()]
            if records := [row["record"] for row in rows if "record" in row]:
                pa.array(records, record_type)
        except Exception as error:
            return [{"kind": "error", "error": f"{type(error).__name__}: {error}"}]
        return rows

    return extract_rows


def run_callback(
    pages: DataFrame,
    callback: Callable[[Page], Iterable[Mapping | Follow]],
    record_schema: str,
) -> DataFrame:
    """Apply a user-defined callback that yields records and `Follow` requests to each page.

    Each output row has a `kind` and the corresponding `record`, `follow_url` or `error`. If the
    callback fails, that page produces only an error row, so one bad page cannot abort a long job.
    """
    schema = f"kind string, record struct<{record_schema}>, href string, error string"
    rows = map_pages(pages, make_callback_reader(callback, record_schema), schema)
    rows = rows.withColumn("follow_url", link_target("url", "href"))
    return rows.where((col("kind") != "follow") | col("follow_url").isNotNull()).drop(
        "href"
    )
