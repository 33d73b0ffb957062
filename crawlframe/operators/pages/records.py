"""Record extraction, change history and selector drift detection for the bundled scrapers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from crawlframe.functions.selectors import Field, squish
from crawlframe.keys import PAGE_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline
from crawlframe.operators.core.versions import get_latest_records, number_runs
from crawlframe.operators.pages.parsing import (
    Follow,
    Page,
    extract_blocks,
    extract_records,
)

DETAIL_NAME_SELECTOR = "h1 > strong[itemprop=name] > a"
_COUNT_SELECTOR_TEMPLATE = (
    "ul[class=pagehead-actions] > li:contains({}) > a:nth-of-type(2)"
)

# Fields extracted from a project's detail page.
DETAIL_FIELDS = (
    Field("owner", "h1 a[rel=author]", take="all", keep_space=True),
    Field("repo_name", DETAIL_NAME_SELECTOR, take="all", keep_space=True),
    Field("description", "span[itemprop=about]", take="all"),
    Field("tags", "div[id=topics-list-container] > div > a", take="list"),
    Field("watch_count", _COUNT_SELECTOR_TEMPLATE.format("Watch"), take="all"),
    Field("star_count", _COUNT_SELECTOR_TEMPLATE.format("Star"), take="all"),
    Field("fork_count", _COUNT_SELECTOR_TEMPLATE.format("Fork"), take="all"),
    Field(
        "last_commit", "span[itemprop=dateModified] > *", take="all", keep_space=True
    ),
)
_DETAIL_COLUMNS = tuple(field.name for field in DETAIL_FIELDS)

# Selector for quote blocks, and the fields extracted from each block.
QUOTE_BLOCK_SELECTOR = "div.quote"
QUOTE_FIELDS = (
    Field("quote_text", "span.text", missing=None),
    Field("author", "small.author", missing=None),
    Field("tags", "a.tag", take="list"),
)

# Generic outline fields that apply to any web page.
OUTLINE_FIELDS = (
    Field("lang", "html", attribute="lang", keep_space=True),
    Field("title", "title"),
    Field("heading", "h1"),
    Field("ad_text", "div[class=ad]"),
    Field("footer", "footer"),
    Field("nav_labels", "nav a", take="list"),
)

PARAGRAPH_SCHEMA = "title string, text string"


def parse_paragraphs(page: Page) -> Iterator[Mapping | Follow]:
    """Example callback that yields a record per paragraph and follows links within paragraphs."""
    title = squish("".join(element.text() for element in page.select("title")))
    for paragraph in page.select("p"):
        yield {"title": title, "text": squish(paragraph.text())}
    for link in page.select("p a[href]"):
        yield Follow(link.attribute("href"))


def join_list_fields(records: DataFrame) -> DataFrame:
    """Convert each `array<string>` column to a pipe-delimited string."""
    array_cols = [name for name, dtype in records.dtypes if dtype == "array<string>"]
    return records.withColumns({name: array_join(name, "|") for name in array_cols})


def detail_records(pages: DataFrame) -> DataFrame:
    """Extract one record per detail page, with the page URL as `repo_url`."""
    records = extract_records(pages, DETAIL_FIELDS, required=DETAIL_NAME_SELECTOR)
    return records.withColumnRenamed("url", "repo_url")


def fetched_records(pages: DataFrame) -> DataFrame:
    """Extract detail records from all distinct fetches with status 200, including older ones."""
    fetches = pages.filter(col("status_code") == 200).select(
        "url", "host", *PAGE_ORDER, "body"
    )
    return join_list_fields(detail_records(fetches)).distinct()


def quotes(pages: DataFrame) -> DataFrame:
    """Extract one record per quote on each page."""
    return extract_blocks(pages, QUOTE_BLOCK_SELECTOR, QUOTE_FIELDS)


def record_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL from the output of `fetched_records`.

    Consecutive fetches with identical records are collapsed into one version.
    """
    snapshots = records.select(
        "repo_url", *PAGE_ORDER, struct(*_DETAIL_COLUMNS).alias("record")
    )
    runs = number_runs(Timeline(records, ["repo_url"], PAGE_ORDER), snapshots, "record")
    changed_fields = [
        when(col("record")[name] != col("previous")[name], name)
        for name in sorted(_DETAIL_COLUMNS)
    ]
    return (
        runs.groupBy(
            "repo_url", col("run_no").cast("int").alias("version_no"), "record"
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_at", struct(*PAGE_ORDER)).alias("valid_to"),
            count("*").alias("fetches"),
            F.max(concat_ws(",", *changed_fields)).alias("changed_fields"),
        )
        .select("*", "record.*")
        .drop("record")
    )


def detect_selector_drift(records: DataFrame, min_empty: int = 5) -> DataFrame:
    """Find fields that were once populated for a host but are empty in all its later records.

    `records` is the output of `fetched_records`.
    """
    monitored_cols = [name for name in _DETAIL_COLUMNS if name != "repo_name"]
    sort_key = struct(*PAGE_ORDER)
    last_populated = [
        struct(
            lit(name).alias("field"),
            F.max(when(col(name) != "", sort_key)).alias("filled"),
        )
        for name in monitored_cols
    ]
    host_stats = records.groupBy("host").agg(array(*last_populated).alias("fields"))
    return (
        SaltedLookup(records, ["host"])
        .join(
            records.select("host", "repo_url", *PAGE_ORDER),
            host_stats,
            "inner",
            spread_by="page_id",
        )
        .select("*", inline("fields"))
        .filter(sort_key > col("filled"))
        .groupBy("host", "field", col("filled.fetched_at").alias("last_filled_at"))
        .agg(
            F.min("fetched_at").alias("empty_since"),
            count("*").alias("empty_records"),
            min_by("repo_url", sort_key).alias("example_url"),
        )
        .filter(col("empty_records") >= min_empty)
    )


def numbered_page_files(pages: DataFrame) -> DataFrame:
    """Return the output `folder`, `name` and `body` of each host's latest '/page/N/' fetches."""
    page_number = regexp_extract("url", r"/page/([0-9]+)/\z", 1)
    fetches = pages.filter((col("status_code") == 200) & (page_number != "")).select(
        col("host").alias("folder"),
        concat(lit("quotes-"), page_number, lit(".html")).alias("name"),
        "url",
        *PAGE_ORDER,
        "body",
    )
    overwritten_count = (count_distinct("page_id") - 1).alias("overwritten")
    return get_latest_records(
        fetches, ["folder", "name"], PAGE_ORDER, overwritten_count
    )
