"""Tests comparing chained parse callbacks with a breadth-first reference crawler."""

import json
import random
from urllib.parse import urlsplit

import pytest

from crawlframe.functions.urls import resolve_link
from crawlframe.operators.core.skew import SLICE_ROWS_CONFIG_KEY
from crawlframe.operators.pages.parsing import Follow, link_target
from crawlframe.operators.pages.spiders import Callback, Spider
from crawlframe.plans.pages.jobs import spider_run
from crawlframe.session import configured
from crawlframe.settings import ConfigError
from crawlframe.sources.tables import Table
from tests.odd_tables import SITE, page
from tests.plain_crawler import InMemoryWeb, extract_detail_record, target, words
from tests.support import (
    to_multiset,
    make_df,
    records,
    stopping,
    read_distinct_rows,
    write_tables,
)


def reference_parse(web, callback, url, section):
    """Parse a readable page into (title, author) records and (callback, url, section) requests."""
    document = web.documents[url]

    def find_by_class(parent, tag, class_name):
        return [e for e in parent.iter(tag) if class_name in e.get("class", "").split()]

    if callback == "index":
        routes = {"/search?": "listing", "/page/": "quotes", "": "index"}
        return [], [
            (
                next(name for pattern, name in routes.items() if pattern in link),
                link,
                link,
            )
            for link in web.links(url)
        ]
    if callback == "listing":
        next_page_urls = [
            target(url, a) for a in document.findall(".//a[@class='next_page']")[:1]
        ]
        detail_urls = web.links(url, ".//ul[@class='repo-list']/div//h3/a")
        follow_ups = [("listing", link, section) for link in next_page_urls if link]
        return [], follow_ups + [("detail", link, section) for link in detail_urls]
    if callback == "quotes":
        quote_fields = [
            (
                find_by_class(block, "span", "text"),
                find_by_class(block, "small", "author"),
            )
            for block in find_by_class(document, "div", "quote")
        ]
        quotes = [
            tuple(words(matches[0]) if matches else None for matches in fields)
            for fields in quote_fields
        ]
        return quotes, [
            ("quotes", link, section) for link in web.links(url) if "/page/" in link
        ]
    record = extract_detail_record(document)
    return [(record["repo_name"], record["owner"])] if record else [], []


def reference_crawl(data_dir):
    web = InMemoryWeb(read_distinct_rows(data_dir, "crawled_pages"))
    scraped_rows = []
    pending_requests = []
    for start in (
        row
        for row in read_distinct_rows(data_dir, "crawl_starts")
        if row["kind"] == "site"
    ):
        crawl_id = start["crawl_id"]
        allowed_hosts = start["allowed_hosts"]
        frontier = [("index", start["start_url"], "")]
        visited = set()
        depth = 0
        while frontier:
            requests, frontier = sorted(frontier), []
            for callback, url, section in requests:
                if (
                    (callback, url) in visited
                    or allowed_hosts
                    and urlsplit(url).hostname not in allowed_hosts
                ):
                    continue
                visited.add((callback, url))
                outcome, _, final_url, status = web.follow_redirects(url)
                if (outcome, status) != ("resolved", 200):
                    pending_requests.append((crawl_id, callback, url, depth, section))
                    continue
                rows, follow_ups = reference_parse(web, callback, final_url, section)
                for pos, row in enumerate(rows, 1):
                    scraped_rows.append(
                        (crawl_id, callback, url, pos, depth, section, *row)
                    )
                frontier += follow_ups
            depth += 1
    return scraped_rows, pending_requests


def assert_matches_reference_crawl(spark, data_dir, output_dir):
    expected_rows, expected_pending = reference_crawl(data_dir)
    assert expected_rows and to_multiset(
        records(spider_run(spark, data_dir, output_dir))
    ) == to_multiset(expected_rows)
    assert to_multiset(
        records(Table(spark, f"{output_dir}/requests_to_fetch").read())
    ) == to_multiset(expected_pending)


def test_bundled_spider_matches_reference_crawler(spark, messy_dir, tmp_path):
    assert_matches_reference_crawl(spark, messy_dir, str(tmp_path))
    files = tmp_path.glob("quotes_records/*/part*.json")
    saved = [
        json.loads(line)
        for file in files
        for line in file.read_text().split("\n")
        if line
    ]
    assert saved and all(isinstance(row["record"]["tags"], list) for row in saved)


def test_interrupted_crawl_resumes_on_random_link_graph(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    urls = [
        f"http://{h}/{kind}/{n}"
        for h in "ab"
        for kind in ("home", "page")
        for n in range(12)
    ]
    pages = []
    for i, url in enumerate(urls[:-2]):
        links = "".join(f"<a href={href}></a>" for href in rng.sample(urls, 4))
        redirect_fields = (
            {"status_code": 302, "redirect_to": rng.choice(urls)} if i % 7 == 6 else {}
        )
        quote = f"<div class=quote><span class=text>{i}</span></div>"
        pages.append(page(i, "", quote + links, url=url, **redirect_fields))
    starts = [
        {"crawl_id": n, "kind": "site", "start_url": urls[n], "allowed_hosts": hosts}
        for n, hosts in enumerate([None, ["a"], ["a", "b"], ["b"]])
    ]
    input_dir = write_tables(tmp_path / "in", crawled_pages=pages, crawl_starts=starts)
    with configured(spark, {SLICE_ROWS_CONFIG_KEY: 100}), stopping(
        monkeypatch, "spider_progress", 3
    ):
        spider_run(spark, input_dir, str(tmp_path))
    assert_matches_reference_crawl(spark, input_dir, str(tmp_path))
    assert Table(spark, f"{tmp_path}/spider_progress").commits()[0].number == 1


def test_custom_callbacks_propagate_data_and_require_valid_names(spark, tmp_path):
    def parse_shelf(page):
        for link in page.select("a"):
            yield Follow(
                link.attribute("href"), link.attribute("rel"), link.attribute("title")
            )

    def parse_book(page):
        yield {"pages": int(page.document.text())}

    spider = Spider(
        {
            "shelf": Callback(parse_shelf),
            "book": Callback(parse_book, "pages int", {"n": "pages"}),
        }
    )
    bodies = {
        "/": "<a href=more title=poems></a><a href=torn rel=book></a>",
        "/more": "<a href=1 rel=book></a>",
        "/1": "88",
        "/torn": "no number",
        "/unreached": "<a href=/ rel=film></a>",
    }

    def run_crawl(dir_name, start_path):
        input_dir = write_tables(
            tmp_path / dir_name,
            crawled_pages=[page(n, *entry) for n, entry in enumerate(bodies.items())],
            crawl_starts=[
                {"crawl_id": 1, "kind": "site", "start_url": SITE + start_path}
            ],
        )
        return records(spider_run(spark, input_dir, str(tmp_path), spider))

    assert to_multiset(run_crawl("fine", "/")) == to_multiset(
        [(1, "book", f"{SITE}/1", 1, 2, "poems", 88)]
    )
    (error_row,) = records(Table(spark, f"{tmp_path}/callback_errors").read())
    assert error_row["url"] == f"{SITE}/torn" and error_row["error"].startswith(
        "ValueError"
    )
    with pytest.raises(ConfigError, match="'film'"):
        run_crawl("astray", "/unreached")
    with pytest.raises(ConfigError):
        Spider({"../up": Callback(parse_shelf)})


def test_python_link_resolution_matches_spark_expression(spark):
    rng, tokens = random.Random(1), [*"a//.?# :é", "..", "HTTP://"]
    base_urls = ["http://h", "http://h?q=/x", "https://u@h:1/a/./b/c?q#f", "http://h//"]
    hrefs = ("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3_000))
    cases = [{"url": rng.choice(base_urls), "href": href} for href in hrefs]
    links_df = make_df(spark, "url string, href string", cases)
    for row in records(links_df.withColumn("to", link_target("url", "href"))):
        assert resolve_link(row["url"], row["href"]) == row["to"], row
