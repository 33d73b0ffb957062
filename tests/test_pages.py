"""Test the page jobs against an in-memory reference scraper."""

from collections import Counter, defaultdict
from itertools import groupby

import pytest

from crawlframe.functions.selectors import Field
from crawlframe.operators.core.skew import SLICE_ROWS_CONFIG_KEY
from crawlframe.operators.pages.parsing import Follow
from crawlframe.plans.live.jobs import stream_link_discovery
from crawlframe.plans.pages import jobs
from crawlframe.session import configured
from crawlframe.sources.tables import Table
from tests.odd_tables import SITE, page
from tests.plain_crawler import (
    InMemoryWeb,
    breadth_first_search,
    extract_detail_record,
    read,
    target,
    text,
    words,
)
from tests.support import (
    to_multiset,
    index_by_key,
    records,
    stopping,
    read_distinct_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def web(any_dir):
    return InMemoryWeb(read_distinct_rows(any_dir, "crawled_pages"))


@pytest.fixture(scope="module")
def starts(any_dir):
    return read_distinct_rows(any_dir, "crawl_starts")


def assert_rows_equal(actual_df, expected):
    assert expected
    assert to_multiset(records(actual_df)) == to_multiset(expected)


def test_link_extract_matches_reference(spark, any_dir, web):
    expected = [
        (url, pos, text(link), target(url, link))
        for url, document in web.documents.items()
        for pos, link in enumerate(document.findall(".//a[@href]"), 1)
    ]
    assert_rows_equal(jobs.link_extract(spark, any_dir), expected)


def test_record_extract_matches_reference(spark, any_dir):
    expected = []
    for row in read_distinct_rows(any_dir, "pages"):
        document = read(row["html"])
        lang = "".join(root.get("lang", "") for root in document.findall("html"))
        xpaths = (".//title", ".//h1", ".//div[@class='ad']", ".//footer")
        texts = [words(*document.findall(xpath)[:1]) for xpath in xpaths]
        labels = "|".join(map(words, document.findall(".//nav//a")))
        expected.append((row["page_id"], row["url"], lang, *texts, labels))
    assert_rows_equal(jobs.record_extract(spark, any_dir), expected)


def test_record_extract_accepts_custom_fields_and_writes_lists_as_arrays(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", pages=[{"page_id": 1, "html": "<img src=a><IMG SRC=b>"}]
    )
    fields = [Field("images", "img", take="list", attribute="src")]
    assert_rows_equal(
        jobs.record_extract(spark, data_dir, str(tmp_path), fields), [(1, None, "a|b")]
    )
    written_json = "".join(
        path.read_text() for path in tmp_path.glob("page_records/*/part*.json")
    )
    assert written_json == '{"page_id":1,"images":["a","b"]}\n'


def test_detail_records_match_reference(spark, any_dir, web):
    record_by_url = {
        url: extract_detail_record(document) for url, document in web.documents.items()
    }
    expected = [
        (url, *record.values()) for url, record in record_by_url.items() if record
    ]
    assert_rows_equal(jobs.detail_records(spark, any_dir), expected)


def test_quote_extract_matches_reference(spark, any_dir, web):
    def find_by_class(root, tag, class_name):
        return [
            element
            for element in root.iter(tag)
            if class_name in element.get("class", "").split()
        ]

    expected = [
        (
            url,
            pos,
            next(map(words, find_by_class(block, "span", "text")), None),
            next(map(words, find_by_class(block, "small", "author")), None),
            "|".join(map(words, find_by_class(block, "a", "tag"))),
        )
        for url, document in web.documents.items()
        for pos, block in enumerate(find_by_class(document, "div", "quote"), 1)
    ]
    assert_rows_equal(jobs.quote_extract(spark, any_dir), expected)


def test_pages_with_entity_encoded_class_names_are_not_skipped(spark, tmp_path):
    class_names = ["quote", "&#113;uote", "quot&#X65;", "Quote"]
    pages = [
        page(n, f"/{n}", f'<DIV CLASS="{name}">') for n, name in enumerate(class_names)
    ]
    quotes_df = jobs.quote_extract(
        spark, write_tables(tmp_path / "in", crawled_pages=pages)
    )
    assert_rows_equal(quotes_df, [(f"{SITE}/{n}", 1, None, None, "") for n in range(3)])


def test_deeply_nested_pages_are_fully_extracted(spark, tmp_path):
    quote_html = (
        "<div><div class=quote><span class=text>said</span><a href=/x>link</a></div>"
    )
    detail_html = (
        "<div>" * 5_000 + "<h1><strong itemprop=name><a>deep</a></strong></h1>"
    )
    data_dir = write_tables(
        tmp_path / "in",
        crawled_pages=[
            page(1, "/page/1/", quote_html * 600),
            page(2, "/d", detail_html),
        ],
    )
    assert_rows_equal(
        jobs.quote_extract(spark, data_dir).select("quote_text"), [("said",)] * 600
    )
    assert_rows_equal(
        jobs.link_extract(spark, data_dir).select("anchor"), [("link",)] * 600
    )
    assert_rows_equal(
        jobs.detail_records(spark, data_dir).select("repo_name"), [("deep",)]
    )


def test_custom_parser_emits_records_follow_requests_and_per_page_errors(
    spark, tmp_path
):
    def parse(fetched_page):
        for link in fetched_page.select("a"):
            yield {"price": int(link.text())}
            yield Follow(link.attribute("href"))

    pages = [
        page(1, "/a/", "<a href='../b'>1</a><a href='mailto:x'>2</a>"),
        page(2, "/odd", "<a href=c>3</a><a href=d>free</a>"),
        page(3, "/empty"),
    ]
    data_dir = write_tables(tmp_path / "in", crawled_pages=pages * 2)
    parsed_df = jobs.custom_page_parser(spark, data_dir, parse, "price int, url string")
    parsed_df = Table(spark, f"{tmp_path}/out").replace(parsed_df)
    assert_rows_equal(
        parsed_df.selectExpr(
            "url", "kind", "record_price", "follow_url", "left(error, 10)"
        ),
        [
            (f"{SITE}/a/", "record", 1, None, None),
            (f"{SITE}/a/", "follow", None, f"{SITE}/b", None),
            (f"{SITE}/a/", "record", 2, None, None),
            (f"{SITE}/odd", "error", None, None, "ValueError"),
        ],
    )


def group_records_by(web, key):
    grouped = defaultdict(list)
    for row in web.served:
        if record := extract_detail_record(row["document"]):
            grouped[row[key]].append((record, row))
    return grouped


def test_record_history_handles_late_arriving_fetches(spark, any_dir, web, tmp_path):
    expected = []
    for url, fetches in group_records_by(web, "url").items():
        versions = [
            (r, [row["fetched_at"] for _, row in group])
            for r, group in groupby(fetches, lambda fetch: fetch[0])
        ]
        end_times = [times[0] for _, times in versions[1:]] + [None]
        for i, (record, times) in enumerate(versions):
            previous = versions[max(i - 1, 0)][0]
            changed_fields = ",".join(
                sorted(name for name in record if record[name] != previous[name])
            )
            expected.append(
                (
                    url,
                    i + 1,
                    times[0],
                    end_times[i],
                    len(times),
                    record["star_count"],
                    changed_fields,
                )
            )
    partial_dir = write_tables(
        tmp_path / "half",
        crawled_pages=read_distinct_rows(any_dir, "crawled_pages")[::2],
    )
    jobs.record_history(spark, partial_dir, str(tmp_path))
    assert_rows_equal(jobs.record_history(spark, any_dir, str(tmp_path)), expected)


def test_selector_drift_matches_reference(spark, any_dir, web, small_slices):
    expected = []
    for host, fetches in group_records_by(web, "host").items():
        for field in fetches[0][0].keys() - {"repo_name"}:
            populated_indices = [
                i for i, (record, _) in enumerate(fetches) if record[field]
            ]
            if (
                populated_indices
                and len(trailing_empty := fetches[populated_indices[-1] + 1 :]) >= 5
            ):
                last_populated = fetches[populated_indices[-1]][1]
                first_empty = trailing_empty[0][1]
                expected.append(
                    (
                        host,
                        field,
                        last_populated["fetched_at"],
                        first_empty["fetched_at"],
                        len(trailing_empty),
                        first_empty["url"],
                    )
                )
    assert_rows_equal(jobs.selector_drift(spark, any_dir), expected)


def test_page_files_are_written_verbatim_without_path_traversal(spark, tmp_path):
    pages = [
        page(1, "/page/1/", "old"),
        page(2, "/tag/x/page/1/", "né\r\nw"),
        page(3, "/page/02/"),
        page(4, "/other/page/3/", "escape", host=".."),
    ]
    data_dir = write_tables(tmp_path / "in", crawled_pages=pages)
    out_dir = tmp_path / "o ut"
    for _ in range(2):
        jobs.page_files_save(spark, data_dir, str(out_dir))
    assert {
        str(p.relative_to(out_dir)): p.read_bytes()
        for p in out_dir.rglob("*")
        if p.is_file()
    } == {
        "page_files/site.example/quotes-1.html": "né\r\nw".encode(),
        "page_files/site.example/quotes-02.html": b"",
        "page_files/%../quotes-3.html": b"escape",
    }


def test_redirect_resolve_handles_all_chain_lengths_and_outcomes(spark, tmp_path):
    final_locations = {
        "page": "/",
        "missing": "/nowhere",
        "silent": "",
        "loop": "2",
        "self": "0#top",
    }
    pages = [page(0, "/", status_code=404)]
    for name, final_location in final_locations.items():
        for hop in range(13):
            location = str(hop - 1) if hop else final_location
            pages.append(
                page(
                    len(pages), f"/{name}/{hop}", status_code=302, redirect_to=location
                )
            )
    site = InMemoryWeb(pages)
    data_dir = write_tables(tmp_path / "in", crawled_pages=pages)
    expected = [
        (url, *site.follow_redirects(url)) for url in site.pages if site.redirects(url)
    ]
    assert len({row[1] for row in expected}) == 5
    assert_rows_equal(jobs.redirect_resolve(spark, data_dir), expected)


def test_broken_links_match_reference(spark, any_dir, web, small_slices):
    expected = []
    for source in web.pages:
        for url, occurrences in Counter(web.links(source)).items():
            outcome, _, final_url, status = web.follow_redirects(url)
            if outcome == "resolved" and status >= 400:
                outcome = "gone" if status in (404, 410) else "error"
            if outcome not in ("resolved", "missing"):
                expected.append((source, url, outcome, final_url, status, occurrences))
    assert_rows_equal(jobs.broken_links(spark, any_dir), expected)


def test_site_crawl_resumes_after_interruption(
    spark, any_dir, web, starts, tmp_path, monkeypatch
):
    expected = [
        (seed["crawl_id"], url, depth, web.status(url))
        for seed in starts
        if seed["kind"] == "site"
        for url, (depth, _) in breadth_first_search(
            [seed["start_url"]], web.leads_to, seed["allowed_hosts"]
        ).items()
    ]
    # Use a small slice size to force multiple crawl iterations.
    small_slice_config = configured(spark, {SLICE_ROWS_CONFIG_KEY: 3})
    with small_slice_config, stopping(monkeypatch, "crawl_progress", on_write=3):
        jobs.site_crawl(spark, any_dir, str(tmp_path))
    progress_table = Table(spark, f"{tmp_path}/crawl_progress")
    initial_commits = progress_table.commits()
    assert_rows_equal(jobs.site_crawl(spark, any_dir, str(tmp_path)), expected)
    assert len(initial_commits) == 2 and progress_table.commits()[:2] == initial_commits


@pytest.mark.parametrize(("slice_rows", "passes"), [(50_000, 3), (400, 25)])
def test_site_crawl_finds_shortest_paths_through_long_pagination_in_few_passes(
    spark, tmp_path, slice_rows, passes
):
    pages = [
        page(n, f"/{n}", f"<a href=/0></a><a href=/{n + 1}></a>")
        for n in range(1, 1_000)
    ]
    pages.append(page(0, "/0", "<a href=/1></a><a href=//far.example/></a>"))
    external_url = SITE.replace("site", "far") + "/"
    pages.append(page(-1, "", f"<a href={SITE}/990></a>") | {"url": external_url})
    seeds = [{"crawl_id": 1, "kind": "site", "start_url": f"{SITE}/0"}]
    data_dir = write_tables(tmp_path / "in", crawled_pages=pages, crawl_starts=seeds)
    with configured(spark, {SLICE_ROWS_CONFIG_KEY: slice_rows}):
        depths = index_by_key(
            jobs.site_crawl(spark, data_dir, str(tmp_path)), "url", "depth"
        )
    assert depths == {
        f"{SITE}/{n}": n if n < 990 else n - 988 for n in range(1_001)
    } | {external_url: 1}
    assert len(Table(spark, f"{tmp_path}/crawl_progress").commits()) <= passes + 1


def test_site_crawl_is_unrestricted_without_allowed_hosts(spark, tmp_path):
    allowlists = [None, [], ["site.example", None], ["far.example"]]
    data_dir = write_tables(
        tmp_path / "in",
        crawled_pages=[page(1, "/", "<a href='//FAR.example:81/'></a><a href=''></a>")],
        crawl_starts=[
            {
                "crawl_id": crawl_id,
                "kind": "site",
                "start_url": f"{SITE}/",
                "allowed_hosts": hosts,
            }
            for crawl_id, hosts in enumerate(allowlists)
        ],
    )
    visit_counts = Counter(
        row["crawl_id"] for row in records(jobs.site_crawl(spark, data_dir))
    )
    assert visit_counts == {0: 2, 1: 2, 2: 1}


def test_crawl_frontier_matches_reference(spark, any_dir, web, starts):
    hosts = {host for seed in starts for host in seed["allowed_hosts"] or []}
    reachable = breadth_first_search(
        [seed["start_url"] for seed in starts], web.links, hosts
    )
    expected = [
        (url, *visit)
        for url, visit in reachable.items()
        if visit[0] <= 6 and url not in web.pages
    ]
    assert_rows_equal(jobs.crawl_frontier(spark, any_dir), expected)


def test_listing_scrape_matches_reference_and_is_idempotent(
    spark, any_dir, web, starts, tmp_path
):
    expected, items_without_record = [], []
    for seed in (seed for seed in starts if seed["kind"] == "listing"):
        page_no_by_url = {}
        listing_pages = breadth_first_search(
            [seed["start_url"]],
            lambda u: web.links(u, ".//a[@class='next_page']")[:1],
            [],
        )
        for url, (depth, _) in listing_pages.items():
            for item_url in web.links(url, ".//ul[@class='repo-list']/div//h3/a"):
                page_no_by_url.setdefault(item_url, depth + 1)
        for url, page_no in page_no_by_url.items():
            if record := url in web.documents and extract_detail_record(
                web.documents[url]
            ):
                expected.append((seed["crawl_id"], url, page_no, *record.values()))
            else:
                items_without_record.append((seed["crawl_id"], url, page_no))
    for _ in range(2):
        assert_rows_equal(jobs.listing_scrape(spark, any_dir, str(tmp_path)), expected)
    assert Table(
        spark, f"{tmp_path}/listed_records", file_format="json"
    ).read().count() == len(expected)
    assert_rows_equal(
        Table(spark, f"{tmp_path}/items_without_record").read(), items_without_record
    )


def test_link_rank_matches_reference_pagerank(spark, any_dir, web):
    out_links = {
        url: set(web.links(url)) & web.pages.keys() - {url} for url in web.pages
    }
    scores = dict.fromkeys(out_links, 1 / len(out_links))
    for _ in range(20):
        dangling_mass = sum(scores[url] for url in out_links if not out_links[url])
        prev_scores, scores = scores, dict.fromkeys(
            out_links, (0.15 + 0.85 * dangling_mass) / len(out_links)
        )
        for source, targets in out_links.items():
            for url in targets:
                scores[url] += 0.85 * prev_scores[source] / len(targets)
    in_degrees = Counter(url for targets in out_links.values() for url in targets)
    actual = {
        url: tuple(row.values())[1:]
        for url, row in index_by_key(jobs.link_rank(spark, any_dir), "url").items()
    }
    assert actual == {
        url: (
            pytest.approx(scores[url], rel=1e-10),
            in_degrees[url],
            len(out_links[url]),
        )
        for url in out_links
    }


def test_link_islands_match_reference_connected_components(spark, any_dir, web, starts):
    neighbours = defaultdict(list)
    for source in web.pages:
        for url in set(web.leads_to(source)) & web.pages.keys():
            neighbours[source].append(url)
            neighbours[url].append(source)
    expected = {}
    for min_url in sorted(web.pages):
        if min_url not in expected:
            component = breadth_first_search([min_url], lambda url: neighbours[url], [])
            has_seed = any(seed["start_url"] in component for seed in starts)
            expected |= {
                url: (url, min_url, len(component), has_seed) for url in component
            }
    assert_rows_equal(jobs.link_islands(spark, any_dir), expected.values())


def test_stream_link_discovery_queues_unfetched_links(spark, any_dir, web):
    referrers_by_url = defaultdict(list)
    for row in web.served:
        for link in row["document"].findall(".//a[@href]"):
            referrers_by_url[target(row["url"], link)].append(row)
    expected = [
        (url, rows[0]["fetched_at"], rows[0]["url"], rows[-1]["fetched_at"])
        for url, rows in referrers_by_url.items()
        if url and url not in web.pages
    ]
    assert_rows_equal(stream_link_discovery(spark, any_dir), expected)
