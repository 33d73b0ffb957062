"""Small input tables covering edge cases: nulls, ties, duplicates, cycles and malformed text.

All data, including the cookies and the corrupted JSON and HTML, is synthetic.
"""

import json
import random

from tests.support import (
    at,
    attempt,
    make_headers,
    request,
    result,
    version,
    write_tables,
)

SITE = "http://site.example"
DAY = 86_400


def page(page_id, path, body=None, **overrides):
    base_row = {
        "page_id": page_id,
        "url": SITE + path,
        "host": "site.example",
        "body": body,
    }
    return base_row | {"fetched_at": at(page_id), "status_code": 200} | overrides


def _render_links(*hrefs):
    return "".join(
        f'<p><A HREF="{href}">to <b>{href}</b> &amp;\n</a>' for href in hrefs
    )


def _render_listing_page(next_page, *items):
    items_html = "".join(
        f"<div><div><h3><a href={item}>item</a></h3></div></div>" for item in items
    )
    decoys = '<h3><a href="/p/decoy">ad</a></h3><a class="next_page off" href="/list/decoy"></a>'
    return f'{decoys}<ul class="repo-list">{items_html}</ul><a class=next_page href="{next_page}"></a>'


def _render_project_page(stars, about="a&nbsp;\n <em>tool</em>"):
    return f"""<h1><span><a rel="author">Zoë </a></span><strong itemprop="name"><a>kit</a></strong>
        </h1><ul class="pagehead-actions"><li><a>Star</a><a> {stars} </a><li><a>Fork</a></ul>
        <span itemprop="about">{about}</span><div id="topics-list-container"><div><a> x  y</a>
        <a></a></div></div><span itemprop="dateModified">on <time>May</time>"""


def _generate_pages():
    quote = '<div class="wide quote"><span class=text>«a <i>b</i>»</span><a class="tag">t</a></div>'
    bodies = [
        ("/", _render_links("/old")),
        (
            "/",
            _render_links(
                "",
                "#top",
                "mailto:a@b",
                " list/1 ",
                "/deep/0#x",
                "//far.example/",
                "/gone",
            ),
        ),
        (
            "/hidden",
            "<!-- <a href=/a></a> --><script>'<a href=/b></a>'</script><a name=c></a>",
        ),
        (
            "/hub",
            _render_links(
                "/gone", "/gone", "/loop/a", "/moved", "/silent", "/never", "/é", "/hub"
            ),
        ),
        ("/é", None),
        ("/quotes", quote * 2 + '<div class="quote"></div><div class="quotes"></div>'),
        ("/list/1", _render_listing_page("2", "/p/a", "/p/a", "/gone")),
        ("/list/2", _render_listing_page("../list/1", "/p/b", "/p/a", "/never")),
        *(
            (f"/deep/{n}", _render_links(n + 1, f"/unfetched/{n}", "/unfetched/all"))
            for n in range(9)
        ),
        *(("/p/a", _render_project_page(stars)) for stars in ("1", "1", "1,204", "1")),
        *(("/p/b", _render_project_page("2", about=" ")) for _ in range(6)),
    ]
    redirects = {"/loop/a": "b", "/loop/b": "./a#x", "/moved": "/gone", "/silent": None}
    rows = [page(n, *entry, fetched_at=at(n // 2)) for n, entry in enumerate(bodies)]
    rows.append(page(90, "/gone", _render_links("/not-read"), status_code=410))
    for page_id, (path, location) in enumerate(redirects.items(), start=91):
        rows.append(page(page_id, path, status_code=301, redirect_to=location))
    return rows


def _generate_log_rows(rng):
    status_pools = [
        [200] * 9 + [404],
        [429] * 8 + [403, 200],
        [500, 503, 200],
        [None, None, 200],
    ]
    session = {"UserAgent": "saved/1", "ProxyURL": "http://user:made-up@old.example:1"}
    session["Cookies"] = {
        "h0.example": [{"Name": "b", "Value": "1"}, {"Name": "a", "Value": ""}]
    }
    for i in range(400):
        host_index = rng.randrange(12)
        yield attempt(
            f"log{i:03}",
            rng.randrange(-24, 0) * DAY + rng.choice([0, 0, DAY - 1]),
            instance=rng.choice(["main", "main", "", "Größe"]),
            gid=f"g{rng.randrange(50)}",
            host=f"h{host_index}.example",
            url=f"http://h{host_index}.example/{rng.randrange(3)}",
            session_id=rng.choice([None, "", "s"]),
            session_json=rng.choice(
                [json.dumps(session), json.dumps(session)[:40], "", None]
            ),
            cache_hit=rng.random() < 0.1,
            status_code=rng.choice(status_pools[host_index % 4]),
            response_length=rng.choice([None, -1, 0, 2**40, rng.randrange(999)]),
        )


def _generate_queued_requests(rng):
    edge_case_headers = make_headers(
        ("USER-AGENT", None), ("", "x"), ("x-cpu", "8"), ("B", "1"), ("b", "2")
    )
    for i in range(120):
        flags = ("force_ua", "use_proxy", "sticky_ua", "sticky_cookies")
        host = f"h{rng.randrange(2)}.example"
        yield request(
            f"q{i:03}",
            rng.randrange(30),
            gid=f"g{rng.randrange(90)}",
            host=host,
            url=f"https://{host}/",
            headers=rng.choice([None, [], edge_case_headers]),
            body=rng.choice([None, b"", b"\xff\x00"]),
            ua_type=rng.choice(["desktop", "desktop", "mobile", "Mobile"]),
            session_id=rng.choice([None, "", "s", "S", f"own{i % 9}"]),
            **{flag: rng.random() < 0.8 for flag in flags},
        )


def _generate_cache_versions(rng):
    bodies = [[b"same"], [None, b""], [b"a", b"a", b"b"], [b"a", b"b", b"c"]]
    for i in range(80):
        host_index = i % 5
        yield version(
            f"v{i:03}",
            -rng.randrange(30) * 10 ** rng.randrange(6),
            gid=f"g{i % 10}",
            host=f"h{host_index}.example",
            status_code=rng.choice([200] * 5 + [500]),
            response_body=(
                rng.choice(bodies[host_index]) if host_index < 4 else bytes([i])
            ),
        )


def write_edge_case_tables(data_dir):
    rng = random.Random(5)
    cookies = ["a=1", "a=2; Path=/", "b = x=y", "a=; max-age=0", "=nameless", None]
    tables = {
        "crawled_pages": _generate_pages(),
        "request_log": list(_generate_log_rows(rng)),
        "queued_requests": list(_generate_queued_requests(rng)),
        "cache_versions": list(_generate_cache_versions(rng)),
        "fetch_results": [
            result(f"q{n:03}", 40, *rng.sample(cookies, 2)) for n in range(100)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, 10)
        rng.shuffle(rows)
    seeds = [
        ("site", "/"),
        ("site", "/never"),
        ("listing", "/list/2"),
        ("listing", "/gone"),
    ]
    hosts = ["site.example", "site.example"]
    raw_pages = [
        None,
        "",
        "<HTML LANG=fr><title>a &amp;\n b</title><nav><a>1</a><a></a></nav><h1>cut",
    ]
    return write_tables(
        data_dir,
        crawl_starts=[
            {
                "crawl_id": crawl_id,
                "kind": kind,
                "start_url": SITE + path,
                "allowed_hosts": hosts,
            }
            for crawl_id, (kind, path) in enumerate(seeds)
        ],
        pages=[
            {"page_id": page_id, "html": html} for page_id, html in enumerate(raw_pages)
        ],
        **tables,
    )
