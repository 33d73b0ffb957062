"""Test request captures, options, fingerprints and rules. Malformed inputs are synthetic."""

import json

import pytest

from crawlframe.operators.proxy import captures
from crawlframe.operators.proxy.robots import check_robots
from crawlframe.plans.requests import jobs
from crawlframe.settings import (
    ConfigError,
    ControlHeaders,
    ProxySettings,
    RequestDefaults,
)
from crawlframe.sources.config import load_rules
from crawlframe.sources.tables import Table
from tests.support import (
    at,
    index_by_key,
    make_capture,
    make_df,
    make_headers,
    records,
    request,
    write_tables,
)


def rule(priority, name, pattern, **overrides):
    required_fields = {"priority": priority, "rule_name": name, "url_regex": pattern}
    return required_fields | {"negate": False, "status_code": 200} | overrides


def identify_captures(spark, rows, **settings):
    validated_df = captures.validate_captures(make_df(spark, "raw_requests", rows))
    return index_by_key(
        captures.build_queued_requests(validated_df, ProxySettings(**settings))
    )


def test_reject_reason_is_first_invalid_field(spark):
    cases = [
        ("method", {"method": "GET\n", "host": None}),
        ("scheme", {"scheme": "ftp"}),
        ("host", {"host": "a.example:"}),
        ("target", {"target": "/a b"}),
        (None, {"scheme": None, "tunnelled": True, "host": "[::1]:8", "target": "/é"}),
    ]
    rows = [make_capture(str(i), **overrides) for i, (_, overrides) in enumerate(cases)]
    actual = records(captures.validate_captures(make_df(spark, "raw_requests", rows)))
    assert [row["reject_reason"] for row in actual] == [reason for reason, _ in cases]


def test_control_header_is_applied_and_stripped_only_if_first_value_is_set(spark):
    sticky_header = "x-cp-sticky-cookies"
    freshness_header = "X-CP-Cache-Freshness"
    rows = identify_captures(
        spark,
        [
            make_capture(
                "true",
                0,
                (sticky_header, "T"),
                (sticky_header.upper(), "no"),
                (freshness_header, "007"),
            ),
            make_capture(
                "other", 0, (sticky_header, "yes"), (freshness_header, "1234567890")
            ),
            make_capture(
                "empty",
                0,
                (sticky_header, None),
                (sticky_header, "0"),
                (freshness_header, "week"),
            ),
        ],
    )
    actual = {
        rid: (r["sticky_cookies"], r["max_age_s"], len(r["headers"]))
        for rid, r in rows.items()
    }
    assert actual == {
        "true": (True, 7, 0),
        "other": (False, None, 0),
        "empty": (True, 604_800, 2),
    }


def test_defaults_and_control_header_names_are_configurable(spark):
    row = identify_captures(
        spark,
        [make_capture("r", 0, ("X-Login", "ann"), ("X-CP-Session-ID", "ignored"))],
        defaults=RequestDefaults(ua_type="mobile", max_age_s=60),
        headers=ControlHeaders(session_id="x-login"),
    )["r"]
    assert (row["session_id"], row["ua_type"], row["max_age_s"]) == (
        "ann",
        "mobile",
        60,
    )
    assert row["headers"] == make_headers(("X-CP-Session-ID", "ignored"))


def test_only_equivalent_requests_share_a_fingerprint(spark):
    base_headers = ("Accept", "a,b"), ("X-Team", "t")
    rows = [
        make_capture("plain", 0, *base_headers),
        make_capture(
            "respelled", 0, ("x-team", "t"), ("ACCEPT", "a"), ("", "x"), ("accept", "b")
        ),
        make_capture(
            "steered",
            0,
            *base_headers,
            ("X-CP-Session-ID", "s"),
            ("Proxy-Connection", "close"),
        ),
        make_capture("agent", 0, *base_headers, ("User-Agent", "mine")),
        make_capture("reordered", 0, ("Accept", "b,a"), base_headers[1]),
        make_capture("mobile", 0, *base_headers, ("X-CP-UA-Type", "mobile")),
        make_capture("body", 0, *base_headers, body=b"{}"),
    ]

    def get_rids_matching_baseline(**settings):
        rows_by_rid = identify_captures(spark, rows, **settings)
        return {
            rid
            for rid, row in rows_by_rid.items()
            if row["gid"] == rows_by_rid["plain"]["gid"]
        }

    assert get_rids_matching_baseline() == {"plain", "respelled", "steered", "agent"}
    assert "agent" not in get_rids_matching_baseline(
        defaults=RequestDefaults(force_ua=False)
    )


def test_json_ingest_deduplicates_and_quarantines_invalid_lines(spark, tmp_path):
    rows = [
        make_capture("good", 0, ("A", "1"), ("a", "2"), body="e30="),
        make_capture("bad", method=""),
    ]
    json_lines = "\n".join([*map(json.dumps, rows + rows), '{"rid": "cut off'])
    (tmp_path / "raw_requests.json").write_text(json_lines)
    for _ in range(2):
        ingested_df = jobs.request_ingest(
            spark, str(tmp_path), f"{tmp_path}/out", file_format="json"
        )
    assert index_by_key(ingested_df, value="reject_reason") == {
        "good": None,
        "bad": "method",
        None: "unreadable",
    }
    (stored_row,) = records(Table(spark, f"{tmp_path}/out/requests").read())
    assert (stored_row["headers"], stored_row["body"]) == (
        make_headers(("A", "1"), ("a", "2")),
        b"{}",
    )


def test_load_rules_reports_every_invalid_rule(spark):
    rules = [
        rule(1, "fine", "a"),
        rule(2, "open", "("),
        rule(3, "low", "a", status_code=7),
    ]
    with pytest.raises(ConfigError) as exc_info:
        load_rules(
            make_df(spark, "intercept_rules", [*rules, rule(4, "dangling", "*a")])
        )
    reported = [
        name in str(exc_info.value)
        for name in ("'fine'", "'open'", "'low'", "'dangling'")
    ]
    assert reported == [False, True, True, True]


def test_invalid_scope_pattern_raises_config_error(spark, tmp_path):
    lines = [{"line_id": 1, "list_name": "deny", "entry": " [a "}]
    with pytest.raises(ConfigError, match=r"'\[a'"):
        jobs.scope_filter(spark, write_tables(tmp_path / "in", config_lines=lines))


def test_stub_reply_includes_rule_content_and_gid(spark, tmp_path):
    stub = {"response_headers": make_headers(("A", "1")), "response_body": b"\xff\x00"}
    data_dir = write_tables(
        tmp_path / "in",
        intercept_rules=[
            rule(2, "rest", "shop"),
            rule(1, "posts", "x{3}", method="POST", negate=True, **stub),
        ],
        queued_requests=[
            request("post", method="POST"),
            request("get"),
            request("free", url="http://a/"),
        ],
    )
    matched_df = jobs.intercept_requests(spark, data_dir, f"{tmp_path}/out")
    assert index_by_key(matched_df, value="rule_name") == {
        "post": "posts",
        "get": "rest",
    }
    reply = index_by_key(Table(spark, f"{tmp_path}/out/stub_replies").read())["post"]
    assert reply["reply_headers"] == make_headers(("A", "1"), ("X-CP-GID", "g"))
    assert reply["response_body"] == b"\xff\x00"


def test_robots_applies_longest_matching_rule_across_wildcard_groups(spark):
    robots_txt = """\ufeffUser-agent: * # everybody
        user-agent: other\rDISALLOW: /a\r
        Allow: /a/*.html$
        Disallow: /tie
        Allow: /tie
        Disallow: /only$
        User-agent: strict
        Disallow: /
        User-agent: *
        Disallow:
        User-agent: picky
        Disallow: /free
        User-agent: *
        Sitemap: http://shop.example/map
        Disallow: /*x*x*(y"""
    expected = {
        "/a/b": (False, "/a"),
        "/a/b.html#top": (True, "/a/*.html$"),
        "/a/b.html?q": (False, "/a"),
        "/A": (True, None),
        "/tie": (True, "/tie"),
        "/only": (False, "/only$"),
        "/only/only": (True, None),
        "/free": (True, None),
        "/xx(y": (False, "/*x*x*(y"),
        "/x(y": (True, None),
        ":81/a": (True, None),
    }
    site = "http://shop.example"
    page = {
        "page_id": 1,
        "url": f"{site}/robots.txt",
        "fetched_at": at(0),
        "status_code": 200,
    }
    checked_df = check_robots(
        make_df(
            spark,
            "queued_requests",
            [request(path, url=site + path) for path in expected],
        ),
        make_df(spark, "crawled_pages", [page | {"body": robots_txt}]),
    )
    assert {
        rid: (r["allowed"], r["pattern"]) for rid, r in index_by_key(checked_df).items()
    } == expected


def test_robots_falls_back_to_wildcard_rules_for_unlisted_user_agent(spark):
    body = "User-agent: *\nDisallow: /\nUser-agent: Friend\nDisallow:"
    page = {
        "page_id": 1,
        "url": "http://shop.example/robots.txt",
        "status_code": 200,
        "body": body,
    }
    input_dfs = make_df(spark, "queued_requests", [request("r")]), make_df(
        spark, "crawled_pages", [page]
    )
    for user_agent, allowed in (("friend", True), ("stranger", False)):
        assert index_by_key(check_robots(*input_dfs, user_agent), value="allowed") == {
            "r": allowed
        }


def test_scope_filter_preserves_regex_semantics_with_ten_thousand_patterns(
    spark, tmp_path
):
    edge_cases = [
        "(?i)/LOUD",
        "/quiet",
        r"/(x)y",
        r"/(.)\1\1",
        r"/\Q(open",
        "(?x)/spaced out # note",
        "/last",
    ]
    deny_patterns = [f"/tracker{n}/" for n in range(10_000)] + edge_cases
    lines = [
        {"line_id": n, "list_name": "deny", "entry": entry}
        for n, entry in enumerate(deny_patterns)
    ]
    allowed_paths = ["QUIET", "aab", "tracker10000/"]
    denied_paths = ["tracker9999/", "loud", "aaa", "(open", "last"]
    data_dir = write_tables(
        tmp_path / "in",
        config_lines=[*lines, {"line_id": -1, "list_name": "allow", "entry": "."}],
        queued_requests=[
            request(path, url=f"http://h/{path}")
            for path in allowed_paths + denied_paths
        ],
    )
    assert set(index_by_key(jobs.scope_filter(spark, data_dir))) == set(allowed_paths)


def test_intercept_requests_respects_priority_with_two_thousand_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        intercept_rules=[rule(-n, f"rule{n}", f"/it's-{n}") for n in range(2_000)],
        queued_requests=[request("r", url="http://h/it's-1234"), request("free")],
    )
    assert index_by_key(
        jobs.intercept_requests(spark, data_dir), value="rule_name"
    ) == {"r": "rule1234"}
