"""Tests for proxies, user agents and cookies. All credentials and cookies are synthetic."""

import math
import random
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col

from crawlframe.operators.proxy.browser_cookies import (
    attach_browser_cookies,
    resolve_sites,
)
from crawlframe.operators.proxy.cookies import attach_cookies
from crawlframe.plans.sessions import jobs
from crawlframe.settings import ConfigError
from crawlframe.sources.inputs import read_tables
from crawlframe.sources.session_store import SessionStore
from tests.plain_browser import replay
from tests.support import (
    CONFIG_LINES,
    to_multiset,
    index_by_key,
    make_df,
    records,
    request,
    result,
    run_reference_sql,
    read_distinct_rows,
    write_tables,
)


def read_pool_lines(data_dir, name):
    lines = run_reference_sql(data_dir, "list_entries")
    return {
        line["line_id"]: line["value"] for line in lines if line["list_name"] == name
    }


def assert_matches_pool_weights(samples, pool):
    counts = Counter(samples)
    assert set(counts) <= set(pool)
    for entry, weight in Counter(pool).items():
        expected = counts.total() * weight / len(pool)
        assert abs(counts[entry] - expected) <= 3 + 5 * math.sqrt(expected)


def test_proxy_assignment_is_uniform_and_sticky_per_session(spark, any_dir):
    assigned = index_by_key(jobs.proxy_assign(spark, any_dir))
    pool = read_pool_lines(any_dir, "proxies")
    samples = {}
    for row in read_distinct_rows(any_dir, "queued_requests"):
        _, basis, line_id, host = assigned.pop(row["rid"]).values()
        if not row["use_proxy"]:
            assert (basis, line_id, host) == ("none", None, None)
            continue
        assert basis == ("session" if row["session_id"] else "request")
        assert host == urlsplit(pool[line_id]).hostname
        assert line_id == samples.setdefault(
            (row["instance"], row["session_id"] or row["rid"]), line_id
        )
    assert not assigned
    assert_matches_pool_weights(samples.values(), list(pool))


def test_reads_proxy_file_by_line_and_rejects_empty_file(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", queued_requests=[request("r")], config_lines=[]
    )
    assert index_by_key(jobs.proxy_assign(spark, input_dir), value="basis") == {
        "r": "none"
    }
    (tmp_path / "one.txt").write_text("\n http://user:made-up@One.example:80\r\n\t\n")
    (row,) = records(jobs.proxy_assign(spark, input_dir, f"{tmp_path}/one.txt"))
    assert (row["line_id"], row["proxy_host"]) == (2, "one.example")
    (tmp_path / "none.txt").write_text("")
    with pytest.raises(ConfigError):
        jobs.proxy_assign(spark, input_dir, f"{tmp_path}/none.txt")


def test_user_agents_are_sampled_by_type_and_pinned_by_first_request(
    spark, any_dir, small_slices
):
    assigned = index_by_key(jobs.user_agent_assign(spark, any_dir))
    assert assigned == index_by_key(jobs.user_agent_assign(spark, any_dir))
    samples_by_type = {"desktop": [], "mobile": []}
    pinned = {}
    for row in sorted(
        read_distinct_rows(any_dir, "queued_requests"),
        key=lambda r: (r["ts"], r["rid"]),
    ):
        _, basis, agent = assigned.pop(row["rid"]).values()
        session_key = (row["instance"], row["session_id"] or row["rid"])
        if not row["force_ua"]:
            ua_headers = (
                h
                for h in row["headers"] or []
                if (h["name"] or "").lower() == "user-agent"
            )
            assert (basis, agent) == (
                "caller",
                next((h["value"] or "" for h in ua_headers), None),
            )
        elif row["ua_type"] not in samples_by_type:
            assert (basis, agent) == ("rejected", None)
        elif pinned.get(session_key):
            assert (basis, agent) == ("session", pinned[session_key])
        else:
            assert basis == "drawn"
            samples_by_type[row["ua_type"]].append(agent)
            pinned.setdefault(session_key, row["sticky_ua"] and agent)
    assert not assigned
    for ua_type, samples in samples_by_type.items():
        assert_matches_pool_weights(
            samples, list(read_pool_lines(any_dir, ua_type).values())
        )


def test_empty_user_agent_pool_fails_only_when_requested(spark, tmp_path):
    lines = [line for line in CONFIG_LINES if line["list_name"] != "mobile"]
    valid_dir = write_tables(
        tmp_path / "a", config_lines=lines, queued_requests=[request("r")]
    )
    assert jobs.user_agent_assign(spark, valid_dir).count() == 1
    mobile_requests = [request("r", ua_type="mobile")]
    with pytest.raises(ConfigError, match="mobile"):
        jobs.user_agent_assign(
            spark,
            write_tables(
                tmp_path / "b", config_lines=lines, queued_requests=mobile_requests
            ),
        )


def test_proxy_credentials_appear_only_in_persisted_sessions(spark, data_dir, tmp_path):
    assert "@" not in str(records(jobs.session_restore(spark, data_dir, str(tmp_path))))
    sessions_df = SessionStore(spark, f"{tmp_path}/restored_sessions").sessions()
    assert not sessions_df.filter(col("proxy_url").contains("@")).isEmpty()


def test_cookies_are_set_replaced_and_deleted_by_earlier_responses(spark):
    steps = [
        ({}, ["b=1", " a = x=y ;Secure", "=nameless", "bare"], ""),
        ({"sticky_cookies": False}, ["a=unseen"], ""),
        ({}, ["b=gone; MAX-AGE = -1", "B=; Max-Age=soon", "c=max-age=0"], "a=x=y; b=1"),
        ({"host": "other.example"}, [], ""),
        ({}, ["a=; Max-Age=0", "a=back"], "B=; a=x=y; c=max-age=0"),
        ({}, [], "B=; a=back; c=max-age=0"),
    ]
    requests = [
        request(str(n), session_id="s", **step[0]) for n, step in enumerate(steps)
    ]
    results = [result(str(n), 99 - n, *step[1]) for n, step in enumerate(steps)]
    actual_df = attach_cookies(
        make_df(spark, "queued_requests", requests),
        make_df(spark, "fetch_results", results),
    )
    assert index_by_key(actual_df, value="cookie") == {
        str(n): step[2] for n, step in enumerate(steps)
    }


def test_browser_rules_scope_cookies_by_domain_path_expiry_and_scheme(spark):
    set_cookie_headers = [
        "own=1",
        "wide=2; Domain=.Shop.co.uk; Path=/",
        "suffix=3; Domain=co.uk; Path=/",
        "foreign=4; Domain=other.co.uk; Path=/",
        "safe=5; Path=/; Secure",
        "brief=6; Path=/; Expires=Thu, 01 Jan 1970 00:00:00 GMT; Max-Age=50",
        "dated=7; path=/; expires=Monday, 01-Apr-24 00:01:10 GMT",
        "past=8; Path=/; Expires=Sun Nov  6 08:49:37 1994",
    ]
    visits = [
        (0, "https://www.shop.co.uk/cart/add", ""),
        (1, "https://www.shop.co.uk/cart?x", "own=1; wide=2; safe=5; brief=6; dated=7"),
        (2, "http://www.shop.co.uk/cartoon", "wide=2; brief=6; dated=7"),
        (3, "https://img.www.shop.co.uk/cart/", "wide=2"),
        (4, "https://other.co.uk/", ""),
        (60, "http://www.shop.co.uk/", "wide=2; dated=7"),
        (80, "http://shop.co.uk/", "wide=2"),
        (90, "http://www.shop.co.uk/cart/x", "own=1"),
    ]
    requests = [
        request(f"r{time}", time, session_id="s", url=url, host=urlsplit(url).hostname)
        for time, url, _ in visits
    ]
    results = [
        result("r0", 1, *set_cookie_headers),
        result("r80", 81, "wide=; Domain=shop.co.uk; Max-Age=0"),
    ]
    actual_df = attach_browser_cookies(
        make_df(spark, "queued_requests", requests * 2),
        make_df(spark, "fetch_results", results),
        make_df(spark, "public_suffixes", [{"entry": "co.uk"}]),
    )
    assert index_by_key(actual_df, value="cookie") == {
        f"r{time}": expected for time, _, expected in visits
    }


def test_resolves_hosts_to_registrable_domains(spark):
    expected_sites = {
        "a.b.example": "b.example",
        "localhost": "localhost",
        "10.0.0.1": "10.0.0.1",
        "a.b.c.ck": "b.c.ck",
        "a.www.ck": "www.ck",
        "c.ck": "c.ck",
        "z.y.in.any.zone": "y.in.any.zone",
        "z.y.out.any.zone": "any.zone",
    }
    lines = [
        "*.CK\r",
        "!www.ck \tnote",
        "",
        "// b.example",
        " b.example",
        "in.*.zone",
        "*.ck",
    ]
    actual_df = resolve_sites(
        make_df(spark, "host string", [{"host": host} for host in expected_sites]),
        make_df(spark, "public_suffixes", [{"entry": line} for line in lines]),
    )
    assert index_by_key(actual_df, "host", "site") == expected_sites


def test_cookies_do_not_leak_across_sites_with_or_without_public_suffix_list(
    spark, tmp_path
):
    hosts = ["www.one.com.sg", "img.one.com.sg", "two.com.sg"]
    requests = [
        request(f"r{n}", n, session_id="s", host=host, url=f"http://{host}/")
        for n, host in enumerate(hosts)
    ]
    results = [result("r0", 0, "leak=1; Domain=com.sg", "own=2; Domain=one.com.sg")]
    input_dir = write_tables(
        tmp_path / "in", browser_requests=requests, browser_results=results
    )
    (tmp_path / "suffixes.dat").write_text("// Singapore\nsg\ncom.sg\n")
    actual_df = jobs.browser_cookie_attach(spark, input_dir, f"{tmp_path}/suffixes.dat")
    assert index_by_key(actual_df, value="cookie") == {
        "r0": "",
        "r1": "own=2",
        "r2": "",
    }
    tables = read_tables(spark, input_dir, "browser_requests", "browser_results")
    assert set(
        index_by_key(attach_browser_cookies(*tables, None), value="cookie").values()
    ) == {""}


def test_query_plan_does_not_expose_proxy_credentials(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "in", queued_requests=[request("r")])
    jobs.proxy_assign(spark, input_dir).explain(extended=True)
    assert "made-up" not in capsys.readouterr().out


def assert_matches_reference_browser(spark, data_dir):
    sources = {"queued": "fetch_results", "browser": "browser_results"}
    expected = [
        (source, rid, *cookie_fields)
        for source, results_table in sources.items()
        for rid, cookie_fields in replay(
            *(
                read_distinct_rows(data_dir, n)
                for n in (f"{source}_requests", results_table, "public_suffixes")
            )
        ).items()
    ]
    assert any(count > 1 for *_, count in expected)
    assert to_multiset(records(jobs.cookie_jar_full(spark, data_dir))) == to_multiset(
        expected
    )


def test_full_cookie_rules_match_reference_browser(spark, any_dir):
    assert_matches_reference_browser(spark, any_dir)


def test_fuzzed_cookie_attributes_match_reference_browser_across_slices(
    spark, tmp_path, small_slices
):
    rng = random.Random(8)
    hosts = [
        "a.x.city.zone",
        "b.y.city.zone",
        "x.city.zone",
        "m.city.zone",
        "zone",
        "10.0.0.1",
    ]
    dates = [
        "Mon, 01 Apr 2024 00:02:30 GMT",
        "1-apr-24 0:1:0x",
        "Apr  1 00:03:00 2024",
        "soon",
    ]
    dates += [
        "31 Apr 2024 0:0:0",
        "1 Jan 1600 0:0:0",
        "1 Apr 2024 0:0:60",
        "2024 April 1st 0:2:0",
    ]
    attributes = [
        f"Domain={d}" for d in [*hosts, ".CITY.zone", "city.zone", "", ".", "0.0.1"]
    ]
    attributes += [f"expires={date}" for date in dates]
    attributes += [
        f"Max-Age = {age}" for age in (0, -1, 5, 40, "9" * 30, "-", "+5", "")
    ]
    attributes += "Path=/ Path=/ path=/a PATH=/a/ Path=a Path Secure secure=no".split()
    requests, results = [], []
    for i in range(500):
        host = rng.choice(hosts)
        path = rng.choice(["", "/", "/a", "/a/b?c/d", "/ab"])
        url = f"{rng.choice(['http', 'https'])}://{host}{path}"
        requests.append(request(f"r{i:03}", i // 2, session_id="s", host=host, url=url))
        pairs = rng.choices([f"a={i}", f"\tb = {i}=x ", "c=", "bare", "=x"], k=2)
        set_cookie_headers = [
            ";".join([p, *rng.choices(attributes, k=rng.randrange(5))]) for p in pairs
        ]
        results.append(result(f"r{i:03}", 999, *set_cookie_headers))
    suffixes = [
        {"line_id": n, "entry": e}
        for n, e in enumerate(["*.city.zone", "!m.city.zone"])
    ]
    tables = {
        "browser_requests": requests,
        "browser_results": results,
        "public_suffixes": suffixes,
    }
    assert_matches_reference_browser(spark, write_tables(tmp_path / "in", **tables))
