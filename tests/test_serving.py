"""End-to-end tests for the proxy job and for restarting an interrupted crawl."""

import json
from collections import defaultdict
from functools import partial

import pytest

from crawlframe.operators.log.views import with_session
from crawlframe.operators.proxy.cookies import live_cookies
from crawlframe.operators.proxy.sessions import restore_sessions
from crawlframe.plans.live.jobs import stream_serve_requests
from crawlframe.plans.serving import jobs
from crawlframe.plans.sessions.jobs import session_expiry
from crawlframe.settings import ConfigError, ProxySettings
from crawlframe.sources.config import Identities
from crawlframe.sources.inputs import read_table
from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.tables import Table
from crawlframe.streaming.proxy import ProxyJob
from tests.support import (
    apply_set_cookies,
    at,
    attempt,
    index_by_key,
    make_capture,
    make_headers,
    records,
    request,
    result,
    run_reference_sql,
    stopping,
    read_distinct_rows,
    version,
    write_tables,
)

SESSION_HEADER = ("X-CP-Session-ID", "s")
STUB_RULE = {
    "priority": 1,
    "rule_name": "images",
    "url_regex": "png$",
    "negate": False,
    "status_code": 204,
}


@pytest.fixture
def small_crawl(spark, tmp_path):
    return write_tables(
        tmp_path / "in",
        raw_requests=[
            make_capture("login", 0, SESSION_HEADER, ("Proxy-Connection", "close")),
            make_capture("again", 1, SESSION_HEADER),
            make_capture("other", 2, SESSION_HEADER, host="other.example"),
            make_capture(
                "cart", 3, SESSION_HEADER, ("Cookie", "own=1"), target="/cart"
            ),
            make_capture("lost", 4, target="/lost"),
            make_capture("image", 5, target="/a.png"),
            make_capture("broken", 6, target="no-slash"),
        ],
        fetch_results=[
            result("login", 1, "sid=1"),
            result("again", 2, "sid=never-fetched"),
            result("other", 3, "far=2"),
            result("cart", 4, "cart=3", status_code=500),
        ],
        intercept_rules=[STUB_RULE],
    )


def test_interrupted_job_resumes_without_duplicates(
    spark, small_crawl, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    with stopping(monkeypatch, "request_log"):
        jobs.serve_requests(spark, small_crawl, output_dir)
    assert index_by_key(
        jobs.serve_requests(spark, small_crawl, output_dir), value="outcome"
    ) == {
        "login": "fetched",
        "again": "hit",
        "other": "fetched",
        "cart": "fetched",
        "lost": "no_response",
        "image": "intercepted",
    }
    job = ProxyJob(spark, output_dir, [], Identities())

    hit = index_by_key(job.replies.read())["again"]
    assert hit["response_body"] == b"fetched for login"
    assert hit["reply_headers"] == make_headers(
        ("set-cookie", "sid=1"), ("X-CP-GID", hit["gid"])
    )
    assert index_by_key(job.quarantine.read(), value="reject_reason") == {
        "broken": "target"
    }
    assert set(index_by_key(job.cache.read())) == {"login", "other", "cart"}
    assert [tuple(row.values()) for row in records(job.totals())] == [
        ("main", 4, 3, 1, 1, 1, 3, 1, 1)
    ]

    saved = job.sessions.read()
    (session,) = records(saved.identities)
    assert (session["creator_rid"], session["requests"]) == ("login", 3)
    assert session["user_agent"].startswith("desktop") and "@px" in session["proxy_url"]
    assert index_by_key(live_cookies(saved.cookies), "name", "value") == {
        "sid": "1",
        "far": "2",
        "cart": "3",
    }

    log = index_by_key(job.log.read())
    assert {rid for rid, row in log.items() if not row["session_json"]} == {
        "again",
        "lost",
    }
    assert json.loads(log["login"]["request_headers"]) == {
        "User-Agent": [session["user_agent"]]
    }
    assert json.loads(log["cart"]["request_headers"])["Cookie"] == ["own=1; sid=1"]
    first_jar = json.loads(log["login"]["session_json"])["Cookies"]
    assert first_jar == {"shop.example": [{"Name": "sid", "Value": "1"}]}
    (restored,) = records(restore_sessions(job.log.read()))
    assert restored["proxy_url"] == session["proxy_url"]
    assert [cookie["name"] for cookie in restored["cookies"]] == ["far", "cart", "sid"]


def test_stream_persists_sessions_across_batches(spark, small_crawl, tmp_path):
    stream_serve_requests(spark, small_crawl, str(tmp_path), with_sessions=True)
    job = ProxyJob(spark, str(tmp_path), [], Identities())
    commits = index_by_key(job.replies.read_with_commit(), value="commit")
    assert commits["login"] < commits["cart"]
    sent_headers = index_by_key(job.log.read(), value="request_headers")
    assert json.loads(sent_headers["cart"]) == json.loads(sent_headers["login"]) | {
        "Cookie": ["own=1; sid=1"]
    }


def test_cache_log_and_sessions_can_be_disabled(spark, small_crawl, tmp_path):
    settings = ProxySettings(
        cache_enabled=False, log_enabled=False, sessions_enabled=False
    )
    served_df = jobs.serve_requests(spark, small_crawl, f"{tmp_path}/out", settings)
    assert index_by_key(served_df, value="outcome")["again"] == "fetched"
    written_tables = {path.name for path in (tmp_path / "out").iterdir()}
    assert not written_tables & {"request_log", "cache_versions", "sessions"}


@pytest.mark.parametrize("job", [jobs.serve_requests, jobs.outbound_requests])
def test_rejects_empty_proxy_list_before_writing_output(spark, tmp_path, job):
    blank_lines = [{"line_id": 1, "list_name": "proxies", "entry": " \r"}]
    with pytest.raises(ConfigError, match="proxies"):
        job(
            spark,
            write_tables(tmp_path / "in", config_lines=blank_lines),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


@pytest.fixture
def restart(spark, tmp_path):
    snapshot = {
        "UserAgent": "saved/1",
        "Cookies": {"shop.example": [{"Name": "a", "Value": "1"}]},
    }
    return write_tables(
        tmp_path / "restart",
        queued_requests=[
            request("cached", gid="known", session_id="s"),
            request("first", 1, session_id="s"),
            request("folded", 2),
            request("too-late", 100, session_id="s", max_age_s=10),
        ],
        cache_versions=[version("old", gid="known")],
        fetch_results=[result("first", 2, "b=2"), result("too-late"), result("old")],
        request_log=[
            attempt("old", -5, session_id="s", session_json=json.dumps(snapshot))
        ],
    )


def test_replay_writes_replies_and_requeues_unanswered_requests(
    spark, restart, tmp_path
):
    jobs.crawl_replay(spark, restart, f"{tmp_path}/out")
    replies = index_by_key(Table(spark, f"{tmp_path}/out/replayed_replies").read())
    assert {rid: row["body"] for rid, row in replies.items()} == {
        "cached": b"stored by old",
        "first": b"fetched for first",
        "folded": b"fetched for first",
    }
    assert replies["cached"]["headers"] == make_headers(("X-CP-GID", "known"))
    unanswered_df = Table(spark, f"{tmp_path}/out/unanswered_requests").read()
    assert set(index_by_key(unanswered_df)) == {"too-late"}
    assert unanswered_df.schema == read_table(spark, restart, "queued_requests").schema


def test_replay_logging_is_idempotent_and_resumes_logged_sessions(
    spark, restart, tmp_path
):
    for _ in range(2):
        daily_counts_df = jobs.request_log_write(spark, restart, f"{tmp_path}/out")
    assert sorted(
        (day["attempts"], day["appended"]) for day in records(daily_counts_df)
    ) == [(1, 0), (4, 4)]
    log = index_by_key(RequestLog(spark, f"{tmp_path}/out/request_log").read())
    sent_headers = json.loads(log["too-late"]["request_headers"])
    assert sent_headers == {"User-Agent": ["saved/1"], "Cookie": ["a=1; b=2"]}
    assert json.loads(log["too-late"]["options_json"])["CacheFreshness"] == "10"
    assert (log["cached"]["session_json"], log["cached"]["status"]) == (None, "200 OK")


def test_outbound_requests_preserve_restored_and_new_sessions(
    spark, any_dir, tmp_path, small_slices
):
    queued = {row["rid"]: row for row in read_distinct_rows(any_dir, "queued_requests")}
    sessions = {
        (s["instance"], s["session_id"]): s
        for s in run_reference_sql(any_dir, "session_restore")
    }
    pools = defaultdict(set)
    for line in run_reference_sql(any_dir, "list_entries"):
        pools[line["list_name"]].add(line["value"])
    planned_rids = {row["rid"] for row in run_reference_sql(any_dir, "resume_plan")}
    unknown_ua_rids = {
        r
        for r in planned_rids
        if queued[r]["force_ua"] and queued[r]["ua_type"] not in pools
    }

    fetches = index_by_key(jobs.outbound_requests(spark, any_dir, str(tmp_path)))
    assert unknown_ua_rids and set(fetches) == planned_rids - unknown_ua_rids
    assert (
        set(index_by_key(Table(spark, f"{tmp_path}/unsendable").read()))
        == unknown_ua_rids
    )

    proxies, agents = {}, {}
    for rid in sorted(fetches, key=lambda rid: (queued[rid]["ts"], rid)):
        outbound, inbound = fetches[rid], queued[rid]
        session_key = (inbound["instance"], inbound["session_id"] or rid)
        saved = sessions.get(session_key, defaultdict(str))
        dropped_headers = {
            "",
            "proxy-connection",
            "user-agent" if inbound["force_ua"] else "",
        }
        header_pairs = [
            ((h["name"] or "").lower(), h["value"] or "")
            for h in inbound["headers"] or []
        ]
        forwarded = [
            f"{n}:{v}"
            for n, v in header_pairs
            if n not in dropped_headers and not n.startswith("x-cp")
        ]
        assert outbound["headers"] == "\n".join(forwarded)
        assert outbound["content_length"] == len(inbound["body"] or b"")

        lines = [line.split(" ", 1) for line in saved["cookies"].splitlines()]
        jar = sorted(
            cookie.split("=", 1) for host, cookie in lines if host == inbound["host"]
        )
        assert outbound["cookie"] == "; ".join(
            map("=".join, jar if inbound["sticky_cookies"] else [])
        )

        assert (outbound["proxy_host"] is not None) == inbound["use_proxy"]
        if inbound["use_proxy"]:
            pinned_proxy = proxies.setdefault(
                session_key, saved["proxy_host"] or outbound["proxy_host"]
            )
            assert outbound["proxy_host"] == pinned_proxy
        if not inbound["force_ua"]:
            assert outbound["user_agent"] is None
        elif saved["user_agent"]:
            assert outbound["user_agent"] == saved["user_agent"]
        elif agents.get(session_key):
            assert outbound["user_agent"] == agents[session_key]
        else:
            assert outbound["user_agent"] in pools[inbound["ua_type"]]
            should_pin = inbound["sticky_ua"] and session_key not in sessions
            agents.setdefault(session_key, should_pin and outbound["user_agent"])


def test_log_records_user_agent_and_proxy_for_each_fetch(spark, any_dir, tmp_path):
    jobs.outbound_requests(spark, any_dir, str(tmp_path))
    jobs.request_log_write(spark, any_dir, str(tmp_path))
    log = index_by_key(read_table(spark, str(tmp_path), "request_log"))
    proxied_count = 0
    for rid, outbound in index_by_key(
        Table(spark, f"{tmp_path}/fetches").read()
    ).items():
        session = json.loads(log[rid]["session_json"] or "{}")
        if outbound["user_agent"]:
            assert json.loads(log[rid]["request_headers"])["User-Agent"] == [
                outbound["user_agent"]
            ]
            assert session.get("UserAgent", "") in ("", outbound["user_agent"])
        if outbound["proxy_url"] and session:
            assert session["ProxyURL"] == outbound["proxy_url"]
            proxied_count += 1
    assert proxied_count


@pytest.mark.parametrize(
    "serve", [jobs.serve_requests, partial(stream_serve_requests, with_sessions=True)]
)
def test_session_snapshots_include_cookies_for_all_hosts(spark, tmp_path, serve):
    steps = [
        ("a", "x=1"),
        ("b", "x=2"),
        ("c", "y=3"),
        ("a", "x=; Max-Age=0"),
        ("b", "a=4"),
        ("c", ""),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        raw_requests=[
            make_capture(f"r{n}", n, SESSION_HEADER, host=host, target=f"/{n}")
            for n, (host, _) in enumerate(steps)
        ],
        fetch_results=[
            result(f"r{n}", n, cookie) for n, (_, cookie) in enumerate(steps)
        ],
    )
    serve(spark, input_dir, str(tmp_path))
    log_df = read_table(spark, str(tmp_path), "request_log")
    assert index_by_key(with_session(log_df, "rid"), value="cookies") == {
        "r0": "a x=1",
        "r1": "a x=1\nb x=2",
        "r2": "a x=1\nb x=2\nc y=3",
        "r3": "b x=2\nc y=3",
        "r4": "b a=4\nb x=2\nc y=3",
        "r5": "b a=4\nb x=2\nc y=3",
    }


def test_log_inspection_paginates_and_returns_full_session_state(
    spark, messy_dir, small_slices
):
    actual = index_by_key(jobs.serve_and_inspect(spark, messy_dir))
    served = {}
    for name in ("request_ingest", "request_options", "serve_requests"):
        served = {
            row["rid"]: served.get(row["rid"], {}) | row
            for row in run_reference_sql(messy_dir, name)
        }
    served = {
        rid: row for rid, row in served.items() if row["outcome"] != "intercepted"
    }
    responses = {
        row["rid"]: row for row in run_reference_sql(messy_dir, "first_responses")
    }
    assert actual.keys() == served.keys()

    sessions = {}
    for rid, row in sorted(served.items(), key=lambda item: (item[1]["ts"], item[0])):
        expected = (None, None, None)
        if row["session_id"] and row["outcome"] != "hit":
            initial_state = (row["ts"], {}, actual[rid]["proxy_host"])
            created_at, jar, proxy = sessions.setdefault(
                (row["instance"], row["session_id"]), initial_state
            )
            if row["outcome"] == "fetched" and row["sticky_cookies"]:
                apply_set_cookies(jar, row["host"], responses[rid]["response_headers"])
            lines = sorted(
                f"{host} {name}={value}" for (host, name), value in jar.items()
            )
            expected = (created_at, "\n".join(lines), proxy)
            assert proxy and "@" not in proxy
        assert tuple(actual[rid].values())[-3:] == expected
        assert actual[rid]["status_code"] == row["status_code"]

    for instance in {row["instance"] for row in served.values()}:
        rids = sorted(
            (rid for rid in served if served[rid]["instance"] == instance), reverse=True
        )
        pages = [rids[start : start + 100] for start in range(0, len(rids), 100)]
        for page_number, page in enumerate(pages, start=1):
            cursors = (
                page[0] if page_number > 1 else None,
                page[-1] if page_number < len(pages) else None,
            )
            assert {tuple(actual[rid].values())[5:8] for rid in page} == {
                (page_number, *cursors)
            }


def test_loads_user_agents_from_file_and_rejects_invalid_files(
    spark, small_crawl, tmp_path
):
    (tmp_path / "agents.json").write_text('{"desktop": ["own/1"], "mobile": ["own/2"]}')
    jobs.serve_requests(
        spark, small_crawl, str(tmp_path), agent_file=f"{tmp_path}/agents.json"
    )
    sent_headers = index_by_key(
        read_table(spark, str(tmp_path), "request_log"), value="request_headers"
    )
    assert json.loads(sent_headers["lost"]) == {"User-Agent": ["own/1"]}
    invalid_files = {
        "cut": '{"desktop": [',
        "half": '{"desktop": ["a"]}',
        "absent": None,
    }
    for name, text in invalid_files.items():
        if text:
            (tmp_path / name).write_text(text)
        with pytest.raises(ConfigError, match="unreadable"):
            jobs.serve_requests(spark, small_crawl, agent_file=f"{tmp_path}/{name}")


def test_expired_session_is_recreated_with_empty_state(
    spark, small_crawl, tmp_path, monkeypatch
):
    jobs.serve_requests(spark, small_crawl, str(tmp_path))
    expire = partial(
        session_expiry,
        spark,
        "",
        store_dir=f"{tmp_path}/sessions",
        clock="2024-04-01T00:01:03Z",
    )
    with stopping(monkeypatch, "sessions"):
        expire(idle_limit_s=59)
    (active,) = records(expire(idle_limit_s=60))
    assert (active["expired"], active["last_rid"], active["cookies"].count("=")) == (
        False,
        "cart",
        3,
    )
    (expired,) = records(expire(idle_limit_s=59))
    assert (expired["expired"], expired["cookies"]) == (True, None)

    next_input_dir = write_tables(
        tmp_path / "later",
        raw_requests=[make_capture("z", 99, SESSION_HEADER, target="/z")],
    )
    recreated = index_by_key(
        jobs.serve_and_inspect(spark, next_input_dir, str(tmp_path))
    )["z"]
    assert (recreated["created_at"], recreated["cookies"]) == (at(99), "")
