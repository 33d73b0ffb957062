"""Tests for restarting from a saved session store and from a repaired cache.

All cookies, user agents, credentials and corrupted JSON are synthetic test data.
"""

import json
from urllib.parse import urlsplit

import pytest

from crawlframe.plans.cache.jobs import cache_lookup, cache_repair
from crawlframe.plans.live.jobs import stream_serve_requests
from crawlframe.plans.log.jobs import content_export
from crawlframe.plans.requests.jobs import request_fingerprint
from crawlframe.plans.serving import jobs
from crawlframe.plans.sessions.jobs import session_expiry, session_restore
from crawlframe.settings import ConfigError, StreamSettings
from crawlframe.sources.inputs import read_table
from crawlframe.sources.session_store import SessionStore
from crawlframe.sources.tables import Table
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
    version,
    write_tables,
)

DAY = 86_400


def make_session_header(name):
    return "X-CP-Session-ID", name


def make_session_attempt(name, seconds, *cookies, **fields):
    jar = {"shop.example": [{"Name": key, "Value": value} for key, value in cookies]}
    snapshot = {"CreatedAt": "2024-03-01T00:00:00Z", "Cookies": jar} | fields
    return attempt(
        f"log-{name}", seconds, session_id=name, session_json=json.dumps(snapshot)
    )


@pytest.fixture
def stopped_crawl(spark, tmp_path):
    identity = {"UserAgent": "saved/1", "ProxyURL": "http://user:made-up@old.example:1"}
    unknown_ua_type = ("X-CP-UA-Type", "tablet")
    return write_tables(
        tmp_path / "in",
        request_log=[
            make_session_attempt(
                "live", -1, ("a", "2"), ("a", "1"), ("b", "1"), **identity
            ),
            make_session_attempt("bare", -2),
            make_session_attempt("unused", -3, ("u", "1")),
            make_session_attempt("idle", -8 * DAY, ("old", "1"), **identity),
        ],
        raw_requests=[
            make_capture(
                "r1", 1, make_session_header("live"), unknown_ua_type, target="/1"
            ),
            make_capture("r2", 2, make_session_header("live"), target="/2"),
            make_capture(
                "r3", 3, make_session_header("idle"), unknown_ua_type, target="/3"
            ),
            make_capture("r4", 4, make_session_header("idle"), target="/4"),
            make_capture("r5", 5, make_session_header("bare"), target="/5"),
            make_capture("r6", 6, target="/6"),
        ],
        queued_requests=[
            request(name, gid=name, session_id=name) for name in ("live", "idle")
        ],
        fetch_results=[result("r1", 2, "a=3"), result("r3", 4, "new=1")],
    )


def test_interrupted_restart_restores_and_persists_active_sessions(
    spark, stopped_crawl, tmp_path, monkeypatch
):
    with stopping(monkeypatch, "counters"):
        jobs.serve_restart(spark, stopped_crawl, f"{tmp_path}/out")
    sent = index_by_key(jobs.serve_restart(spark, stopped_crawl, f"{tmp_path}/out"))
    assert {rid: (row["basis"], row["cookie"]) for rid, row in sent.items()} == {
        "r1": ("restored", "a=1; a=2; b=1"),
        "r2": ("restored", "a=3; b=1"),
        "r3": ("new", ""),
        "r4": ("new", "new=1"),
        "r5": ("restored", ""),
        "r6": ("none", ""),
    }
    identities = {
        rid: (row["user_agent"], row["proxy_host"]) for rid, row in sent.items()
    }
    assert (
        identities.pop("r1") == identities.pop("r2") == ("saved/1", "old.example")
        and identities["r3"] == identities["r4"]
    )
    assert {(agent[:7], host[:2]) for agent, host in identities.values()} == {
        ("desktop", "px")
    }
    assert (sent["r1"]["created_at"], sent["r4"]["created_at"]) == (
        at(-31 * DAY),
        at(3),
    )

    names = ("live", "bare", "unused", "idle")
    next_requests = [
        make_capture(name, 0, make_session_header(name), target=f"/{name}")
        for name in names
    ]
    input_dir = write_tables(tmp_path / "later", raw_requests=next_requests)
    next_run = index_by_key(
        jobs.serve_restart(spark, input_dir, store_dir=f"{tmp_path}/out/sessions")
    )
    assert [next_run[name]["cookie"] for name in names] == [
        "a=3; b=1",
        "",
        "u=1",
        "new=1",
    ]
    assert {row["basis"] for row in next_run.values()} == {"restored"}
    assert (
        next_run["idle"]["user_agent"],
        next_run["idle"]["proxy_host"],
    ) == identities["r3"]


def test_outbound_requests_omit_cookies_from_expired_sessions(
    spark, stopped_crawl, tmp_path
):
    store_dir = f"{tmp_path}/restored_sessions"
    session_restore(spark, stopped_crawl, str(tmp_path))
    fetches = jobs.outbound_requests(spark, stopped_crawl, store_dir=store_dir)
    assert index_by_key(fetches, value="cookie") == {
        "live": "a=1; a=2; b=1",
        "idle": "old=1",
    }

    session_expiry(spark, stopped_crawl, store_dir=store_dir)
    fetches = index_by_key(jobs.outbound_requests(spark, stopped_crawl, str(tmp_path)))
    assert (fetches["live"]["cookie"], fetches["idle"]["cookie"]) == (
        "a=1; a=2; b=1",
        "",
    )
    jobs.request_log_write(spark, stopped_crawl, str(tmp_path))
    logged_headers = index_by_key(
        read_table(spark, str(tmp_path), "request_log"), value="request_headers"
    )
    assert json.loads(logged_headers["idle"]) == {
        "User-Agent": [fetches["idle"]["user_agent"]]
    }
    assert json.loads(logged_headers["live"]) == {
        "User-Agent": ["saved/1"],
        "Cookie": ["a=1; a=2; b=1"],
    }


def test_rejects_missing_incompatible_or_corrupt_session_store(
    spark, stopped_crawl, tmp_path
):
    Table(spark, f"{tmp_path}/foreign").replace(spark.range(1))
    session_restore(spark, stopped_crawl, str(tmp_path))
    assert (
        SessionStore.checked(spark, f"{tmp_path}/restored_sessions").sessions().count()
        == 4
    )
    for file in tmp_path.glob("restored_sessions/**/*.parquet"):
        file.write_bytes(b"cut off")
    for store_dir in (
        f"{tmp_path}/{name}" for name in ("missing", "foreign", "restored_sessions")
    ):
        with pytest.raises(ConfigError, match="unreadable"):
            jobs.serve_restart(
                spark, stopped_crawl, f"{tmp_path}/out", store_dir=store_dir
            )
    assert not (tmp_path / "out").exists()


def test_restart_matches_sequential_reference(spark, messy_dir, small_slices):
    sent, served = index_by_key(jobs.serve_restart(spark, messy_dir)), {}
    for name in ("request_ingest", "request_options", "serve_requests"):
        served = {
            r["rid"]: served.get(r["rid"], {}) | r
            for r in run_reference_sql(messy_dir, name)
        }
    misses = [
        row for row in served.values() if row["outcome"] in ("fetched", "no_response")
    ]
    responses = {
        row["rid"]: row for row in run_reference_sql(messy_dir, "first_responses")
    }
    pool_entries = {
        (line["list_name"], line["value"])
        for line in run_reference_sql(messy_dir, "list_entries")
    }
    proxies = {
        urlsplit(entry).hostname for name, entry in pool_entries if name == "proxies"
    }
    sessions = {}
    for saved in (
        row
        for row in run_reference_sql(messy_dir, "session_expiry")
        if not row["expired"]
    ):
        lines = (
            line.replace("=", " ", 1).split(" ", 2)
            for line in saved["cookies"].splitlines()
        )
        jar = {(host, name): value for host, name, value in lines}
        sessions[saved["instance"], saved["session_id"]] = saved | {
            "basis": "restored",
            "jar": jar,
        }

    assert sent.keys() == {row["rid"] for row in misses}
    assert {row["basis"] for row in sent.values()} == {"none", "new", "restored"}
    for row in sorted(misses, key=lambda row: (row["ts"], row["rid"])):
        actual, session = sent[row["rid"]], {"basis": "none", "jar": {}}
        if row["session_id"]:
            new_session = actual | {"basis": "new", "created_at": row["ts"], "jar": {}}
            new_session["user_agent"] = row["sticky_ua"] and actual["user_agent"]
            session = sessions.setdefault(
                (row["instance"], row["session_id"]), new_session
            )
        assert all(
            actual[name] == session.get(name) for name in ("basis", "created_at")
        )
        host_cookies = sorted(
            (n, v) for (host, n), v in session["jar"].items() if host == row["host"]
        )
        assert actual["cookie"] == "; ".join(
            map("=".join, host_cookies if row["sticky_cookies"] else [])
        )
        pinned = {} if session.get("rid") == row["rid"] else session
        ua_type = "mobile" if row["ua_type"] == "mobile" else "desktop"
        agents = {entry for name, entry in pool_entries if name == ua_type}
        for name, pool in (("user_agent", agents), ("proxy_host", proxies)):
            assert actual[name] in ([pinned[name]] if pinned.get(name) else pool)
        if row["outcome"] == "fetched" and row["sticky_cookies"]:
            response_headers = responses[row["rid"]]["response_headers"]
            apply_set_cookies(session["jar"], row["host"], response_headers)


PROTOCOL_FIELDS = {
    "proto": "HTTP/2.0",
    "status": "200 Fine",
    "transfer_encoding": '["gzip","chunked"]',
}


def test_cache_repair_is_crash_safe_and_idempotent(spark, tmp_path, monkeypatch):
    response_fields = PROTOCOL_FIELDS | {
        "response_headers": '{"A":["1","2"]}',
        "response_body": b"\xff logged",
    }
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    write_tables(
        tmp_path / "in",
        cache_versions=[version(rid) for rid in ("same", "same", "other", "unlogged")],
        request_log=[
            attempt("same", **response_fields),
            attempt("other", status_code=500, **response_fields),
            *[attempt("lost", 5, **response_fields)] * 2,
            attempt("hit", 9, cache_hit=True, **response_fields),
            attempt("cut", 9, response_headers='{"A":["1"'),
        ],
        queued_requests=[request("q", 10)],
    )
    expected_actions = {
        "same": "completed",
        "other": "kept",
        "unlogged": "kept",
        "lost": "restored",
    }
    assert (
        index_by_key(cache_repair(spark, input_dir, output_dir), value="action")
        == expected_actions
    )
    assert set(
        index_by_key(Table(spark, f"{output_dir}/unrestorable_responses").read())
    ) == {"cut"}
    repaired = index_by_key(read_table(spark, output_dir, "cache_versions"))
    assert repaired["lost"]["response_headers"] == make_headers(("A", "1"), ("A", "2"))
    assert (
        repaired["same"].items()
        >= (PROTOCOL_FIELDS | {"response_body": b"stored by same"}).items()
    )

    with stopping(monkeypatch, "cache_versions"):
        cache_repair(spark, f"{output_dir},{input_dir}", output_dir)
    assert index_by_key(
        cache_lookup(spark, f"{output_dir},{input_dir}"), value="entry_rid"
    ) == {"q": "lost"}
    cache_repair(spark, f"{output_dir},{input_dir}", output_dir)
    assert index_by_key(read_table(spark, output_dir, "cache_versions")) == repaired


def streamed(*arguments):
    return stream_serve_requests(*arguments, stream=StreamSettings(min_batches=2))


@pytest.mark.parametrize("serve", [jobs.serve_requests, streamed])
def test_export_preserves_original_response_for_cache_hits_and_fetches(
    spark, tmp_path, serve
):
    captures = [
        make_capture("hit", 5),
        make_capture("own", 6, target="/b"),
        make_capture("again", 7, target="/b"),
    ]
    probe_dir = write_tables(tmp_path / "probe", raw_requests=captures)
    gid = index_by_key(request_fingerprint(spark, probe_dir), value="gid")["hit"]
    input_dir = write_tables(
        tmp_path / "in",
        raw_requests=captures,
        request_log=[
            attempt(
                "lost",
                gid=gid,
                response_headers="{}",
                response_body=b"x",
                **PROTOCOL_FIELDS,
            )
        ],
        fetch_results=[result("own", response_body=b"x", **PROTOCOL_FIELDS)],
        log_lookups=[
            {"lookup_id": n, "instance": "main", "rid": c["rid"]}
            for n, c in enumerate(captures)
        ],
    )
    cache_repair(spark, input_dir, f"{tmp_path}/mended")
    serve(spark, f"{tmp_path}/mended,{input_dir}", f"{tmp_path}/served")
    content_export(spark, f"{tmp_path}/served,{input_dir}", str(tmp_path))
    exported = records(Table(spark, f"{tmp_path}/content").read())
    assert [
        (r["status_line"], r["transfer_encoding"], r["body"]) for r in exported
    ] == [("HTTP/2.0 200 Fine", ["gzip", "chunked"], b"x")] * 3
