"""Small test cases with hand-computed expected results: ties, nulls and boundaries.

The cookies, credentials and malformed JSON here are synthetic.
"""

import json
from itertools import count

import pytest

from crawlframe.cli import get_all_jobs
from crawlframe.settings import ConfigError
from crawlframe.sources.tables import Table
from tests.support import (
    to_multiset,
    at,
    attempt,
    make_headers,
    records,
    request,
    result,
    version,
    write_tables,
)

DAY = 86_400

# Templates for one JSON value, without and with trailing content. %s is replaced by the fields.
WELL_FORMED_JSON_TEMPLATE = '{"m":{"a":1,"a":2},%s}'
MALFORMED_JSON_TEMPLATES = ['{%s},"x":1', "{%s}}]} junk"]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a job and returns the selected columns as a set of tuples."""
    run_ids = count()

    def run_job(name, columns, options=None, **tables):
        input_dir = write_tables(tmp_path / f"in{next(run_ids)}", **tables)
        result_df = get_all_jobs()[name](spark, input_dir, **(options or {})).select(
            columns.split()
        )
        row_counts = to_multiset(records(result_df))
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_job


def make_lookups(*lookups):
    return [
        {"lookup_id": n, "instance": "main"} | fields
        for n, fields in enumerate(lookups)
    ]


def make_session_snapshot(created_at="2024-04-01T00:00:00Z", **cookies):
    jar = {
        "shop.example": [
            {"Name": name, "Value": value} for name, value in cookies.items()
        ]
    }
    proxy_url = "http://user:made-up@px.example:1"
    return json.dumps({"CreatedAt": created_at, "ProxyURL": proxy_url, "Cookies": jar})


def test_resume_plan_deduplicates_requests_unless_forced(answer):
    requests = [
        request("b", 5),
        request("a", 5),
        request("a", 5),
        request("forced", 6, max_age_s=0),
        request("c", 7),
        request("just-fresh", 10, gid="known", max_age_s=10),
        request("just-stale", 11, gid="known", max_age_s=10),
        request("elsewhere", 10, gid="known", instance="other"),
    ]
    tables = {
        "queued_requests": requests,
        "cache_versions": [version("v", gid="known")],
    }
    assert answer("resume_plan", "rid reason folded", **tables) == {
        ("a", "absent", 2),
        ("forced", "forced", 0),
        ("just-stale", "stale", 0),
        ("elsewhere", "absent", 0),
    }


def test_asof_lookup_returns_latest_version_at_or_before_timestamp(answer):
    lookups = make_lookups(
        *({"gid": "g", "as_of": t} for t in (at(9), at(10), None)), {"gid": "no"}, {}
    )
    versions = [version("b", 10), version("a", 10), version("c", 20), version("c", 20)]
    tables = {"log_lookups": lookups, "cache_versions": versions}
    assert answer(
        "cache_lookup_asof", "lookup_id version_rid replaced_at", **tables
    ) == {
        (0, None, at(10)),
        (1, "b", at(20)),
        (2, "c", None),
        (3, None, None),
    }


def test_totals_add_only_acked_flushes_after_the_snapshot(answer):
    payload = json.dumps(
        {"name": "main", "updated_at": int(at(10).timestamp()), "requests": 100}
    )
    flush_values = [
        ("main", 10, True, 1),
        ("main", 11, True, 2),
        ("main", 12, False, 4),
    ]
    flush_values += [("main", 13, True, None), ("new", 0, True, 8)]
    flushes = [
        {
            "flush_id": n,
            "instance": name,
            "flushed_at": at(seconds),
            "acked": acked,
            "requests": total,
        }
        for n, (name, seconds, acked, total) in enumerate(flush_values)
    ]
    tables = {
        "instance_feed": [{"feed_id": 1, "payload": payload}],
        "counter_flushes": flushes * 2,
    }
    assert answer("counter_totals", "instance requests", **tables) == {
        ("main", 102),
        ("new", 8),
    }


def test_session_is_created_by_first_cache_miss_not_by_hits(answer):
    requests = [
        request("hit", 0, gid="known", session_id="s"),
        request("b", 1, session_id="s"),
        request("a", 1, session_id="s", sticky_ua=False),
        request("upper", 2, session_id="S"),
        request("none", 2, session_id=""),
    ]
    tables = {
        "queued_requests": requests * 2,
        "cache_versions": [version("v", gid="known")],
    }
    assert answer("sticky_sessions", "rid creator_rid ua_pinned seq", **tables) == {
        ("a", "a", False, 1),
        ("b", "a", False, 2),
        ("upper", "upper", True, 1),
        ("none", None, None, None),
    }


def test_request_history_handles_timestamp_ties_and_missing_responses(answer):
    log = [
        attempt("b", 0, status_code=None, session_id="s"),
        attempt("a", 0, status_code=500),
        attempt("c", 2, session_id="s"),
    ]
    columns = "rid attempt_no prev_status gap_us session_step"
    assert answer("request_history", columns, request_log=log * 2) == {
        ("a", 1, None, None, None),
        ("b", 2, 500, 0, 1),
        ("c", 3, None, 2_000_000, 2),
    }


def test_deny_rule_overrides_allowed_host_and_subdomains_are_excluded(answer):
    urls = {"host": "a/1", "denied": "a/x.png", "sub": "w.a/1", "pattern": "b/docs/1"}
    lines = [(1, "deny", " png$\r"), (2, "allow", "/docs/"), (3, "allow", " ")]
    actual = answer(
        "scope_filter",
        "rid allowed_by",
        queued_requests=[
            request(rid, url=f"http://{url}", host=url.split("/")[0])
            for rid, url in urls.items()
        ],
        crawl_starts=[{"crawl_id": 1, "allowed_hosts": ["a", "a", None]}],
        config_lines=[
            dict(zip(("line_id", "list_name", "entry"), line)) for line in lines
        ],
    )
    assert actual == {("host", "host"), ("pattern", "pattern")}


def test_rules_are_active_shadowed_or_unused(answer):
    rules = [
        {
            "priority": n,
            "rule_name": name,
            "url_regex": name,
            "negate": False,
            "status_code": 200,
        }
        for n, name in enumerate(["shop", "example", "nowhere"])
    ]
    log = [
        attempt("a", response_length=7),
        attempt("b", response_length=9, cache_hit=True),
    ]
    tables = {
        "intercept_rules": rules,
        "request_log": [*log, *log, attempt("c", response_length=-1)],
    }
    assert answer(
        "rule_usage", "rule_name matched won bytes_avoided state", **tables
    ) == {
        ("shop", 3, 3, 7, "active"),
        ("example", 3, 0, 0, "shadowed"),
        ("nowhere", 0, 0, 0, "unused"),
    }


def test_compaction_and_upsert_break_timestamp_ties_by_highest_rid(answer):
    versions = [version("old", -1), version("a"), version("b"), version("new", 7 * DAY)]
    versions += [version("x", -5, gid="idle"), version("y", -5, gid="idle")]
    retained = answer("cache_compaction", "rid is_current", cache_versions=versions * 2)
    assert retained == {("b", False), ("new", True), ("y", True)}
    current = answer(
        "stream_cache_upsert", "rid first_stored_at", cache_versions=versions * 2
    )
    assert current == {("new", at(-1)), ("y", at(-5))}


def test_session_does_not_expire_at_exact_idle_limit(answer):
    log = [
        attempt("a", 1, session_id="edge", session_json=make_session_snapshot(k="1")),
        attempt("b", 0.999999, session_id="over", session_json=make_session_snapshot()),
        attempt("c", 7 * DAY + 1, session_id="over", cache_hit=True),
        attempt("d", 0, session_id="busy", session_json=make_session_snapshot()),
        attempt("e", DAY, session_id="busy", session_json="{cut", status_code=None),
    ]
    columns = "session_id last_used_at expired last_rid cookies"
    assert answer("session_expiry", columns, request_log=log) == {
        ("edge", at(1), False, "a", "shop.example k=1"),
        ("over", at(0.999999), True, None, None),
        ("busy", at(DAY), False, "d", ""),
    }
    for options in (
        {"idle_limit_s": -1},
        {"clock": "2024-04-01"},
        {"store_dir": "nowhere"},
    ):
        with pytest.raises(ConfigError):
            answer("session_expiry", columns, options)


def test_reproduced_attempt_uses_cookies_from_previous_snapshot(
    spark, answer, tmp_path
):
    common_fields = {
        "session_id": "s",
        "options_json": '{"StickyCookies":true,"ForceUA":"yes"}',
    }
    log = [
        attempt(
            "a", 0, session_json=make_session_snapshot(b="2", a="1"), **common_fields
        ),
        attempt(
            "b",
            0,
            session_json=make_session_snapshot("yesterday", a="unreadable"),
            **common_fields,
        ),
        attempt(
            "c",
            0,
            session_json=make_session_snapshot(a="after"),
            request_body=b"\xff",
            **common_fields,
        ),
        attempt("d", 1, session_id="s"),
    ]
    lookups = make_lookups(
        *({"rid": rid} for rid in "acdx"), {"rid": "a", "instance": "other"}, {}
    )
    columns = "rid force_ua proxy_host cookie"
    options = {"output_dir": f"{tmp_path}/out"}
    tables = {"request_log": log * 2, "log_lookups": lookups}
    assert answer("attempt_reproduce", columns, options, **tables) == {
        ("a", False, "px.example", ""),
        ("c", False, "px.example", "a=1; b=2"),
        ("d", False, None, ""),
    }
    (written,) = records(
        Table(spark, f"{tmp_path}/out/rebuilt_requests").read().filter("rid = 'c'")
    )
    assert (written["body"], written["proxy_url"]) == (
        b"\xff",
        "http://user:made-up@px.example:1",
    )
    unmatched_lookups = records(
        Table(spark, f"{tmp_path}/out/attempts_not_found").read()
    )
    assert sorted(row["lookup_id"] for row in unmatched_lookups) == [3, 4]


def test_json_with_trailing_content_is_rejected(answer):
    def render_payloads(fields):
        return {
            str(n): template % fields
            for n, template in enumerate(
                [WELL_FORMED_JSON_TEMPLATE, *MALFORMED_JSON_TEMPLATES]
            )
        }

    payloads = render_payloads('"name":"first","name":"N","updated_at":5')
    feed = [
        {"feed_id": int(n), "payload": text.replace("N", n)}
        for n, text in payloads.items()
    ]
    assert answer("instance_snapshot_ingest", "instance", instance_feed=feed) == {
        ("0",)
    }

    json_headers = make_headers(("Content-Type", "application/json"))
    versions = [
        version(n, gid=n, response_headers=json_headers, response_body=text.encode())
        for n, text in render_payloads('"items":[{"sku":"s"}]').items()
    ]
    assert answer("api_items_extract", "gid sku", cache_versions=versions) == {
        ("0", "s")
    }

    log = [
        attempt(
            n, session_id=n, session_json=text, options_json=text, request_headers=text
        )
        for n, text in render_payloads(
            '"UaType":"mobile","UserAgent":"u","A":["1"],"A":["2","3"]'
        ).items()
    ]
    tables = {
        "request_log": log,
        "log_lookups": make_lookups(*({"rid": rid} for rid in "012x")),
    }
    assert answer("session_restore", "session_id user_agent", **tables) == {("0", "u")}
    assert answer("log_headers", "rid pos value", **tables) == {
        ("0", 1, "2"),
        ("0", 2, "3"),
    }
    assert answer("log_detail", "rid found ua_type", **tables) == {
        ("0", True, "mobile"),
        ("1", True, ""),
        ("2", True, ""),
        ("x", False, None),
    }


def test_resume_report_counts_each_request_under_first_matching_reason(answer):
    versions = [
        version("v", response_length=10),
        version("w", gid="bad", status_code=500),
    ]
    requests = [
        request("forced", gid="none", max_age_s=0),
        request("absent", gid="none"),
        request("stale", 6, gid="bad", max_age_s=5),
        request("failure", gid="bad"),
        request("wanted", gid="bad", serve_failures=True),
        request("hit"),
        request("again"),
    ]
    columns = "total forced absent stale failure hits bytes_saved"
    actual = answer(
        "resume_report", columns, queued_requests=requests * 2, cache_versions=versions
    )
    assert actual == {(7, 1, 1, 1, 1, 3, 20)}


# One fingerprint: three blocks interleaved with a missing response and a cache hit, then recovery.
ERROR_SCENARIO_ATTEMPTS = [
    attempt(f"r{n}", n, status_code=status, cache_hit=n == 3)
    for n, status in enumerate([403, 429, None, 200, 403, 500, 404, 403, None])
]


def test_cache_hits_and_missing_responses_do_not_split_block_episode(answer):
    columns = "first_rid ended_at fetches recovered_at"
    assert answer(
        "block_episodes", columns, request_log=ERROR_SCENARIO_ATTEMPTS * 2
    ) == {("r0", at(4), 3, at(6))}


def test_retry_queue_counts_failures_since_last_success(answer):
    columns = "last_rid last_status failures failing_since last_success_at"
    assert answer("retry_queue", columns, request_log=ERROR_SCENARIO_ATTEMPTS) == {
        ("r8", None, 2, at(7), at(6))
    }


def test_failure_postmortem_finds_last_good_version_and_recovery_fetch(answer):
    versions = [version("good", 1), version("bad", 2, status_code=500)]
    tables = {"request_log": ERROR_SCENARIO_ATTEMPTS, "cache_versions": versions}
    assert answer(
        "failure_postmortem", "rid last_good_rid recovered_rid", **tables
    ) == {
        ("r0", None, "r6"),
        *((rid, "good", "r6") for rid in ("r1", "r2", "r4", "r5")),
        *((rid, "good", None) for rid in ("r7", "r8")),
    }


def test_reverted_body_starts_new_validity_period(answer):
    bodies = [None, b"", b"error", b"", b"new", b""]
    versions = [
        version(
            f"v{n}",
            n,
            response_body=body,
            response_length=5,
            status_code=200 + (n == 2),
        )
        for n, body in enumerate(bodies)
    ]
    columns = "period_no valid_to versions wasted_bytes"
    actual = answer("content_changes", columns, cache_versions=versions * 2)
    assert actual == {(1, at(4), 3, 10), (2, at(5), 1, 0), (3, None, 1, 0)}


def test_only_cross_session_cache_hits_are_reported_as_leaks(answer):
    hit_fields = {"cache_hit": True, "response_headers": '{"Set-Cookie":["a=1","b=2"]}'}
    log = [attempt("a", session_id="s"), attempt("b", session_id="t", status_code=None)]
    log += [
        attempt(f"c{name}", session_id=name, **hit_fields) for name in ("s", "S", "")
    ]
    log += [attempt("d"), attempt("e", session_id="t", **hit_fields)]
    actual = answer(
        "cross_session_hits", "session_id source_rid cookies_exposed", request_log=log
    )
    assert actual == {("S", "a", 2), (None, "a", 2)}


def test_host_peak_rate_window_excludes_lower_bound(answer):
    log = [attempt(f"r{n}", seconds) for n, seconds in enumerate([0, 1, 60, 60, 61])]
    log.append(attempt("hit", 60, cache_hit=True))
    actual = answer("host_peak_rate", "attempts peak_load peak_at", request_log=log * 2)
    assert actual == {(5, 3, at(60))}


def test_bandwidth_by_media_type(answer):
    html_fields = {
        "response_headers": '{"Content-Type":[" Text/HTML ; charset=x","other"]}'
    }
    log = [
        attempt("a", response_length=30, **html_fields),
        attempt("b", response_length=7, cache_hit=True, **html_fields),
        attempt("c", response_length=-1, **html_fields),
        attempt("d", response_length=10, response_headers="{cut"),
        attempt("e", response_length=99, status_code=None),
    ]
    columns = "media_type fetches bytes_saved unknown_lengths share"
    actual = answer("bandwidth_report", columns, request_log=log * 2)
    assert actual == {("text/html", 2, 7, 1, 0.75), ("unknown", 1, 0, 0, 0.25)}


def test_crawl_week_diff_splits_weeks_at_midnight(answer):
    statuses = {
        "new": (None, 200),
        "gone": (200, None),
        "broken": (404, 500),
        "fixed": (500, 301),
    }
    statuses |= {"changed": (200, 200), "same": (200, 404), "still-bad": (500, 503)}
    log = [attempt("end", 13 * DAY, status_code=None), attempt("too-old", -1)]
    for gid, (old_status, new_status) in statuses.items():
        body = b"" if gid == "same" else b"new"
        log.append(attempt(f"{gid}1", 7 * DAY - 1, gid=gid, status_code=old_status))
        log.append(
            attempt(
                f"{gid}2", 7 * DAY, gid=gid, status_code=new_status, response_body=body
            )
        )
    actual = answer("crawl_week_diff", "gid difference", request_log=log)
    assert actual == {
        (name, name) for name in ("new", "gone", "broken", "fixed", "changed")
    }


def test_cache_log_audit_detects_each_inconsistency_type(answer):
    log = [attempt("unsaved"), attempt("early", 4, cache_hit=True)]
    log += [
        attempt(rid, 5, cache_hit=True, response_body=rid.encode())
        for rid in ("same", "off")
    ]
    versions = [
        version("stray", 5, response_body=b"same"),
        version("ancient", -1, gid="other"),
    ]
    assert answer(
        "cache_log_audit", "rid finding", request_log=log, cache_versions=versions
    ) == {
        ("unsaved", "not_stored"),
        ("stray", "not_logged"),
        ("early", "hit_without_entry"),
        ("off", "hit_differs"),
    }


def test_cache_hit_does_not_refresh_entry(answer):
    log = [
        attempt(f"r{seconds:03}", seconds, response_length=seconds + 1)
        for seconds in (0, 40, 60, 80, 140)
    ]
    actual = answer(
        "freshness_sweep", "max_age_s hits bytes_saved", request_log=log * 2
    )
    assert actual == {(60, 3, 83), (3_600, 4, 4), (DAY, 4, 4), (7 * DAY, 4, 4)}


def test_in_flight_interval_excludes_response_timestamp(answer):
    intervals = {
        "a": (0, 1),
        "b": (1, 3),
        "c": (2, 122),
        "d": (3, 124),
        "instant": (2, 2),
    }
    actual = answer(
        "fetch_timing",
        "fetches p50_us p95_us over_timeout peak_in_flight",
        queued_requests=[request(rid, start) for rid, (start, _) in intervals.items()],
        fetch_results=[result(rid, end) for rid, (_, end) in intervals.items()],
    )
    assert actual == {(4, 2_000_000, 121_000_000, 1, 2)}


def make_proxy_session_json(proxy_host):
    return json.dumps({"ProxyURL": f"http://user:made-up@{proxy_host}:1"})


def make_user_agent_json(name):
    return json.dumps({"User-Agent": [name, "second"]})


def attempts(name, status_codes, start=0, **overrides):
    """Build one attempt per status code, spaced one second apart."""
    return [
        attempt(f"{name}{n}", start + n, status_code=code, **overrides)
        for n, code in enumerate(status_codes)
    ]


def day(offset):
    return at(offset * DAY).date()


def test_counter_reconciliation_accumulates_gap_across_days(answer):
    def make_flush(flush_id, seconds, acked=True, **counts):
        base_row = {
            "flush_id": flush_id,
            "instance": "main",
            "flushed_at": at(seconds),
            "acked": acked,
        }
        return base_row | counts

    flushes = [make_flush(1, DAY - 1, requests=2, failed_requests=1)] * 2
    flushes += [
        make_flush(2, 5, acked=False, requests=9),
        make_flush(3, DAY, requests=4, cache_hits=1),
    ]
    log = attempts("a", [404, 500, None]) * 2 + [
        attempt("hit", 2 * DAY, cache_hit=True)
    ]
    columns = "dt reported_requests logged_requests logged_failed logged_hits agrees running_gap"
    assert answer(
        "counter_reconciliation", columns, counter_flushes=flushes, request_log=log
    ) == {
        (day(0), 2, 2, 1, 0, True, 0),
        (day(1), 4, 0, 0, 0, False, 4),
        (day(2), 0, 1, 0, 1, False, 3),
    }


def test_traffic_rollup_counts_distinct_fingerprints_at_every_level(answer):
    log = [*attempts("a", [200, 500]) * 2, attempt("hit", DAY, cache_hit=True)]
    log.append(attempt("lost", instance="other", gid="h", status_code=None))
    columns = "level instance dt requests unanswered failed_requests gids hit_rate"
    assert answer("traffic_rollup", columns, request_log=log) == {
        ("day", "main", day(0), 2, 0, 1, 1, 0.0),
        ("day", "main", day(1), 1, 0, 0, 1, 1.0),
        ("day", "other", day(0), 0, 1, 0, 1, None),
        *(
            (level, "main", None, 3, 0, 1, 1, 0.333333333)
            for level in ("host", "instance")
        ),
        *((level, "other", None, 0, 1, 0, 1, None) for level in ("host", "instance")),
        ("all", None, None, 3, 1, 1, 2, 0.333333333),
    }


def test_proxy_health_lists_idle_and_retired_proxies(answer):
    log = (
        attempts(
            "a",
            [404, 429, 500, None],
            session_json=make_proxy_session_json("old"),
            session_id="s",
        )
        * 2
    )
    log.append(
        attempt("hit", cache_hit=True, session_json=make_proxy_session_json("idle"))
    )
    log.append(attempt("cut", session_json=make_proxy_session_json("idle")[:-1]))
    lines = [
        {"line_id": n, "list_name": "proxies", "entry": " http://idle:1\r"}
        for n in (1, 2)
    ]
    assert answer("proxy_health", "*", request_log=log, config_lines=lines) == {
        ("old", False, 4, 1, 1, 1, 1, 0.25),
        ("idle", True, 0, 0, 0, 0, 0, None),
    }


def test_proxy_bans_require_trailing_block_streak_and_later_success_on_another_proxy(
    answer,
):
    log = attempts(
        "a",
        [403, 500, 403, None, 429, 403],
        session_json=make_proxy_session_json("banned"),
    )
    log += attempts(
        "b",
        [200, 200, 404, 200, 403, 403],
        session_json=make_proxy_session_json("short"),
    )
    log += attempts(
        "c", [429, 429, 429], start=4, session_json=make_proxy_session_json("after-all")
    )
    assert answer("proxy_bans", "*", request_log=log * 2) == {
        ("banned", "shop.example", 3, at(2), at(5), 2)
    }


def test_user_agent_health_adjusts_for_host_block_rate(answer):
    log = (
        attempts("a", [403, 429, 200], request_headers=make_user_agent_json("suspect"))
        * 2
    )
    log += attempts("b", [200, None], request_headers=make_user_agent_json("plain"))
    log += attempts(
        "c",
        [200],
        request_headers=make_user_agent_json("elsewhere"),
        host="kind.example",
    )
    log += attempts(
        "d", [403], request_headers=make_user_agent_json("plain"), cache_hit=True
    )
    log += attempts("e", [403], request_headers=make_user_agent_json(""))
    assert answer("user_agent_health", "*", request_log=log) == {
        ("suspect", 3, 2, 1, 1.5, 1.33333333),
        ("plain", 1, 0, 1, 0.5, 0.0),
        ("elsewhere", 1, 0, 1, 0.0, None),
    }


def test_session_summary_computes_stickiness_from_cache_misses_only(answer):
    sticky_fields = {
        "session_json": make_proxy_session_json("one"),
        "request_headers": make_user_agent_json("one"),
    }
    log = attempts("a", [200, None], session_id="s", **sticky_fields) * 2
    hit_fields = {
        "cache_hit": True,
        "request_headers": make_user_agent_json("never sent"),
    }
    log.append(attempt("z", 1, session_id="s", url="z", **hit_fields))
    log += attempts("b", [500], session_id="S", **sticky_fields)
    log += attempts(
        "c",
        [404],
        session_id="S",
        session_json=make_proxy_session_json("two"),
        host="other",
        url="c",
    )
    log += attempts("d", [200], session_id="")
    columns = "session_id attempts hits problems hosts last_url proxies user_agents stayed_sticky"
    assert answer("session_summary", columns, request_log=log) == {
        ("s", 3, 1, 1, 1, "z", 1, 1, True),
        ("S", 2, 0, 1, 2, "c", 2, 1, False),
    }


def test_failure_spikes_use_previous_seven_days_as_baseline(answer):
    log = []
    for host, baseline_day, success_count in (
        ("just", -7, 4),
        ("under", -7, 5),
        ("long-ago", -8, 0),
    ):
        log += attempts(
            f"{host}-base", [200] * 9 + [500] * 3, baseline_day * DAY, host=host
        )
        log += attempts(host, [200] * success_count + [None, None, 503, 503], host=host)
    assert answer("failure_spikes", "*", request_log=log * 2) == {
        ("just", day(0), 8, 4, 12, 3, "503")
    }


def test_fingerprint_splits_report_only_headers_included_in_fingerprint(answer):
    headers_a = make_headers(
        ("Accept", "a"), ("accept", "b"), ("X-Nonce", "1"), ("User-Agent", "one")
    )
    headers_b = make_headers(
        ("ACCEPT", "a,b"), ("X-Nonce", "2"), ("DNT", None), ("Proxy-Connection", "x")
    )
    requests = [
        *[request("a", headers=headers_a)] * 2,
        request("b", gid="h", headers=headers_b, body=b"", ua_type="mobile"),
        request("posted", gid="i", body=b"{}"),
    ]
    columns = "requests gids ua_types varying_headers"
    assert answer("fingerprint_splits", columns, queued_requests=requests) == {
        (2, 2, 2, "dnt,x-nonce")
    }
