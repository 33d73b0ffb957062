"""Tests for search, export and maintenance of the request log and cache."""

import json
import math
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from crawlframe.operators.log import browse as browsing
from crawlframe.operators.log.browse import browse
from crawlframe.operators.log.search import LogFilter, fetch_page, page_index, search
from crawlframe.plans.cache import jobs as cache_jobs
from crawlframe.plans.counters.jobs import instance_snapshot_ingest
from crawlframe.plans.diagnostics.jobs import failure_sample, retry_queue
from crawlframe.plans.log import jobs
from crawlframe.session import configured
from crawlframe.settings import ConfigError
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.tables import Table
from tests.support import (
    to_multiset,
    at,
    attempt,
    index_by_key,
    make_df,
    make_headers,
    walk_plan,
    records,
    request,
    result,
    run_reference_sql,
    stopping,
    version,
    write_tables,
)

DAY = 86_400


def test_log_filter_parse_reports_all_invalid_filters():
    invalid = {
        "to_length": "5kB",
        "from_time": "2024-03-01",
        "code": "!",
        "cache": "hit",
        "colour": "red",
    }
    with pytest.raises(ConfigError) as exc_info:
        LogFilter.parse(**invalid, to_time="2024-02-30T00:00:00Z", url="%", gid="")
    assert all(name in str(exc_info.value) for name in [*invalid, "to_time"])
    assert LogFilter.parse(cache="HIT", code="", from_length="-1") == LogFilter(
        -1, cache_hit=True
    )


@pytest.mark.parametrize(
    "given",
    [
        {"code": "40x"},
        {"to_length": "5"},
        {"to_time": datetime(2024, 1, 1)},
        {"cache_hit": 1},
    ],
)
def test_log_filter_constructor_rejects_invalid_values(given):
    with pytest.raises(ConfigError):
        LogFilter(**given)


def test_code_filters_exclude_null_status(spark):
    rows = [attempt(str(code), status_code=code) for code in (200, 404, None)]
    log_df = make_df(spark, "request_log", rows)
    assert set(index_by_key(search(log_df, LogFilter(code="!404")))) == {"200"}
    assert set(index_by_key(search(log_df, LogFilter(code="404", gid="g")))) == {"404"}


def test_search_uses_predicate_pushdown_and_partition_pruning(spark, tmp_path, capsys):
    log = RequestLog(spark, str(tmp_path))
    log.append(make_df(spark, "request_log", [attempt("a"), attempt("b", 3 * DAY)]))
    filters = LogFilter.parse(
        from_time="2024-04-03T00:00:00Z", method="GET", code="200"
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        result_df = search(log.read(), filters).select("rid")
        result_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[.*dt#\d+ >= 2024-04-03", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(method,GET\)", plan)
    assert re.search(r"PushedFilters: \[.*\(status_code,200\)", plan)
    assert "response_body" not in plan
    assert set(index_by_key(result_df)) == {"b"}


def test_cursor_pagination_works_in_both_directions(spark, messy_dir):
    log_df = read_table(spark, messy_dir, "request_log").filter(
        col("instance") == "default"
    )
    pages = index_by_key(page_index(log_df), "page_no")
    expected = sorted(
        {row["rid"] for row in records(log_df.select("rid"))}, reverse=True
    )[100:200]
    for cursor in (
        {"end_before": pages[1]["end_before"]},
        {"start_after": pages[3]["start_after"]},
    ):
        page = records(fetch_page(log_df, **cursor))
        assert [row["rid"] for row in page] == expected
        assert (page[0]["start_after"], page[0]["end_before"]) == (
            expected[0],
            expected[-1],
        )


def test_browse_with_small_blocks_matches_reference(spark, messy_dir):
    lookups_df, log_df = read_tables(spark, messy_dir, "log_lookups", "request_log")
    pages_df = browse(lookups_df, log_df, block_rows=16)
    assert to_multiset(records(pages_df)) == to_multiset(
        run_reference_sql(messy_dir, "log_browse")
    )


def test_browse_does_not_drop_rows_at_block_boundaries(spark, tmp_path):
    rng = random.Random(4)
    urls = ["http://a.example/𝔘-é/long-name", "http://b.example/%_", "http://c"]
    rows = [
        attempt(f"r{n:02}", n + rng.choice([0, 0, -9]), url=rng.choice(urls))
        for n in range(40)
    ]
    choices = {
        "from_time": [at(n) for n in range(-9, 41)],
        "to_time": [at(n) for n in range(41)],
        "start_after": ["", "r", *(row["rid"] for row in rows)],
        "end_before": ["", "s", *(row["rid"] for row in rows)],
        "url": ["𝔘-é/long", "%_", "http://c", "ng-name", "nowhere"],
        "code": ["200", "!200", "!", "0200"],
    }
    filters = [
        {name: rng.choice(choices[name]) for name in rng.sample(sorted(choices), 2)}
        for _ in range(150)
    ]
    lookups = [
        {"lookup_id": n, "instance": "main", "filters": f}
        for n, f in enumerate(filters)
    ]
    input_dir = write_tables(tmp_path / "in", request_log=rows * 2, log_lookups=lookups)
    tables = read_tables(spark, input_dir, "log_lookups", "request_log")
    pages_df = browse(*tables, block_rows=3)
    assert to_multiset(records(pages_df)) == to_multiset(
        run_reference_sql(input_dir, "log_browse")
    )


def test_browse_shuffles_only_candidate_rows(spark, tmp_path, monkeypatch):
    url = "http://shop.example/items"
    shuffle_counts = []
    materialize = browsing.materialize
    rows = [attempt(f"r{n:03}", n, url=url) for n in range(600)]
    lookups = [{"lookup_id": 1, "instance": "main", "filters": {"url": "/items"}}]
    input_dir = write_tables(tmp_path / "in", request_log=rows, log_lookups=lookups)

    def materialize_spy(df):
        df.collect()
        for node in walk_plan(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Exchange" and "url" in node.schema().fieldNames():
                assert "gid" not in node.schema().fieldNames()
                shuffle_counts.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        return materialize(df)

    monkeypatch.setattr(browsing, "materialize", materialize_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pages_df = browse(
            *read_tables(spark, input_dir, "log_lookups", "request_log"), block_rows=20
        )
    assert to_multiset(records(pages_df)) == to_multiset(
        run_reference_sql(input_dir, "log_browse")
    )
    assert shuffle_counts and sum(shuffle_counts) < len(rows)


def test_content_export_preserves_bodies_and_reports_unmatched_lookups(spark, tmp_path):
    response = {"response_body": b"\xff\xfe", "response_headers": '{"A":["1","2"]}'}
    keys = [{"gid": "g"}, {"rid": "lost"}, {"gid": "g", "instance": "other"}]
    input_dir = write_tables(
        tmp_path / "in",
        request_log=[attempt("a", **response), attempt("lost", 1, status_code=None)],
        log_lookups=[
            {"lookup_id": n, "instance": "main"} | key for n, key in enumerate(keys)
        ],
    )
    jobs.content_export(spark, input_dir, f"{tmp_path}/out")
    (exported,) = records(Table(spark, f"{tmp_path}/out/content").read())
    assert exported["body"] == b"\xff\xfe"
    assert exported["headers"] == make_headers(("A", "1"), ("A", "2"))
    not_found_df = Table(spark, f"{tmp_path}/out/not_found").read()
    assert index_by_key(not_found_df, "lookup_id", "kind") == {1: "rid", 2: "gid"}


def test_triage_can_restrict_success_to_2xx(spark, tmp_path):
    rows = [attempt(str(code), status_code=code) for code in (200, 404, None)]
    jobs.log_triage(
        spark,
        write_tables(tmp_path / "in", request_log=rows),
        str(tmp_path),
        only_2xx=True,
    )
    problems_df = Table(spark, f"{tmp_path}/problem_attempts").read()
    assert index_by_key(problems_df, value="label") == {
        "404": "failure",
        "None": "no_response",
    }


def test_response_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    log_rows = [
        attempt("done"),
        *(attempt(rid, status_code=None) for rid in ("open", "lost")),
    ]
    initial_dir = write_tables(tmp_path / "before", request_log=log_rows)
    jobs.log_attach_responses(spark, initial_dir, f"{tmp_path}/out")
    input_dir = write_tables(
        tmp_path / "in",
        request_log=log_rows,
        fetch_results=[
            result("open", 1, "a=1", status_code=201),
            result("done", status_code=500),
        ],
    )
    log = RequestLog(spark, f"{tmp_path}/out/request_log")
    with stopping(monkeypatch, "request_log"):
        jobs.log_attach_responses(spark, input_dir, f"{tmp_path}/out")
    assert index_by_key(log.read(), value="status_code") == {
        "done": 200,
        "open": None,
        "lost": None,
    }

    jobs.log_attach_responses(spark, input_dir, f"{tmp_path}/out")
    merged = index_by_key(log.read())
    commits = log.rows.commits()
    assert [merged[rid]["status_code"] for rid in ("done", "open", "lost")] == [
        200,
        201,
        None,
    ]
    assert merged["open"]["response_headers"] == '{"Set-Cookie":["a=1"]}'
    assert merged["open"]["response_body"] == b"fetched for open"
    jobs.log_attach_responses(spark, input_dir, f"{tmp_path}/out")
    assert log.rows.commits() == commits
    jobs.log_attach_responses(spark, input_dir, f"{tmp_path}/at-once")
    assert (
        index_by_key(RequestLog(spark, f"{tmp_path}/at-once/request_log").read())
        == merged
    )


def test_retention_preserves_counts_across_retries(spark, tmp_path, monkeypatch):
    rows = [attempt(f"r{day}", day * DAY) for day in (0, 6, 7, 20)]
    input_dir = write_tables(tmp_path / "in", request_log=rows * 2)
    out = tmp_path / "out"
    with stopping(monkeypatch, "request_log_expired_counts"):
        jobs.log_retention(spark, input_dir, str(out))
    mtimes = {
        path: path.stat().st_mtime_ns for path in out.glob("request_log/**/*.parquet")
    }
    for _ in range(2):
        daily_counts = records(
            jobs.log_retention(spark, input_dir, str(out)).orderBy("dt")
        )
        assert [(row["attempts"], row["rows_left"]) for row in daily_counts] == [
            (1, 0),
            (1, 0),
            (1, 1),
            (1, 1),
        ]
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in out.glob("request_log/**/*.parquet")
    }


def test_cache_store_is_idempotent(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        cache_versions=[version("old")],
        queued_requests=[request("new"), request("old")],
        fetch_results=[result("new"), result("old", 9)],
    )
    for _ in range(2):
        (entry,) = records(cache_jobs.cache_store(spark, input_dir, str(tmp_path)))
        assert (entry["rid"], entry["versions"], entry["action"]) == (
            "new",
            2,
            "updated",
        )
    bodies = index_by_key(
        Table(spark, f"{tmp_path}/cache_versions").read(), value="response_body"
    )
    assert bodies == {"old": b"stored by old", "new": b"fetched for new"}


def test_malformed_json_responses_are_quarantined(spark, tmp_path):
    # These bodies are corrupted on purpose.
    bodies = {
        "fine": b'{"items":[{"sku":7,"cents":"1"},null,{"sku":"a","cents":1,"tags":["x","y"]}]}',
        "cut": b'{"items":[{"sku":"a"},{"sk',
        "binary": b'{"items":[{"sku":"\xff"}]}',
        "none": None,
    }
    json_headers = make_headers(("content-type", " Application/JSON; charset=utf-8"))
    versions = [
        version(n, gid=n, response_headers=json_headers, response_body=b)
        for n, b in bodies.items()
    ]
    input_dir = write_tables(tmp_path / "in", cache_versions=versions)
    items_df = cache_jobs.api_items_extract(spark, input_dir, str(tmp_path)).select(
        "pos", "sku", "cents", "tags"
    )
    assert to_multiset(records(items_df)) == to_multiset(
        [(1, None, None, ""), (2, None, None, ""), (3, "a", 1, "x|y")]
    )
    assert set(
        index_by_key(Table(spark, f"{tmp_path}/unreadable_responses").read())
    ) == {"cut", "binary", "none"}


def test_older_snapshot_does_not_overwrite_newer_snapshot(spark, tmp_path):
    for feed_id, updated_at in enumerate((2_000, 1_000, "2024-01-01")):
        payload = json.dumps(
            {"name": "main", "updated_at": updated_at, "requests": feed_id}
        )
        input_dir = write_tables(
            tmp_path / str(feed_id),
            instance_feed=[{"feed_id": feed_id, "payload": payload}],
        )
        instances_df = instance_snapshot_ingest(spark, input_dir, str(tmp_path))
    assert index_by_key(instances_df, "instance", "feed_id") == {"main": 0}
    rejected_df = Table(spark, f"{tmp_path}/unusable_payloads").read()
    assert index_by_key(rejected_df, "feed_id", "reject_reason") == {
        2: "no readable updated_at"
    }


def test_retries_preserve_request_and_bypass_cache(spark, tmp_path):
    failed = attempt(
        "r", status_code=503, request_headers='{"Accept":["a"]}', request_body=b"{}"
    )
    retry_queue(
        spark, write_tables(tmp_path / "in", request_log=[failed]), str(tmp_path)
    )
    (queued,) = records(Table(spark, f"{tmp_path}/retry_queue").read())
    assert queued["headers"] == make_headers(
        ("Accept", "a"), ("X-CP-Cache-Freshness", "now")
    )
    assert queued["body"] == b"{}"


def test_failure_sample_is_unbiased_and_deterministic(spark, any_dir):
    groups = defaultdict(list)
    sample = index_by_key(failure_sample(spark, any_dir))
    assert sample == index_by_key(failure_sample(spark, any_dir))
    for row in sorted(
        run_reference_sql(any_dir, "attempts"), key=lambda row: (row["ts"], row["rid"])
    ):
        if not row["good"]:
            groups[row["host"], row["code"]].append(row["rid"])
    relative_ranks = []
    for rids in groups.values():
        by_rank = {
            rank: sample.pop(rid) for rank, rid in enumerate(rids) if rid in sample
        }
        assert [row["group_size"] for row in by_rank.values()] == [len(rids)] * min(
            5, len(rids)
        )
        relative_ranks += [
            (rank + 0.5) / len(rids) for rank in by_rank if len(rids) > 5
        ]
    assert not sample
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )
