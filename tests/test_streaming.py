"""Tests for streaming jobs: failure recovery, restarts and late data."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import arrow_udf

from crawlframe.operators.core.skew import SLICE_ROWS_CONFIG_KEY
from crawlframe.operators.proxy.counters import (
    COUNTERS,
    current_snapshots,
    parse_snapshots,
)
from crawlframe.plans.live import jobs
from crawlframe.session import configured
from crawlframe.settings import StreamSettings
from crawlframe.sources.config import load_identities
from crawlframe.sources.folders import Folder
from crawlframe.sources.inputs import read_files, stream_files
from crawlframe.sources.state import BUCKET_BYTES_SETTING
from crawlframe.streaming import aggregates
from crawlframe.streaming.backfill import Backfill
from crawlframe.streaming.cache import LiveCache
from crawlframe.streaming.pairing import ResponsePairing
from crawlframe.streaming.sessions import LiveSessions
from crawlframe.streaming.sinks import LiveTable, build_batch_writer, start
from crawlframe.streaming.totals import LiveTotals
from tests.support import (
    CONFIG_LINES,
    Stopped,
    to_multiset,
    at,
    attempt,
    index_by_key,
    make_df,
    records,
    request,
    result,
    run_reference_sql,
    stopping,
    read_distinct_rows,
    version,
    write_tables,
)


def drain(writer):
    """Start or resume a streaming query and run it until all available data is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class Inbox:
    """A streaming file source directory for one input table."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.path = str(base_dir / name)
        self.name = name
        (base_dir / name).mkdir()

    def deliver(self, *rows):
        make_df(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def stream(self):
        return stream_files(self.spark, self.path, self.name)

    def everything(self):
        return read_files(self.spark, self.path, self.name)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.mark.parametrize(
    "finished", [False, True], ids=["failed flush", "repeated flush"]
)
def test_totals_count_rows_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, finished
):
    log = Inbox(spark, tmp_path, "request_log")
    totals = LiveTotals(spark, str(tmp_path))
    snapshots = [
        {"instance": name, "updated_at": at(0)} | dict.fromkeys(COUNTERS, 10)
        for name in ("main", "b")
    ]
    schema = "instance string, updated_at timestamp, " + ", ".join(
        f"{c} bigint" for c in COUNTERS
    )
    writer = totals.follow(log.stream(), make_df(spark, schema, snapshots))
    log.deliver(attempt("included", 0), attempt("a", 9))
    with stopping(monkeypatch, "table", finished=finished):
        drain(writer)
    log.deliver(attempt("a", 9), attempt("b", 1, cache_hit=True, status_code=500))
    with configured(spark, {SLICE_ROWS_CONFIG_KEY: 1}):
        drain(writer)
    assert to_multiset(records(totals.read())) == to_multiset(
        [("main", 12, 11, 11, 10, 11, 11), ("b", *[10] * 6)]
    )


def test_totals_deduplicate_very_late_rows_without_state_operators(spark, tmp_path):
    log = Inbox(spark, tmp_path, "request_log")
    totals = LiveTotals(spark, str(tmp_path))
    empty_snapshots_df = current_snapshots(
        parse_snapshots(make_df(spark, "instance_feed", []))
    )
    writer = totals.follow(log.stream(), empty_snapshots_df)
    for days in ([0, 1], [400], [0, 2, 2]):
        log.deliver(*(attempt(f"r{day}", day * 86_400) for day in days))
        assert not drain(writer).lastProgress.stateOperators
    assert index_by_key(totals.table.read(), "instance", "requests") == {"main": 4}
    unseen_df = totals.seen.unseen(
        make_df(spark, "request_log", [attempt("r1", 86_400)]), 9
    ).rows
    assert unseen_df.isEmpty() and [
        "dt=2024-04-02" in file for file in unseen_df.inputFiles()
    ] == [True]


@pytest.mark.parametrize(("lateness", "kept"), [(None, 102), ("1 hour", 2)])
def test_watermark_evicts_old_state(spark, tmp_path, lateness, kept):
    log = Inbox(spark, tmp_path, "request_log")
    deltas = LiveTable(spark, str(tmp_path), ["instance", "window_end"])
    writer = deltas.follow(aggregates.counter_deltas(log.stream(), lateness=lateness))
    log.deliver(
        *(attempt(f"r{n}", 5 * n) for n in range(50)), attempt("tomorrow", 86_400)
    )
    (query := start(spark, writer.trigger(availableNow=True))).awaitTermination()
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == kept
    )
    assert deltas.read().count() == 51


def test_backfill_with_watermark_drops_no_rows(spark, tmp_path):
    rows = [attempt(f"r{n}", n * 37 % 60 * 3_600) for n in range(60)]
    data_dir = write_tables(tmp_path / "in", request_log=rows * 2)
    deltas_df = jobs.stream_counter_deltas(
        spark, data_dir, stream=StreamSettings(lateness="1 minute")
    )
    assert to_multiset(records(deltas_df)) == to_multiset(
        run_reference_sql(data_dir, "stream_counter_deltas")
    )


def test_ordered_backfill_scan_cost_is_independent_of_batch_count(spark, tmp_path):
    rows = [request(f"r{n:03}", n * 37 % 100) for n in range(300)]
    data_dir = write_tables(tmp_path / "in", queued_requests=rows)
    scanned_by_batch_count = {}
    for batch_count in (3, 30):
        rows_scanned, batches, output_dir = (
            spark.sparkContext.accumulator(0),
            [],
            f"{tmp_path}/{batch_count}",
        )

        def count_scanned_rows(timestamps):
            rows_scanned.add(len(timestamps))
            return timestamps

        def build_writer(requests_df):
            return build_batch_writer(
                requests_df,
                output_dir,
                lambda batch: batches.append(records(batch.rows)),
            )

        event_time_cols = {
            "queued_requests": arrow_udf(count_scanned_rows, "timestamp")("ts")
        }
        Backfill(
            spark, data_dir, output_dir, StreamSettings(min_batches=batch_count)
        ).in_order(event_time_cols, build_writer)
        sorted_batches = [
            sorted((row["ts"], row["rid"]) for row in batch) for batch in batches
        ]
        assert len(batches) == batch_count
        assert sum(sorted_batches, []) == sorted(
            (row["ts"], row["rid"]) for row in rows
        )
        scanned_by_batch_count[batch_count] = rows_scanned.value
    assert scanned_by_batch_count == {3: 600, 30: 600}


def test_backfill_resumes_in_order_after_partial_publish(spark, tmp_path, monkeypatch):
    rows = [request(f"r{n}", n, max_age_s=2) for n in range(9)]
    results = [result(row["rid"]) for row in rows]
    data_dir = write_tables(
        tmp_path / "in", queued_requests=rows * 2, fetch_results=results
    )
    original_publish = Folder.publish

    def publish_partially(inbox, name):
        original_publish(inbox, name)
        for file in inbox.data_files()[1:]:
            Path(inbox.path, file).unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish", publish_partially)
        jobs.stream_cache(spark, data_dir, f"{tmp_path}/out")
    verdicts_df = jobs.stream_cache(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(records(verdicts_df)) == to_multiset(
        run_reference_sql(data_dir, "stream_cache")
    )


@pytest.mark.parametrize(
    ("name", "state"),
    [("stream_cache", "stored_entries"), ("stream_cache_upsert", "entries")],
)
def test_result_matches_reference_sql_with_many_state_buckets(
    spark, messy_dir, tmp_path, name, state
):
    with configured(spark, {BUCKET_BYTES_SETTING: 60_000}):
        actual = records(getattr(jobs, name)(spark, messy_dir, str(tmp_path)))
    assert to_multiset(actual) == to_multiset(run_reference_sql(messy_dir, name))
    assert list(tmp_path.glob(f"{state}/*/bucket=3"))


def test_micro_batches_do_not_rewrite_stored_cache(spark, tmp_path):
    requests = Inbox(spark, tmp_path, "queued_requests")
    cache = LiveCache(spark, str(tmp_path))
    stored_versions = [version(f"v{n}", 999, gid=f"g{n}") for n in range(600)]
    refresh_requests = [
        request(f"a{n}", 10, gid=f"g{n}", max_age_s=0) for n in range(200)
    ]
    later_requests = [request(f"b{n}", 20, gid=f"g{n}") for n in range(400)]
    results_df = make_df(
        spark, "fetch_results", [result(row["rid"]) for row in refresh_requests]
    )
    with configured(spark, {BUCKET_BYTES_SETTING: 3_000}):
        for rows in (refresh_requests, later_requests):
            requests.deliver(*rows)
            versions_df = make_df(spark, "cache_versions", stored_versions)
            drain(cache.follow(requests.stream(), versions_df, lambda: results_df))

    expected = {f"a{n}": f"v{n}" for n in range(200)}
    expected |= {f"b{n}": f"a{n}" if n < 200 else f"v{n}" for n in range(400)}
    assert index_by_key(cache.verdicts.read(), value="entry_rid") == expected
    assert len(list(tmp_path.glob("stored_entries/commit=*"))) == 1
    assert cache.entries.own.read().count() == 200
    assert cache.entries.stored.buckets() > cache.entries.own.buckets() >= 4


def test_new_stored_versions_are_loaded_without_overriding_streamed_entries(
    spark, tmp_path
):
    requests = Inbox(spark, tmp_path, "queued_requests")
    cache = LiveCache(spark, str(tmp_path))
    results_df = make_df(spark, "fetch_results", [result("a")])
    new_versions = [version("v1", 999, gid="fetched"), version("v2", 999, gid="other")]
    for stored_versions, rows in (
        ([], [request("a", 10, gid="fetched")]),
        (
            new_versions,
            [request("b", 20, gid="fetched"), request("c", 20, gid="other")],
        ),
    ):
        requests.deliver(*rows)
        versions_df = make_df(spark, "cache_versions", stored_versions)
        drain(cache.follow(requests.stream(), versions_df, lambda: results_df))
    assert index_by_key(cache.verdicts.read(), value="entry_rid") == {
        "a": None,
        "b": "a",
        "c": "v2",
    }


def test_late_rows_retract_alert(spark, tmp_path):
    log = Inbox(spark, tmp_path, "request_log")
    alerts = LiveTable(spark, str(tmp_path), ["instance", "host", "window_start"])
    writer = alerts.follow(aggregates.block_alerts(log.stream(), lateness="3 days"))
    log.deliver(
        attempt("tomorrow", 86_400),
        *(attempt(f"no{n}", n, status_code=429) for n in range(5)),
    )
    drain(writer)
    assert alerts.read().count() == 2
    log.deliver(*(attempt(f"yes{n}", 400) for n in range(6)))
    drain(writer)
    assert index_by_key(alerts.read(), "window_start", "fetches") == {at(-300): 5}


def test_backfill_can_be_rerun_after_failure(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "in", request_log=[attempt(f"r{n}", n) for n in range(60)]
    )
    with stopping(monkeypatch, "table", on_write=2):
        jobs.stream_counter_deltas(spark, data_dir, f"{tmp_path}/out")
    deltas_df = jobs.stream_counter_deltas(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(records(deltas_df)) == to_multiset(
        run_reference_sql(data_dir, "stream_counter_deltas")
    )


def test_backfill_supports_rocksdb_state_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", request_log=[attempt(f"r{n}", n) for n in range(60)] * 2
    )
    deltas = LiveTable(spark, str(tmp_path), ["instance", "window_end"])
    settings = StreamSettings(state_partitions=2)
    Backfill(spark, data_dir, str(tmp_path), settings).in_any_order(
        "request_log", lambda log_df: deltas.follow(aggregates.counter_deltas(log_df))
    )
    assert to_multiset(records(deltas.read())) == to_multiset(
        run_reference_sql(data_dir, "stream_counter_deltas")
    )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/2").read_text()
    assert list(tmp_path.glob("checkpoint/state/*/*/3*.changelog"))


def test_pairs_are_appended_after_timeout(spark, tmp_path, monkeypatch):
    requests, results = (
        Inbox(spark, tmp_path, name) for name in ("queued_requests", "fetch_results")
    )
    pairing = ResponsePairing(spark, str(tmp_path))
    writer = pairing.follow(requests.stream(), results.stream())
    requests.deliver(request("slow"), request("slow"), request("too-slow"))
    results.deliver(result("slow", -1), result("stray", 5))
    drain(writer)
    assert pairing.pairs.read().isEmpty()

    requests.deliver(request("last", 5000))
    results.deliver(result("slow", 120), result("too-slow", 121), result("last", 5001))
    with stopping(monkeypatch, "pairs", finished=True):
        drain(writer)
    drain(writer)
    finalized_latencies = {"slow": 120_000_000, "too-slow": None}
    assert index_by_key(pairing.pairs.read(), value="latency_us") == finalized_latencies
    pairing.close(requests.everything(), results.everything())
    assert index_by_key(
        pairing.pairs.read(), value="latency_us"
    ) == finalized_latencies | {"last": 1_000_000}


def test_late_request_does_not_overwrite_newer_cache_entry(
    spark, tmp_path, monkeypatch
):
    requests = Inbox(spark, tmp_path, "queued_requests")
    cache = LiveCache(spark, str(tmp_path))
    results_df = make_df(spark, "fetch_results", [result("new"), result("late")])
    versions_df = make_df(spark, "cache_versions", [version("stored", 999)])
    writer = cache.follow(requests.stream(), versions_df, lambda: results_df)
    requests.deliver(request("new", 50, max_age_s=0))
    with stopping(monkeypatch, "entries"):
        drain(writer)
    for rows in (
        [request("late", 10, max_age_s=0), request("new", 50, max_age_s=0)],
        [request("last", 60)],
    ):
        requests.deliver(*rows)
        drain(writer)
    assert index_by_key(cache.verdicts.read(), value="entry_rid") == {
        "new": "stored",
        "late": "new",
        "last": "new",
    }


def test_late_request_does_not_overwrite_newer_session_state(
    spark, tmp_path, monkeypatch
):
    requests = Inbox(spark, tmp_path, "queued_requests")
    sessions = LiveSessions(
        spark,
        str(tmp_path),
        load_identities(make_df(spark, "config_lines", CONFIG_LINES)),
    )
    results = [
        result("new", 0, "a=new", "b=; Max-Age=0"),
        result("late", 0, "a=old", "b=old", "c=old"),
    ]
    writer = sessions.follow(
        requests.stream(), lambda: make_df(spark, "fetch_results", results)
    )
    requests.deliver(request("new", 50, session_id="s"))
    with stopping(monkeypatch, "sessions"):
        drain(writer)
    for rid, seconds in (("late", 10), ("last", 60)):
        requests.deliver(request(rid, seconds, session_id="s", use_proxy=False))
        drain(writer)
    rows = index_by_key(sessions.requests.read())
    assert [rows[rid]["seq"] for rid in ("new", "late", "last")] == [1, 2, 3]
    assert rows["last"]["cookie"] == "a=new; c=old"
    ((creator_rid, user_agent, proxy_url),) = {
        (r["creator_rid"], r["user_agent"], r["proxy_url"]) for r in rows.values()
    }
    assert creator_rid == "new" and user_agent and proxy_url


def test_streamed_sessions_match_batch_result(spark, any_dir):
    with configured(spark, {BUCKET_BYTES_SETTING: 3_000}):
        streamed_rows = records(jobs.stream_sessions(spark, any_dir))
    requests = {
        row["rid"]: row for row in read_distinct_rows(any_dir, "queued_requests")
    }
    list_entries = run_reference_sql(any_dir, "list_entries")
    proxy_pool = {
        urlsplit(entry["value"]).hostname
        for entry in list_entries
        if entry["list_name"] == "proxies"
    }
    proxy_by_creator = {}
    for row in streamed_rows:
        proxy = row.pop("proxy_host")
        assert proxy == proxy_by_creator.setdefault(row["creator_rid"], proxy)
        assert (
            proxy in proxy_pool
            if requests[row["creator_rid"]]["use_proxy"]
            else proxy is None
        )
    assert to_multiset(streamed_rows) == to_multiset(
        run_reference_sql(any_dir, "session_steps")
    )
