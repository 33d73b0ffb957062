"""Test job reruns into the same output directory after new input or output cleanup."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crawlframe.cli import get_all_jobs
from crawlframe.plans.live import jobs as live
from crawlframe.plans.log import jobs as log_jobs
from crawlframe.settings import ConfigError, StreamSettings
from crawlframe.sources.inputs import read_table
from crawlframe.sources.tables import Table
from tests.odd_tables import SITE, page
from tests.support import (
    to_multiset,
    attempt,
    index_by_key,
    make_capture,
    make_df,
    records,
    request,
    result,
    run_reference_sql,
    stopping,
    version,
    write_tables,
)

DAY = 86_400


def write_crawl_snapshot(base_dir, num_requests):
    """Write append-only input tables: increasing `num_requests` only adds later rows."""
    rids = {n: f"r{n:02}" for n in range(num_requests)}
    return write_tables(
        base_dir / f"in{num_requests}",
        raw_requests=[
            make_capture(rid, n, target=f"/{n % 3}") for n, rid in rids.items()
        ],
        queued_requests=[
            request(rid, n, gid=f"g{n % 3}", session_id="s", max_age_s=7)
            for n, rid in rids.items()
        ],
        fetch_results=[result(rid, n + 1, f"c{n % 2}={n}") for n, rid in rids.items()],
        request_log=[
            attempt(rid, 10 * n * DAY + 1, status_code=200 if n % 2 else None)
            for n, rid in rids.items()
        ],
        instance_feed=[
            {
                "feed_id": 1,
                "payload": '{"name":"main","updated_at":1711929600,"requests":50}',
            }
        ],
        crawled_pages=[page(n, f"/{n}", f"<a href=/{n + 1}></a>") for n in rids],
        crawl_starts=[{"crawl_id": 1, "kind": "site", "start_url": f"{SITE}/0"}],
    )


@pytest.mark.parametrize(
    "name",
    """log_retention site_crawl stream_cache stream_counter_totals stream_serve_requests
    stream_sessions""".split(),
)
def test_incremental_rerun_matches_full_recompute(spark, tmp_path, name):
    job = get_all_jobs()[name]
    updated_dir = write_crawl_snapshot(tmp_path, 6)
    options = (
        {"stream": StreamSettings(min_batches=1)} if name.startswith("stream") else {}
    )
    initial_rows = to_multiset(
        records(
            job(spark, write_crawl_snapshot(tmp_path, 3), f"{tmp_path}/out", **options)
        )
    )
    rerun_rows = to_multiset(
        records(job(spark, updated_dir, f"{tmp_path}/out", **options))
    )
    assert (
        initial_rows
        != rerun_rows
        == to_multiset(records(job(spark, updated_dir, **options)))
    )


def test_rerun_attaches_responses_to_new_log_rows(spark, tmp_path):
    for num_requests in (1, 3):
        log_jobs.log_attach_responses(
            spark, write_crawl_snapshot(tmp_path, num_requests), f"{tmp_path}/out"
        )
    log_df = read_table(spark, f"{tmp_path}/out", "request_log")
    assert index_by_key(log_df, value="status_code") == dict.fromkeys(
        ["r00", "r01", "r02"], 200
    )


def test_expired_rows_are_counted_once_after_their_files_are_deleted(spark, tmp_path):
    log_jobs.log_retention(spark, write_crawl_snapshot(tmp_path, 4), f"{tmp_path}/out")
    expired_files = records(Table(spark, f"{tmp_path}/out/expired_files").read())
    assert len(expired_files) == 2
    for row in expired_files:
        Path(row["path"].removeprefix("file://")).unlink()
    daily_stats = records(
        log_jobs.log_retention(
            spark, write_crawl_snapshot(tmp_path, 5), f"{tmp_path}/out"
        )
    )
    assert [day["attempts"] for day in daily_stats] == [1] * 5


def test_completed_stream_log_attach_rejects_different_input(spark, tmp_path):
    data_dir = write_crawl_snapshot(tmp_path, 2)
    stream_settings = StreamSettings(min_batches=1)
    for _ in range(2):
        assert (
            live.stream_log_attach(
                spark, data_dir, f"{tmp_path}/out", stream_settings
            ).count()
            == 2
        )
    with pytest.raises(ConfigError, match="other input"):
        live.stream_log_attach(
            spark, write_crawl_snapshot(tmp_path, 3), f"{tmp_path}/out", stream_settings
        )


@pytest.mark.parametrize(
    ("name", "state"), [("stream_counter_totals", "table"), ("stream_cache", "entries")]
)
def test_multi_batch_stream_resumes_after_obsolete_state_cleanup(
    spark, tmp_path, monkeypatch, name, state
):
    data_dir = write_crawl_snapshot(tmp_path, 80)
    out_dir = f"{tmp_path}/out"
    stream_settings = StreamSettings(min_batches=20)
    with stopping(monkeypatch, state, on_write=19, finished=True):
        get_all_jobs()[name](spark, data_dir, out_dir, stream=stream_settings)
    obsolete_folders = Table(spark, f"{out_dir}/{state}").obsolete_folders()
    assert len(obsolete_folders) == 18
    for folder in obsolete_folders:
        shutil.rmtree(folder)
    actual_df = get_all_jobs()[name](spark, data_dir, out_dir, stream=stream_settings)
    assert to_multiset(records(actual_df)) == to_multiset(
        run_reference_sql(data_dir, name)
    )


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("stream_cache_upsert", "cache_versions", version),
        ("stream_counter_deltas", "request_log", attempt),
    ],
)
def test_rerun_ingests_overwritten_files_and_new_files_with_old_mtime(
    spark, tmp_path, files, name, table, row
):
    (table_dir := tmp_path / f"{table}.parquet").mkdir()

    def write_input_file(file_no, *row_ids):
        rows = [row(f"r{row_id}", 10 * row_id, gid=f"g{row_id}") for row_id in row_ids]
        pq.write_table(
            make_df(spark, table, rows).toArrow(), table_dir / f"{file_no}.parquet"
        )

    for file_no in range(files):
        write_input_file(file_no, file_no)
    assert (
        get_all_jobs()[name](spark, str(tmp_path), f"{tmp_path}/out").count() == files
    )
    write_input_file(0, 0, 7)
    write_input_file(8, 8)
    os.utime(table_dir / "8.parquet", (1e9, 1e9))
    actual = records(get_all_jobs()[name](spark, str(tmp_path), f"{tmp_path}/out"))
    assert [row.get("requests", 1) for row in actual] == [1] * (files + 2)


@pytest.mark.parametrize(
    "values",
    [{"batch_bytes": 0}, {"state_on_disk": 1}, {"batches": 2}, {"lateness": "soon"}],
)
def test_invalid_stream_settings_raise_config_error(values):
    with pytest.raises(ConfigError):
        StreamSettings.of(values)
