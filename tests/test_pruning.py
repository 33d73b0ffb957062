"""Test partition and file pruning for request log lookups, appends and merges."""

import json
import os
import re
import shutil

import pyarrow.parquet as pq
import pytest

from crawlframe.operators.log import reproduce, views
from crawlframe.plans.live.jobs import stream_serve_requests
from crawlframe.plans.log import jobs
from crawlframe.plans.serving.jobs import request_log_write
from crawlframe.session import configured
from crawlframe.settings import StreamSettings
from crawlframe.sources import pruning
from crawlframe.sources.inputs import read_table, read_tables
from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.tables import Table
from crawlframe.streaming import backfill
from tests.support import (
    to_multiset,
    attempt,
    index_by_key,
    make_capture,
    make_df,
    records,
    request,
    result,
    collect_scan_metrics,
    run_reference_sql,
    stopping,
    write_tables,
)

DAY = 86_400
INSTANCES = ["main", "", "a/b=c %'é"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write input tables with ten lookups, plus a 45-file log partitioned by instance and day."""

    def make_log_row(n):
        cookie_jar = {"shop.example": [{"Name": "n", "Value": str(n)}]}
        session_json = json.dumps(
            {"CreatedAt": "2024-04-01T00:00:00Z", "Cookies": cookie_jar}
        )
        return attempt(
            f"r{n:03}",
            n * DAY // 12,
            instance=INSTANCES[n % 3],
            gid=f"g{n // 6}",
            session_id=f"s{n // 24}",
            options_json='{"StickyCookies":true}',
            session_json=session_json,
            response_body=b"%d" % n,
        )

    lookup_keys = [
        {"instance": INSTANCES[n % 3], "rid": f"r{n:03}"}
        for n in (0, 3, 6, 13, 62, 100, 179)
    ]
    lookup_keys += [{"gid": "g20"}, {"rid": "r001"}, {"rid": "unknown"}]
    lookups = [
        {"lookup_id": n, "instance": "main"} | key for n, key in enumerate(lookup_keys)
    ]
    root = tmp_path_factory.mktemp("pruning")
    data_dir = write_tables(
        root / "in", request_log=map(make_log_row, range(180)), log_lookups=lookups
    )
    RequestLog(spark, f"{root}/out/request_log").append(
        read_table(spark, data_dir, "request_log")
    )
    return data_dir, f"{root}/out,{data_dir}"


def scans_reading_column(df, column):
    return [scan for scan in collect_scan_metrics(df) if column in scan["ReadSchema"]]


@pytest.mark.parametrize("max_listed", [pruning.MAX_LISTED, 2])
@pytest.mark.parametrize("name", ["content_export", "log_detail", "attempt_reproduce"])
def test_partitioned_log_lookups_match_reference_sql(
    spark, folders, monkeypatch, name, max_listed
):
    monkeypatch.setattr(pruning, "MAX_LISTED", max_listed)
    actual = records(getattr(jobs, name)(spark, folders[1]))
    assert len(actual) >= 7 and to_multiset(actual) == to_multiset(
        run_reference_sql(folders[0], name)
    )


def test_lookups_read_bodies_only_from_matching_files(spark, folders):
    lookups_df, log_df = read_tables(spark, folders[1], "log_lookups", "request_log")
    exported_df = views.export_content(
        log_df, views.select_responses(lookups_df, log_df)
    )
    (scan,) = scans_reading_column(exported_df, "response_body")
    assert (len(log_df.inputFiles()), scan["numFiles"]) == (45, 6)


def test_row_duplicated_across_files_is_read_from_one_file(spark, tmp_path):
    duplicates_df = make_df(spark, "request_log", [attempt("r")] * 9)
    duplicates_df.repartition(3).write.parquet(f"{tmp_path}/request_log.parquet")
    matched_df = pruning.lookup_rows(
        read_table(spark, str(tmp_path), "request_log"), duplicates_df.select("rid")
    )
    assert [scan["numFiles"] for scan in collect_scan_metrics(matched_df)] == [
        1
    ] and matched_df.count() == 1


def test_log_details_scan_only_matching_partitions(spark, folders):
    details_df = views.get_log_details(
        *read_tables(spark, folders[1], "log_lookups", "request_log")
    )
    (scan,) = scans_reading_column(details_df, "session_json")
    assert re.search(r"instance#\d+.*dt#\d+", scan["PartitionFilters"])
    assert scan["numPartitions"] == 5 and "response_body" not in scan["ReadSchema"]


def test_rebuild_attempts_prunes_snapshot_scans_to_session_dates(
    spark, folders, monkeypatch
):
    scans = []
    original_materialize = reproduce.materialize

    def spy_materialize(df):
        scans.extend(scans_reading_column(df, "session_json"))
        return original_materialize(df)

    monkeypatch.setattr(reproduce, "materialize", spy_materialize)
    lookups_df, log_df = read_tables(spark, folders[1], "log_lookups", "request_log")
    spy_materialize(reproduce.rebuild_attempts(log_df, lookups_df))
    assert len(scans) == 3
    assert all(
        "dt#" in scan["PartitionFilters"] and scan["numFiles"] <= 9 for scan in scans
    )


def corrupt_bodies(path):
    """Corrupt the response_body column of a Parquet file, preserving its size and timestamps."""
    file_stat = path.stat()
    data = bytearray(path.read_bytes())
    row_group = pq.read_metadata(path).row_group(0)
    chunk = row_group.column(row_group.num_columns - 1)
    assert chunk.path_in_schema == "response_body"
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    data[start : start + chunk.total_compressed_size] = (
        b"\xff" * chunk.total_compressed_size
    )
    path.write_bytes(data)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_incremental_append_reads_bodies_only_from_new_or_modified_files(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", queued_requests=[request("q1")])
    out_dir = f"{tmp_path}/out"
    source_log_dir = tmp_path / "earlier/request_log.parquet"
    source_log_dir.mkdir(parents=True)

    def write_log_file(name, *rids):
        rows = [attempt(rid, -DAY, response_body=rid.encode()) for rid in rids]
        pq.write_table(
            make_df(spark, "request_log", rows).toArrow(), source_log_dir / name
        )

    write_log_file("kept.parquet", "a")
    write_log_file("rewritten.parquet", "b")
    request_log_write(spark, f"{source_log_dir.parent},{data_dir}", out_dir)
    corrupt_bodies(source_log_dir / "kept.parquet")
    write_log_file("rewritten.parquet", "b", "c")
    write_log_file("added.parquet", "d", "a")
    updated_dir = write_tables(
        tmp_path / "later", queued_requests=[request("q1"), request("q2")]
    )
    request_log_write(
        spark, f"{source_log_dir.parent},{updated_dir}", out_dir
    ).collect()
    bodies = index_by_key(
        read_table(spark, out_dir, "request_log"), value="response_body"
    )
    assert bodies == {
        "a": b"a",
        "b": b"b",
        "c": b"c",
        "d": b"d",
        "q1": None,
        "q2": None,
    }


def test_late_responses_rewrite_only_affected_partitions_and_log_reads_in_one_scan(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [
        attempt(f"{name}{day}{code}", day * DAY, instance=name, status_code=code)
        for name in INSTANCES
        for day in range(2)
        for code in (200, None)
    ]
    out_dir = f"{tmp_path}/out"
    log = RequestLog(spark, f"{tmp_path}/out/request_log")
    jobs.log_attach_responses(
        spark, write_tables(tmp_path / "first", request_log=rows), out_dir
    )
    files_before = set(log.read().inputFiles())
    status_by_rid = {row["rid"]: row["status_code"] for row in rows}

    late_rids = ["0None", f"{INSTANCES[2]}1None"]
    data_dir = write_tables(
        tmp_path / "late",
        fetch_results=[result(rid, status_code=201) for rid in late_rids],
    )
    with stopping(monkeypatch, "request_log"):
        jobs.log_attach_responses(spark, data_dir, out_dir)
    assert index_by_key(log.read(), value="status_code") == status_by_rid
    jobs.log_attach_responses(spark, data_dir, out_dir)
    for folder in log.rows.obsolete_folders():
        shutil.rmtree(folder)

    merged_df = read_table(spark, out_dir, "request_log")
    assert index_by_key(
        merged_df, value="status_code"
    ) == status_by_rid | dict.fromkeys(late_rids, 201)
    assert (len(files_before), len(files_before & set(merged_df.inputFiles()))) == (
        6,
        4,
    )
    merged_df.explain()
    assert len(collect_scan_metrics(merged_df)) == 1 and not re.search(
        "Join|Union", capsys.readouterr().out
    )


def test_many_instances_share_partitions_in_merged_log(spark, tmp_path):
    rows = [
        attempt(f"r{n}-{day}", day * DAY, instance=f"{n or ''}", status_code=None)
        for n in range(120)
        for day in range(2)
    ]
    out_dir = f"{tmp_path}/out"
    log = RequestLog(spark, f"{tmp_path}/out/request_log")
    jobs.log_attach_responses(
        spark, write_tables(tmp_path / "first", request_log=rows), out_dir
    )
    files_before = set(log.read().inputFiles())
    data_dir = write_tables(
        tmp_path / "late", fetch_results=[result("r7-1", status_code=201)]
    )
    jobs.log_attach_responses(spark, data_dir, out_dir)
    assert (len(files_before), len(files_before & set(log.read().inputFiles()))) == (
        2,
        1,
    )

    rows.append(attempt("more", instance="other", status_code=None))
    log.append(make_df(spark, "request_log", rows[-1:]))
    merged_df = read_table(spark, out_dir, "request_log")
    assert index_by_key(merged_df, value="instance") == {
        row["rid"]: row["instance"] for row in rows
    }
    assert index_by_key(
        merged_df.filter("status_code is not null"), value="status_code"
    ) == {"r7-1": 201}


def test_retention_lists_log_files_once_for_expiry_and_once_for_readback(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", request_log=[attempt("old"), attempt("new", 20 * DAY)]
    )
    read_paths = []
    original_read = Table.read_with_commit

    def spy_read(table, *args):
        read_paths.append(table.folder.path)
        return original_read(table, *args)

    monkeypatch.setattr(Table, "read_with_commit", spy_read)
    daily_stats = records(jobs.log_retention(spark, data_dir, f"{tmp_path}/out"))
    assert to_multiset(daily_stats) == to_multiset(
        run_reference_sql(data_dir, "log_retention")
    )
    assert read_paths.count(f"{tmp_path}/out/request_log") == 2


def test_small_log_files_are_packed_into_few_input_partitions(
    spark, tmp_path, monkeypatch
):
    rows = [attempt(f"r{day}", -day * DAY) for day in range(24)]
    data_dir = write_tables(tmp_path / "in", request_log=rows)
    partition_counts = []
    original_read = RequestLog.read

    def spy_read(log):
        partition_counts.append(original_read(log).rdd.getNumPartitions())
        return original_read(log)

    monkeypatch.setattr(RequestLog, "read", spy_read)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        daily_stats = records(request_log_write(spark, data_dir))
    assert [row["attempts"] for row in daily_stats] == [1] * 24
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism + 1


def test_batch_with_many_instances_writes_one_log_file_per_day(spark, tmp_path):
    captures = [make_capture(f"r{n:03}", n, instance=f"i{n}") for n in range(120)]
    data_dir = write_tables(tmp_path / "in", raw_requests=captures)
    out_dir = f"{tmp_path}/out"
    totals_df = stream_serve_requests(
        spark, data_dir, out_dir, stream=StreamSettings(min_batches=1)
    )
    assert to_multiset(records(totals_df)) == to_multiset(
        run_reference_sql(data_dir, "stream_serve_requests")
    )
    log_df = read_table(spark, out_dir, "request_log")
    assert index_by_key(log_df, value="instance") == {
        row["rid"]: row["instance"] for row in captures
    }
    assert len(log_df.inputFiles()) == 1


def test_large_batch_is_split_into_one_file_per_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "_MIN_FILE_BYTES", 1, raising=False)
    captures = [make_capture(f"r{n:02}", n) for n in range(40)]
    data_dir = write_tables(tmp_path / "in", raw_requests=captures)
    out_dir = tmp_path / "out"
    totals_df = stream_serve_requests(
        spark, data_dir, str(out_dir), stream=StreamSettings(min_batches=1)
    )
    assert to_multiset(records(totals_df)) == to_multiset(
        run_reference_sql(data_dir, "stream_serve_requests")
    )
    assert (
        len(list(out_dir.glob("inbox/raw_requests/part-*")))
        == spark.sparkContext.defaultParallelism
    )
    assert len(Table(spark, f"{out_dir}/replies").commits()) == 1
