"""Tests that tables stay consistent across interrupted writes and reruns."""

import shutil
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.scratch import (
    materialize,
    materialize_concurrently,
    scratch_scope,
)
from crawlframe.sources.tables import Table
from tests.support import to_multiset, attempt, index_by_key, make_df, records, stopping

DAY = 86_400


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(
        spark,
        "key string, value int",
        [{"key": k, "value": v} for k, v in values.items()],
    )


def content(table):
    return index_by_key(table.read(), "key", "value")


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch, pairs
):
    table = Table(spark, f"{tmp_path}/values")
    table.append(pairs(a=1))
    with stopping(monkeypatch, "values"):
        table.replace(pairs(b=2))
    assert content(table) == {"a": 1}
    table.replace(pairs(b=2))
    assert content(table) == {"b": 2}
    assert len(table.obsolete_folders()) == 2
    assert all(Path(folder).exists() for folder in table.obsolete_folders())


def test_appends_are_deduplicated_by_label_or_key(spark, tmp_path, pairs):
    table = Table(spark, f"{tmp_path}/values")
    for _ in range(2):
        table.append(pairs(a=1), "first")
        table.append_new(pairs(a=5, b=2).union(pairs(b=2)), ["key"])
    assert content(table) == {"a": 1, "b": 2}


def test_partition_overwrite_preserves_other_partitions_and_later_appends(
    spark, tmp_path, monkeypatch, pairs
):
    table = Table(spark, f"{tmp_path}/values", partition_by=["key"])
    table.append(pairs(a=1, b=1, c=1))
    with stopping(monkeypatch, "values"):
        table.replace_partitions(pairs(c=9))
    for df in (pairs(a=2), pairs(a=3, b=3), pairs()):
        table.replace_partitions(df)
    table.append(pairs(a=4))
    assert len(table.obsolete_folders()) == 4
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)
    actual = records(Table(spark, f"{tmp_path}/values").read().select("key", "value"))
    assert to_multiset(actual) == to_multiset([("a", 3), ("a", 4), ("b", 3), ("c", 1)])


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    (file,) = materialize(pairs(a=1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_removes_only_folders_created_inside_it(pairs):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(pairs(a=1)))
    with scratch_scope():
        scoped_files = [
            get_first_input_file(df)
            for df in materialize_concurrently(pairs(b=2), pairs(c=3))
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_request_log_round_trips_unusual_instance_names(spark, tmp_path):
    names = ["007", "", "a/b=c %", "Größe"]
    log = RequestLog(spark, f"{tmp_path}/log")
    log.append(
        make_df(spark, "request_log", [attempt(name, instance=name) for name in names])
    )
    assert index_by_key(log.read(), value="instance") == {name: name for name in names}
    assert list(tmp_path.glob("log/*/instance=007/dt=2024-04-01/*.parquet"))


def test_late_rows_for_expired_partition_are_counted_once(spark, tmp_path):
    log = RequestLog(spark, f"{tmp_path}/log")
    log.append(
        make_df(spark, "request_log", [attempt("old"), attempt("new", 20 * DAY)])
    )
    log.expire(keep_days=14)
    log.append(make_df(spark, "request_log", [attempt("late")]))
    assert set(index_by_key(log.read())) == {"new", "late"}
    for _ in range(2):
        log.expire(keep_days=14)
    assert set(index_by_key(log.read())) == {"new"}
    assert sum(row["attempts"] for row in records(log.expired_counts.read())) == 2
    assert ["dt=2024-04-01" in row["path"] for row in records(log.expired_files())] == [
        True,
        True,
    ]
