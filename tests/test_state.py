"""Tests for bucketed state tables: merge results, bucket pruning and shuffle avoidance."""

import random
import re
import shutil

import pytest
from pyspark.sql.functions import struct

from crawlframe.session import configured
from crawlframe.sources.scratch import scratch_scope
from crawlframe.sources.state import BUCKET_BYTES_SETTING, StateTable, keep_latest
from crawlframe.sources.tables import Table
from tests.support import (
    to_multiset,
    index_by_key,
    make_df,
    walk_plan,
    records,
    collect_scan_metrics,
    stopping,
)

SCHEMA = "key string, part string, time int, value string"


def make_state_df(spark, *rows):
    return make_df(
        spark,
        SCHEMA,
        [dict(zip(("key", "part", "time", "value"), row)) for row in rows],
    )


@pytest.fixture
def small_buckets(spark):
    with configured(spark, {BUCKET_BYTES_SETTING: 5_000}):
        yield


@pytest.fixture
def state(spark, tmp_path, small_buckets):
    """Create a state table with 300 keys in eight buckets, at a path that needs escaping."""
    table = StateTable(
        spark, f"{tmp_path}/it's 100%/state", ["key"], keep_latest("time"), ["part"]
    )
    table.merge(
        make_state_df(spark, *((f"k{n}", None, 5, "first") for n in range(300)))
    )
    assert table.buckets() == 8
    return table


def shuffles_state(df):
    """Return whether any Exchange in the physical plan has the state table scan in its subtree."""
    plan = df._jdf.queryExecution().executedPlan()
    exchanges = [node for node in walk_plan(plan) if "Exchange" in node.nodeName()]
    assert exchanges and "Bucketed: true" in plan.toString()
    return any("crawlframe_" in exchange.toString() for exchange in exchanges)


def test_merges_match_reference_dict_after_obsolete_folder_cleanup(spark, state):
    rng, expected = random.Random(1), {
        (f"k{n}", None): (5, "first") for n in range(300)
    }
    for batch_id, size in enumerate([1, 0, 3, 200, 2, 2]):
        keys = {
            (f"k{rng.randrange(400)}", rng.choice([None, "a"])) for _ in range(size)
        }
        updates = {
            key: (rng.randrange(10), str(batch_id)) for key in sorted(keys, key=str)
        }
        state.merge(make_state_df(spark, *(key + row for key, row in updates.items())))
        expected |= {
            k: row for k, row in updates.items() if row[0] >= expected.get(k, row)[0]
        }
    for folder in state.obsolete_folders():
        shutil.rmtree(folder)
    expected_rows = [key + row for key, row in expected.items()]
    assert to_multiset(
        records(Table(spark, state.folder.path).read().drop("bucket"))
    ) == to_multiset(expected_rows)
    with scratch_scope():
        matched_df = state.matching(
            make_state_df(spark, *((f"k{n}",) for n in range(0, 400, 2)))
        )
        assert to_multiset(records(matched_df)) == to_multiset(
            r for r in expected_rows if int(r[0][1:]) % 2 == 0
        )
    assert not spark.catalog.listTables()


def test_batch_reads_and_rewrites_only_affected_buckets(spark, state, capsys):
    with scratch_scope():
        matched_df = state.matching(make_state_df(spark, ("k7",), ("k7",)))
        matched_df.explain()
        assert [scan["numFiles"] for scan in collect_scan_metrics(matched_df)] == [1]
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ = \d", capsys.readouterr().out)
    files_before = set(state.read().inputFiles())
    state.merge(make_state_df(spark, ("k7", None, 6, "second")))
    assert (
        len(files_before) == 8
        and len(files_before & set(state.read().inputFiles())) == 7
    )


def test_lookup_and_merge_do_not_shuffle_state(spark, state, monkeypatch):
    batch_df = make_state_df(spark, *((f"k{n}", "a", 6, "second") for n in range(99)))
    shuffle_flags, original_write = [], Table._write

    def spy_write(table, df, *args):
        shuffle_flags.append(shuffles_state(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    large_scale_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, large_scale_conf), scratch_scope():
        shuffle_flags.append(shuffles_state(state.matching(batch_df)))
        state.merge(batch_df.dropDuplicates(["key"]))
    assert shuffle_flags == [False, False]
    assert len(state.read().inputFiles()) == 8 and state.read().count() == 399


def test_bucket_count_increases_as_state_grows(spark, tmp_path, small_buckets):
    state = StateTable(spark, f"{tmp_path}/state", ["key"], keep_latest("time"))
    state.merge(make_state_df(spark))
    state.merge(
        make_state_df(spark, *((f"k{n}", None, n, str(n**9)) for n in range(1_500)))
    )
    assert state.buckets() == 1
    state.merge(make_state_df(spark, ("k0", None, 1, "changed")))
    values = index_by_key(state.read(), "key", "value")
    assert state.buckets() >= 4 and len(values) == 1_500 and values["k0"] == "changed"


@pytest.mark.parametrize("finished", [False, True])
def test_labelled_merge_is_idempotent_across_failure_and_overwrite(
    spark, tmp_path, monkeypatch, finished
):
    def open_counter_table():
        def add(old, new):
            return struct((old["time"] + new["time"]).alias("time"))

        return StateTable(spark, f"{tmp_path}/state", ["key"], add)

    increment_df = make_state_df(spark, ("k", None, 1)).select("key", "time")
    open_counter_table().merge(increment_df, "batch0")
    with stopping(monkeypatch, "state", finished=finished):
        open_counter_table().merge(increment_df, "batch1")
    open_counter_table().replace(open_counter_table().read())
    open_counter_table().merge(increment_df, "batch1")
    assert index_by_key(open_counter_table().read(), "key", "time") == {"k": 2}
