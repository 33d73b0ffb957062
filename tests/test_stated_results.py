"""Tests that each job with a reference SQL query returns exactly that query's result."""

import re
from importlib.resources import files

import pytest

from crawlframe import plans
from crawlframe.cli import get_all_jobs
from crawlframe.session import configured
from tests.support import to_multiset, run_sql, write_tables

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(
    source.stem for source in files(plans).glob("*/*.sql") if source.stem in JOBS
)

# Jobs whose query plan changes when the input has hot keys.
SPLITTING = """
    bandwidth_report block_episodes cache_compaction cache_log_audit cache_lookup_asof
    content_changes content_export cookie_attach counter_totals crawl_replay cross_session_hits
    failure_postmortem fetch_timing fingerprint_splits freshness_sweep host_peak_rate log_browse
    log_page proxy_bans request_history resume_plan resume_report retry_queue robots_filter
    scope_filter serve_requests sticky_sessions user_agent_health
""".split()


def assert_matches_reference_sql(df, data_dir, name):
    actual = df.toArrow()
    expected = run_sql(data_dir, plans.load_result_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_matches_reference_sql(spark, messy_dir, capsys, name):
    result_df = JOBS[name](spark, messy_dir)
    assert_matches_reference_sql(result_df, messy_dir, name)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", SPLITTING)
def test_result_matches_reference_sql_when_hot_keys_are_split(
    spark, messy_dir, small_slices, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_reference_sql(JOBS[name](spark, messy_dir), messy_dir, name)


@pytest.mark.parametrize(
    "name",
    """block_risk_model cache_membership_filter challenge_page_classifier fetch_time_model
    host_clusters link_islands link_rank log_retention rule_usage site_crawl stream_cache
    stream_counter_deltas traffic_forecast""".split(),
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path / "empty")).count() == 0
