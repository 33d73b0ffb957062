"""Tests for the command-line interface and the settings file."""

import pytest

from crawlframe import cli
from crawlframe.settings import ConfigError, ProxySettings
from crawlframe.sources.tables import Table
from tests.support import (
    to_multiset,
    attempt,
    index_by_key,
    make_capture,
    records,
    request,
    result,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_runs_end_to_end(spark, data_dir, tmp_path):
    cli.main(["resume_report", "--data", data_dir, "--output", str(tmp_path)])
    actual = records(Table(spark, f"{tmp_path}/result").read())
    assert to_multiset(actual) == to_multiset(
        run_reference_sql(data_dir, "resume_report")
    )


def test_filters_and_parameters_are_passed_to_job(spark, tmp_path):
    rows = [attempt(f"r{n}", status_code=200 + n % 2) for n in range(10)]
    input_dir = write_tables(tmp_path / "in", request_log=rows)
    options = ["--filter", "code=!200", "--set", "size=3"]
    cli.main(["log_page", "--data", input_dir, "--output", str(tmp_path), *options])
    assert index_by_key(
        Table(spark, f"{tmp_path}/result").read(), "page_no", "items"
    ) == {1: 3, 2: 2}


def test_settings_file_is_applied_to_job(tmp_path, capsys):
    (tmp_path / "proxy.toml").write_text('seed = 4\n[defaults]\nua_type = "mobile"\n')
    input_dir = write_tables(tmp_path / "in", raw_requests=[make_capture("r")])
    cli.main(
        ["request_options", "--data", input_dir, "--settings", f"{tmp_path}/proxy.toml"]
    )
    assert "mobile" in capsys.readouterr().out


def test_unknown_parameter_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["hot_urls", "--data", "nowhere", "--set", "colour=red"])
    assert "hot_urls takes no colour" in capsys.readouterr().err


@pytest.mark.parametrize(
    "text",
    [
        "cache = true",
        'log_enabled = "no"',
        'defaults.ua_type = "tablet"',
        "defaults.max_age_s = -1",
        'headers.gid = "has space"',
        'headers.gid = "x-cp-ua-type"',
    ],
)
def test_invalid_settings_raise_config_error(tmp_path, text):
    (tmp_path / "proxy.toml").write_text(text)
    with pytest.raises(ConfigError):
        ProxySettings.from_file(tmp_path / "proxy.toml")


def test_downstream_jobs_read_log_and_cache_written_by_proxy_job(spark, tmp_path):
    session_header = ("X-CP-Session-ID", "s")
    input_dir = write_tables(
        tmp_path / "in",
        raw_requests=[
            make_capture(f"r{n}", n, session_header, target=f"/{n}") for n in range(5)
        ],
        fetch_results=[
            result(f"r{n}", n, f"step={n}", status_code=200 + n) for n in range(5)
        ],
        log_lookups=[{"lookup_id": 1, "instance": "main", "rid": "r3"}],
    )
    cli.main(["serve_requests", "--data", input_dir, "--output", f"{tmp_path}/served"])

    def run_job(job, *options, lookup_dir=input_dir):
        output_dir = f"{tmp_path}/{job}"
        cli.main(
            [
                job,
                "--data",
                f"{tmp_path}/served,{lookup_dir}",
                "--output",
                output_dir,
                *options,
            ]
        )
        return index_by_key(
            Table(spark, f"{output_dir}/result").read(),
            "last_rid" if "session" in job else "rid",
        )

    assert set(run_job("log_search", "--filter", "code=202")) == {"r2"}
    page = run_job(
        "log_cursor_page", "--set", "instance=main", "--set", "end_before=r2"
    )
    assert [(row["start_after"], row["end_before"]) for row in page.values()] == [
        ("r1", None)
    ] * 2
    assert run_job("log_detail")["r3"]["cookie_count"] == 1
    assert run_job("attempt_reproduce")["r3"]["cookie"] == "step=2"
    assert run_job("content_export")["r3"]["body_bytes"] == len("fetched for r3")
    assert run_job("session_restore")["r4"]["cookies"] == "shop.example step=4"
    repeat_request_dir = write_tables(
        tmp_path / "again", queued_requests=[request("q", gid=page["r1"]["gid"])]
    )
    assert (
        run_job("cache_lookup", lookup_dir=repeat_request_dir)["q"]["entry_rid"] == "r1"
    )
