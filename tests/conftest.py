"""Shared fixtures for the Spark session and input tables."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from crawlframe.operators.core.skew import SLICE_ROWS_CONFIG_KEY
from crawlframe.session import build_session, configured
from crawlframe.sources.inputs import SCHEMAS
from tests.odd_tables import write_edge_case_tables

NULLABLE_COLUMNS = {
    "raw_requests": "scheme host target method headers body",
    "queued_requests": "headers body session_id max_age_s",
    "fetch_results": "status_code response_headers response_length response_body",
    "cache_versions": "response_headers response_length response_body",
    "request_log": """session_id request_headers options_json session_json status_code status proto
        response_headers response_length transfer_encoding response_body""",
    "log_lookups": "rid gid as_of filters",
    "counter_flushes": "requests failed_requests cache_hits",
    "instance_feed": "payload",
    "crawled_pages": "redirect_to body is_challenge",
    "crawl_starts": "allowed_hosts",
    "pages": "url html",
    "browser_requests": "session_id",
    "browser_results": "status_code response_headers",
}
TABLES_WITHOUT_DUPLICATES = set(
    "log_lookups crawl_starts pages intercept_rules config_lines public_suffixes".split()
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose jobs that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_slices(spark):
    """Treat every key with more than 40 rows as hot, so that small tables exercise skew handling."""
    with configured(spark, {SLICE_ROWS_CONFIG_KEY: 40}):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(data_dir, tmp_path_factory):
    """Write shuffled copies of the tables with extra nulls, duplicate rows and timestamp ties."""
    folder = tmp_path_factory.mktemp("messy")
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table = table.take(
            list({key: i for i, key in enumerate(table[0].to_pylist())}.values())
        )
        for column_index, field in enumerate(table.schema):
            column = table[column_index]
            if field.name in NULLABLE_COLUMNS.get(name, "").split():
                masked_indices = [
                    i if rng.random() > 0.03 else None for i in range(len(table))
                ]
                column = column.take(masked_indices)
            if pa.types.is_timestamp(field.type):
                truncate_mask = [rng.random() < 0.2 for _ in range(len(table))]
                column = pc.if_else(
                    truncate_mask, pc.floor_temporal(column, unit="minute"), column
                )
            table = table.set_column(column_index, field, column)
        indices = list(range(len(table)))
        if name not in TABLES_WITHOUT_DUPLICATES:
            indices += (
                rng.choices(indices, k=len(indices) // 10) + [rng.choice(indices)] * 100
            )
        rng.shuffle(indices)
        pq.write_table(table.take(indices), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd") / "tables")


@pytest.fixture(scope="module", params=["odd_dir", "messy_dir"])
def any_dir(request):
    """Parametrize a test over the hand-built edge-case tables and the messy tables."""
    return request.getfixturevalue(request.param)
