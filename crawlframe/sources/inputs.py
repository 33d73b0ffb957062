"""Input tables and their explicit schemas. Schemas are never inferred from files.

Rows may arrive late or duplicated. Rows with the same id (the first column) are exact duplicates,
so jobs deduplicate with `distinct` over that id and the few columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlframe.functions.headers import HEADERS_SCHEMA
from crawlframe.session import configure_session
from crawlframe.settings import ConfigError
from crawlframe.sources.folders import Folder
from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.tables import Table

# The last three columns are optional and read as null if absent. `transfer_encoding` is a JSON list.
_RESPONSE_FIELDS = f"""response_headers {HEADERS_SCHEMA}, response_length bigint, response_body binary,
    proto string, status string, transfer_encoding string"""

SCHEMAS = {
    "raw_requests": f"""
        rid string, instance string, ts_ns bigint, tunnelled boolean, scheme string, host string,
        target string, method string, headers {HEADERS_SCHEMA}, body binary""",
    "queued_requests": f"""
        rid string, instance string, ts timestamp, gid string, method string, url string,
        host string, headers {HEADERS_SCHEMA}, body binary, force_ua boolean, ua_type string,
        use_proxy boolean, session_id string, sticky_ua boolean, sticky_cookies boolean,
        max_age_s bigint, serve_failures boolean""",
    "fetch_results": f"""
        result_id bigint, rid string, response_ts timestamp, status_code int, error_text string,
        {_RESPONSE_FIELDS}""",
    "cache_versions": f"""
        rid string, instance string, gid string, host string, stored_at timestamp, status_code int,
        {_RESPONSE_FIELDS}""",
    "request_log": """
        rid string, instance string, ts timestamp, gid string, session_id string,
        cache_hit boolean, method string, url string, host string, request_headers string,
        request_body binary, options_json string, session_json string, status_code int,
        status string, proto string, response_headers string, response_length bigint,
        transfer_encoding string, response_body binary""",
    "log_lookups": """
        lookup_id bigint, instance string, rid string, gid string, as_of timestamp,
        filters struct<
            from_length: bigint, to_length: bigint, from_time: timestamp, to_time: timestamp,
            url: string, code: string, gid: string, session_id: string, cache_hit: boolean,
            method: string, start_after: string, end_before: string>""",
    "counter_flushes": """
        flush_id bigint, instance string, flushed_at timestamp, acked boolean, requests bigint,
        successful_requests bigint, failed_requests bigint, intercepted_requests bigint,
        cache_hits bigint, cache_sets bigint""",
    "instance_feed": "feed_id bigint, payload string",
    "crawled_pages": """
        page_id bigint, url string, host string, fetched_at timestamp, status_code int,
        redirect_to string, body string, is_challenge boolean""",
    "crawl_starts": "crawl_id bigint, kind string, start_url string, allowed_hosts array<string>",
    "pages": "page_id bigint, url string, html string",
    "intercept_rules": f"""
        priority bigint, rule_name string, url_regex string, method string, negate boolean,
        status_code int, response_headers {HEADERS_SCHEMA}, response_body binary""",
    "config_lines": "line_id bigint, list_name string, entry string",
    "browser_requests": """
        rid string, instance string, ts timestamp, url string, host string, session_id string,
        sticky_cookies boolean""",
    "browser_results": f"""
        result_id bigint, rid string, response_ts timestamp, status_code int,
        response_headers {HEADERS_SCHEMA}""",
    "public_suffixes": "line_id bigint, entry string",
}

# Holds the raw text of a JSON line that does not match the schema, so it can be quarantined.
CORRUPT_RECORD_COLUMN = "unreadable_line"


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read `<name>.parquet` or the job output table `<name>`. Return None if neither exists.

    `data_dir` may be a comma-separated list of directories; the first one containing the table is
    used. For example, 'served,crawl' reads the log from a job's output and the rest from its input.
    """
    configure_session(spark)
    for folder in (Folder(spark, path) for path in str(data_dir).split(",")):
        path = f"{folder.path}/{name}"
        if folder.has(f"{name}.parquet"):
            return read_files(spark, f"{path}.parquet", name)
        if Table(spark, path).exists():
            columns = StructType.fromDDL(SCHEMAS[name]).names
            if name == "request_log":
                # Keep `dt` so that log queries can use partition pruning.
                return RequestLog(spark, path).read().select(*columns, "dt")
            return Table(spark, path).read().select(columns)
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with `find_table`, raising `ConfigError` if it is missing."""
    if (df := find_table(spark, data_dir, name)) is None:
        raise ConfigError(f"there is no table {name!r} in {data_dir}")
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files with the schema of table `name`.

    Binary columns are base64-encoded in JSON.
    """
    return _configure_reader(configure_session(spark).read, name, file_format).load(
        path
    )


def stream_files(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from `path` and its subdirectories with the schema of table `name`."""
    reader = _configure_reader(configure_session(spark).readStream, name, file_format)
    reader = reader.option("recursiveFileLookup", True)
    # By default, Spark skips newly arrived files whose modification time is over a week old.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _configure_reader(reader, name: str, file_format: str):
    if file_format == "parquet":
        return reader.format("parquet").schema(SCHEMAS[name])
    if file_format == "json":
        reader = reader.format("json").option(
            "columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN
        )
        return reader.schema(f"{SCHEMAS[name]}, {CORRUPT_RECORD_COLUMN} string")
    raise ValueError(
        f"the file format must be 'parquet' or 'json', not {file_format!r}"
    )
