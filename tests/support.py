"""Helpers for building small input tables and comparing results.

All hosts, user agents, cookies and proxy credentials here are synthetic.
"""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.plans import load_result_sql
from crawlframe.sources.inputs import SCHEMAS
from crawlframe.sources.tables import Table

START = datetime(2024, 4, 1, tzinfo=UTC)

CONFIG_LINES = [
    {"line_id": line_id, "list_name": name, "entry": entry}
    for line_id, (name, entry) in enumerate(
        [("proxies", f"http://user:made-up@px{n}.example:8080") for n in range(5)]
        + [
            (ua_type, f"{ua_type}-agent/{n}")
            for ua_type in ("desktop", "mobile")
            for n in range(20)
        ]
    )
]


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_headers(*pairs):
    return [{"name": name, "value": value} for name, value in pairs]


def make_capture(rid, seconds=0, *headers, **changes):
    return {
        "rid": rid,
        "instance": "main",
        "ts_ns": int(at(seconds).timestamp()) * 10**9,
        "tunnelled": False,
        "scheme": "http",
        "host": "shop.example",
        "target": "/",
        "method": "GET",
        "headers": make_headers(*headers),
    } | changes


def request(rid, seconds=0, **changes):
    return {
        "rid": rid,
        "instance": "main",
        "ts": at(seconds),
        "gid": "g",
        "method": "GET",
        "url": "http://shop.example/",
        "host": "shop.example",
        "force_ua": True,
        "ua_type": "desktop",
        "use_proxy": True,
        "sticky_ua": True,
        "sticky_cookies": True,
        "serve_failures": False,
    } | changes


def result(rid, seconds=1, *set_cookies, **changes):
    return {
        "result_id": int.from_bytes(rid.encode()[-6:]),
        "rid": rid,
        "response_ts": at(seconds),
        "status_code": 200,
        "response_headers": make_headers(
            *(("set-cookie", value) for value in set_cookies)
        ),
        "response_body": f"fetched for {rid}".encode(),
    } | changes


def version(rid, seconds=0, **changes):
    return {
        "rid": rid,
        "instance": "main",
        "gid": "g",
        "host": "shop.example",
        "stored_at": at(seconds),
        "status_code": 200,
        "response_body": f"stored by {rid}".encode(),
    } | changes


def attempt(rid, seconds=0, **changes):
    return request(rid, seconds) | {"cache_hit": False, "status_code": 200} | changes


def _to_arrow_table(name, rows):
    schema = StructType.fromDDL(SCHEMAS.get(name, name))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, name, rows):
    """Create a DataFrame from rows. `name` is an input table name or a DDL schema string."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables to a new directory. Omitted tables are empty, except config_lines."""
    data_dir.mkdir(parents=True)
    for name in SCHEMAS:
        rows = tables.get(name, CONFIG_LINES if name == "config_lines" else [])
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_distinct_rows(data_dir, name):
    """Return the rows of an input table, deduplicated on its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list({row[table.column_names[0]]: row for row in table.to_pylist()}.values())


def records(df):
    return df.toArrow().to_pylist()


def index_by_key(df, key="rid", value=None):
    """Collect a DataFrame into a dict indexed by `key`, asserting that keys are unique."""
    rows = records(df)
    by_key = {row[key]: row[value] if value else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def to_multiset(rows):
    """Convert dict or tuple rows to a multiset that ignores row order and floating-point noise."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in values
        )
        for values in (row.values() if isinstance(row, dict) else row for row in rows)
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, name):
    """Run the named reference SQL file in DuckDB and return its rows."""
    return run_sql(data_dir, load_result_sql(name)).to_pylist()


def apply_set_cookies(jar, host, headers):
    for header in headers or []:
        pair, *attributes = (header["value"] or "").split(";")
        name, separator, value = (part.strip(" ") for part in pair.partition("="))
        if (header["name"] or "").lower() == "set-cookie" and name and separator:
            jar[host, name] = value
            if any(
                re.fullmatch(r"(?i) *max-age *= *(-\d+|0+) *", attr)
                for attr in attributes
            ):
                del jar[host, name]


def walk_plan(node):
    """Yield every node of a physical plan, descending into adaptive query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from walk_plan(child)


def collect_scan_metrics(df):
    """Execute a DataFrame and return the plan metadata and read metrics of each file scan."""
    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        {
            name: scan.metadata().apply(name)
            for name in ("ReadSchema", "PartitionFilters")
        }
        | {
            name: scan.metrics().apply(name).value()
            for name in ("numFiles", "numPartitions")
            if scan.metrics().contains(name)
        }
        for scan in nodes
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    ]


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(monkeypatch, table_name, on_write=1, finished=False):
    """Simulate a crash on the nth write to a table, leaving it incomplete unless `finished`."""
    original_write, commits = Table._write, []

    def failing_write(table, *args):
        commit = original_write(table, *args)
        if not table.folder.path.endswith(f"/{table_name}"):
            return commit
        commits.append(commit)
        if len(commits) != on_write:
            return commit
        if not finished:
            Path(table.path_of(commit), "_SUCCESS").unlink()
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", failing_write)
        try:
            yield
        except Exception as error:
            assert isinstance(error, Stopped) or "Stopped" in str(error), error
        else:
            raise AssertionError(
                f"the job never got to write {on_write} of {table_name}"
            )
