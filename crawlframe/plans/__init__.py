"""End-to-end jobs that read input tables, return a result and optionally write output tables.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also
take an `output_dir`, which defaults to a scratch directory kept until the application exits.
A `.sql` file next to a job defines its expected result in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import SparkSession

from crawlframe.sources.scratch import create_scratch_folder


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or create a scratch directory if it is not set."""
    return str(output_dir) if output_dir else create_scratch_folder(spark)


def load_result_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` with `other.sql` as a subquery."""
    for folder in files(__name__).iterdir():
        if folder.is_dir() and (sql_file := folder / f"{name}.sql").is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}", lambda match: f"(\n{load_result_sql(match[1])})", sql
            )
    raise KeyError(f"no SQL states the result of {name!r}")
