"""Run a job from the command line: `python -m crawlframe resume_report --data IN --output OUT`."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from crawlframe import plans
from crawlframe.operators.log.search import LogFilter
from crawlframe.session import build_session
from crawlframe.settings import (
    ConfigError,
    ProxySettings,
    StreamSettings,
    raise_if_invalid,
)
from crawlframe.sources.tables import Table


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    subpackages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for module in (import_module(f"{package.name}.jobs") for package in subpackages)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    help_lines = (
        f"  {name:27}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="crawlframe",
        description="Run one job over a folder of input tables.",
        epilog="jobs:\n" + "\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    name_value_opts = {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folders of input tables, with commas"
    )
    parser.add_argument(
        "--output", help="where to write; without it, the first rows are shown"
    )
    parser.add_argument("--settings", help="a TOML file of proxy settings")
    parser.add_argument(
        "--set", help="a parameter of the job, such as keep_days=30", **name_value_opts
    )
    parser.add_argument(
        "--filter", help="a log filter, such as code=!404", **name_value_opts
    )
    parser.add_argument(
        "--stream", help="a stream setting, such as min_batches=20", **name_value_opts
    )
    return parser


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_job_parameters(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, object]:
    accepted_params = inspect.signature(job).parameters
    params = {name: _parse_value(text) for name, text in args.set}
    if args.settings:
        params["settings"] = ProxySettings.from_file(args.settings)
    if args.filter:
        params["filters"] = LogFilter.parse(**dict(args.filter))
    if args.stream:
        params["stream"] = StreamSettings.of(
            {n: _parse_value(text) for n, text in args.stream}
        )
    if "output_dir" in accepted_params:
        params["output_dir"] = args.output
    raise_if_invalid(
        "arguments",
        (
            f"{job.__name__} takes no {name}"
            for name in params
            if name not in accepted_params
        ),
    )
    return params


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job and either write its result to `<output>/result` or show it."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        params = _build_job_parameters(job, args)
        spark = build_session()
        result_df = job(spark, args.data, **params)
    except ConfigError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.output:
        Table(spark, f"{args.output}/result").replace(result_df)
    else:
        result_df.show(truncate=60)
