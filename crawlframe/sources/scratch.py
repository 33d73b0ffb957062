"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlframe.actions import run_concurrently
from crawlframe.settings import ConfigError
from crawlframe.sources.folders import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlframe-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir`.

    It is removed at the end of the enclosing `scratch_scope`, or else when the application ends.
    """
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/crawlframe-{uuid.uuid4().hex}"
    ).make()
    if not register_cleanup(lambda: folder.file_system.delete(folder.location, True)):
        folder.file_system.deleteOnExit(folder.location)
    return folder.path


def register_cleanup(callback: Callable[[], object]) -> bool:
    """Register an exit callback on the enclosing `scratch_scope`. Return False if there is none."""
    if (scope := _scope.get()) is not None:
        scope.callback(callback)
    return scope is not None


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch folder.

    Unlike a checkpoint, a Parquet copy supports column pruning, provides row counts from its
    footers and has accurate size statistics, which Spark uses to choose join strategies.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run `materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
