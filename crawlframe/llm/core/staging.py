"""Stage intermediate results in the shared scratch folder and clean up temporary files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crawlframe.operators.core.skew import SaltedLookup, row_count
from crawlframe.session import configured
from crawlframe.sources.scratch import create_scratch_folder, scratch_scope

_STAGING_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small slices, so larger batches would only waste JVM and Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_MAX_BROADCAST_ROWS = 500_000


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet in a scratch folder and delete its shuffle files.

    The returned DataFrame reads from the staged files, so it survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with configured(spark, _STAGING_WRITE_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to `stage` its result and delete its intermediate files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return stage(operator(rows, *args, **kwargs), folder)

    return wrapper


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join rows to a staged lookup table with a few numeric values per key, handling key skew.

    The lookup table is broadcast if its row count is small enough. Otherwise, hot keys are salted
    by the `spread_by` column.
    """
    if row_count(lookup_df) <= _MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(key), how)
    return SaltedLookup(rows, key).join(rows, lookup_df, how, spread_by)
