"""File pruning: read only the files that contain matching rows or have not been processed yet.

Predicates are resolved to literals before the wide columns are read, so Spark skips the other files
during file listing. If a list of literals exceeds `MAX_LISTED`, the full table is scanned instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from crawlframe.functions.columns import is_in_strings
from crawlframe.sources.folders import (
    FILE_METADATA_COLUMNS,
    has_file_metadata,
    input_file_count,
)
from crawlframe.sources.tables import Table

MAX_LISTED = 20_000

# Identifies a row's partition in a log partitioned by instance and day.
DAY_PARTITION_EXPR = "concat_ws('/', instance, dt)"

_FILE_PATH_COLUMN = "_metadata.file_path"


def prune_by_values(df: DataFrame, expression: str, values: DataFrame) -> DataFrame:
    """Filter to rows whose SQL `expression` matches one of the strings in `values`.

    Returns `df` unfiltered if there are more than `MAX_LISTED` distinct values.
    """
    literals = [value for (value,) in values.distinct().limit(MAX_LISTED + 1).collect()]
    return (
        df
        if len(literals) > MAX_LISTED
        else df.filter(is_in_strings(expression, literals))
    )


def prune_files_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune a table keyed by rid, keeping at least one copy of each row that matches `keys_df`.

    Uses late materialization: a scan of the key columns finds the files, days and rids, so the
    caller's join reads bodies and JSON only from those. Rows are matched on all columns of
    `keys_df`, the last of which must be a string column.
    """
    if input_file_count(df) <= 1 or not has_file_metadata(df):
        return df
    day = expr(DAY_PARTITION_EXPR if "dt" in df.columns else "''").alias("day")
    index_df = df.select(
        *dict.fromkeys([*keys_df.columns, "rid"]),
        col(_FILE_PATH_COLUMN).alias("file"),
        day,
    )
    # Spark applies dynamic partition pruning on instance only if the keys have a comparison filter.
    filtered_keys_df = keys_df.filter(col(last_key := keys_df.columns[-1]) >= "")
    file_stats = (
        prune_by_values(index_df, last_key, filtered_keys_df.select(last_key))
        .join(filtered_keys_df, keys_df.columns, "semi")
        .groupBy("rid")
        .agg(F.min(struct("file", "day")).alias("place"))
        .groupBy("place.file", "place.day")
        .agg(
            F.min("rid").alias("first"),
            F.max("rid").alias("last"),
            count("*").alias("rids"),
        )
        .limit(MAX_LISTED + 1)
        .collect()
    )
    if len(file_stats) > MAX_LISTED:
        return df
    predicate = is_in_strings(_FILE_PATH_COLUMN, [stats.file for stats in file_stats])
    if "dt" in df.columns:
        predicate &= is_in_strings(
            DAY_PARTITION_EXPR, {stats.day for stats in file_stats}
        )
    # In files sorted by rid, the rid filter skips Parquet row groups and pages.
    rid_bounds = {rid for stats in file_stats for rid in (stats.first, stats.last)}
    if all(stats.rids <= 2 for stats in file_stats):
        return df.filter(predicate & is_in_strings("rid", rid_bounds))
    return df.filter(predicate & col("rid").between(min(rid_bounds), max(rid_bounds)))


def lookup_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per matching key, using late materialization.

    The join key is rid plus any other columns of `keys_df`.
    """
    candidates_df = prune_files_by_keys(df, keys_df).dropDuplicates(keys_df.columns)
    return candidates_df.join(keys_df.distinct(), keys_df.columns, "semi")


class FileCheckpoint:
    """Tracks the input files that a job has processed.

    Unlike a streaming checkpoint, it identifies files by size and modification time as well as
    path, so it detects files that are overwritten in place.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.taken = Table(spark, path)

    def untaken(self, df: DataFrame, only_rewritten: bool = False) -> DataFrame:
        """Return rows from new or rewritten files. Callers must tolerate reprocessed rows."""
        if not (self.taken.exists() and has_file_metadata(df)):
            return df.limit(0) if only_rewritten else df
        files_df = self._unknown_files(df)
        if only_rewritten:
            files_df = files_df.join(self.taken.read(), "file_path", "semi")
        return prune_by_values(df, _FILE_PATH_COLUMN, files_df.select("file_path"))

    def take(self, df: DataFrame) -> None:
        """Mark the source files of `df` as processed, using metadata from its original listing."""
        if has_file_metadata(df):
            self.taken.append(self._unknown_files(df))

    def _unknown_files(self, df: DataFrame) -> DataFrame:
        files_df = df.select(*FILE_METADATA_COLUMNS).distinct()
        if not self.taken.exists():
            return files_df
        return files_df.join(self.taken.read(), files_df.columns, "anti")
