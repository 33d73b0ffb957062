"""Request log storage, partitioned by instance and day or by day only."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    lit,
    substring_index,
)

from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import has_response, is_success
from crawlframe.functions.times import utc_day
from crawlframe.operators.core.timeline import Timeline
from crawlframe.sources.pruning import (
    DAY_PARTITION_EXPR,
    FileCheckpoint,
    prune_by_values,
)
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import COMMIT_COLUMN, Table

DAY_KEY = ("instance", "dt")

# Each partition directory costs as much as thousands of rows, on write and on every later read.
MAX_INSTANCE_FOLDERS = 100


def compute_daily_counts(log_df: DataFrame) -> DataFrame:
    """Compute the counts per instance and day that are retained after the log rows expire."""
    return log_df.groupBy(*DAY_KEY).agg(
        count("*").alias("attempts"),
        count_if("cache_hit").alias("hits"),
        count_if(~is_success()).alias("problems"),
    )


def _file_path() -> Column:
    return input_file_name().alias("path")


class RequestLog:
    """A request log whose appends, updates and expiry touch only the affected day partitions.

    `source_files` tracks which files of an earlier log have been ingested.

    With `share_folders`, a new log whose first write has more than `MAX_INSTANCE_FOLDERS` instances
    is partitioned by day only and sorted by instance. An existing log keeps its partitioning.
    """

    def __init__(
        self, spark: SparkSession, path: str, share_folders: bool = False
    ) -> None:
        self.rows = Table(spark, path, partition_by=DAY_KEY)
        self.share_folders = share_folders
        self.source_files = FileCheckpoint(spark, f"{path}_source_files")
        self.expired_counts = Table(spark, f"{path}_expired_counts")
        self.expired_rids = Table(spark, f"{path}_expired_rids")

    def read(self) -> DataFrame:
        """Read the unexpired rows, including the `dt` partition column, in a single scan."""
        return self._stored().filter(~self._is_expired()).drop(COMMIT_COLUMN)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows that are already deduplicated. Labelled writes are idempotent."""
        self._settle_layout(df)
        self.rows.append(self._by_day(df), label)

    def append_new(self, df: DataFrame, like: DataFrame | None = None) -> None:
        """Deduplicate and append the rows whose rid has never been written to the log.

        If `df` is expensive to compute, pass a cheap DataFrame with the same `rid`, `instance` and
        `ts` as `like`. It is used to find the days that are too large for one task and the log
        partitions that may contain duplicates.
        """
        day = utc_day("ts")
        like = (df if like is None else like).withColumn("dt", day)
        for table in filter(Table.exists, (self.rows, self.expired_rids)):
            existing_df = prune_by_values(
                table.read(), "string(dt)", like.selectExpr("string(dt)")
            )
            df = df.join(existing_df, "rid", "anti")
        self._settle_layout(like)
        partition_cols = self.rows.partition_by
        sort_cols = self._order()
        deduped_df = Timeline(
            like, partition_cols, sort_cols[len(partition_cols) :]
        ).distinct(df.withColumn("dt", day))
        self.rows.append(deduped_df.sortWithinPartitions(*sort_cols))

    def complete(self, df: DataFrame) -> None:
        """Upsert rows that have a response, replacing the pending rows with the same rid.

        `df` must be materialized. All affected partitions are rewritten in one atomic commit; other
        partitions are left untouched.
        """
        self._settle_layout(df)
        partition_expr = (
            DAY_PARTITION_EXPR if "instance" in self.rows.partition_by else "string(dt)"
        )
        df = df.withColumn("dt", utc_day("ts"))
        existing_df = prune_by_values(
            self.read(), partition_expr, df.selectExpr(partition_expr)
        )
        # Join only the pending rows, which have no response body to shuffle.
        pending_df = existing_df.filter(~has_response()).join(df, "rid", "anti")
        merged_df = (
            existing_df.filter(has_response()).unionByName(pending_df).unionByName(df)
        )
        self.rows.replace_partitions(self._by_day(merged_df))

    def expire(self, keep_days: int) -> DataFrame:
        """Expire all but the log's last `keep_days` days, saving daily counts of the expired rows.

        The commit that saves the counts also soft-deletes the rows, because its label records the
        commits and days it covers. A failure at any point therefore cannot lose or duplicate
        counts, and late rows for an expired day stay visible until the next run has counted them.

        Returns the `expired_files`. The log is listed only once, and each file is opened only once.
        """
        last_commit = self.rows.commits()[-1]
        stored_df = self._stored()
        index_cols = [
            *DAY_KEY,
            "rid",
            "cache_hit",
            "status_code",
            COMMIT_COLUMN,
            _file_path(),
        ]
        index_df = materialize(stored_df.select(index_cols))
        active_df = index_df.filter(~self._is_expired())
        if (last_day := active_df.agg(F.max("dt")).first()[0]) is not None:
            cutoff_date = max(
                last_day - timedelta(days=keep_days - 1), self._horizon()[1]
            )
            expiring_df = active_df.filter(col("dt") < cutoff_date)
            # These tombstones stop a row being re-ingested and recounted after its file is deleted.
            self.expired_rids.append(expiring_df.select("rid", "dt"))
            self.expired_counts.append(
                compute_daily_counts(expiring_df), f"{last_commit.number}_{cutoff_date}"
            )
        return index_df.filter(self._is_expired()).select("path").distinct()

    def expired_files(self) -> DataFrame:
        """Return the paths of expired files, which the storage owner can safely delete."""
        expired_df = self.rows.read_with_commit().filter(self._is_expired())
        return expired_df.select(_file_path()).distinct()

    def _settle_layout(self, df: DataFrame) -> None:
        if partition_cols := self.rows.written_partitioning():
            self.rows.partition_by = partition_cols
        elif self.share_folders:
            num_instances = (
                df.select("instance").distinct().limit(MAX_INSTANCE_FOLDERS + 1).count()
            )
            self.rows.partition_by = (
                ["dt"] if num_instances > MAX_INSTANCE_FOLDERS else list(DAY_KEY)
            )

    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self.rows.partition_by, "instance", "rid"]))

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalancing keeps the file count per day low while splitting skewed days across tasks.
        rebalanced_df = df.withColumn("dt", utc_day("ts")).hint(
            "rebalance", *self.rows.partition_by
        )
        return rebalanced_df.sortWithinPartitions(*self._order())

    def _stored(self) -> DataFrame:
        # Empty partition values are read back as null. Instances are never null, so restore "".
        return self.rows.read_with_commit().withColumn(
            "instance", fill_null("instance", "")
        )

    def _horizon(self) -> tuple[int, date]:
        """Return the last commit number covered by expiry and the earliest retained date."""
        expiry_commits = self.expired_counts.commits()
        if not expiry_commits:
            return 0, date.min
        cutoff_commit, cutoff_date = expiry_commits[-1].label.split("_")
        return int(cutoff_commit), date.fromisoformat(cutoff_date)

    def _is_expired(self) -> Column:
        cutoff_commit, cutoff_date = self._horizon()
        if not cutoff_commit:
            return lit(False)
        commit_number = substring_index(COMMIT_COLUMN, "-", 1).cast("long")
        return (commit_number <= cutoff_commit) & (col("dt") < cutoff_date)
