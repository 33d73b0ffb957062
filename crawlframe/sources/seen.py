"""Persist a stream's processed request ids, so duplicates are dropped however late they arrive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from crawlframe.functions.times import utc_day
from crawlframe.sources.folders import Folder


class DeduplicatedBatch(NamedTuple):
    """A batch's new, deduplicated `rows` and a predicate, `near`, for the batch's rid range.

    Rids are time-ordered, so filtering on `near` lets a scan skip most of another large table.
    """

    rows: DataFrame
    near: Column


class SeenRids:
    """A plain Parquet table of (rid, batch), partitioned by day. A batch reads only its own days.

    A batch is checked only against earlier batches, which the streaming checkpoint guarantees are
    complete. Partial or duplicate writes of its own rids are harmless, so no commit is needed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def unseen(self, df: DataFrame, batch_id: int) -> DeduplicatedBatch:
        """Deduplicate (rid, ts) rows by rid, within this batch and against earlier batches."""
        min_rid, max_rid, days = df.agg(
            F.min("rid"), F.max("rid"), collect_set(_day_partition())
        ).first()
        in_rid_range = col("rid").between(min_rid, max_rid)
        new_df = df.dropDuplicates(["rid"])
        existing_partitions = {f"dt={day}" for day in days}.intersection(
            self.folder.names()
        )
        if existing_partitions:
            paths = [
                f"{self.folder.path}/{name}" for name in sorted(existing_partitions)
            ]
            seen_df = self.spark.read.schema("rid string, batch bigint").parquet(*paths)
            new_df = new_df.join(
                seen_df.filter(in_rid_range & (col("batch") < batch_id)), "rid", "anti"
            )
        return DeduplicatedBatch(new_df, in_rid_range)

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Record a batch's rids as processed."""
        rids_df = df.select(
            "rid", lit(batch_id).cast("long").alias("batch"), _day_partition()
        )
        sorted_df = rids_df.hint("rebalance", "dt").sortWithinPartitions("dt", "rid")
        sorted_df.write.parquet(self.folder.path, "append", partitionBy="dt")


def _day_partition() -> Column:
    return utc_day("ts").cast("string").alias("dt")
