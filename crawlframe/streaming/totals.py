"""Running totals per instance, initialized from a snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.actions import run_concurrently
from crawlframe.functions.columns import fill_null
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.proxy.counters import (
    COUNTERS,
    count_outcomes,
    logged_outcomes,
)
from crawlframe.sources.seen import SeenRids
from crawlframe.sources.state import StateTable
from crawlframe.streaming.sinks import MicroBatch, build_batch_writer


def _sum_counters(old: Column, new: Column) -> Column:
    sums = ((old[name] + new[name]).alias(name) for name in COUNTERS)
    return struct(old["updated_at"].alias("updated_at"), *sums)


class LiveTotals:
    """Maintains totals per instance: its snapshot, if any, plus counts from later log rows.

    The only aggregation state is this table, with one row per instance. Rows are deduplicated
    against the rids stored on disk, so each is counted once however late a duplicate arrives.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.output_dir = spark, output_dir
        self.table = StateTable(
            spark, f"{output_dir}/table", ["instance"], _sum_counters
        )
        self.seen = SeenRids(spark, f"{output_dir}/seen")

    def follow(self, log: DataFrame, snapshots: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each batch exactly once. Only the first run uses `snapshots`."""

        def process_batch(batch: MicroBatch) -> None:
            run_concurrently(
                self.spark,
                partial(self._add, batch),
                partial(self.seen.remember, *batch),
            )

        if not self.table.exists():
            self.table.merge(snapshots.select("instance", "updated_at", *COUNTERS))
        return build_batch_writer(logged_outcomes(log), self.output_dir, process_batch)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self.table.read().select("instance", *COUNTERS)

    def _add(self, batch: MicroBatch) -> None:
        snapshot_times = self.table.matching(batch.rows).select(
            "instance", "updated_at"
        )
        joined = SaltedLookup(batch.rows, ["instance"]).join(
            self.seen.unseen(*batch).rows, snapshot_times
        )
        outcome = when(fill_null(col("ts") > col("updated_at"), True), col("outcome"))
        counts = count_outcomes(
            joined.withColumn("outcome", outcome), "instance", "updated_at"
        )
        self.table.merge(counts, batch.label)
