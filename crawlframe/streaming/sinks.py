"""Streaming table sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crawlframe.operators.core.versions import get_latest_records
from crawlframe.session import configured
from crawlframe.settings import DEFAULT_STREAM, StreamSettings
from crawlframe.sources.scratch import scratch_scope
from crawlframe.sources.tables import COMMIT_COLUMN, Table

DELETED_COLUMN = "deleted"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes instead of snapshotting the whole state store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Stream-stream joins use one state store per partition in this format, instead of four.
    "spark.sql.streaming.join.stateFormatVersion": 3,
}


class MicroBatch(NamedTuple):
    """The `rows` of one micro-batch. Its `number` and `label` are stable across retries."""

    rows: DataFrame
    number: int

    @property
    def label(self) -> str:
        """The idempotency key for this batch's writes."""
        return f"batch{self.number}"


def build_batch_writer(
    stream: DataFrame, output_dir: str, process_batch: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch. The caller must start it."""

    def handle_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(MicroBatch(df, batch_id))

    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return writer.foreachBatch(handle_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings = DEFAULT_STREAM,
) -> StreamingQuery:
    """Start or resume a query with the configured state store, leaving session config unchanged."""
    num_partitions = settings.state_partitions or spark.sparkContext.defaultParallelism
    state_store_conf = _ROCKSDB_STATE_CONF if settings.state_on_disk else {}
    with configured(
        spark, {"spark.sql.shuffle.partitions": num_partitions, **state_store_conf}
    ):
        return writer.start()


def append_once(table: Table, batch: MicroBatch) -> None:
    """Append a stateful query's batch idempotently.

    A batch that was already written is still executed so that Spark commits its state.
    """
    if table.has(batch.label):
        batch.rows.write.format("noop").mode("append").save()
    else:
        table.append(batch.rows, batch.label)


class LiveTable:
    """The changelog of a streaming aggregation, resolved on read to the latest row per key.

    A row marked `deleted` is a tombstone that removes its key.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, key: Sequence[str]
    ) -> None:
        self.output_dir, self.key = output_dir, key
        self.changes = Table(spark, f"{output_dir}/table")

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the rows updated by each batch."""
        writer = build_batch_writer(
            changes, self.output_dir, partial(append_once, self.changes)
        )
        return writer.outputMode("update")

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        latest = get_latest_records(
            self.changes.read_with_commit(), self.key, [COMMIT_COLUMN]
        ).drop(COMMIT_COLUMN)
        return (
            latest.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in latest.columns
            else latest
        )
