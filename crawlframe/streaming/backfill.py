"""Backfill streaming jobs by replaying stored tables as rate-limited file streams."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.actions import run_concurrently
from crawlframe.settings import DEFAULT_STREAM, ConfigError, StreamSettings
from crawlframe.sources.folders import (
    Folder,
    input_file_count,
    fingerprint_inputs,
    largest_input_bytes,
)
from crawlframe.sources.inputs import read_files, read_table, stream_files
from crawlframe.sources.pruning import FileCheckpoint
from crawlframe.streaming.sinks import start

_TARGET_FILE_BYTES = 128 << 20
# Each file is one task, so split a batch into one file per core, subject to this minimum size.
_MIN_FILE_BYTES = 2**18


class Backfill:
    """Replays the tables in a directory through a streaming job.

    A rerun resumes from the checkpoint, then ingests any rows added to the tables since.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        settings: StreamSettings = DEFAULT_STREAM,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.settings = settings

    def in_any_order(
        self,
        name: str,
        job: Callable[[DataFrame], DataStreamWriter],
        without: Sequence[str] = (),
    ) -> None:
        """Stream a table, in no particular order, through a job that deduplicates its input.

        A table with enough files is streamed in place. Spark tracks files by path only, so files
        rewritten since the last run are also staged through the inbox.
        """
        df = read_table(self.spark, self.data_dir, name).drop(*without)
        batches = self._batches(df)
        path = f"{self.data_dir}/{name}.parquet"
        has_enough_files = (
            input_file_count(df) >= max(batches, 2) and Folder(self.spark, path).names()
        )
        source = self._first_seen(
            f"{name}_source", path if has_enough_files else "inbox"
        )
        if source == "inbox":
            return self._drain(job(self._through_inbox(name, df, batches)))
        if source != path:
            raise ConfigError(
                f"{self.output_dir} follows {source}; use a new folder for {path}"
            )

        checkpoint = FileCheckpoint(self.spark, f"{self.output_dir}/inbox/{name}_files")
        rewritten = checkpoint.untaken(df, only_rewritten=True)
        inbox = self._inbox(name)
        if not rewritten.isEmpty():
            _publish_to_inbox(rewritten, inbox)
        checkpoint.take(df)
        files_per_batch = math.ceil(input_file_count(df) / batches)
        read_stream = partial(
            stream_files, self.spark, name=name, files_per_batch=files_per_batch
        )
        return self._drain(job(read_stream(path).union(read_stream(inbox.path))))

    def in_order(
        self,
        time_columns: Mapping[str, Column],
        job: Callable[..., DataStreamWriter],
        without: Sequence[str] = (),
        meanwhile: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Stream tables through a job in event-time order.

        `time_columns` maps each table name to its event-time column. A single range-partitioned
        write orders each table into files, dropping the unused columns listed in `without`, and the
        stream reads a few files per batch. The number of input scans is therefore independent of
        the number of batches. The job's setup tasks in `meanwhile` run concurrently with the writes.
        """
        if any(
            self._first_seen(f"{name}_source", "inbox") != "inbox"
            for name in time_columns
        ):
            raise ConfigError(
                f"{self.output_dir} follows its input in any order; use a new folder"
            )
        tables = {
            n: read_table(self.spark, self.data_dir, n).drop(*without)
            for n in time_columns
        }
        batches = max(map(self._batches, tables.values()))
        tasks = (
            partial(self._through_inbox, n, tables[n], batches, time_columns[n])
            for n in time_columns
        )
        self._drain(
            job(*run_concurrently(self.spark, *tasks, *meanwhile)[: len(time_columns)])
        )

    def refuse_changes(self, *names: str) -> None:
        """Raise if the tables changed since the first run. For jobs that finalize their output."""
        fingerprint = fingerprint_inputs(
            *(read_table(self.spark, self.data_dir, name) for name in names)
        )
        if self._first_seen("version", fingerprint) != fingerprint:
            raise ConfigError(
                f"{self.output_dir} was made from other input; use a new folder"
            )

    def _through_inbox(
        self, name: str, df: DataFrame, batches: int, time: Column | None = None
    ) -> DataFrame:
        """Stage rows whose ID (the first column) is not yet in the inbox, then stream the inbox."""
        inbox = self._inbox(name)
        id_column = df.columns[0]
        batch_bytes = largest_input_bytes(df) // batches
        cores = self.spark.sparkContext.defaultParallelism
        files_per_batch = max(
            math.ceil(batch_bytes / _TARGET_FILE_BYTES),
            min(batch_bytes // _MIN_FILE_BYTES, cores),
            1,
        )
        if not inbox.has(marker := f"_{fingerprint_inputs(df)}"):
            if inbox.data_files():
                df = df.join(
                    read_files(self.spark, inbox.path, name), id_column, "anti"
                )
            if time is None:
                _publish_to_inbox(df.repartition(batches * files_per_batch), inbox)
            else:
                _publish_to_inbox(
                    df.repartitionByRange(batches * files_per_batch, time, id_column),
                    inbox,
                )
            inbox.create_text(marker, "")
        return stream_files(
            self.spark, inbox.path, name, files_per_batch=files_per_batch
        )

    def _first_seen(self, name: str, value: str) -> str:
        """Persist `value` under `name` on the first run, and return the persisted value."""
        metadata_dir = Folder(self.spark, f"{self.output_dir}/inbox")
        if not metadata_dir.has(name):
            metadata_dir.create_text(name, value)
        return metadata_dir.read_text(name) or value

    def _inbox(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.output_dir}/inbox/{name}").make()

    def _batches(self, df: DataFrame) -> int:
        required_batches = math.ceil(
            largest_input_bytes(df) / self.settings.batch_bytes
        )
        return max(
            min(required_batches, self.settings.max_batches), self.settings.min_batches
        )

    def _drain(self, writer: DataStreamWriter) -> None:
        start(
            self.spark, writer.trigger(availableNow=True), self.settings
        ).awaitTermination()


def _publish_to_inbox(df: DataFrame, inbox: Folder) -> None:
    """Write to a staging directory hidden from streams, then publish files in partition order."""
    staging_dir = f"_writing-{uuid.uuid4().hex}"
    df.write.parquet(f"{inbox.path}/{staging_dir}")
    inbox.publish(staging_dir)
