"""Folder and input file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)

_MAX_FILES_TO_STAT = 64
_BYTES_PER_CORE = 16 * 2**20


class Folder:
    """Folder listing and small text file I/O, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._to_path(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def make(self) -> Folder:
        """Create the folder if it is missing, and return it."""
        self.file_system.mkdirs(self.location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.file_system.exists(self.location):
            return []
        return self._tails(self.file_system.listStatus(self.location), 1)

    def matches(self, name: str, patterns: Sequence[str]) -> list[str]:
        """Return the relative paths under a subfolder that match one glob pattern per level."""
        statuses = self.file_system.globStatus(self._child("/".join([name, *patterns])))
        return self._tails(statuses, len(patterns))

    def data_files(self, name: str = ".") -> list[str]:
        """List the Spark part files in the folder or a subfolder, in partition order."""
        return sorted(self.matches(name, ["part-*"]), key=len)

    def publish(self, name: str) -> None:
        """Move staged files from a subfolder here, to be streamed in order after existing files.

        File streams order by modification time. Stores that cannot set it update it on each move.
        """
        existing_statuses = (
            self.file_system.getFileStatus(self._child(f)) for f in self.data_files()
        )
        base_mtime_ms = max(
            [
                int(time.time() * 1000),
                *(status.getModificationTime() for status in existing_statuses),
            ]
        )
        for index, file_name in enumerate(self.data_files(name), start=1):
            staged_path = self._child(f"{name}/{file_name}")
            self.file_system.setTimes(staged_path, base_mtime_ms + 1000 * index, -1)
            if not self.file_system.rename(staged_path, self._child(file_name)):
                raise OSError(f"could not move {file_name} into {self.path}")

    def url_of(self, name: str) -> str:
        """Return the fully qualified URI of a child path."""
        return self.file_system.makeQualified(self._child(name)).toString()

    def has(self, name: str) -> bool:
        """Check whether a child path exists."""
        return self.file_system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a child path."""
        return self.file_system.getContentSummary(self._child(name)).getLength()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self.file_system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read the contents of a text file."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _tails(self, statuses, depth: int) -> list[str]:
        """Return the last `depth` components of each path, fetched from the JVM as one string."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split("\n")
            if path
        )


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths to Python."""
    return len(df._jdf.inputFiles())


def _get_file_statuses(df: DataFrame) -> list | None:
    """Return each input file's `FileStatus`, or None if there are no files or too many to stat."""
    if not 0 < input_file_count(df) <= _MAX_FILES_TO_STAT:
        return None
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    to_uri = getattr(jvm, "java.net.URI")
    to_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    paths = [to_path(to_uri(name)) for name in sorted(df.inputFiles())]
    return [path.getFileSystem(hadoop_conf).getFileStatus(path) for path in paths]


def input_bytes(df: DataFrame) -> float:
    """Return the total input file size, or infinity if there are no files or too many to stat."""
    statuses = _get_file_statuses(df)
    return math.inf if statuses is None else sum(status.getLen() for status in statuses)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small batch input across all cores, for work far costlier than the scan."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or input_bytes(df) > num_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input relation, according to Spark's plan statistics."""
    relations = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(str(relations.apply(i).stats().sizeInBytes()))
        for i in range(relations.size())
    )


def fingerprint_inputs(*dfs: DataFrame) -> str:
    """Return a fingerprint that changes when any input file is added, removed or rewritten.

    DataFrames that are not read directly from files are fingerprinted by hashing their rows.
    """

    def compute_signature(df: DataFrame) -> object:
        is_file_source = has_file_metadata(df)
        if is_file_source and (statuses := _get_file_statuses(df)):
            return [
                (s.getPath().toString(), s.getLen(), s.getModificationTime())
                for s in statuses
            ]
        hashes = df.select(
            xxhash64(*(FILE_METADATA_COLUMNS if is_file_source else ["*"])).alias(
                "hash"
            )
        )
        return hashes.distinct().agg(bit_xor("hash")).first()[0]

    return (
        "input"
        + hashlib.sha256(repr(list(map(compute_signature, dfs))).encode()).hexdigest()[
            :16
        ]
    )


def has_file_metadata(df: DataFrame) -> bool:
    """Check whether a DataFrame is read directly from files and so has `FILE_METADATA_COLUMNS`."""
    return (
        "_metadata" in df._jdf.queryExecution().analyzed().metadataOutput().toString()
    )
