"""Output tables with atomic commits: failed jobs leave them readable and reruns add no duplicates.

Each write goes to a new folder `commit=<number>-<kind>-<label>` and becomes visible only once Spark
writes its `_SUCCESS` marker. The kinds map to Spark's save modes: `add` is append, `all` is
overwrite, and `parts` is dynamic partition overwrite. Nothing is renamed or deleted, so these
guarantees also hold on object stores. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlframe.sources.folders import Folder

COMMIT_COLUMN = "commit"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_COMMIT_FOLDER_PATTERN = re.compile(rf"{COMMIT_COLUMN}=([0-9]+)-(add|all|parts)-(.*)")
_SCHEMA_FILE = "_schema.json"


class Commit(NamedTuple):
    """A single write to a table. Commit folder names sort in write order."""

    folder: str
    number: int
    kind: str
    label: str


class Table:
    """A table stored as a folder of Parquet or JSON commits, each optionally partitioned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._known_finished: set[Commit] = set()
        self._known_partitions: dict[Commit, set[str]] = {}

    def commits(self) -> list[Commit]:
        """Return the completed commits from the last full overwrite onwards, oldest first."""
        active_commits = []
        for commit in filter(self._is_finished, reversed(self._started())):
            active_commits.append(commit)
            if commit.kind == "all":
                break
        return active_commits[::-1]

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(map(self._is_finished, reversed(self._started())))

    def has(self, label: str) -> bool:
        """Return whether any of the active `commits` has this label."""
        return any(commit.label == label for commit in self.commits())

    def written_partitioning(self) -> list[str] | None:
        """Return the latest completed commit's partition columns, or None if there is no commit."""
        commits = self.commits()
        return self._layout(commits[-1])["partitionBy"] if commits else None

    def path_of(self, commit: Commit) -> str:
        """Return the path of a commit's folder."""
        return f"{self.folder.path}/{commit.folder}"

    def obsolete_folders(self) -> list[str]:
        """List overwritten or abandoned folders, which the storage owner can safely delete."""
        replaced_by_commit = self._replaced_partitions()
        latest_number = max((commit.number for commit in replaced_by_commit), default=0)
        obsolete_paths = []
        for commit in (
            commit for commit in self._started() if commit.number < latest_number
        ):
            replaced, path = replaced_by_commit.get(commit), self.path_of(commit)
            fully_obsolete = replaced is None or (
                replaced and replaced == self._partitions(commit)
            )
            obsolete_paths += (
                [path]
                if fully_obsolete
                else [f"{path}/{name}" for name in sorted(replaced)]
            )
        return obsolete_paths

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the table, or only the given commits, in a single scan."""
        return self.read_with_commit(commits).drop(COMMIT_COLUMN)

    def read_label(self, label: str) -> DataFrame:
        """Read the rows committed with this label."""
        return self.read([commit for commit in self.commits() if commit.label == label])

    def read_with_commit(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Like `read`, but include each row's commit name in the `commit` column."""
        replaced_by_commit = (
            self._replaced_partitions() if commits is None else dict.fromkeys(commits)
        )
        if not replaced_by_commit:
            raise FileNotFoundError(f"no finished write in {self.folder.path}")
        paths = [
            f"{self.path_of(commit)}/{name}"
            for commit, replaced in replaced_by_commit.items()
            for name in (
                sorted(self._partitions(commit) - replaced) if replaced else [""]
            )
        ]
        schema = StructType.fromJson(self._layout(max(replaced_by_commit))).add(
            COMMIT_COLUMN, "string"
        )
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.folder.path
        )
        return df.select(*schema.names) if self.partition_by else df

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. Labelled writes are idempotent."""
        if not (label and self.has(label)):
            self._write(df, "add", label)

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Deduplicate by `key_cols` and append the rows whose key is not already in the table."""
        df = df.dropDuplicates(list(key_cols))
        if self.exists():
            df = df.join(self.read(), list(key_cols), "left_anti").select(*df.columns)
        self.append(df)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and return the rows read back from the new commit."""
        return self.read([self._write(df, "all", label)])

    def replace_partitions(self, df: DataFrame, label: str = "") -> None:
        """Atomically overwrite the partitions present in `df`."""
        self._write(df, "parts", label)

    def _write(self, df: DataFrame, kind: str, label: str) -> Commit:
        number = max((commit.number for commit in self._started()), default=0) + 1
        commit = Commit(
            f"{COMMIT_COLUMN}={number:09d}-{kind}-{label}", number, kind, label
        )
        metadata = df.schema.jsonValue() | {"partitionBy": self.partition_by}
        self.folder.create_text(f"{commit.folder}/{_SCHEMA_FILE}", json.dumps(metadata))
        self._save(df, self.path_of(commit))
        return commit

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.option(SUCCESS_MARKER_SETTING, True)
        writer.save(path, self.file_format, "append", self.partition_by or None)

    def _started(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self.folder.names())
        )
        return [
            Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _is_finished(self, commit: Commit) -> bool:
        if commit not in self._known_finished and self.folder.has(
            f"{commit.folder}/_SUCCESS"
        ):
            self._known_finished.add(commit)
        return commit in self._known_finished

    def _layout(self, commit: Commit) -> dict:
        return json.loads(self.folder.read_text(f"{commit.folder}/{_SCHEMA_FILE}"))

    def _partitions(self, commit: Commit) -> set[str]:
        if commit not in self._known_partitions:
            partition_globs = [
                f"{name}=*" for name in self._layout(commit)["partitionBy"]
            ]
            self._known_partitions[commit] = set(
                self.folder.matches(commit.folder, partition_globs)
            )
        return self._known_partitions[commit]

    def _replaced_partitions(self) -> dict[Commit, set[str]]:
        """Map each active commit to those of its partitions that later commits have overwritten."""
        overwritten, replaced_by_commit = set(), {}
        for commit in reversed(self.commits()):
            replaced_by_commit[commit] = (
                overwritten & self._partitions(commit) if overwritten else set()
            )
            if commit.kind == "parts":
                overwritten |= self._partitions(commit)
        return replaced_by_commit
