"""Write page bodies as individual files."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from crawlframe.sources.folders import Folder

_MAX_FILENAME_LENGTH = 255


def _escape_path_segment(name: str) -> str:
    """Escape a name as one path segment, preventing path traversal and name collisions."""
    quoted = quote(name, safe="") if name.strip(".") else f"%{name}"
    return (
        quoted
        if len(quoted) <= _MAX_FILENAME_LENGTH
        else f"%%{sha256(name.encode()).hexdigest()}"
    )


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `body` as UTF-8 to `<output_dir>/<folder>/<name>`, from the executors.

    Rows must have distinct paths. Each file is written to a temporary path and then renamed, so
    task retries and reruns are idempotent. The file system must be accessible to PyArrow.
    """
    target = Folder(files_df.sparkSession, output_dir)
    target.file_system.mkdirs(target.location)
    uri = target.file_system.resolvePath(target.location).toUri().toASCIIString()

    def write_partition(rows: Iterator[Row]) -> None:
        file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        temp_path = posixpath.join(root, f".unfinished-{uuid4().hex}")
        for row in rows:
            folder = posixpath.join(root, _escape_path_segment(row.folder))
            file_system.create_dir(folder)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write((row.body or "").encode())
            file_system.move(
                temp_path, posixpath.join(folder, _escape_path_segment(row.name))
            )

    files_df.select("folder", "name", "body").foreachPartition(write_partition)
