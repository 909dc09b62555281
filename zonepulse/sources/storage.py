"""File listing and metadata file I/O on any Spark-supported file system. Does not read or write table rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a required job input has no files."""


class Storage:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def has_match(self, pattern: str) -> bool:
        """Check whether any path matches a glob pattern, using a single listing call."""
        return bool(self._files.globStatus(self._path(pattern)))

    def first_data_file(self, path: str) -> str | None:
        """Return ``path`` if it is a file, else the first file under it that is not a marker or checksum, if any."""
        if self.is_file(path):
            return path
        for status in self._files.listStatus(self._path(path)):
            child = status.getPath()
            if not child.getName().startswith(("_", ".")):
                if data_file := self.first_data_file(child.toString()):
                    return data_file
        return None

    def parquet_types(self, path: str) -> dict[str, str]:
        """Map each primitive column in a Parquet footer to its logical type, falling back to its physical type."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(self.first_data_file(path)), self._settings
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            fields = reader.getFileMetaData().getSchema().getFields()
        return {
            field.getName(): str(
                field.getLogicalTypeAnnotation() or field.getPrimitiveTypeName()
            )
            for field in fields
            if field.isPrimitive()
        }

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target`` with a single rename. The target must not already exist."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(f"Could not move {source} to {target}")

    def read_json(self, path: str) -> Any:
        with closing(self._files.open(self._path(path))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        self.move(temp_path, path)


class Journal:
    """An append-only log of sequentially numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark, folder)
        self._folder = folder
        self._known = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty.

        Sequence numbers are contiguous, so an exponential search from the last known one avoids a directory listing.
        """
        seq_num, step = self._known, 1
        while step:
            if self._storage.exists(self._path(seq_num + step)):
                seq_num, step = seq_num + step, step * 2
            else:
                step //= 2
        self._known = seq_num
        return self._storage.read_json(self._path(seq_num)) if seq_num else None

    def add(self, entry: Mapping[str, Any], after: Mapping[str, Any] | None) -> None:
        """Append the entry that follows ``after``. Fails if another writer has already used that sequence number."""
        seq_num = after["number"] + 1 if after else 1
        self._storage.publish_json(self._path(seq_num), {**entry, "number": seq_num})
        self._known = seq_num

    def _path(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:010d}.json"


def require_files(spark: SparkSession, pattern: str, input_name: str) -> list[str]:
    """Return the files and non-empty directories matching ``pattern``. Raises ``MissingInputError`` if none match."""
    storage = Storage(spark, pattern)
    paths = [path for path in storage.matches(pattern) if storage.first_data_file(path)]
    if not paths:
        raise MissingInputError(f"The input '{input_name}' has no files at {pattern}")
    return paths
