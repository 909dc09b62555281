"""A Parquet table with atomic writes.

An in-place overwrite leaves partial output if the job is interrupted, and cannot read the rows it
replaces. Instead, each write goes to a new directory, and a small commit file written afterwards
records which directories are active::

    <table>/data/<write id>/part=2023-10/*.parquet
    <table>/_commits/0000000007.json

Only one job may write to a table at a time. Files are never deleted; ``superseded_folders`` lists
the directories that a retention job may remove.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from zonepulse.operators.relational import create_empty_df
from zonepulse.sources.storage import Journal, MissingInputError, Storage

PartitionFolders = dict[str, list[str]]
CommitMetadata = Mapping[str, Any]

_PARTITION_COLUMN = "part"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_STATE = {"folders": {}, "notes": {}}


def decode_partition_value(partition_dir: str) -> str:
    """Decode the partition value that Spark escaped in a directory name."""
    encoded_value = partition_dir.rpartition("=")[2]
    return "" if encoded_value == _HIVE_DEFAULT_PARTITION else unquote(encoded_value)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, rejecting type changes. Columns missing from a file read as null."""
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if (
            existing_types.get(field.name, dtype := field.dataType.simpleString())
            != dtype
        ):
            raise ValueError(
                f"The column {field.name} is stored as {existing_types[field.name]} and cannot take {dtype}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )


class Table:
    """A Parquet table at ``path``, backed by a commit log.

    ``partition`` is a string expression for each row's partition value. Partitions can be read and
    replaced independently. With ``rebalance``, partitioned rows are rebalanced before writing to produce
    well-sized files. Disable it for bulk data that is already grouped by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark, self.path = spark, path
        self._partition = partition
        self._rebalance = rebalance
        self._storage = Storage(spark, path)
        self._commits = Journal(spark, f"{path}/_commits")
        self._commit_lock = threading.Lock()

    def exists(self) -> bool:
        return self._commits.latest() is not None

    def partitions(self) -> list[str]:
        return sorted(self._state()["folders"])

    def versions(self) -> PartitionFolders:
        """Map each partition to a version token that changes whenever the partition is written."""
        return self._state()["folders"]

    def notes(self) -> CommitMetadata:
        """Return the metadata committed with the data, such as the batches merged so far."""
        return self._state()["notes"]

    def read(
        self,
        partitions: Collection[str] | None = None,
        or_empty: StructType | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes.

        If the table was never written, return an empty DataFrame with the ``or_empty`` schema,
        or raise ``MissingInputError`` if none is given.
        """
        commit = self._commits.latest()
        if commit is None and or_empty is None:
            raise MissingInputError(f"The table {self.path} has not been written")
        schema = StructType.fromJson(commit["schema"]) if commit else or_empty
        paths = [
            f"{self.path}/{folder}"
            for name, folders in (commit or _EMPTY_STATE)["folders"].items()
            if partitions is None or name in partitions
            for folder in folders
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def partition_label(self) -> Column:
        """Return the partition value expression, using an empty string for nulls and unpartitioned tables."""
        return (
            lit("") if self._partition is None else coalesce(self._partition, lit(""))
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition value, coalescing small partitions and splitting large ones."""
        return self._labelled(df, grouped=True).drop(_PARTITION_COLUMN)

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(
            df.groupBy(self.partition_label().alias(_PARTITION_COLUMN))
            .count()
            .collect()
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite all rows and commit metadata, and return the new snapshot."""
        self._commit(df.schema, self._write(df), notes, fresh=True)
        return self.read()

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their names.

        Partitions listed in ``emptied`` are cleared even if they receive no new rows.
        """
        new_folders = self._write(df)
        self._commit(df.schema, new_folders, notes, dropped={*new_folders, *emptied})
        return sorted(new_folders)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        self._commit(df.schema, self._write(df), notes)

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        self.replace(self.grouped(self.read()), self.notes())

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier or interrupted writes. Call only while no job is writing."""
        active_folders = [
            folder
            for folders in self._state()["folders"].values()
            for folder in folders
        ]
        active_write_ids = {folder.split("/")[1] for folder in active_folders}
        superseded = []
        for write_dir in self._storage.matches(f"{self.path}/data/*"):
            has_active_data = write_dir.rpartition("/")[2] in active_write_ids
            candidates = (
                self._storage.matches(f"{write_dir}/{_PARTITION_COLUMN}=*")
                if has_active_data
                else [write_dir]
            )
            superseded += [
                path for path in candidates if not path.endswith(tuple(active_folders))
            ]
        return superseded

    def _state(self) -> Mapping[str, Any]:
        return self._commits.latest() or _EMPTY_STATE

    def _labelled(self, df: DataFrame, grouped: bool) -> DataFrame:
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self.partition_label())
        return (
            with_partition_df.hint("rebalance", _PARTITION_COLUMN)
            if grouped
            else with_partition_df
        )

    def _write(self, df: DataFrame) -> PartitionFolders:
        folder = f"data/{uuid.uuid4().hex}"
        output_dir = f"{self.path}/{folder}"
        if self._partition is None:
            df.write.parquet(output_dir)
            return {"": [folder]}
        self._labelled(df, self._rebalance).write.parquet(
            output_dir, partitionBy=_PARTITION_COLUMN
        )
        dir_names = [
            path.rpartition("/")[2]
            for path in self._storage.matches(f"{output_dir}/{_PARTITION_COLUMN}=*")
        ]
        return {
            decode_partition_value(name): [f"{folder}/{name}"] for name in dir_names
        }

    def _commit(
        self,
        schema: StructType,
        new_folders: PartitionFolders,
        notes: CommitMetadata | None,
        dropped: Collection[str] = (),
        fresh: bool = False,
    ) -> None:
        with self._commit_lock:
            latest_commit = self._commits.latest()
            base = _EMPTY_STATE if fresh or latest_commit is None else latest_commit
            folders = {
                name: paths
                for name, paths in base["folders"].items()
                if name not in dropped
            }
            for name, paths in new_folders.items():
                folders[name] = folders.get(name, []) + paths
            if "schema" in base:
                schema = _merge_schemas(StructType.fromJson(base["schema"]), schema)
            commit = {
                "schema": schema.jsonValue(),
                "folders": folders,
                "notes": {**base["notes"], **(notes or {})},
            }
            self._commits.add(commit, after=latest_commit)
