"""Parquet tables with crash-safe updates, so that an interrupted job can be rerun."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rotorlens.sources.folders import Folder, OwnedFolder


class PartitionedTable:
    """A plain partitioned Parquet table that supports partition overwrites by one writer at a time.

    Spark's built-in overwrite deletes a partition before moving the new files in, so a crash in between can lose data
    permanently. This class stages complete partitions under `_pending` and then renames them into place; `recover`
    completes an interrupted commit. Data from earlier runs is never deleted: it is archived under `_replaced`.
    """

    def __init__(self, folder: Folder, schema: StructType, partition_col: str):
        self.folder = folder
        self.schema = schema
        self.partition = partition_col
        self._pending = folder / "_pending"
        self._written: dict[str, OwnedFolder] = {}

    def read(self) -> DataFrame:
        return self.folder.read(self.schema)

    def names_touched_by(self, changes_df: DataFrame) -> set[str]:
        """Return the folder names of the partitions in `changes_df`, whether or not they exist yet."""
        partition_values = (
            changes_df.select(changes_df[self.partition].cast("string"))
            .distinct()
            .collect()
        )
        return {f"{self.partition}={value}" for (value,) in partition_values}

    def partitions_touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing partitions affected by `changes_df`, without listing or opening any other partition."""
        self.recover()
        affected_partitions = self.names_touched_by(changes_df).intersection(
            self.folder.names()
        )
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.create().path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{name}" for name in sorted(affected_partitions))
        )

    def replace(
        self, df: DataFrame, even_if_empty: Iterable = ()
    ) -> "PartitionedTable":
        """Overwrite only the partitions whose values appear in `df` or `even_if_empty`."""
        self.recover()
        commit_folder = OwnedFolder(
            self._pending / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        with commit_folder.draft() as staging_folder:
            df.write.partitionBy(self.partition).parquet(staging_folder.path)
            for value in even_if_empty:
                (staging_folder / f"{self.partition}={value}").create()
        for name in commit_folder.names():
            self._make_room(commit_folder, name)
            self._written[name] = OwnedFolder(self.folder / name)
            (commit_folder / name).move_to(self._written[name])
        commit_folder.remove()
        return self

    def recover(self) -> None:
        """Complete any interrupted partition overwrites."""
        for commit_folder in (self._pending / name for name in self._pending.names()):
            for name in commit_folder.names():
                self._make_room(commit_folder, name)
                (commit_folder / name).move_to(self.folder / name)

    def _make_room(self, commit_folder: Folder, name: str) -> None:
        if name in self._written:
            self._written.pop(name).remove()
        elif (self.folder / name).exists():
            (self.folder / name).move_to(
                self.folder / f"_replaced/{commit_folder.name}/{name}"
            )


class SnapshotTable:
    """A table stored as one full snapshot per micro-batch, in `batch=N` folders.

    Replays are idempotent: a replayed batch reads the same previous snapshot and skips the write if its own already
    exists. Snapshots written by this run are deleted once they are two batches old.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema
        self._written: dict[int, OwnedFolder] = {}

    def latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._snapshot(max(self.folder.numbers("batch"), default=0)).read(
            self.schema
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read the snapshot of the batch preceding `batch_id`."""
        if max(self.folder.numbers("batch"), default=-1) not in (
            batch_id - 1,
            batch_id,
        ):
            raise ValueError(
                f"{self.folder.path} does not belong to a job that has reached batch {batch_id}"
            )
        return self._snapshot(batch_id - 1).read(self.schema)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for `batch_id` unless it already exists."""
        if not self._snapshot(batch_id).exists():
            self._written[batch_id] = OwnedFolder(self._snapshot(batch_id))
            self._written[batch_id].write_once(df)
        if batch_id - 2 in self._written:
            self._written.pop(batch_id - 2).remove()

    def _snapshot(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"
