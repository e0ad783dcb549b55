"""Folder operations on the cluster's shared file system, which must support atomic folder renames."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def create(self) -> "Folder":
        """Create the folder if it does not exist, preserving any existing contents."""
        if not self.exists():
            self._files.mkdirs(self._path)
        return self

    def move_to(self, target: "Folder") -> None:
        """Atomically rename the folder. The target must not exist."""
        target.parent.create()
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted integer partition values of entries named `prefix=N`."""
        return sorted(
            int(name.partition("=")[2])
            for name in self.names()
            if name.startswith(f"{prefix}=")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as Parquet, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and atomically rename it to this folder if the block succeeds."""
        staging_folder = OwnedFolder(self.parent / f"_draft-{uuid.uuid4().hex}")
        try:
            yield staging_folder
            staging_folder.move_to(self)
        finally:
            staging_folder.remove()

    def write_once(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically write the DataFrame unless the folder already exists, and return the stored table."""
        if not self.exists():
            with self.draft() as staging_folder:
                df.write.partitionBy(*partition_by).parquet(staging_folder.path)
        return self.read(df.schema)


class OwnedFolder(Folder):
    """A folder to be created by this run. It must not exist yet, so a run can only delete its own folders."""

    def __init__(self, folder: Folder):
        super().__init__(folder.spark, folder.path)
        if self.exists():
            raise FileExistsError(f"{self.path} was not made by this run")

    def remove(self) -> None:
        self._files.delete(self._path, True)
