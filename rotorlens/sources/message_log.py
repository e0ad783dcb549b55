"""A Parquet-backed message log that jobs can stream from in the same way as a Kafka topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rotorlens.scale.sizing import get_shuffle_parallelism
from rotorlens.schemas import INTEGER, SIGNAL_MESSAGES, columns
from rotorlens.sources.folders import Folder

EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

_STORAGE_SCHEMA = StructType(SIGNAL_MESSAGES.fields + columns(INTEGER, "segment"))


class MessageLog:
    """Messages stored in a folder of log segments or in a plain table, with no ordering guarantee.

    A micro-batch reads up to `files_per_batch` files, by default one per shuffle task. `options` are passed to the
    stream reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.files_per_batch = files_per_batch or get_shuffle_parallelism(spark)
        self.options = dict(options or {})

    def append(self, messages_df: DataFrame, close: bool = False) -> "MessageLog":
        """Atomically append messages as a new segment, then close the log if `close` is set."""
        self.require_open()
        (self.folder / f"segment={self._next_segment()}").write_once(
            messages_df.select(*SIGNAL_MESSAGES.names)
        )
        return self.close() if close else self

    def close(self) -> "MessageLog":
        """Mark the end of the log so that consuming jobs emit their final windows."""
        (self.folder / "_closed").create()
        return self

    def is_closed(self) -> bool:
        return (self.folder / "_closed").exists()

    def require_open(self) -> None:
        if self.is_closed():
            raise ValueError(f"{self.folder.path} is closed and takes no more messages")

    def messages(self) -> DataFrame:
        """Read all messages currently in the log as a batch."""
        return self.folder.read(_STORAGE_SCHEMA).select(*SIGNAL_MESSAGES.names)

    def stream(self, progress: str, start: str = EARLIEST) -> DataFrame:
        """Stream messages for the consumer whose checkpoint location is `progress`.

        `start` only applies to the first run: a consumer that started at `latest` does not skip ahead on restart.
        """
        if start not in START_POSITIONS:
            raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
        checkpoint_folder = Folder(self.spark, progress)
        if not checkpoint_folder.numbers("first_segment"):
            (
                checkpoint_folder
                / f"first_segment={self._next_segment() if start == LATEST else 0}"
            ).create()
        first_segment = checkpoint_folder.numbers("first_segment")[0]
        reader = self.spark.readStream.schema(_STORAGE_SCHEMA).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        messages_df = reader.options(**self.options).parquet(self._stream_path())
        if first_segment:
            messages_df = messages_df.where(col("segment") >= first_segment)
        return messages_df.drop("segment")

    def _stream_path(self) -> str:
        """Return the path to stream, as a glob for a single file because the file source requires a folder or glob."""
        path = self.folder.path
        return f"{path[:-1]}[{path[-1]}]" if self.folder.is_file() else path

    def _next_segment(self) -> int:
        segments = self.folder.numbers("segment")
        if not segments and self.folder.names():
            raise ValueError(
                f"{self.folder.path} is a plain table, which has no end to append to or start from"
            )
        return max(segments, default=-1) + 1
