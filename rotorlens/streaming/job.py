"""Source, sink and checkpoint configuration for streaming jobs, and helpers to start and await them."""

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorlens.functions.times import MINUTE
from rotorlens.session import session_settings
from rotorlens.sources.folders import Folder
from rotorlens.sources.locations import Source, is_folder, open_source
from rotorlens.sources.message_log import EARLIEST

SPAN_SECONDS = 10 * MINUTE

# A query copies the session's settings on startup, so only one may start at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """Handle to a started job. `read` returns its output so far; `feeding` is the task that feeds its query, if any."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeding: Future | None = None

    def has_ended(self, timeout_seconds: float) -> bool:
        """Wait up to `timeout_seconds` and return whether the job has terminated. Raises its error if it failed."""
        terminated = self.query.awaitTermination(timeout_seconds)
        if terminated and self.feeding:
            self.feeding.result()
        return terminated

    def finish(self) -> DataFrame:
        """Block until the job terminates, and return its output."""
        await_all([self])
        return self.read()


@dataclass(frozen=True)
class Job:
    """The source, sink, checkpoint location (`progress`) and trigger of one streaming job.

    With a trigger interval `every`, such as "10 seconds", the job runs until it is stopped. Otherwise it processes
    the available messages and terminates. With `end_of_input`, or once its log is closed, it emits the remaining open
    windows, and fails if more messages arrive afterwards. The job clock follows each message's arrival time, which
    makes replays deterministic, or processing time if `real_clock` is set.

    A job that needs ordered input reads it in spans of `span_seconds` on that clock; see `ArrivalOrderedStream`.
    Each state partition adds overhead to every micro-batch, and the partition count is fixed on the first run.
    `state_partitions` sets it independently of the session's shuffle partition count.

    `options`, such as a broker's group id, TLS or authentication settings, are passed to the source and to feed sinks.
    """

    spark: SparkSession
    source: str | Source
    sink: str
    progress: str
    start: str = EARLIEST
    every: str | None = None
    real_clock: bool = False
    state_partitions: int | None = None
    end_of_input: bool = False
    span_seconds: int = SPAN_SECONDS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def named(self, name: str) -> "Job":
        """Return a copy of this job with `name` appended to its sink and checkpoint paths."""
        return replace(
            self, sink=f"{self.sink}/{name}", progress=f"{self.progress}/{name}"
        )

    def messages(self) -> DataFrame:
        """Return the source's messages as an unordered stream, with the job clock as `arrived_at`."""
        messages = open_source(self.spark, self.source, self.options).stream(
            self.progress, self.start
        )
        return (
            messages.withColumn("arrived_at", current_timestamp())
            if self.real_clock
            else messages
        )

    def input_has_ended(self) -> bool:
        return self.end_of_input or open_source(self.spark, self.source).is_closed()

    def launch(
        self,
        writer: DataStreamWriter,
        read_output: Callable[[], DataFrame],
        settings: Mapping[str, str] | None = None,
        every: str | None = None,
    ) -> RunningJob:
        """Start the writer with session settings scoped to this job. `every` overrides the trigger interval."""
        if is_folder(self.sink):
            self._claim_sink()
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        query = start_query(
            self.spark,
            writer,
            self.progress,
            every or self.every,
            {**shuffle_settings, **(settings or {})},
        )
        return RunningJob(query, read_output)

    def table_writer(
        self, df: DataFrame
    ) -> tuple[DataStreamWriter, Callable[[], DataFrame]]:
        """Return a writer that appends the stream to a Parquet table at the sink, and a function to read that table."""
        writer = df.writeStream.format("parquet").option("path", self.sink)
        return writer, lambda: self.sink_folder.read(df.schema.toDDL())

    def append(self, df: DataFrame) -> RunningJob:
        """Start appending the stream's rows to a Parquet table at the sink."""
        return self.launch(*self.table_writer(df))

    @property
    def sink_folder(self) -> Folder:
        return Folder(self.spark, self.sink)

    @property
    def progress_folder(self) -> Folder:
        return Folder(self.spark, self.progress)

    def _claim_sink(self) -> None:
        """Register this job as the sink's owner, or raise if another job owns it.

        A sink detects replayed micro-batches by batch id, so it would silently skip another job's first batches.
        """
        identity_dir = self.progress_folder / "identity"
        owner_dir = self.sink_folder / "_owner"
        if not identity_dir.names():
            (identity_dir / uuid.uuid4().hex).create()
        if not owner_dir.names():
            (owner_dir / identity_dir.names()[0]).create()
        if owner_dir.names() != identity_dir.names():
            raise ValueError(
                f"{self.sink} does not belong to a job with its progress in {self.progress}"
            )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
    settings: Mapping[str, str],
) -> StreamingQuery:
    """Start a query with a processing-time trigger if `every` is set, or an available-now trigger otherwise."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _query_start_lock, session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available input and written any windows that input closes.

    Waits twice because the first wait may be satisfied by a source poll that started before this call.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def await_all(jobs: Iterable[RunningJob]) -> None:
    """Block until all jobs terminate. If one fails, or the wait is interrupted, the others are stopped."""
    running = list(jobs)
    try:
        while running:
            running = [job for job in running if not job.has_ended(1)]
    finally:
        for job in running:
            job.query.stop()
