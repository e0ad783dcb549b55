"""Deliver messages from an unordered source to a streaming job in arrival order.

Table files and topic partitions are read in arbitrary order, and a watermark would drop rows from those that lag. A job
that needs ordering therefore runs in two stages. An ingest query reads all new data in bounded micro-batches, decodes
and filters it, and stages the projected rows in one directory per span (arrival-time interval), without a shuffle. The
spans are then released to the job's main query, earliest first. Every step is a rename within the job's checkpoint
directory, so a crash at any point loses no data.
"""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorlens.functions.times import MICROS_PER_SECOND, add_seconds
from rotorlens.scale.sizing import TARGET_TASK_BYTES, get_shuffle_parallelism
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.streaming.job import Job, RunningJob, await_caught_up, start_query

ONE_SPAN_PER_BATCH = 0

# Sentinel values of the job clock, in epoch microseconds: before the first message and after the end of input.
_DAWN, _END_OF_TIME = -(2**55), 2**57


class ArrivalOrderedStream:
    """Applies `transform` to a job's messages and exposes them as `rows`, in micro-batches ordered by `arrived_at`.

    A micro-batch contains whole spans: at least one, and otherwise at most `task_bytes` of staged files for each of
    `tasks` tasks (the cluster's parallelism by default). Jobs that drop late readings pass `ONE_SPAN_PER_BATCH`, so
    that the rows they drop do not depend on data size or core count.

    With a `watermark` delay, `rows` has a watermark on `arrived_at` that every message advances, even if filtered out.
    In processing-time mode, the end of a run advances it by another `window_seconds`, which emits the open windows.
    With `ends_with_mark`, the end of input is signaled by a marker row that has only an `arrived_at`, later than any
    other. With `flushes`, a marker row follows each ingest run's spans in a separate micro-batch, in which closed
    windows are written.

    The job clock is monotonic. A message read after the clock has passed its arrival time has `arrived_at` clamped
    to the clock, so it is neither dropped nor added to a window that has already been emitted.
    """

    def __init__(
        self,
        job: Job,
        transform: Callable[[DataFrame], DataFrame],
        watermark: str | None = None,
        window_seconds: int = 0,
        tasks: int | None = None,
        ends_with_mark: bool = False,
        flushes: bool = False,
        task_bytes: int = TARGET_TASK_BYTES,
    ):
        self._job = job
        self._select = transform
        self._window_seconds = window_seconds
        self._has_watermark = bool(watermark)
        self._ends_with_mark = ends_with_mark
        self._flushes = flushes
        self._batch_bytes = (
            get_shuffle_parallelism(job.spark) if tasks is None else tasks
        ) * task_bytes
        self._folder = job.progress_folder / "in_order"
        self._staged, self._released = (
            self._folder / "staged",
            (self._folder / "released").create(),
        )
        self._own_staged: dict[str, OwnedFolder] = {}
        self._own_released: OwnedFolder | None = None
        self._messages = job.messages()

        transformed = transform(self._messages)
        reader = job.spark.readStream.schema(
            transformed.withColumn("is_mark", lit(True)).schema
        )
        # Spark tolerates a directory being deleted during file listing only if the glob matches that directory itself.
        rows = reader.option("recursiveFileLookup", True).parquet(
            f"{self._released.path}/*/*"
        )
        if watermark:
            # Drop marker rows with a generator. Catalyst would push a filter, here or downstream, below the watermark.
            data_rows = when(
                col("is_mark").isNull(),
                array(struct(*transformed.drop("arrived_at").columns)),
            )
            rows = rows.withWatermark("arrived_at", watermark).select(
                "arrived_at", inline(data_rows)
            )
        self.rows = rows.select(*transformed.columns)

    def launch(
        self,
        writer: DataStreamWriter,
        read_output: Callable[[], DataFrame],
        settings: Mapping[str, str] | None = None,
    ) -> RunningJob:
        """Start a writer whose stream derives from `rows`, and feed it from a background thread."""
        running_job = self._job.launch(
            writer,
            read_output,
            settings,
            every="200 milliseconds" if self._job.every else "0 seconds",
        )
        executor = ThreadPoolExecutor(1)
        feed_future = executor.submit(self._feed, running_job.query)
        executor.shutdown(wait=False)
        return replace(running_job, feeding=feed_future)

    def append(
        self, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> RunningJob:
        """Start appending `df`, a stream derived from `rows`, to a Parquet table at the job's sink."""
        return self.launch(*self._job.table_writer(df), settings)

    def _feed(self, query: StreamingQuery) -> None:
        job = self._job
        try:
            while True:
                input_ended = job.input_has_ended()
                self._take_in(query)
                if query.isActive:
                    self._advance_clock(input_ended)
                    self._release(query)
                if not job.every or query.awaitTermination(self._pause_seconds()):
                    return
        finally:
            query.stop()

    def _pause_seconds(self) -> float:
        trigger = (
            self._job.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                self._job.every
            )
        )
        return max(trigger.intervalMs(), 1) / 1_000

    def _clock(self) -> int:
        return max(self._folder.numbers("clock"), default=_DAWN)

    def _take_in(self, query: StreamingQuery) -> None:
        clock = self._clock()

        def stage_batch(batch: DataFrame, batch_id: int) -> None:
            if clock == _END_OF_TIME and not batch.isEmpty():
                raise ValueError(
                    f"more messages came after the end of the input of the job at {self._job.progress}"
                )
            clamped = batch.withColumn(
                "arrived_at", greatest("arrived_at", timestamp_micros(lit(clock)))
            )
            self._stage(f"batch={batch_id}", clamped, self._select)

        writer = self._messages.writeStream.foreachBatch(stage_batch)
        ingest_query = start_query(
            self._job.spark, writer, (self._folder / "intake").path, None, {}
        )
        while not ingest_query.awaitTermination(1):
            if not query.isActive:
                ingest_query.stop()

    def _stage(
        self,
        name: str,
        messages: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write the transformed rows partitioned by span, and record the latest arrival time across all messages.

        Does nothing if `name` is already staged.
        """
        if (self._staged / name).exists():
            return
        self._own_staged[name], observation = (
            OwnedFolder(self._staged / name),
            Observation(),
        )
        rows = transform(
            messages.observe(
                observation, F.max(unix_micros("arrived_at")).alias("newest")
            )
        )
        span = floor(unix_seconds("arrived_at") / self._job.span_seconds)
        with self._own_staged[name].draft() as temp_dir:
            rows.withColumn("span", span).write.partitionBy("span").parquet(
                temp_dir.path
            )
            if (latest_arrival := observation.get.get("newest")) is not None:
                (temp_dir / f"newest={latest_arrival}").create()

    def _advance_clock(self, input_ended: bool) -> None:
        job, clock = self._job, self._clock()
        arrivals = [
            arrival
            for name in self._staged.names()
            for arrival in (self._staged / name).numbers("newest")
        ]
        new_clock = _END_OF_TIME if input_ended else max([clock, *arrivals])
        if job.real_clock and new_clock < _END_OF_TIME:
            if job.every:
                new_clock = max(new_clock, time.time_ns() // 1_000)
            elif arrivals:
                # A previous run may have left the clock ahead of wall time. Wait so quick reruns don't accumulate drift.
                time.sleep(
                    min(
                        max(new_clock / MICROS_PER_SECOND - time.time(), 0),
                        self._window_seconds,
                    )
                )
                new_clock += self._window_seconds * MICROS_PER_SECOND
        marker = job.spark.range(1, numPartitions=1).select(
            timestamp_micros(lit(new_clock)).alias("arrived_at"),
            lit(True).alias("is_mark"),
        )
        if self._flushes and any(self._micro_batches()):
            flush_time = add_seconds("arrived_at", job.span_seconds)
            self._stage(
                f"flush={uuid.uuid4().hex}",
                marker,
                lambda df: df.withColumn("arrived_at", flush_time),
            )
        if new_clock > clock:
            if self._has_watermark or (input_ended and self._ends_with_mark):
                self._stage(f"mark={new_clock}", marker, lambda df: df)
            (self._folder / f"clock={clock}").create().move_to(
                self._folder / f"clock={new_clock}"
            )

    def _micro_batches(self) -> Iterator[list[Folder]]:
        dirs_by_span = defaultdict(list)
        for name in self._staged.names():
            for span in (self._staged / name).numbers("span"):
                dirs_by_span[span].append(self._staged / f"{name}/span={span}")
        batch, batch_bytes = [], 0
        for span in sorted(dirs_by_span):
            span_bytes = sum(span_dir.size() for span_dir in dirs_by_span[span])
            if batch and batch_bytes + span_bytes > self._batch_bytes:
                yield batch
                batch, batch_bytes = [], 0
            batch = batch + dirs_by_span[span]
            batch_bytes = batch_bytes + span_bytes
        if batch:
            yield batch

    def _release(self, query: StreamingQuery) -> None:
        """Release the staged rows to the query. Files staged by this run are deleted once the query is past them."""
        pending_dir = self._folder / "next"
        await_caught_up(query)
        for batch in list(self._micro_batches()) or [[]]:
            is_owned = not pending_dir.exists() and all(
                span_dir.parent.name in self._own_staged for span_dir in batch
            )
            for span_dir in batch:
                span_dir.move_to(pending_dir / uuid.uuid4().hex)
            if not pending_dir.exists():
                break
            released_dir = OwnedFolder(self._released / uuid.uuid4().hex)
            pending_dir.move_to(released_dir)
            await_caught_up(query)
            if not query.isActive:
                return
            if self._own_released:
                self._own_released.remove()
            self._own_released = released_dir if is_owned else None
        while self._own_staged:
            self._own_staged.popitem()[1].remove()
