"""Runs per-turbine stateful logic that depends on arrival order, without pinning a turbine to one task.

`applyInPandasWithState` would send all of a turbine's rows, unsorted, through a single Python worker, so a hot
key would bottleneck the whole job. Here each micro-batch is an ordinary DataFrame job over the new rows and a few
state rows per turbine, so it can use partial aggregation and split hot keys as the batch analyses of the archive do.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from rotorlens.sources.stored import SnapshotTable
from rotorlens.streaming.in_order import ArrivalOrderedStream
from rotorlens.streaming.job import Job, RunningJob


class Tracker(ABC):
    """Defines a job's output for each micro-batch and the state carried over to the next."""

    output_schema: str
    memory_schema: str

    # Optional cap on micro-batch size, in tasks' worth of rows, to keep it below the cluster's capacity.
    batch_tasks = None

    @abstractmethod
    def select(self, messages: DataFrame) -> DataFrame:
        """Select the message rows and columns that the job needs, including `arrived_at`."""

    @abstractmethod
    def report(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Compute the output for one micro-batch of selected rows."""

    @abstractmethod
    def remember(
        self, batch_df: DataFrame, state_df: DataFrame, output_df: DataFrame
    ) -> DataFrame:
        """Return the updated state after the micro-batch."""

    def summarize(self, output_df: DataFrame) -> DataFrame:
        """Compute the job's result from the output of all micro-batches."""
        return output_df


def start_tracking(job: Job, tracker: Tracker) -> RunningJob:
    """Append the tracker's output to the sink, one folder per micro-batch, and save state in the progress folder."""
    sink = job.sink_folder
    state_table = SnapshotTable(job.progress_folder / "memory", tracker.memory_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.before(batch_id)
        output_df = (sink / f"batch={batch_id}").write_once(
            tracker.report(batch_df, state_df)
        )
        state_table.save(tracker.remember(batch_df, state_df, output_df), batch_id)

    stream = ArrivalOrderedStream(job, tracker.select, tasks=tracker.batch_tasks)
    writer = stream.rows.writeStream.foreachBatch(process_batch)
    return stream.launch(
        writer,
        lambda: tracker.summarize(sink.read(tracker.output_schema).drop("batch")),
    )
