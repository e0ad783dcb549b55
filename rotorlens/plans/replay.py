"""Streaming jobs that replay a dataset's stored message log from start to end."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from rotorlens.scale.sizing import get_shuffle_parallelism, estimate_tasks_by_size
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.sources.message_log import EARLIEST, MessageLog
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.job import Job


def create_job(tables: Tables, log: MessageLog, start: str = EARLIEST) -> Job:
    """Create a job that streams the log to a new sink, with the state partition count sized to the dataset."""
    job_dir = new_scratch_path(tables.spark, "job")
    num_partitions = min(
        estimate_tasks_by_size(tables.messages), get_shuffle_parallelism(tables.spark)
    )
    return Job(
        tables.spark,
        log,
        f"{job_dir}/sink",
        f"{job_dir}/progress",
        start,
        state_partitions=num_partitions,
    )


@contextmanager
def temporary_log(tables: Tables) -> Iterator[MessageLog]:
    """Yield an empty log and delete it on exit. The output of jobs that read it is preserved."""
    folder = OwnedFolder(Folder(tables.spark, new_scratch_path(tables.spark, "log")))
    try:
        yield MessageLog(tables.spark, folder.path)
    finally:
        folder.remove()


def create_full_log_job(tables: Tables) -> Job:
    """Create a job that streams directly from the `signal_messages` files, treating them as bounded input."""
    return replace(
        create_job(tables, MessageLog(tables.spark, tables.path("signal_messages"))),
        end_of_input=True,
    )


def split_at_arrival_midpoint(messages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into those at or before the midpoint of the arrival time range and those after it."""
    min_us, max_us = messages_df.agg(
        unix_micros(F.min("arrived_at")), unix_micros(F.max("arrived_at"))
    ).first()
    is_first_half = col("arrived_at") <= timestamp_micros(
        lit(((min_us or 0) + (max_us or 0)) // 2)
    )
    return messages_df.where(is_first_half), messages_df.where(~is_first_half)
