"""Size estimates for query planning: broadcast eligibility, task counts and hot key detection."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from rotorlens.session import session_settings

# Keys with at most this many rows are never split, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.rotorlens.hotKey.minRows"
_MIN_HOT_ROWS = 50_000

# The hot key threshold is divided by this to get the target number of rows per split.
_SPLITS_PER_TASK_SHARE = 4

TARGET_TASK_BYTES = 128 * 2**20

# Target number of rows for a task to sort or cache. Compressed size is a poor estimate of memory usage.
TASK_ROWS_SETTING = "spark.rotorlens.task.rows"
_DEFAULT_TASK_ROWS = 250_000

# Spark reports a very large estimate when the size is unknown.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_tasks_by_size(df: DataFrame) -> int:
    """Estimate the number of tasks or files needed: one per core, or more if each would exceed 128 MiB."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= _UNKNOWN_SIZE_THRESHOLD_BYTES:
        return get_shuffle_parallelism(df.sparkSession)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size_bytes / TARGET_TASK_BYTES),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_tasks_by_row_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count, in full waves, that fits `row_count` rows in memory, or None if one per core suffices."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * get_rows_per_task(spark)))
    return num_waves * num_cores if num_waves > 1 else None


def use_small_input_splits(df: DataFrame) -> AbstractContextManager:
    """Return a context in which a table written by `materialize` is read in splits small enough to cache."""
    num_tasks = estimate_tasks_by_row_count(df.sparkSession, df.count())
    return session_settings(
        df.sparkSession,
        {"spark.sql.files.minPartitionNum": str(num_tasks)} if num_tasks else {},
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never considered hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to split, identified by their hash (`fingerprint`). A collision only causes an unnecessary split."""

    fingerprint: Column
    pieces: dict[int, int]
    rows_per_piece: int
    hot_rows: int
    other_rows: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        return self.fingerprint.isin(*self.pieces)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more than half the average number of rows per task, in one pass over the key columns.

    There can be at most two such keys per task, so the result scales with cluster size rather than data size. Up to
    that limit, keys with more rows than `get_rows_per_task` are also hot. If the input is too small to contain a hot
    key, its row count is reported as zero.
    """
    max_hot_keys = 2 * get_shuffle_parallelism(df.sparkSession)
    min_hot_rows = get_min_hot_rows(df.sparkSession)
    key_hash = xxhash64(*keys)
    counts_df = (
        df.select(key_hash.alias("key"))
        .rollup("key")
        .count()
        .where(col("count") > min_hot_rows)
    )
    top_counts = dict(counts_df.orderBy(desc("count"), "key").take(max_hot_keys + 1))
    total_rows = top_counts.pop(None, 0)
    hot_threshold = max(
        min(total_rows // max_hot_keys, get_rows_per_task(df.sparkSession)),
        min_hot_rows,
    )
    rows_per_split = max(hot_threshold // _SPLITS_PER_TASK_SHARE, 1)
    splits_by_key = {
        key: count // rows_per_split + 1
        for key, count in top_counts.items()
        if count > hot_threshold
    }
    hot_rows = sum(top_counts[key] for key in splits_by_key)
    return HotKeys(
        key_hash, splits_by_key, rows_per_split, hot_rows, total_rows - hot_rows
    )
