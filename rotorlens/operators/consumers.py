"""Consumer group offsets and lag in the message log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    floor,
    greatest,
    inline,
    last,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rotorlens.functions.times import MINUTE
from rotorlens.operators.decoding import try_decode
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.series import Series, lowest, total
from rotorlens.schemas import (
    CONSUMER_COMMITS,
    LOG_POSITION_COLUMNS,
    READING,
    select_fields,
)
from rotorlens.sources.scratch import checkpointed, materialize

_UNKNOWN = "?"
_OFFSETS_PER_BLOCK = 1_024


def positions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the `end_offset` and the latest commit, if any, per consumer group and log partition."""
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )
    partitions = end_offsets.agg(
        collect_list(struct("partition_id", "end_offset"))
    ).scalar()
    subscriptions = (
        commits.select("group_id").distinct().withColumn("partitions", partitions)
    )
    latest_commits = commits.groupBy("group_id", "partition_id").agg(
        F.max(struct("committed_at", "commit_id", "next_offset")).alias("latest")
    )
    joined = subscriptions.select("group_id", inline("partitions")).join(
        latest_commits, ["group_id", "partition_id"], "left"
    )
    return materialize(
        joined.select("group_id", "partition_id", "end_offset", "latest.*")
    )


def compute_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the count and earliest arrival of messages at or after the committed offset, per group and partition."""
    start_offsets = positions.withColumn("mark", _first_unread_offset())
    with_counts = start_offsets.join(
        _count_messages_from_offsets(messages, start_offsets), ["partition_id", "mark"]
    )
    return with_counts.select(
        "group_id",
        "partition_id",
        "next_offset",
        "end_offset",
        "unread",
        "oldest_unread_at",
    )


def compute_lag_history(
    messages: DataFrame, commits: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Return the consumer lag per group and partition at the end of every time window in the log.

    `unread` counts the messages from the group's `next_offset`, or from the start if it has none, up to the
    partition's `end_offset` at that time. Offset gaps and expired offsets are not counted. Empty windows are included.
    """

    def window_index(time_column: str) -> Column:
        return floor(unix_seconds(time_column) / window_seconds).alias("window")

    keys = ["group_id", "partition_id"]
    end_offsets = messages.groupBy("partition_id", window_index("arrived_at")).agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )
    end_offsets = materialize(end_offsets)
    first_window, last_window = (
        end_offsets.agg(agg_func("window")).scalar() for agg_func in (F.min, F.max)
    )
    window_commits = commits.withColumn(
        "window", greatest(window_index("committed_at"), first_window)
    ).groupBy(*keys, "window")
    window_commits = window_commits.agg(
        max_by("next_offset", struct("committed_at", "commit_id")).alias("next_offset")
    )
    grid = positions(messages, commits).select(
        *keys, first_window.alias("first"), last_window.alias("last")
    )
    grid = grid.select(*keys, explode(sequence("first", "last")).alias("window"))
    sparse_offsets = grid.join(end_offsets, ["partition_id", "window"], "left").join(
        window_commits, [*keys, "window"], "left"
    )
    window_spec = Window.partitionBy(*keys).orderBy("window")
    next_offset = last("next_offset", ignorenulls=True).over(window_spec)
    end_offset = F.max("end_offset").over(window_spec)
    filled_offsets = materialize(
        sparse_offsets.withColumns(
            {"next_offset": next_offset, "end_offset": end_offset}
        )
    )

    bounds = stack(
        lit(2),
        _first_unread_offset(),
        lit(1),
        greatest("end_offset", _first_unread_offset()),
        lit(-1),
    )
    with_bounds = filled_offsets.select("*", bounds.alias("mark", "sign"))
    with_counts = lookup_join(
        with_bounds,
        materialize(_count_messages_from_offsets(messages, with_bounds)),
        ["partition_id", "mark"],
    )
    start_time = timestamp_seconds(col("window") * window_seconds).alias("window_start")
    unread = F.sum(col("sign") * col("unread")).alias("unread")
    return with_counts.groupBy(*keys, start_time, "end_offset", "next_offset").agg(
        unread
    )


def _first_unread_offset() -> Column:
    return coalesce("next_offset", lit(-(2**63)))


def _count_messages_from_offsets(
    messages: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Return `unread` and `oldest_unread_at` for the messages at or after each start offset (`mark`), per partition.

    Each message is counted once, regardless of the number of start offsets: counts are per block of offsets, or per
    offset in blocks that contain a start offset. A reverse cumulative sum over the partition then gives the totals.
    """

    def block_start(offset_column: str) -> Column:
        return col(offset_column).bitwiseAND(-_OFFSETS_PER_BLOCK).alias("block")

    start_offsets = start_offsets.select(
        "partition_id", col("mark").alias("offset"), lit(False).alias("is_count")
    ).distinct()
    split_blocks = materialize(
        start_offsets.select(
            "partition_id", block_start("offset"), lit(True).alias("is_cut")
        ).distinct()
    )
    with_blocks = lookup_join(
        messages.select("*", block_start("log_offset")),
        split_blocks,
        ["partition_id", "block"],
        "left",
    )
    offset = (
        when(col("is_cut"), col("log_offset")).otherwise(col("block")).alias("offset")
    )
    counts = with_blocks.groupBy("partition_id", offset).agg(
        count("*").alias("count"),
        F.min("arrived_at").alias("oldest"),
        lit(True).alias("is_count"),
    )
    combined = checkpointed(counts.unionByName(start_offsets, allowMissingColumns=True))
    series = Series.of(combined, ["partition_id"], ["offset", "is_count"])
    totals = series.from_here_on(
        unread=total("count"), oldest_unread_at=lowest("oldest")
    ).rows.where("NOT is_count")
    totals = totals.fillna(0, "unread").withColumnRenamed("offset", "mark")
    return totals.select("partition_id", "mark", "unread", "oldest_unread_at")


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that move a group's offset backwards in a partition, with the distance as `offsets_back`."""
    history = Series.of(
        commits, ["group_id", "partition_id"], ["committed_at", "commit_id"]
    )
    offset_changes = history.with_previous(previous_offset="next_offset").rows
    offset_changes = offset_changes.withColumn(
        "offsets_back", col("previous_offset") - col("next_offset")
    )
    return offset_changes.where(col("offsets_back") > 0)


def summarize_unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the turbine and status of each unread message, per consumer group.

    A group reads a partition from the start if its committed offset is missing or beyond the end offset. Each
    message is decoded once, regardless of how many groups consume it.
    """
    parsed, unknown = col("parsed"), lit(_UNKNOWN)
    summaries = try_decode(
        messages, select_fields(READING, "turbine_id", "status")
    ).select(
        *LOG_POSITION_COLUMNS,
        parsed,
        when(parsed, coalesce("turbine_id", "message_key", unknown)).alias("turbine"),
        when(parsed, coalesce("status", unknown)).alias("status"),
    )
    offset = col("log_offset")
    next_offset = col("next_offset")
    end_offset = col("end_offset")
    is_unread = (
        next_offset.isNull() | (next_offset > end_offset) | (offset >= next_offset)
    ) & (offset < end_offset)
    with_positions = lookup_join(summaries, positions, ["partition_id"])
    return with_positions.where(is_unread).select(
        "group_id", *LOG_POSITION_COLUMNS, "parsed", "turbine", "status"
    )


def build_end_offset_commits(positions: DataFrame) -> DataFrame:
    """Build commits that move every group to each partition's end offset, superseding the previous commits."""
    return positions.withColumns(
        {
            "commit_id": coalesce(col("commit_id") + 1, lit(0)),
            "next_offset": col("end_offset"),
            "committed_at": greatest("committed_at", current_timestamp()),
        }
    ).select(*CONSUMER_COMMITS.names)
