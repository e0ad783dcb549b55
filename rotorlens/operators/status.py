"""Turbine status history: transitions, episodes, availability and reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from rotorlens.functions.aggregates import sum_if
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.times import utc_date
from rotorlens.operators.readings import build_timeline, with_hold_duration
from rotorlens.scale.series import Series, count_if
from rotorlens.schemas import FAULT, IDLE, RUNNING, STATUSES


def transitions(readings: DataFrame) -> DataFrame:
    """Return the readings whose status differs from the turbine's previous status."""
    status_changes = _build_status_history(readings).rows.where(
        col("status") != col("from_status")
    )
    return status_changes.select(
        "reading_id",
        "turbine_id",
        col("event_time").alias("changed_at"),
        "from_status",
        col("status").alias("to_status"),
    )


def build_episodes(readings: DataFrame) -> DataFrame:
    """Group each turbine's consecutive readings with the same status into numbered episodes.

    An episode ends when the next one starts, so the last has a null `ended_at`.
    """
    history = _build_status_history(readings).with_next(next_time="event_time")
    numbered = history.so_far(episode_number=count_if(_is_episode_start()))
    has_ended = count("next_time") == count("*")
    return numbered.rows.groupBy("turbine_id", "episode_number", "status").agg(
        F.min("event_time").alias("started_at"),
        when(has_ended, F.max("next_time")).alias("ended_at"),
        count("*").alias("readings"),
    )


def availability(readings: DataFrame) -> DataFrame:
    """Compute each turbine's daily milliseconds per status and share of known-status time spent running or idle."""
    intervals = with_hold_duration(build_timeline(readings, "status")).rows
    return intervals.groupBy(
        "turbine_id", utc_date("event_time").alias("event_date")
    ).agg(
        *(_sum_time_in_statuses(status).alias(f"{status}_ms") for status in STATUSES),
        (F.sum("held_ms") - _sum_time_in_statuses(*STATUSES)).alias("other_ms"),
        try_divide(
            _sum_time_in_statuses(RUNNING, IDLE), _sum_time_in_statuses(*STATUSES)
        ).alias("availability"),
    )


def compute_reliability(readings: DataFrame) -> DataFrame:
    """Compute each turbine's fault count, mean running time between faults and mean time to recovery, in seconds."""
    fault_count = F.count_if((col("status") == FAULT) & _is_episode_start())
    return (
        with_hold_duration(_build_status_history(readings))
        .rows.groupBy("turbine_id")
        .agg(
            fault_count.alias("faults"),
            try_divide(_sum_time_in_statuses(RUNNING) / 1_000, fault_count).alias(
                "mtbf_seconds"
            ),
            try_divide(_sum_time_in_statuses(FAULT) / 1_000, fault_count).alias(
                "mttr_seconds"
            ),
        )
    )


def _build_status_history(readings: DataFrame) -> Series:
    return build_timeline(
        readings.where(all_not_null("status")), "status"
    ).with_previous(from_status="status")


def _is_episode_start() -> Column:
    return ~col("status").eqNullSafe(col("from_status"))


def _sum_time_in_statuses(*statuses: str) -> Column:
    return sum_if(col("status").isin(*statuses), "held_ms")
