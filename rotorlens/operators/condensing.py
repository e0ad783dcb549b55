"""Resampling and windowed aggregation of irregular readings onto regular time grids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_millis,
    try_divide,
    unix_millis,
)

from rotorlens.functions.aggregates import most_frequent
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.times import MINUTE, window_start
from rotorlens.operators.readings import (
    MAX_HOLD_MS,
    deduplicate_and_partition_with_event_time,
    build_timeline,
)
from rotorlens.schemas import ACTIVE_POWER, TEMPERATURE, VIBRATION, WIND_SPEED

MAIN_SIGNALS = ("status", WIND_SPEED, ACTIVE_POWER, VIBRATION, TEMPERATURE)


def resample(
    readings: DataFrame, step_ms: int = 10_000, max_age_ms: int = MAX_HOLD_MS
) -> DataFrame:
    """Forward-fill each turbine's readings onto a regular time grid while they are less than `max_age_ms` old."""
    start_ms = unix_millis("event_time")
    first_tick_ms = start_ms + pmod(-start_ms, lit(step_ms))
    last_valid_ms = least(unix_millis("next_time"), start_ms + max_age_ms) - 1
    intervals = (
        build_timeline(readings, *MAIN_SIGNALS)
        .with_next(next_time="event_time")
        .rows.where(first_tick_ms <= last_valid_ms)
    )
    resampled = intervals.withColumn(
        "tick", explode(sequence(first_tick_ms, last_valid_ms, lit(step_ms)))
    )
    return resampled.select(
        "turbine_id",
        timestamp_millis("tick").alias("grid_time"),
        "reading_id",
        *MAIN_SIGNALS,
    )


def compute_window_statistics(
    readings: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return summary statistics of the main signals and the most frequent status per turbine and event-time window."""
    window = window_start("event_time", window_seconds).alias("window_start")
    samples = deduplicate_and_partition_with_event_time(
        "turbine_id", readings.where(all_not_null("turbine_id")), window, *MAIN_SIGNALS
    )
    mean_inputs = {
        "wind": col(WIND_SPEED),
        "power": col(ACTIVE_POWER),
        "squared_vibration": col(VIBRATION) * col(VIBRATION),
    }
    per_status = samples.agg(
        count("*").alias("count"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in mean_inputs.items()),
        *(count(value).alias(f"{name}_count") for name, value in mean_inputs.items()),
        F.max(WIND_SPEED).alias("wind_max"),
        F.min(ACTIVE_POWER).alias("power_min"),
        F.max(ACTIVE_POWER).alias("power_max"),
        F.max(TEMPERATURE).alias("temperature_max"),
        by=["window_start", "status"],
    )

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

    return per_status.agg(
        F.sum("count").alias("readings"),
        mean("wind").alias("wind_mean"),
        F.max("wind_max").alias("wind_max"),
        mean("power").alias("power_mean"),
        F.min("power_min").alias("power_min"),
        F.max("power_max").alias("power_max"),
        sqrt(mean("squared_vibration")).alias("vibration_rms"),
        F.max("temperature_max").alias("temperature_max"),
        most_frequent("status", "count").alias("main_status"),
        by=["window_start"],
    ).rows
