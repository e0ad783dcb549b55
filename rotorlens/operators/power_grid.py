"""Power, wind and grid-frequency statistics per farm and time window, for batch and streaming DataFrames.

Statistics are stored as mergeable partial aggregates and rounded only in `statistics`.

`turbine_count` and `running_count` count readings, and `total_power_kw` sums samples, so all three scale with the
reporting rate. Use `streaming.windows.start_network_power` for actual power output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from rotorlens.functions.exact import ExactSum
from rotorlens.functions.rules import is_running
from rotorlens.schemas import FREQUENCY, ACTIVE_POWER, WIND_SPEED

WINDOW_SECONDS = 30
SLIDING_WINDOW_SECONDS = 120
INPUT_COLUMNS = (
    "farm_id",
    "timestamp_text",
    ACTIVE_POWER,
    WIND_SPEED,
    FREQUENCY,
    "status",
)

_POWER, _WIND, _FREQUENCY = _SUMS = (
    ExactSum(ACTIVE_POWER),
    ExactSum(WIND_SPEED),
    ExactSum(FREQUENCY),
)
_MIN_MAX_AGGREGATES = {
    "wind_max": (F.max, WIND_SPEED),
    "frequency_min": (F.min, FREQUENCY),
    "frequency_max": (F.max, FREQUENCY),
}


def time_window(
    time_column: Column | str, seconds: int, slide_seconds: int | None = None
) -> Column:
    """Assign a timestamp to epoch-aligned windows: one if tumbling, several if sliding."""
    return window(
        time_column, f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
    )


def compute_window_totals(
    readings: DataFrame,
    time_column: str,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Compute mergeable partial aggregates per `farm_id` and `window` of `time_column`, including duplicates."""
    return readings.groupBy(
        "farm_id", time_window(time_column, seconds, slide_seconds)
    ).agg(
        count("*").alias("readings"),
        count_if(is_running()).alias("running"),
        *(part for exact_sum in _SUMS for part in exact_sum.parts()),
        *(
            agg_func(measurement).alias(name)
            for name, (agg_func, measurement) in _MIN_MAX_AGGREGATES.items()
        ),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates by farm and window."""
    agg_columns = [name for name in totals.columns if name not in ("farm_id", "window")]
    merge_exprs = (
        (_MIN_MAX_AGGREGATES[name][0] if name in _MIN_MAX_AGGREGATES else F.sum)(
            name
        ).alias(name)
        for name in agg_columns
    )
    return totals.groupBy("farm_id", "window").agg(*merge_exprs)


def statistics(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the power-grid feed's columns, rounded half away from zero, plus any `extra_columns` from `totals`."""
    return totals.select(
        "farm_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        _POWER.total(1).alias("total_power_kw"),
        _POWER.mean(1).alias("avg_power_kw"),
        _WIND.mean(2).alias("avg_wind_speed"),
        F.round("wind_max", 2).alias("max_wind_speed"),
        _FREQUENCY.mean(3).alias("avg_grid_freq_hz"),
        F.round("frequency_min", 3).alias("min_grid_freq_hz"),
        F.round("frequency_max", 3).alias("max_grid_freq_hz"),
        col("readings").alias("turbine_count"),
        col("running").alias("running_count"),
        *extra_columns,
    )


def compute_tumbling_statistics(
    readings: DataFrame, time_column: str = "event_time", seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute statistics per farm over tumbling windows of `time_column`."""
    return statistics(compute_window_totals(readings, time_column, seconds))


def compute_sliding_statistics(
    readings: DataFrame,
    time_column: str = "event_time",
    seconds: int = SLIDING_WINDOW_SECONDS,
    slide_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute statistics per farm over sliding windows.

    Batch input is pre-aggregated per slide where possible, so only those totals are expanded into windows. Streaming
    input expands each reading, because one that is too late for its earliest window must still count in later ones.
    """
    if readings.isStreaming or seconds % slide_seconds:
        return statistics(
            compute_window_totals(readings, time_column, seconds, slide_seconds)
        )
    slide_totals = (
        compute_window_totals(readings, time_column, slide_seconds)
        .withColumn("slide", col("window.start"))
        .drop("window")
    )
    return statistics(
        merge_totals(
            slide_totals.select("*", time_window("slide", seconds, slide_seconds)).drop(
                "slide"
            )
        )
    )
