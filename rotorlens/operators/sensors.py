"""Sensor and connectivity checks: missing, implausible and stuck values, and reporting gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
)

from rotorlens.functions.measurements import (
    SensorRanges,
    is_finite,
    null_if_implausible,
    all_not_null,
)
from rotorlens.functions.times import millis_between
from rotorlens.operators.readings import (
    MAX_HOLD_MS,
    deduplicate_and_partition,
    build_timeline,
)
from rotorlens.scale.series import highest
from rotorlens.schemas import (
    MEASUREMENTS,
    OIL_PRESSURE,
    TEMPERATURE,
    VIBRATION,
    WIND_SPEED,
)

HEALTH_SENSORS = (WIND_SPEED, VIBRATION, TEMPERATURE, OIL_PRESSURE)


def profile_data_quality(archive: DataFrame, ranges: SensorRanges) -> DataFrame:
    """Profile the raw archive per farm and measurement: invalid counts by reason, and statistics of valid values."""
    profiles = []
    for name in MEASUREMENTS:
        valid_value = null_if_implausible(name, ranges)
        finite_count = count_if(is_finite(col(name)))
        profiles.append(
            struct(
                lit(name).alias("measurement"),
                (count("*") - count(name)).alias("missing"),
                (count(name) - finite_count).alias("non_finite"),
                (finite_count - count(valid_value)).alias("out_of_range"),
                count(valid_value).alias("usable"),
                F.min(valid_value).alias("lowest"),
                F.max(valid_value).alias("highest"),
                avg(valid_value).alias("average"),
            )
        )
    per_farm = (
        deduplicate_and_partition("farm_id", archive, *MEASUREMENTS)
        .agg(array(*profiles).alias("profiles"))
        .rows
    )
    return per_farm.select("farm_id", inline("profiles"))


def find_reporting_gaps(
    readings: DataFrame, threshold_ms: int = MAX_HOLD_MS
) -> DataFrame:
    """Find gaps longer than `threshold_ms` between a turbine's consecutive readings."""
    pairs = (
        build_timeline(readings)
        .with_previous(gap_start="event_time")
        .rows.withColumnRenamed("event_time", "gap_end")
    )
    gaps = pairs.select(
        "turbine_id",
        "gap_start",
        "gap_end",
        millis_between("gap_start", "gap_end").alias("gap_ms"),
    )
    return gaps.where(col("gap_ms") > threshold_ms)


def detect_flatlines(
    readings: DataFrame,
    measurements: Sequence[str] = HEALTH_SENSORS,
    min_readings: int = 10,
) -> DataFrame:
    """Find runs of at least `min_readings` identical values from a sensor, ignoring nulls.

    A single ordered scan over all sensors tags each reading with the start of its run. Repeated values are then
    counted without another sort and, unless the turbine is a hot key, without another shuffle.
    """
    series = build_timeline(readings, *measurements)
    series = series.before(
        **{f"last_{name}": highest(_sample_struct(name)) for name in measurements}
    )
    series = series.with_columns(
        **{f"last_{name}": col(f"last_{name}.value") for name in measurements}
    )
    run_starts = {
        f"first_{name}": highest(when(~_is_repeat(name), _sample_struct(name)))
        for name in measurements
    }
    per_sensor = inline(array(*map(_repeat_struct, measurements)))
    repeats = series.so_far(**run_starts).map(
        lambda df: df.select("turbine_id", "event_time", per_sensor)
    )
    runs = repeats.where(all_not_null("measurement")).agg(
        F.max("event_time").alias("ended_at"),
        (count("*") + 1).alias("readings"),
        first("first.value").alias("stuck_value"),
        by=[
            "measurement",
            col("first.reading_id").alias("first_reading_id"),
            col("first.event_time").alias("started_at"),
        ],
    )
    return runs.rows.where(col("readings") >= min_readings).select(
        "measurement",
        "first_reading_id",
        "turbine_id",
        "started_at",
        "ended_at",
        "readings",
        "stuck_value",
    )


def _sample_struct(name: str) -> Column:
    return when(
        col(name).isNotNull(),
        struct("event_time", "reading_id", col(name).alias("value")),
    )


def _is_repeat(name: str) -> Column:
    return coalesce(col(name) == col(f"last_{name}"), lit(False))


def _repeat_struct(name: str) -> Column:
    return when(
        _is_repeat(name),
        struct(lit(name).alias("measurement"), col(f"first_{name}").alias("first")),
    )
