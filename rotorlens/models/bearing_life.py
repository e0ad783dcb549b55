"""Estimate each worn bearing's remaining useful life by extrapolating its vibration trend to the critical threshold.

This is a degradation model: a bearing reaches end of life when its median vibration at full load, rather than a
transient spike, would be graded critical. Load raises vibration more than a few hours of wear do, so every reading is
first normalized to full load. Readings should be validated against the sensor ranges upstream; that is not done here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    percentile_approx,
    regr_slope,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from rotorlens.functions.power_curve import nominal_load
from rotorlens.functions.rules import AlertRule, SeverityRule
from rotorlens.functions.times import HOUR
from rotorlens.operators.readings import deduplicate_readings, filter_running
from rotorlens.operators.vibration import (
    MIN_TREND_POINTS,
    fit_trend_lines,
    compute_window_medians,
)
from rotorlens.schemas import VIBRATION, WIND_SPEED

BEARING_WORK = "bearing"

# A slope is significant if it is this many standard errors above zero. The same margin gives the pessimistic estimate.
_STANDARD_ERRORS = 2.0

HORIZON_HOURS = 10 * 365 * 24


def load_normalized_vibration(readings: DataFrame) -> DataFrame:
    """Return the `median` vibration per turbine and ten-minute window, normalized to full load.

    The load effect is the regression slope of fleet-wide median vibration on load, using load bins of width 0.1.
    """
    running = filter_running(readings, VIBRATION, WIND_SPEED)
    load = nominal_load(col(WIND_SPEED))
    load_bins = deduplicate_readings(running, VIBRATION, load.alias("load")).groupBy(
        floor(col("load") * 10)
    )
    bin_medians = load_bins.agg(
        percentile_approx(VIBRATION, 0.5, 500).alias("level"), avg("load").alias("load")
    )
    load_effect = bin_medians.agg(regr_slope("level", "load")).first()[0] or 0.0
    return compute_window_medians(
        running.withColumn(VIBRATION, col(VIBRATION) + load_effect * (1 - load))
    )


def estimate_remaining_life(
    readings: DataFrame,
    fleet: DataFrame,
    maintenance_periods: DataFrame,
    failure_threshold: float = SeverityRule.critical_vibration,
    wear_threshold: float = AlertRule.raised_vibration,
    min_points: int = MIN_TREND_POINTS,
    horizon_hours: float = HORIZON_HOURS,
) -> DataFrame:
    """Estimate remaining life for each turbine with a bearing flagged as worn, or with elevated and rising vibration.

    Only readings since the last completed bearing service are used. `remaining_hours` and the pessimistic
    `earliest_hours` are measured from `latest_at`, the turbine's last ten-minute window. `advice` is `too_little_data`
    if no trend can be fitted, `monitor` if the trend is not significantly rising, `beyond_horizon` (with no predicted
    date) if the estimate exceeds `horizon_hours`, `covered` if a bearing service is scheduled before the earliest
    failure, and `schedule` otherwise.
    """
    services = _get_bearing_service_times(
        maintenance_periods, now=readings.agg(F.max("arrived_at")).scalar()
    )
    levels = load_normalized_vibration(readings).join(services, "turbine_id", "left")
    is_since_service = col("last_service_at").isNull() | (
        col("window_start") >= col("last_service_at")
    )
    trends = fit_trend_lines(levels.where(is_since_service), min_points)
    turbines = fleet.join(trends, "turbine_id", "left").join(
        services, "turbine_id", "left"
    )

    level = col("latest_level")
    slope = col("slope_per_hour")
    margin = _STANDARD_ERRORS * col("slope_error")
    is_rising = slope > margin

    def hours_to_failure(rate: Column) -> Column:
        return when(level >= failure_threshold, 0.0).when(
            is_rising, try_divide(failure_threshold - level, rate)
        )

    def to_failure_time(hours: Column) -> Column:
        return when(
            hours <= horizon_hours,
            timestamp_seconds(unix_seconds("latest_at") + floor(hours * HOUR)),
        )

    expected_hours = hours_to_failure(slope)
    earliest_hours = hours_to_failure(slope + margin)
    advice = (
        when(level.isNull(), "too_little_data")
        .when(expected_hours.isNull(), "monitor")
        .when(expected_hours > horizon_hours, "beyond_horizon")
        .when(col("next_service_at") <= to_failure_time(earliest_hours), "covered")
        .otherwise("schedule")
    )
    is_worn = col("bearing_degradation") | (
        (level > wear_threshold) & expected_hours.isNotNull()
    )
    return turbines.where(is_worn).select(
        "turbine_id",
        "farm_id",
        "bearing_degradation",
        "latest_at",
        "latest_level",
        "slope_per_hour",
        expected_hours.alias("remaining_hours"),
        earliest_hours.alias("earliest_hours"),
        to_failure_time(expected_hours).alias("predicted_failure_at"),
        "last_service_at",
        "next_service_at",
        advice.alias("advice"),
    )


def _get_bearing_service_times(periods: DataFrame, now: Column) -> DataFrame:
    """Return, per turbine, the end of the last completed bearing service and the start of the first unfinished one."""
    start = col("starts_at")
    end = col("ends_at")
    is_done = col("is_done")
    services = periods.where(
        (col("work_type") == BEARING_WORK) & coalesce(start < end, start.isNotNull())
    )
    services = services.withColumn("is_done", coalesce(end <= now, lit(False)))
    return services.groupBy("turbine_id").agg(
        F.max(when(is_done, end)).alias("last_service_at"),
        F.min(when(~is_done, start)).alias("next_service_at"),
    )
