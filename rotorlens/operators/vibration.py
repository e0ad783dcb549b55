"""Vibration analysis against each turbine's history: baselines, smoothing and trends."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    percentile_approx,
    regr_slope,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
)

from rotorlens.functions.measurements import TOLERANCE, all_not_null
from rotorlens.functions.rules import is_in_service, is_running
from rotorlens.functions.times import (
    HOUR,
    MINUTE,
    is_clock_skew_acceptable,
    window_start,
)
from rotorlens.operators.readings import (
    deduplicate_and_partition,
    build_timeline,
    filter_running,
    with_event_time,
)
from rotorlens.scale.by_key import ByKey, repartition_by_key
from rotorlens.scale.quantiles import compute_medians, value_counts, with_median
from rotorlens.scale.series import Series
from rotorlens.schemas import VIBRATION

BASELINE_READINGS = 30
BASELINE_DEVIATIONS = 3.0
MIN_TREND_POINTS = 6

_CLIPPED_BASELINE_SCHEMA = "turbine_id string, readings long, kept long, rounds int, baseline_mean double, baseline_limit double"


def exceeds_baseline() -> Column:
    """Check whether vibration exceeds `baseline_limit` by more than `TOLERANCE`."""
    return col(VIBRATION) - col("baseline_limit") > TOLERANCE


def filter_above_rolling_baseline(
    series: Series,
    length: int = BASELINE_READINGS,
    num_stddevs: float = BASELINE_DEVIATIONS,
) -> DataFrame:
    """Keep rows with vibration over `num_stddevs` standard deviations above the mean of the previous `length` rows."""
    with_baseline = series.trailing(
        length,
        history=count(VIBRATION),
        baseline_mean=avg(VIBRATION),
        spread=stddev_samp(VIBRATION),
    ).rows
    with_baseline = with_baseline.withColumn(
        "baseline_limit", col("baseline_mean") + num_stddevs * col("spread")
    )
    return with_baseline.where((col("history") == length) & exceeds_baseline()).drop(
        "history", "spread"
    )


def detect_baseline_anomalies(
    readings: DataFrame,
    length: int = BASELINE_READINGS,
    num_stddevs: float = BASELINE_DEVIATIONS,
) -> DataFrame:
    """Find readings whose vibration exceeds the turbine's rolling baseline limit, excluding maintenance readings."""
    series = build_timeline(
        readings.where(all_not_null(VIBRATION) & is_in_service()), VIBRATION
    )
    anomalies = filter_above_rolling_baseline(series, length, num_stddevs)
    return anomalies.select(
        "reading_id",
        "turbine_id",
        "event_time",
        VIBRATION,
        "baseline_mean",
        "baseline_limit",
    )


def smoothed(readings: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each reading with the exponential moving average of its turbine's vibration."""
    with_ema = (
        build_timeline(readings.where(all_not_null(VIBRATION)), VIBRATION)
        .smoothed(VIBRATION, alpha, "smoothed")
        .rows
    )
    return with_ema.select(
        "reading_id", "turbine_id", "event_time", VIBRATION, "smoothed"
    )


def compute_historical_baselines(
    readings: DataFrame, num_mads: float = 6.0, min_readings: int = BASELINE_READINGS
) -> DataFrame:
    """Compute each turbine's median vibration while running and a limit `num_mads` median absolute deviations above."""
    counts_with_median = with_median(_count_running_vibration_values(readings))
    abs_deviation = F.abs(col("value") - col("median")).alias("value")
    deviation_counts = counts_with_median.agg(
        F.sum("count").alias("count"),
        F.max("median").alias("centre"),
        by=[abs_deviation],
    )
    mads = compute_medians(
        deviation_counts, F.max("centre").alias("baseline_median")
    ).where(col("size") >= min_readings)
    limit = col("baseline_median") + num_mads * col("median")
    return mads.select("turbine_id", "baseline_median", limit.alias("baseline_limit"))


def compute_clipped_baselines(
    readings: DataFrame,
    num_stddevs: float = BASELINE_DEVIATIONS,
    min_readings: int = BASELINE_READINGS,
) -> DataFrame:
    """Compute each turbine's healthy vibration baseline by iterative sigma clipping until no outliers remain.

    Readings are pre-aggregated to value counts, so the data per turbine is bounded by sensor range and resolution
    regardless of reporting rate. Clipping is then vectorized across all turbines in an Arrow batch.
    """

    def sigma_clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turbine_idx = batch["counts"].value_parent_indices().to_numpy()
            values, weights = (
                field.to_numpy() for field in batch["counts"].flatten().flatten()
            )
            total_counts = np.bincount(turbine_idx, weights)
            iterations = np.zeros(len(batch), np.int32)
            while True:
                inlier_counts = np.bincount(turbine_idx, weights)
                mean = np.bincount(turbine_idx, weights * values) / inlier_counts
                residuals = values - mean[turbine_idx]
                max_deviation = num_stddevs * np.sqrt(
                    np.bincount(turbine_idx, weights * residuals**2)
                    / np.maximum(inlier_counts - 1, 1)
                )
                is_outlier = np.abs(residuals) > max_deviation[turbine_idx] + TOLERANCE
                if not is_outlier.any():
                    break
                iterations[turbine_idx[is_outlier]] += 1
                turbine_idx = turbine_idx[~is_outlier]
                values = values[~is_outlier]
                weights = weights[~is_outlier]
            results = [
                batch["turbine_id"],
                np.int64(total_counts),
                np.int64(inlier_counts),
                iterations,
                mean,
                mean + max_deviation,
            ]
            yield pa.record_batch(
                results,
                [column.split()[0] for column in _CLIPPED_BASELINE_SCHEMA.split(",")],
            )

    counts = sort_array(collect_list(struct("value", "count"))).alias("counts")
    baselines = (
        _count_running_vibration_values(readings)
        .agg(counts)
        .rows.mapInArrow(sigma_clip, _CLIPPED_BASELINE_SCHEMA)
    )
    return baselines.where(col("readings") >= min_readings)


def compute_window_medians(
    readings: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute the `median` vibration while running, per turbine and event-time window."""
    valid_readings = with_event_time(filter_running(readings, VIBRATION)).where(
        is_clock_skew_acceptable()
    )
    window = window_start("event_time", window_seconds).alias("window_start")
    windowed = valid_readings.select("turbine_id", window, "reading_id", VIBRATION)
    return compute_medians(
        value_counts(
            repartition_by_key(
                windowed, ["turbine_id", "window_start"], drop_copies=True
            ),
            col(VIBRATION),
        )
    )


def fit_trend_lines(
    window_medians: DataFrame, min_points: int = MIN_TREND_POINTS
) -> DataFrame:
    """Fit a least-squares line per turbine to the output of `compute_window_medians`.

    The result includes the slope in mm/s per hour and the latest fitted value.
    """
    hours = unix_seconds("window_start") / HOUR
    point_count = count("*")
    slope = regr_slope("median", hours)
    residual_variance = greatest(
        var_pop("median") - slope * slope * var_pop(hours), lit(0.0)
    )
    trends = window_medians.groupBy("turbine_id").agg(
        point_count.alias("points"),
        slope.alias("slope_per_hour"),
        sqrt(try_divide(residual_variance, (point_count - 2) * var_pop(hours))).alias(
            "slope_error"
        ),
        F.max("window_start").alias("latest_at"),
        (avg("median") + slope * (F.max(hours) - avg(hours))).alias("latest_level"),
    )
    return trends.where(col("points") >= min_points)


def estimate_farm_quantiles(readings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each farm's vibration percentiles while running, with a rank error of at most 1 / `accuracy`.

    Readings are not deduplicated.
    """
    estimates = percentile_approx(VIBRATION, [0.5, 0.95, 0.99], accuracy)
    percentiles = (
        estimates[index].alias(name) for index, name in enumerate(("p50", "p95", "p99"))
    )
    running_readings = readings.where(is_running() & all_not_null(VIBRATION))
    return running_readings.groupBy("farm_id").agg(
        count("*").alias("readings"), *percentiles
    )


def _count_running_vibration_values(readings: DataFrame) -> ByKey:
    return value_counts(
        deduplicate_and_partition(
            "turbine_id", filter_running(readings, VIBRATION), VIBRATION
        ),
        col(VIBRATION),
    )
