"""Forecasts when each in-service bearing will fail, trained on the condition check history of all bearings.

Each bearing-week is a training example: the bearing's condition up to that week, labeled with its remaining life. Many
lifetimes are right-censored, so the model is a Weibull survival regression, which treats them as lower bounds. Features
cover the latest week and earlier lookback windows, to distinguish sustained wear from transient spikes.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    floor,
    last,
    least,
    lit,
    log1p,
    max_by,
    percentile_approx,
    regr_slope,
    struct,
    try_divide,
    unix_seconds,
    when,
    zip_with,
)

from rotorlens.functions.measurements import clamp
from rotorlens.functions.times import DAY, MICROS_PER_SECOND, micros_between
from rotorlens.models.bearing_survival import FAILURE
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.sizing import use_small_input_splits
from rotorlens.schemas import BEARING_MEASUREMENTS, VIBRATION
from rotorlens.sources.scratch import materialize

HORIZON_DAYS = 120
NOTICE_DAYS = 30
MIN_FAILURES = 20

# Averaging windows for each measurement, newest first, as week offsets from the example's week.
_LOOKBACK_WINDOWS = {
    "latest": (0, 0),
    "recent": (-3, -1),
    "earlier": (-8, -4),
    "usual": (Window.unboundedPreceding, -9),
}

# Knots of the piecewise linear vibration features, in mm/s above the fleet median.
_VIBRATION_KNOTS = (-0.5, 0.5, 1.0, 2.0, 3.5, 6.0, 12.0)

_HALF_LOAD = 0.5
_MIN_LIFE_DAYS = 0.5


def build_weekly_features(
    checks: DataFrame, bearings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `features`, `days_left` and the event indicator `failed` per bearing and week with checks before `as_of`.

    No data after `as_of` is used. Checks are deduplicated, and dropped if they have no timestamp, an unknown bearing or
    a week outside its service life. They are aggregated by week first, so no bearing becomes a hot key.
    """
    cutoff, load = lit(as_of), col("load_share")
    observation_end = least("removed_at", cutoff)
    deduplicated = checks.where(col("checked_at") < cutoff).drop("check_id").distinct()
    weekly_checks = deduplicated.groupBy(
        "bearing_id", floor(unix_seconds("checked_at") / (7 * DAY)).alias("week")
    ).agg(
        F.max("checked_at").alias("checked_at"),
        avg(when(load.between(0, 1), load)).alias("load"),
        *(avg(name).alias(name) for name in BEARING_MEASUREMENTS),
    )
    in_service = weekly_checks.join(bearings, "bearing_id").where(
        col("checked_at").between(col("installed_at"), observation_end)
    )
    return _with_lookback_means(
        _normalize_to_fleet_median(materialize(in_service))
    ).select(
        "bearing_id",
        "checked_at",
        array(*_build_features()).alias("features"),
        _days_between("checked_at", observation_end).alias("days_left"),
        ((col("removed_at") <= cutoff) & (col("removal_reason") == FAILURE))
        .eqNullSafe(True)
        .alias("failed"),
    )


@dataclass(frozen=True)
class LifeModel:
    """Weibull model of remaining life in days after a check, with a log scale that is linear in the features."""

    intercept: float
    weights: list[float]
    shape: float

    @classmethod
    def fit(
        cls, weekly_features: DataFrame, horizon_days: float = HORIZON_DAYS
    ) -> "LifeModel":
        """Fit the model, censoring lifetimes at the horizon because condition is not predictive beyond it."""
        days_left = col("days_left")
        examples = weekly_features.select(
            array_to_vector("features").alias("features"),
            clamp(days_left, _MIN_LIFE_DAYS, float(horizon_days)).alias("label"),
            (col("failed") & (days_left <= horizon_days))
            .cast("double")
            .alias("censor"),
        )
        with use_small_input_splits(weekly_features):
            model = AFTSurvivalRegression().fit(examples)
        return cls(
            model.intercept, model.coefficients.toArray().tolist(), 1 / model.scale
        )

    def chance_within(self, days: float, days_survived: Column) -> Column:
        """Return the probability of failure in the next `days`, conditional on `days_survived` since the check."""
        return -expm1(
            self._hazard_until(days_survived) - self._hazard_until(days_survived + days)
        )

    def days_until(self, probability: float, days_survived: Column) -> Column:
        """Return the `probability` quantile of remaining life in days, conditional on `days_survived`."""
        return (
            self._scale()
            * (self._hazard_until(days_survived) - math.log1p(-probability))
            ** (1 / self.shape)
            - days_survived
        )

    def _hazard_until(self, days: Column) -> Column:
        return try_divide(days, self._scale()) ** self.shape

    def _scale(self) -> Column:
        terms = zip_with(
            "features", lit(self.weights), lambda feature, weight: feature * weight
        )
        return exp(aggregate(terms, lit(self.intercept), lambda acc, term: acc + term))


def forecast_failures(
    checks: DataFrame,
    bearings: DataFrame,
    as_of: datetime,
    notice_days: float = NOTICE_DAYS,
    horizon_days: float = HORIZON_DAYS,
    min_failures: int = MIN_FAILURES,
) -> DataFrame:
    """Return a point-in-time forecast for each bearing in service at `as_of`. Pass an earlier date to backtest.

    `failure_chance` is the probability of failure within `notice_days`. `remaining_days` and `earliest_days` are the
    median and 10th percentile of remaining life from `as_of`; each is null beyond `horizon_days`. All three are null
    for a bearing with no checks, and for all bearings if fewer than `min_failures` checked bearings have failed.
    """
    cutoff = lit(as_of)
    weekly_features = materialize(build_weekly_features(checks, bearings, as_of))
    latest_features = weekly_features.groupBy("bearing_id").agg(
        F.max("checked_at").alias("last_checked_at"),
        max_by("features", "checked_at").alias("features"),
    )
    probability = median_days = p10_days = lit(None).cast("double")
    if weekly_features.where("failed").select("bearing_id").distinct().count() >= max(
        min_failures, 1
    ):
        model = LifeModel.fit(weekly_features, horizon_days)
        days_survived = _days_between("last_checked_at", cutoff)
        probability = model.chance_within(notice_days, days_survived)
        median_days = model.days_until(0.5, days_survived)
        p10_days = model.days_until(0.1, days_survived)
    in_service = bearings.where(
        (col("installed_at") <= cutoff)
        & ~(col("removed_at") <= cutoff).eqNullSafe(True)
    )
    return in_service.join(latest_features, "bearing_id", "left").select(
        "bearing_id",
        "turbine_id",
        "bearing_position",
        "last_checked_at",
        probability.alias("failure_chance"),
        when(median_days <= horizon_days, median_days).alias("remaining_days"),
        when(p10_days <= horizon_days, p10_days).alias("earliest_days"),
    )


def _normalize_to_fleet_median(weekly_checks: DataFrame) -> DataFrame:
    """Adjust each measurement to half load, then subtract the weekly fleet median to remove seasonality."""
    slopes = (
        weekly_checks.agg(
            *(regr_slope(name, "load").alias(name) for name in BEARING_MEASUREMENTS)
        )
        .first()
        .asDict()
    )
    load_delta = coalesce(col("load") - _HALF_LOAD, lit(0.0))
    adjusted = weekly_checks.withColumns(
        {
            name: col(name) - (slope or 0.0) * load_delta
            for name, slope in slopes.items()
        }
    )
    medians = struct(
        *(percentile_approx(name, 0.5).alias(name) for name in BEARING_MEASUREMENTS)
    )
    with_medians = lookup_join(
        adjusted,
        materialize(adjusted.groupBy("week").agg(medians.alias("fleet"))),
        ["week"],
    )
    return with_medians.withColumns(
        {name: col(name) - col("fleet")[name] for name in BEARING_MEASUREMENTS}
    )


def _with_lookback_means(weekly_checks: DataFrame) -> DataFrame:
    """Add each measurement's mean per lookback window. Empty windows fall back to the next newer window's mean."""
    bearing_window = Window.partitionBy("bearing_id").orderBy("week")
    means = {}
    for name in BEARING_MEASUREMENTS:
        mean = coalesce(last(name, ignorenulls=True).over(bearing_window), lit(0.0))
        for lookback, bounds in _LOOKBACK_WINDOWS.items():
            mean = means[f"{lookback}_{name}"] = coalesce(
                avg(name).over(bearing_window.rangeBetween(*bounds)), mean
            )
    return weekly_checks.withColumns(means)


def _build_features() -> list[Column]:
    features = [log1p(_days_between("installed_at", "checked_at"))]
    for name, lookback in product(BEARING_MEASUREMENTS, _LOOKBACK_WINDOWS):
        mean = col(f"{lookback}_{name}")
        features += (
            [clamp(mean, *bounds) for bounds in pairwise(_VIBRATION_KNOTS)]
            if name == VIBRATION
            else [mean]
        )
    return features


def _days_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / (DAY * MICROS_PER_SECOND)
