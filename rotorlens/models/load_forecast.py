"""Forecasts a farm's load a few minutes ahead.

Gusts are transient, so load tends to revert to its recent and long-term means. A single ridge regression over all farms
estimates this mean reversion. The target is the change from the current load, so without history it forecasts no change.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, unix_seconds

from rotorlens.functions.times import MINUTE, add_seconds, window_start

HORIZON_MINUTES = 5

_LAG_MINUTES = (1, 4, 14)
_FEATURES = ("constant", "load", *(f"pull_{minutes}" for minutes in _LAG_MINUTES))

# Load is autocorrelated, so a small fleet has fewer independent examples than rows and needs strong regularization.
_RIDGE_PENALTY = 20.0


def aggregate_load_by_minute(loads: DataFrame) -> DataFrame:
    """Return the mean `load` per farm and minute of arrival time."""
    return loads.groupBy(
        "farm_id", window_start("arrived_at", MINUTE).alias("minute")
    ).agg(avg("load").alias("load"))


@dataclass(frozen=True)
class LoadForecast:
    """Fitted feature weights for a single forecast horizon."""

    weights: list[float]
    horizon_minutes: int

    @classmethod
    def fit(
        cls, load_by_minute: DataFrame, horizon_minutes: int = HORIZON_MINUTES
    ) -> "LoadForecast":
        """Fit on `aggregate_load_by_minute` output. Only the normal equation sums are collected to the driver."""
        terms = [*map(col, _FEATURES), col("later_load") - col("load")]
        products = (
            coalesce(F.sum(col(name) * term), lit(0.0))
            for name in _FEATURES
            for term in terms
        )
        sums = np.reshape(
            _build_labeled_examples(load_by_minute, horizon_minutes)
            .agg(*products)
            .first(),
            (len(_FEATURES), len(terms)),
        )
        weights = np.linalg.solve(
            sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), sums[:, -1]
        )
        return cls(weights.tolist(), horizon_minutes)

    def backtest(self, load_by_minute: DataFrame) -> DataFrame:
        """Return the actual load per farm and minute, with the load one horizon earlier and the forecast made then."""
        predicted_change = sum(
            weight * col(name)
            for weight, name in zip(self.weights, _FEATURES, strict=True)
        )
        forecast = col("load") + predicted_change
        return _build_labeled_examples(load_by_minute, self.horizon_minutes).select(
            "farm_id",
            add_seconds("minute", self.horizon_minutes * MINUTE).alias("minute_start"),
            col("later_load").alias("actual_load"),
            col("load").alias("earlier_load"),
            forecast.alias("forecast_load"),
        )


def _build_labeled_examples(
    load_by_minute: DataFrame, horizon_minutes: int
) -> DataFrame:
    """Return the rows that have a `later_load` label, with features built from current and earlier minutes only."""
    farm_window = Window.partitionBy("farm_id").orderBy("second")
    horizon_seconds = horizon_minutes * MINUTE
    reversion_features = {
        f"pull_{lag}": avg("load").over(farm_window.rangeBetween(-lag * MINUTE, 0))
        - col("load")
        for lag in _LAG_MINUTES
    }
    later_load = F.max("load").over(
        farm_window.rangeBetween(horizon_seconds, horizon_seconds)
    )
    examples = load_by_minute.withColumn("second", unix_seconds("minute"))
    examples = examples.withColumns(
        {"constant": lit(1.0), **reversion_features, "later_load": later_load}
    )
    return examples.where(col("later_load").isNotNull())
