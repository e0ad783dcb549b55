"""Empirical power curve: each turbine's actual power output as a function of wind speed.

The fleet curve is the nominal curve plus the median deviation in each wind bin, and is scaled by each turbine's
median efficiency. Medians make the curve robust to stuck anemometers. Both corrections shrink towards zero where
data is sparse, so new turbines and rare wind speeds still get a prediction.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    percentile_approx,
    try_divide,
)

from rotorlens.functions.measurements import clamp
from rotorlens.functions.power_curve import nominal_load
from rotorlens.operators.fleet import get_archived_loads, join_by_turbine, with_load
from rotorlens.operators.readings import filter_running
from rotorlens.schemas import WIND_SPEED
from rotorlens.sources.scratch import checkpointed, materialize

_BIN_WIDTH = 0.5
_NUM_BINS = 80

# Weight of the zero-correction prior, as an equivalent number of readings.
_PRIOR_READINGS = 10

# Below this load, noise dominates the efficiency estimate.
_MIN_INFORMATIVE_LOAD = 0.1


@dataclass(frozen=True)
class LearnedPowerCurve:
    """The fleet's deviation from the nominal load by wind bin, and a table of each turbine's `efficiency`."""

    deviations: list[float]
    efficiencies: DataFrame

    @classmethod
    def fit(cls, readings: DataFrame, fleet: DataFrame) -> "LearnedPowerCurve":
        """Fit the curve in a single pass over the readings, aggregating to one row per turbine and wind bin.

        Turbines are weighted equally in the fleet median, regardless of reporting frequency.
        """
        samples = get_archived_loads(
            filter_running(readings, WIND_SPEED), fleet, WIND_SPEED
        )
        bin_stats = samples.agg(
            count("*").alias("readings"),
            avg(WIND_SPEED).alias(WIND_SPEED),
            _approx_median(col("load") - nominal_load(col(WIND_SPEED))).alias(
                "deviation"
            ),
            by=[_wind_bin().alias("bin")],
        )
        bin_stats = checkpointed(bin_stats.rows)
        deviation_by_bin = dict(
            bin_stats.groupBy("bin")
            .agg(_apply_shrinkage(_approx_median(col("deviation"))))
            .collect()
        )
        deviations = [deviation_by_bin.get(index, 0.0) for index in range(_NUM_BINS)]
        turbine_load = nominal_load(col(WIND_SPEED)) + col("deviation")
        fleet_load = _fleet_load(deviations)
        efficiency = 1 + _apply_shrinkage(
            _approx_median(try_divide(turbine_load, fleet_load) - 1)
        )
        informative_bins = bin_stats.where(fleet_load >= _MIN_INFORMATIVE_LOAD)
        return cls(
            deviations,
            materialize(
                informative_bins.groupBy("turbine_id").agg(
                    efficiency.alias("efficiency")
                )
            ),
        )

    def predict(self, readings: DataFrame, fleet: DataFrame) -> DataFrame:
        """Return the running readings that have wind speed, power and a rated turbine, with `predicted_kw` added."""
        with_efficiency = join_by_turbine(
            with_load(filter_running(readings, WIND_SPEED), fleet),
            self.efficiencies,
            "left",
        )
        load = _fleet_load(self.deviations) * coalesce("efficiency", lit(1.0))
        return with_efficiency.withColumn("predicted_kw", col("rated_power_kw") * load)


def _wind_bin() -> Column:
    return floor(clamp(col(WIND_SPEED) / _BIN_WIDTH, 0, _NUM_BINS - 1)).cast("int")


def _fleet_load(deviations: list[float]) -> Column:
    return nominal_load(col(WIND_SPEED)) + get(lit(deviations), _wind_bin())


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, 500)


def _apply_shrinkage(correction: Column) -> Column:
    return correction * F.sum("readings") / (F.sum("readings") + _PRIOR_READINGS)
