"""Classifier that separates bearing faults from harmless vibration spikes, trained on analysts' reviews.

A transient shock only raises vibration, while a damaged bearing also runs hotter than expected for its load. The model
fits a baseline of healthy temperature against load, then a logistic regression on vibration and excess temperature.
"""

import math
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from rotorlens.functions.power_curve import nominal_load
from rotorlens.operators.health import get_latest_labels
from rotorlens.scale.lookup import lookup_join
from rotorlens.schemas import ROTOR_SPEED, TEMPERATURE, VIBRATION, WIND_SPEED
from rotorlens.sources.folders import Folder
from rotorlens.sources.scratch import checkpointed, materialize

INPUT_COLUMNS = (VIBRATION, TEMPERATURE, WIND_SPEED, ROTOR_SPEED)

# Knots of the piecewise-linear features for vibration (mm/s) and excess temperature (degrees Celsius).
_VIBRATION_KNOTS = (2.0, 3.0, 4.0, 6.0, 10.0, 15.0)
_EXCESS_KNOTS = (-2.0, 1.0, 3.0, 5.0, 10.0)

_STANDSTILL_RPM = 0.5
_REGULARIZATION = 0.01
_MODEL_SCHEMA = "idle_temperature double, load_warming double, intercept double, weights array<double>"


def labelled_readings(readings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the deduplicated reviewed readings with their `label` and the model's input columns."""
    labels = materialize(get_latest_labels(reviews))
    reviewed = lookup_join(
        readings.select("reading_id", *INPUT_COLUMNS), labels, ["reading_id"]
    )
    return checkpointed(reviewed.distinct())


@dataclass(frozen=True)
class BearingFaultModel:
    """A fitted model: the linear temperature baseline and the logistic regression coefficients."""

    idle_temperature: float
    load_warming: float
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> "BearingFaultModel":
        """Fit the model on labelled readings. If either class is missing, the model predicts a constant score."""
        healthy_temp = when(
            ~col("label") & (col(ROTOR_SPEED) >= _STANDSTILL_RPM), col(TEMPERATURE)
        )
        idle_temp, load_slope, num_faulty, num_healthy = labelled.agg(
            coalesce(
                regr_intercept(healthy_temp, _estimated_load()),
                avg(TEMPERATURE),
                lit(0.0),
            ),
            coalesce(regr_slope(healthy_temp, _estimated_load()), lit(0.0)),
            count_if(col("label")),
            count_if(~col("label")),
        ).first()
        features = _build_features(idle_temp, load_slope)
        if not (num_faulty and num_healthy):
            return cls(
                idle_temp,
                load_slope,
                math.log((num_faulty + 1) / (num_healthy + 1)),
                [0.0] * len(features),
            )
        examples = labelled.select(
            col("label").cast("double"),
            array_to_vector(array(*features)).alias("features"),
        )
        lr_model = LogisticRegression(regParam=_REGULARIZATION).fit(examples)
        return cls(
            idle_temp,
            load_slope,
            lr_model.intercept,
            lr_model.coefficients.toArray().tolist(),
        )

    @classmethod
    def load(cls, folder: Folder) -> "BearingFaultModel":
        return cls(
            **folder.spark.read.schema(_MODEL_SCHEMA)
            .parquet(folder.path)
            .first()
            .asDict()
        )

    def save(self, folder: Folder) -> None:
        """Save the model as a single-row Parquet table in a new folder. An existing model is never overwritten."""
        parameters = (lit(value).alias(name) for name, value in asdict(self).items())
        model_df = folder.spark.range(1, numPartitions=1).select(*parameters)
        with folder.draft() as staging:
            model_df.write.parquet(staging.path)

    def score(self) -> Column:
        """Return the probability that a reading indicates a bearing fault. Null measurements are allowed."""
        features = _build_features(self.idle_temperature, self.load_warming)
        log_odds = self.intercept + sum(
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return 1 / (1 + exp(-log_odds))


def _estimated_load() -> Column:
    return when(col(ROTOR_SPEED) < _STANDSTILL_RPM, 0.0).otherwise(
        nominal_load(col(WIND_SPEED))
    )


def _ramp(value: Column, low: float, high: float) -> Column:
    """Scale `value` linearly from [`low`, `high`] to [0, 1], clipping at both ends. Null maps to 0."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))


def _build_features(idle_temp: float, load_slope: float) -> list[Column]:
    vibration = col(VIBRATION)
    excess_temp = col(TEMPERATURE) - (idle_temp + load_slope * _estimated_load())
    elevated_vibration = _ramp(vibration, 2.5, 4.0)
    return [
        *(_ramp(vibration, low, high) for low, high in pairwise(_VIBRATION_KNOTS)),
        *(_ramp(excess_temp, low, high) for low, high in pairwise(_EXCESS_KNOTS)),
        elevated_vibration * _ramp(excess_temp, 1.0, 5.0),
        elevated_vibration * excess_temp.isNull().cast("double"),
        vibration.isNull().cast("double"),
    ]
