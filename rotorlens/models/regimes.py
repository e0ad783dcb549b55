"""Clusters readings into operating regimes using k-means on standardized wind speed, rotor speed and load."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from rotorlens.functions.aggregates import varies
from rotorlens.functions.measurements import all_not_null
from rotorlens.operators.fleet import get_archived_loads
from rotorlens.scale.sizing import use_small_input_splits
from rotorlens.schemas import ROTOR_SPEED, WIND_SPEED
from rotorlens.sources.scratch import materialize

FEATURE_COLUMNS = (WIND_SPEED, ROTOR_SPEED, "load")


def get_operating_points(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return the wind speed, rotor speed and load of each reading where all three are non-null."""
    loads = get_archived_loads(
        readings.where(all_not_null(WIND_SPEED, ROTOR_SPEED)),
        fleet,
        WIND_SPEED,
        ROTOR_SPEED,
    )
    return materialize(loads.rows.select("reading_id", *FEATURE_COLUMNS))


@dataclass(frozen=True)
class Regimes:
    """Feature standardization parameters and standardized cluster centroids, in ascending order of wind speed."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        num_regimes: int = 5,
        starts: int = 3,
        max_iterations: int = 300,
    ) -> "Regimes":
        """Run k-means `starts` times on all points and keep the lowest-cost model. Warn if it did not converge."""
        mean_exprs = (coalesce(avg(name), lit(0.0)) for name in FEATURE_COLUMNS)
        scale_exprs = (
            when(varies(name), try_divide(lit(1), stddev_pop(name))).otherwise(0.0)
            for name in FEATURE_COLUMNS
        )
        means, scales = points.agg(array(*mean_exprs), array(*scale_exprs)).first()
        if points.isEmpty():
            return cls(means, scales, [[0.0] * len(FEATURE_COLUMNS)])
        features = points.select(
            array_to_vector(array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        try:
            estimators = [
                KMeans(k=num_regimes, maxIter=max_iterations, tol=1e-3, seed=seed)
                for seed in range(starts)
            ]
            with use_small_input_splits(points), ThreadPoolExecutor(starts) as pool:
                features.persist()
                models = list(
                    pool.map(lambda estimator: estimator.fit(features), estimators)
                )
        finally:
            features.unpersist()
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter == max_iterations:
            logging.getLogger(__name__).warning(
                "the regimes were still moving after %d iterations", max_iterations
            )
        return cls(
            means,
            scales,
            [centroid.tolist() for centroid in best_model.clusterCenters()],
        )._by_rising_wind(points)

    def nearest(self) -> Column:
        """Return the index of the regime whose centroid is nearest to each point."""
        features = _standardize_features(self.means, self.scales)

        def squared_distance(centroid: list[float]) -> Column:
            return sum(
                F.pow(feature - coordinate, 2)
                for feature, coordinate in zip(features, centroid)
            )

        distances = array(*map(squared_distance, self.centres))
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def _by_rising_wind(self, points: DataFrame) -> "Regimes":
        """Sort the regimes by the mean wind speed of their points."""
        wind_by_regime = dict(
            points.groupBy(self.nearest()).agg(avg(WIND_SPEED)).collect()
        )
        return replace(
            self,
            centres=[
                self.centres[regime]
                for regime in sorted(wind_by_regime, key=wind_by_regime.get)
            ],
        )


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * scale
        for name, mean, scale in zip(FEATURE_COLUMNS, means, scales)
    ]
