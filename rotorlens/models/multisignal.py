"""Per-turbine multivariate anomaly detection using squared Mahalanobis distance."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_samp, lit, try_divide

from rotorlens.functions.aggregates import varies
from rotorlens.functions.evaluation import evaluate_once
from rotorlens.operators.drivetrain import DRIVETRAIN_SIGNALS
from rotorlens.operators.fleet import join_by_turbine
from rotorlens.operators.readings import (
    deduplicate_readings,
    deduplicate_and_partition,
    filter_running,
)
from rotorlens.sources.scratch import materialize

# A covariance matrix is treated as singular if at most this fraction of a signal's variance is unexplained by the others.
_SINGULARITY_TOLERANCE = 1e-12


def fit(
    readings: DataFrame,
    signals: Sequence[str] = DRIVETRAIN_SIGNALS,
    min_readings: int = 50,
) -> DataFrame:
    """Return the signal means and covariance LDL factors for each turbine with a non-singular covariance matrix.

    For signal j, `mean_j` is its mean, `slope_i_j` is its regression coefficient on the residual of each earlier
    signal i, and `variance_j` is its residual variance.
    """
    indexes = range(len(signals))
    pairs = list(combinations_with_replacement(indexes, 2))
    moments = deduplicate_and_partition(
        "turbine_id", filter_running(readings, *signals), *signals
    ).agg(
        reduce(and_, map(varies, signals), count("*") >= min_readings).alias(
            "is_usable"
        ),
        *(avg(signals[i]).alias(f"mean_{i}") for i in indexes),
        *(
            covar_samp(signals[i], signals[j]).alias(f"covariance_{i}_{j}")
            for i, j in pairs
        ),
    )
    residual_cov = {(i, j): col(f"covariance_{i}_{j}") for i, j in pairs}
    factors, is_usable = {}, col("is_usable")
    for i in indexes:
        factors[f"mean_{i}"], factors[f"variance_{i}"] = (
            col(f"mean_{i}"),
            residual_cov[i, i],
        )
        is_usable &= residual_cov[i, i] > _SINGULARITY_TOLERANCE * col(
            f"covariance_{i}_{i}"
        )
        for j in indexes[i + 1 :]:
            slope = factors[f"slope_{i}_{j}"] = try_divide(
                residual_cov[i, j], residual_cov[i, i]
            )
            for k in indexes[j:]:
                residual_cov[j, k] -= slope * residual_cov[i, k]
    usable_moments = moments.rows.where(is_usable)
    return usable_moments.select(
        "turbine_id", *(factor.alias(name) for name, factor in factors.items())
    )


def with_anomaly_score(
    readings: DataFrame, factors: DataFrame, signals: Sequence[str] = DRIVETRAIN_SIGNALS
) -> DataFrame:
    """Return the running readings of fitted turbines, with their squared Mahalanobis distance as `score`."""
    residuals, score = [], lit(0.0)
    for j, signal in enumerate(signals):
        predicted = sum(
            (col(f"slope_{i}_{j}") * residual for i, residual in enumerate(residuals)),
            col(f"mean_{j}"),
        )
        residuals.append(col(signal) - predicted)
        score += residuals[j] * residuals[j] / col(f"variance_{j}")
    with_factors = join_by_turbine(filter_running(readings, *signals), factors)
    return with_factors.select(*readings.columns, evaluate_once(score).alias("score"))


def detect_anomalies(
    readings: DataFrame,
    signals: Sequence[str] = DRIVETRAIN_SIGNALS,
    threshold: float = 20.0,
) -> DataFrame:
    """Fit a model per turbine and return the readings whose anomaly score exceeds `threshold`."""
    scored = with_anomaly_score(readings, materialize(fit(readings, signals)), signals)
    return deduplicate_readings(
        scored.where(col("score") > threshold), "turbine_id", "score"
    )
