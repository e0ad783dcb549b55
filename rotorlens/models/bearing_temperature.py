"""Per-turbine linear regression of normal bearing temperature on power and rotor speed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from rotorlens.functions.aggregates import varies
from rotorlens.functions.measurements import TOLERANCE
from rotorlens.operators.fleet import join_by_turbine
from rotorlens.operators.readings import deduplicate_and_partition, filter_running
from rotorlens.schemas import ACTIVE_POWER, ROTOR_SPEED, TEMPERATURE

INPUT_COLUMNS = (TEMPERATURE, ACTIVE_POWER, ROTOR_SPEED)

# Power and speed are treated as collinear if 1 - R^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return the least-squares `intercept`, `per_kw`, `per_rpm` and `rmse` for each turbine with a unique solution.

    The normal equations need only means and covariances, so one aggregation fits the whole fleet.
    """
    samples = deduplicate_and_partition(
        "turbine_id", filter_running(readings, *INPUT_COLUMNS), *INPUT_COLUMNS
    )
    power_var = var_pop(ACTIVE_POWER)
    speed_var = var_pop(ROTOR_SPEED)
    power_speed_cov = covar_pop(ACTIVE_POWER, ROTOR_SPEED)
    temp_power_cov = covar_pop(TEMPERATURE, ACTIVE_POWER)
    temp_speed_cov = covar_pop(TEMPERATURE, ROTOR_SPEED)
    determinant = power_var * speed_var - power_speed_cov * power_speed_cov
    per_kw = try_divide(
        temp_power_cov * speed_var - temp_speed_cov * power_speed_cov, determinant
    )
    per_rpm = try_divide(
        temp_speed_cov * power_var - temp_power_cov * power_speed_cov, determinant
    )
    residual_var = (
        var_pop(TEMPERATURE) - per_kw * temp_power_cov - per_rpm * temp_speed_cov
    )
    is_full_rank = (
        varies(ACTIVE_POWER)
        & varies(ROTOR_SPEED)
        & (determinant > _COLLINEARITY_TOLERANCE * power_var * speed_var)
    )
    coefficients = samples.agg(
        (
            avg(TEMPERATURE) - per_kw * avg(ACTIVE_POWER) - per_rpm * avg(ROTOR_SPEED)
        ).alias("intercept"),
        per_kw.alias("per_kw"),
        per_rpm.alias("per_rpm"),
        sqrt(greatest(residual_var, lit(0.0))).alias("rmse"),
        (is_full_rank & (count("*") >= min_readings)).alias("is_usable"),
    )
    return coefficients.rows.where("is_usable").drop("is_usable")


def detect_overheating(
    readings: DataFrame, coefficients: DataFrame, rmse_multiplier: float = 3.0
) -> DataFrame:
    """Return running readings (batch or streaming) more than `rmse_multiplier` times `rmse` above `predicted_temp`."""
    predicted = (
        col("intercept")
        + col("per_kw") * col(ACTIVE_POWER)
        + col("per_rpm") * col(ROTOR_SPEED)
    )
    scored = join_by_turbine(
        filter_running(readings, *INPUT_COLUMNS), coefficients
    ).withColumn("predicted_temp", predicted)
    return scored.where(
        col(TEMPERATURE) - predicted > rmse_multiplier * col("rmse") + TOLERANCE
    )
