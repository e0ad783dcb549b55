"""Models trained on the archive and applied to holdout or live readings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorlens.models import bearing_life, bearing_temperature, multisignal
from rotorlens.models.bearing_fault import BearingFaultModel, labelled_readings
from rotorlens.models.bearing_survival import survival_curves
from rotorlens.models.failure_forecast import forecast_failures
from rotorlens.models.learned_curve import LearnedPowerCurve
from rotorlens.models.load_forecast import LoadForecast, aggregate_load_by_minute
from rotorlens.models.regimes import Regimes, get_operating_points
from rotorlens.operators.fleet import get_archived_loads, with_load
from rotorlens.plans import replay
from rotorlens.schemas import (
    LOG_POSITION_COLUMNS,
    ACTIVE_POWER,
    TEMPERATURE,
    WIND_SPEED,
)
from rotorlens.sources.folders import Folder
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.scoring import start_fault_scoring

BEARING_RECORDS_END = datetime(2026, 2, 28, 22, tzinfo=UTC)


def bearing_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bearing-fault model on 80% of the labelled readings, and score the 20% holdout set."""
    tables = Tables(spark, data_dir)
    labelled_df = labelled_readings(tables.plausible_readings, tables.reviews)
    is_holdout = col("reading_id") % 5 == 0
    model = BearingFaultModel.fit(labelled_df.where(~is_holdout))
    model.save(Folder(spark, new_scratch_path(spark, "model")))
    return labelled_df.where(is_holdout).select(
        "reading_id", "label", model.score().alias("score")
    )


def model_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bearing-fault model on all labelled readings, and score the live stream."""
    tables = Tables(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    BearingFaultModel.fit(
        labelled_readings(tables.plausible_readings, tables.reviews)
    ).save(Folder(spark, model_path))
    return start_fault_scoring(
        replay.create_full_log_job(tables), model_path, tables.ranges
    ).finish()


def bearing_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a baseline bearing temperature model per turbine, and flag overheating in the live readings."""
    tables = Tables(spark, data_dir)
    fitted_df = bearing_temperature.fit(tables.plausible_readings)
    coefficients_df = Folder(spark, new_scratch_path(spark, "coefficients")).write_once(
        fitted_df
    )
    live_df = tables.plausible_live_readings(
        "turbine_id", "status", *bearing_temperature.INPUT_COLUMNS
    )
    overheating_df = bearing_temperature.detect_overheating(live_df, coefficients_df)
    return overheating_df.select(
        *LOG_POSITION_COLUMNS, "turbine_id", TEMPERATURE, "predicted_temp", "rmse"
    )


def multisignal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-turbine multivariate anomalies in vibration, temperature, oil pressure and power."""
    return multisignal.detect_anomalies(Tables(spark, data_dir).plausible_readings)


def learned_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each turbine's power curve on the archive, and predict power for the live readings."""
    tables = Tables(spark, data_dir)
    curve = LearnedPowerCurve.fit(tables.plausible_readings, tables.fleet)
    predictions_df = curve.predict(
        tables.plausible_live_readings(
            "turbine_id", "status", WIND_SPEED, ACTIVE_POWER
        ),
        tables.fleet,
    )
    return predictions_df.select(
        *LOG_POSITION_COLUMNS, "turbine_id", WIND_SPEED, ACTIVE_POWER, "predicted_kw"
    )


def farm_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-minute-ahead farm load forecast on the archive, and backtest it on the live readings."""
    tables = Tables(spark, data_dir)
    archived_df = get_archived_loads(
        tables.plausible_readings, tables.fleet, "arrived_at"
    ).rows
    live_df = with_load(
        tables.plausible_live_readings("turbine_id", ACTIVE_POWER), tables.fleet
    )
    return LoadForecast.fit(aggregate_load_by_minute(archived_df)).backtest(
        aggregate_load_by_minute(live_df)
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to an operating regime, from 0 (lowest wind speed) to 4 (highest)."""
    tables = Tables(spark, data_dir)
    points_df = get_operating_points(tables.plausible_readings, tables.fleet)
    return points_df.select(
        "reading_id", Regimes.fit(points_df).nearest().alias("regime")
    )


def remaining_bearing_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each worn bearing's remaining useful life, and check whether maintenance is scheduled in time."""
    tables = Tables(spark, data_dir)
    return bearing_life.estimate_remaining_life(
        tables.plausible_readings, tables.fleet, tables.maintenance
    )


def bearing_survival(
    spark: SparkSession, data_dir: str, observed_until: datetime = BEARING_RECORDS_END
) -> DataFrame:
    """Compute survival curves per bearing position and design."""
    return survival_curves(Tables(spark, data_dir).bearings, observed_until)


def bearing_failure_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = BEARING_RECORDS_END
) -> DataFrame:
    """Forecast time to failure for each in-service bearing, using a model trained on historical condition checks."""
    tables = Tables(spark, data_dir)
    return forecast_failures(tables.plausible_checks, tables.bearings, as_of)
