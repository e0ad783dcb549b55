"""Condition monitoring queries: severity, temperature and vibration over time."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators import drivetrain, health, vibration
from rotorlens.plans import replay
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.scoring import start_baseline_check
from rotorlens.streaming.trackers import RollingBaselineTracker
from rotorlens.streaming.tracking import start_tracking


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading severities per turbine and hour."""
    return health.aggregate_severity_by_hour(Tables(spark, data_dir).readings)


def severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings that escalated to critical without returning to normal, and their lead time."""
    return health.detect_escalations(Tables(spark, data_dir).readings)


def sustained_overheating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's cumulative bearing heat to distinguish sustained overheating from brief spikes."""
    return health.sustained_overheating(Tables(spark, data_dir).plausible_readings)


def peer_temperature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high bearing temperature outliers among turbines in the same farm and time window."""
    tables = Tables(spark, data_dir)
    return drivetrain.find_peer_temperature_outliers(
        tables.plausible_readings, tables.fleet
    )


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of vibration, temperature, oil pressure and power for each turbine."""
    return drivetrain.compute_correlations(Tables(spark, data_dir).plausible_readings)


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vibration anomalies in the archive against a rolling baseline of the turbine's previous 30 readings."""
    return vibration.detect_baseline_anomalies(
        Tables(spark, data_dir).plausible_readings
    )


def baseline_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vibration anomalies in the stream against a rolling baseline of the turbine's previous 30 readings."""
    tables = Tables(spark, data_dir)
    job = replay.create_full_log_job(tables)
    return start_tracking(job, RollingBaselineTracker(tables.ranges)).finish()


def historical_baseline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each turbine's historical vibration baseline from the archive, and flag live readings far above it."""
    tables = Tables(spark, data_dir)
    baselines_path = new_scratch_path(spark, "baselines")
    vibration.compute_historical_baselines(tables.plausible_readings).write.parquet(
        baselines_path
    )
    return start_baseline_check(
        replay.create_full_log_job(tables), baselines_path, tables.ranges
    ).finish()


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's vibration baseline by sigma clipping until no outliers remain."""
    return vibration.compute_clipped_baselines(
        Tables(spark, data_dir).plausible_readings
    )


def smoothed_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each turbine's vibration to show sustained increases and damp isolated spikes."""
    return vibration.smoothed(Tables(spark, data_dir).plausible_readings)


def vibration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each turbine's vibration to detect wear before a threshold is exceeded."""
    trends = vibration.fit_trend_lines(
        vibration.compute_window_medians(Tables(spark, data_dir).plausible_readings)
    )
    return trends.select("turbine_id", "points", "slope_per_hour", "latest_level")


def vibration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vibration percentiles per farm, as a guide for setting thresholds."""
    return vibration.estimate_farm_quantiles(Tables(spark, data_dir).plausible_readings)
