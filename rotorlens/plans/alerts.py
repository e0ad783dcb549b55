"""Alert queries: maintenance suppression, paging, incident grouping and threshold backtesting."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rotorlens.operators import health, maintenance
from rotorlens.plans import replay
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.job import await_caught_up
from rotorlens.streaming.schedule import start_alert_screening
from rotorlens.streaming.trackers import AlertDispatchTracker, FaultWarningTracker
from rotorlens.streaming.tracking import start_tracking
from rotorlens.streaming.windows import start_alert_incidents


def suppress_in_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived alerts that fall outside their turbine's scheduled maintenance."""
    tables = Tables(spark, data_dir)
    return maintenance.get_unsuppressed_alerts(tables.readings, tables.maintenance)


def last_service_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived alert to its turbine's last completed maintenance as of the alert time."""
    tables = Tables(spark, data_dir)
    return maintenance.join_last_maintenance(tables.readings, tables.maintenance)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative vibration thresholds, counting alerts, false alarms and missed faults per site type."""
    tables = Tables(spark, data_dir)
    return health.backtest_thresholds(tables.readings, tables.fleet, tables.reviews)


def alert_dispatch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page operators on live alerts outside maintenance, at most once per turbine every five minutes."""
    tables = Tables(spark, data_dir)
    job = replay.create_full_log_job(tables)
    return start_tracking(
        job, AlertDispatchTracker(tables.fleet, tables.current_maintenance)
    ).finish()


def schedule_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress live alerts using a maintenance schedule whose future periods are appended midway through the replay."""
    tables = Tables(spark, data_dir)
    first_half, second_half = replay.split_at_arrival_midpoint(tables.messages)
    has_started = coalesce(
        col("starts_at") <= tables.messages.agg(F.min("arrived_at")).scalar(),
        lit(False),
    )
    schedule_path = new_scratch_path(spark, "schedule")
    tables.maintenance.where(has_started).write.parquet(schedule_path)
    with replay.temporary_log(tables) as log:
        running_job = start_alert_screening(
            replace(
                replay.create_job(tables, log.append(first_half)), every="0 seconds"
            ),
            schedule_path,
        )
        try:
            await_caught_up(running_job.query)
            tables.maintenance.where(~has_started).write.mode("append").parquet(
                schedule_path
            )
            log.append(second_half)
            await_caught_up(running_job.query)
        finally:
            running_job.query.stop()
    return running_job.read()


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each turbine's live alerts into incidents, using a one-minute inactivity gap."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    return start_alert_incidents(job).finish()


def alerts_before_faults_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts in the two minutes before each live fault."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    return start_tracking(job, FaultWarningTracker()).finish()
