"""Asset management queries: turbine status, availability and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.functions.times import DAY
from rotorlens.operators import activity, fleet, maintenance, status
from rotorlens.plans import replay
from rotorlens.sources.folders import Folder
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.trackers import InactivityTracker, StatusChangeTracker
from rotorlens.streaming.tracking import start_tracking
from rotorlens.streaming.upserts import start_turbine_state


def derived_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected status of each reading and compare it with the reported status."""
    tables = Tables(spark, data_dir)
    return fleet.derived_status(tables.readings, tables.fleet)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each turbine's status transitions in event-time order."""
    return status.transitions(Tables(spark, data_dir).archive)


def status_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit status transitions in arrival order, ignoring stale readings."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    return start_tracking(job, StatusChangeTracker()).finish()


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each turbine's consecutive readings into running, idle, fault and maintenance episodes."""
    return status.build_episodes(Tables(spark, data_dir).archive)


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability and time in each status per turbine and day."""
    return status.availability(Tables(spark, data_dir).archive)


def fault_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's fault count, mean running time between faults (MTBF) and mean time to recovery (MTTR)."""
    return status.compute_reliability(Tables(spark, data_dir).archive)


def maintenance_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the turbine was parked during each scheduled maintenance period."""
    tables = Tables(spark, data_dir)
    return maintenance.compute_compliance(tables.archive, tables.maintenance)


def turbine_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each turbine's latest reading and severity into a state table and return the final snapshot."""
    return start_turbine_state(
        replay.create_full_log_job(Tables(spark, data_dir))
    ).finish()


def silent_turbines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a registered turbine stops reporting for over a minute, and when it resumes."""
    tables = Tables(spark, data_dir)
    job = replay.create_full_log_job(tables)
    return start_tracking(job, InactivityTracker(tables.fleet)).finish()


def active_turbines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct turbines per status and ten-minute window, and merge the stored sketches for daily counts."""
    summaries = activity.summarize(Tables(spark, data_dir).archive)
    stored_summaries = Folder(spark, new_scratch_path(spark, "activity")).write_once(
        summaries
    )
    daily_summaries = activity.roll_up_summaries(stored_summaries, DAY)
    return activity.estimate_distinct_turbines(
        stored_summaries, "ten_minutes"
    ).unionByName(activity.estimate_distinct_turbines(daily_summaries, "day"))
