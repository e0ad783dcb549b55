"""Archive queries: enriching, validating, merging and downsampling readings."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.jobs.archive import Archive, store_window_statistics
from rotorlens.jobs.quarantine import quarantine
from rotorlens.operators import condensing, fleet, readings, sensors
from rotorlens.schemas import MEASUREMENTS
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived row with its parsed `event_time`, which is null for invalid timestamps."""
    parsed = readings.with_event_time(Tables(spark, data_dir).archive)
    return parsed.select("reading_id", "timestamp_text", "event_time")


def with_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every archived row with turbine attributes from the fleet registry."""
    tables = Tables(spark, data_dir)
    registry_columns = tables.fleet.drop("turbine_id", "farm_id").columns
    joined = fleet.with_fleet(tables.archive, tables.fleet)
    return joined.select(
        "reading_id", "turbine_id", "farm_id", "registered", *registry_columns
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fleet registry with the turbines that appear in the archive."""
    tables = Tables(spark, data_dir)
    return fleet.reconcile_registry(tables.archive, tables.fleet)


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by date, merge the message log into it, and return the merged table."""
    tables = Tables(spark, data_dir)
    archive = (
        Archive(spark, new_scratch_path(spark, "archive"))
        .create(tables.readings)
        .merge(tables.messages)
    )
    return archive.read().select(
        "turbine_id", "timestamp_text", "farm_id", *MEASUREMENTS, "status", "origin"
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings, quarantine the rest, and return each reading's validation result from both tables."""
    tables = Tables(spark, data_dir)
    accepted, quarantined = quarantine(
        tables.readings,
        tables.fleet,
        tables.ranges,
        new_scratch_path(spark, "validated"),
    )
    return accepted.unionByName(quarantined).select(
        "reading_id", "verdict", "out_of_range"
    )


def ten_minute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into a date-partitioned table of ten-minute statistics per turbine, and return it."""
    window_stats = store_window_statistics(
        Tables(spark, data_dir).plausible_readings,
        new_scratch_path(spark, "statistics"),
    )
    return window_stats.drop("window_date")


def resample_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a common ten-second grid so turbines can be compared at the same timestamps."""
    return condensing.resample(Tables(spark, data_dir).readings)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one minute between a turbine's consecutive readings."""
    return sensors.find_reporting_gaps(Tables(spark, data_dir).archive)


def sensor_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at a constant value, which can mask faults from the health rules."""
    return sensors.detect_flatlines(Tables(spark, data_dir).readings)


def signal_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and implausible values per farm and measurement, and report the range of valid values."""
    tables = Tables(spark, data_dir)
    return sensors.profile_data_quality(tables.archive, tables.ranges)
