"""Production and grid queries: energy, power curves, ramp events and frequency."""

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators import fleet, grid, production
from rotorlens.sources.tables import Tables


def expected_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's power with the nominal power curve at its wind speed."""
    tables = Tables(spark, data_dir)
    return fleet.compute_expected_power(tables.readings, tables.fleet)


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's hourly energy, time-weighted to account for its reporting rate."""
    return production.compute_hourly_energy(Tables(spark, data_dir).plausible_readings)


def lost_energy_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy each farm lost to faults, maintenance and underperformance."""
    tables = Tables(spark, data_dir)
    return production.compute_lost_energy(tables.plausible_readings, tables.fleet)


def capacity_factor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean output and capacity factor at the turbine, farm, site type and fleet levels."""
    tables = Tables(spark, data_dir)
    return production.compute_capacity_factors(tables.plausible_readings, tables.fleet)


def measured_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measured power curve for each turbine power rating, in 0.5 m/s wind speed bins."""
    tables = Tables(spark, data_dir)
    return production.compute_measured_power_curve(
        tables.plausible_readings, tables.fleet
    )


def underperforming_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each farm's three worst-performing turbines relative to the nominal power curve."""
    tables = Tables(spark, data_dir)
    return production.find_underperformers(tables.plausible_readings, tables.fleet)


def yaw_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's mean yaw offset from the wind direction."""
    return production.yaw_misalignment(Tables(spark, data_dir).plausible_readings)


def farm_ramp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a farm's output changed by more than 10% of its capacity."""
    tables = Tables(spark, data_dir)
    return grid.detect_ramp_events(tables.plausible_readings, tables.fleet)


def frequency_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a farm's grid frequency was outside the 49.8 to 50.2 Hz band."""
    return grid.detect_frequency_excursions(Tables(spark, data_dir).plausible_readings)
