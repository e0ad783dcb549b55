"""Enrich and reconcile readings with the turbine registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from rotorlens.functions import power_curve
from rotorlens.functions.aggregates import most_frequent
from rotorlens.functions.measurements import all_not_null
from rotorlens.operators.readings import deduplicate_readings, deduplicate_and_partition
from rotorlens.scale.by_key import ByKey
from rotorlens.scale.lookup import lookup_join
from rotorlens.schemas import (
    FAULT,
    IDLE,
    MAINTENANCE,
    ACTIVE_POWER,
    RUNNING,
    VIBRATION,
    WIND_SPEED,
)

# Vibration in mm/s above which a turbine with a degraded bearing trips.
TRIP_VIBRATION = 12.0


def join_by_turbine(
    readings: DataFrame, lookup_table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming readings to a lookup table with one row per turbine."""
    return lookup_join(readings, lookup_table, ["turbine_id"], how)


def registered(readings: DataFrame, fleet: DataFrame, *columns: str) -> DataFrame:
    """Filter to registered turbines and add the given registry columns, replacing any with the same name."""
    return join_by_turbine(
        readings.drop(*columns), fleet.select("turbine_id", *columns)
    )


def with_load(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Add the registry's `farm_id` and `load` (active power / rated power).

    Readings with null power or without a positive rated power are dropped.
    """
    readings = registered(
        readings.where(all_not_null(ACTIVE_POWER)),
        _filter_rated_turbines(fleet),
        "farm_id",
        "rated_power_kw",
    )
    return readings.withColumn("load", try_divide(ACTIVE_POWER, "rated_power_kw"))


def get_archived_loads(readings: DataFrame, fleet: DataFrame, *columns: str) -> ByKey:
    """Batch variant of `with_load` that deduplicates, prunes to the given columns and partitions by turbine."""
    deduplicated = deduplicate_and_partition(
        "turbine_id",
        readings.where(all_not_null("turbine_id", ACTIVE_POWER)),
        ACTIVE_POWER,
        *columns
    )
    return deduplicated.join(_filter_rated_turbines(fleet)).with_columns(
        load=try_divide(ACTIVE_POWER, "rated_power_kw")
    )


def with_fleet(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Left join the registry's turbine attributes and add a `registered` flag."""
    joined = join_by_turbine(
        readings, fleet.drop("farm_id").withColumn("registered", lit(True)), "left"
    )
    return joined.withColumn("registered", col("registered").isNotNull())


def compute_expected_power(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compare each reading's power with the nominal power curve. Expected power is null for unregistered turbines."""
    enriched = join_by_turbine(
        deduplicate_readings(readings, "turbine_id", WIND_SPEED, ACTIVE_POWER),
        fleet,
        "left",
    )
    expected_power = power_curve.expected_power().alias("expected_power_kw")
    comparison = enriched.select(
        "reading_id", "turbine_id", WIND_SPEED, ACTIVE_POWER, expected_power
    )
    return comparison.withColumn(
        "deviation_kw", col(ACTIVE_POWER) - col("expected_power_kw")
    )


def derived_status(
    readings: DataFrame, fleet: DataFrame, trip_vibration: float = TRIP_VIBRATION
) -> DataFrame:
    """Derive each reading's status from the registry, vibration and wind, and flag mismatches with the reported one."""
    expected_status = (
        when(col("configured_status") == MAINTENANCE, MAINTENANCE)
        .when(col("bearing_degradation") & (col(VIBRATION) > trip_vibration), FAULT)
        .when(power_curve.expected_power() > 0, RUNNING)
        .otherwise(IDLE)
    )
    reported_status = col("status").alias("reported_status")
    enriched = join_by_turbine(
        deduplicate_readings(
            readings, "turbine_id", WIND_SPEED, VIBRATION, reported_status
        ),
        fleet,
    )
    comparison = enriched.select(
        "reading_id",
        "turbine_id",
        "reported_status",
        expected_status.alias("derived_status"),
    )
    return comparison.withColumn(
        "disagrees", ~col("reported_status").eqNullSafe(col("derived_status"))
    )


def reconcile_registry(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Reconcile readings with the registry, returning one row for each turbine found in either.

    The `finding` is `unregistered`, `silent` (no readings), `other_farm` (farm mismatch) or `ok`.
    """
    deduplicated = deduplicate_and_partition(
        "turbine_id", readings.where(all_not_null("turbine_id")), "farm_id"
    )
    farm_counts = deduplicated.agg(count("*").alias("count"), by=["farm_id"])
    most_frequent_farm = most_frequent("farm_id", "count").alias("reported_farm_id")
    reported = farm_counts.agg(
        F.sum("count").alias("readings"), most_frequent_farm
    ).rows
    joined = reported.join(
        fleet.select("turbine_id", col("farm_id").alias("registry_farm_id")),
        "turbine_id",
        "full",
    )
    finding = (
        when(col("registry_farm_id").isNull(), "unregistered")
        .when(col("readings").isNull(), "silent")
        .when(col("reported_farm_id") != col("registry_farm_id"), "other_farm")
        .otherwise("ok")
    )
    return joined.withColumns(
        {"finding": finding, "readings": coalesce("readings", lit(0))}
    )


def _filter_rated_turbines(fleet: DataFrame) -> DataFrame:
    return fleet.where(col("rated_power_kw") > 0)
