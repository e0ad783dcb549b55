"""Validates archived readings and writes valid and invalid rows to separate tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from rotorlens.functions.measurements import SensorRanges, is_plausible
from rotorlens.functions.times import is_clock_skew_acceptable
from rotorlens.operators.fleet import with_fleet
from rotorlens.operators.readings import with_event_time
from rotorlens.schemas import MEASUREMENTS
from rotorlens.sources.folders import Folder

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def validate_readings(
    readings: DataFrame, fleet: DataFrame, ranges: SensorRanges
) -> DataFrame:
    """Deduplicate and validate readings.

    Adds `verdict` (the first failed check, or `accepted`) and `out_of_range` (the number of implausible values).
    """
    out_of_range_count = sum(
        when(~is_plausible(name, ranges), 1).otherwise(0) for name in MEASUREMENTS
    )
    verdict = (
        when(col("turbine_id").isNull(), "no_turbine")
        .when(~col("registered"), "unknown_turbine")
        .when(col("event_time").isNull(), "no_time")
        .when(~is_clock_skew_acceptable(), "bad_clock")
        .when(coalesce(*MEASUREMENTS).isNull(), "no_values")
        .when(col("out_of_range") > 0, "out_of_range")
        .otherwise(ACCEPTED)
    )
    enriched_df = with_event_time(
        with_fleet(readings, fleet.select("turbine_id")).distinct()
    )
    return (
        enriched_df.withColumn("out_of_range", out_of_range_count)
        .withColumn("verdict", verdict)
        .drop("registered")
    )


def quarantine(
    readings: DataFrame, fleet: DataFrame, ranges: SensorRanges, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the `outcome=accepted` and `outcome=quarantined` partitions to a new directory, and return both.

    They are written in a single pass and committed atomically, so every reading is in exactly one of them.
    """
    validated_df = validate_readings(readings, fleet, ranges)
    outcome = when(col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINED)
    output_dir = Folder(readings.sparkSession, path)
    with output_dir.draft() as staging_dir:
        validated_df.withColumn("outcome", outcome).write.partitionBy(
            "outcome"
        ).parquet(staging_dir.path)
    return (output_dir / f"outcome={ACCEPTED}").read(validated_df.schema), (
        output_dir / f"outcome={QUARANTINED}"
    ).read(validated_df.schema)
