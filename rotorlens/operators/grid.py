"""Detect power ramps and frequency excursions for grid operators.

Readings are aggregated per time window first, so window functions process at most one row per key and time window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, unix_seconds, when

from rotorlens.functions.exact import ExactSum
from rotorlens.functions.measurements import TOLERANCE, all_not_null
from rotorlens.functions.times import MINUTE, add_seconds, window_start
from rotorlens.operators.power_grid import WINDOW_SECONDS
from rotorlens.operators.readings import deduplicate_and_partition_with_event_time
from rotorlens.schemas import FREQUENCY, ACTIVE_POWER

# Normal grid frequency range in Hz (both bounds exclusive).
FREQUENCY_BAND = (49.8, 50.2)


def detect_ramp_events(
    readings: DataFrame, fleet: DataFrame, capacity_fraction: float = 0.1
) -> DataFrame:
    """Find the minutes in which a farm's output changed by more than the given fraction of its capacity.

    Only turbines with readings in both consecutive minutes are compared, so missing data is not mistaken for a ramp.
    """
    minute_start = window_start("event_time", MINUTE).alias("minute_start")
    deduplicated = deduplicate_and_partition_with_event_time(
        "turbine_id",
        readings.where(all_not_null("turbine_id", ACTIVE_POWER)),
        minute_start,
        ACTIVE_POWER,
    )
    avg_power = deduplicated.agg(avg(ACTIVE_POWER).alias("output"), by=["minute_start"])
    turbine_window = Window.partitionBy("turbine_id").orderBy("minute_start")
    is_consecutive = lag("minute_start").over(turbine_window) == add_seconds(
        "minute_start", -MINUTE
    )
    changes = avg_power.with_columns(
        change=when(is_consecutive, col("output") - lag("output").over(turbine_window))
    )
    enriched = changes.where(all_not_null("change")).join(fleet).rows
    farm_changes = enriched.groupBy("farm_id", "minute_start").agg(
        count("*").alias("turbines"),
        F.sum("rated_power_kw").alias("capacity_kw"),
        F.sum("change").alias("change_kw"),
    )
    return farm_changes.where(
        F.abs("change_kw") - capacity_fraction * col("capacity_kw") > TOLERANCE
    )


def detect_frequency_excursions(
    readings: DataFrame,
    band: tuple[float, float] = FREQUENCY_BAND,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Find runs of consecutive windows in which a farm's mean grid frequency was outside `band` on the same side."""
    window = window_start("event_time", window_seconds).alias("window_start")
    deduplicated = deduplicate_and_partition_with_event_time(
        "farm_id", readings.where(all_not_null("farm_id", FREQUENCY)), window, FREQUENCY
    )
    frequency_sum = ExactSum(FREQUENCY)
    window_means = deduplicated.agg(
        *frequency_sum.parts(), by=["window_start"]
    ).rows.withColumn("hz", frequency_sum.mean(3))
    side = when(col("hz") <= band[0], "low").when(col("hz") >= band[1], "high")
    out_of_range = window_means.withColumn("side", side).where(all_not_null("side"))
    row_number = F.row_number().over(
        Window.partitionBy("farm_id", "side").orderBy("window_start")
    )
    excursions = out_of_range.withColumn(
        "spell", unix_seconds("window_start") - row_number.cast("long") * window_seconds
    )
    excursions = excursions.groupBy("farm_id", "side", "spell").agg(
        F.min("window_start").alias("started_at"),
        add_seconds(F.max("window_start"), window_seconds).alias("ended_at"),
        when(col("side") == "low", F.min("hz"))
        .otherwise(F.max("hz"))
        .alias("extreme_hz"),
    )
    return excursions.select("farm_id", "started_at", "ended_at", "side", "extreme_hz")
