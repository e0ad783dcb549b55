"""Turbine energy production and performance against expected output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bit_count,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    hypot,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    sin,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from rotorlens.functions.measurements import TOLERANCE, all_not_null
from rotorlens.functions.power_curve import expected_load, expected_power
from rotorlens.functions.times import MILLIS_PER_HOUR
from rotorlens.operators.readings import (
    deduplicate_and_partition,
    build_timeline,
    filter_running,
    with_hold_duration,
)
from rotorlens.scale.by_key import repartition_by_key
from rotorlens.scale.quantiles import compute_medians
from rotorlens.schemas import WIND_DIRECTION, ACTIVE_POWER, STATUSES, WIND_SPEED, YAW
from rotorlens.sources.scratch import checkpointed


def compute_hourly_energy(readings: DataFrame) -> DataFrame:
    """Compute energy in kWh and the milliseconds covered by power samples, per turbine and hour."""
    intervals = with_hold_duration(
        build_timeline(readings.where(all_not_null(ACTIVE_POWER)), ACTIVE_POWER)
    ).rows.where(col("held_ms") > 0)
    start_ms = unix_millis("event_time")
    hour_start_ms = col("hour")
    end_ms = start_ms + col("held_ms")
    hour_starts = sequence(
        start_ms - pmod(start_ms, lit(MILLIS_PER_HOUR)),
        end_ms - 1,
        lit(MILLIS_PER_HOUR),
    )
    overlap_ms = least(end_ms, hour_start_ms + MILLIS_PER_HOUR) - greatest(
        start_ms, hour_start_ms
    )
    return (
        intervals.withColumn("hour", explode(hour_starts))
        .groupBy("turbine_id", timestamp_millis(hour_start_ms).alias("hour_start"))
        .agg(
            F.sum(overlap_ms).alias("covered_ms"),
            (F.sum(col(ACTIVE_POWER) * overlap_ms) / MILLIS_PER_HOUR).alias(
                "energy_kwh"
            ),
        )
    )


def compute_lost_energy(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compute the duration and the kWh lost against the nominal power curve, per farm and status."""
    cause = (
        when(col("status").isin(*STATUSES), col("status"))
        .otherwise("other")
        .alias("cause")
    )
    shortfall = greatest(expected_power() - col(ACTIVE_POWER), lit(0.0))
    intervals = (
        with_hold_duration(
            build_timeline(
                readings.where(all_not_null(WIND_SPEED, ACTIVE_POWER)),
                WIND_SPEED,
                ACTIVE_POWER,
                cause,
            )
        )
        .join(fleet)
        .rows
    )
    return intervals.groupBy("farm_id", "cause").agg(
        F.sum("held_ms").alias("held_ms"),
        (F.sum(shortfall * col("held_ms")) / MILLIS_PER_HOUR).alias("lost_kwh"),
    )


def compute_capacity_factors(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Roll up mean output and capacity factor by turbine, farm, site type and fleet, counting each turbine once."""
    samples = deduplicate_and_partition(
        "turbine_id",
        readings.where(all_not_null("turbine_id", ACTIVE_POWER)),
        ACTIVE_POWER,
    )
    per_turbine = samples.agg(avg(ACTIVE_POWER).alias("mean_kw")).join(fleet).rows
    grain = get(
        lit(["turbine", "farm", "site_type", "fleet"]), bit_count(grouping_id())
    )
    rollup = per_turbine.rollup("site_type", "farm_id", "turbine_id").agg(
        grain.alias("grain"),
        count("*").alias("turbines"),
        F.sum("mean_kw").alias("output_kw"),
        F.sum("rated_power_kw").alias("capacity_kw"),
        try_divide(F.sum("mean_kw"), F.sum("rated_power_kw")).alias("capacity_factor"),
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


def compute_measured_power_curve(
    readings: DataFrame, fleet: DataFrame, bin_width: float = 0.5
) -> DataFrame:
    """Compute mean wind speed and mean and exact median power while running, per rated power and wind speed bin."""
    group_keys = ["rated_power_kw", "wind_bin"]
    wind_speed = col(WIND_SPEED)
    samples = deduplicate_and_partition(
        "turbine_id",
        filter_running(readings, WIND_SPEED, ACTIVE_POWER),
        WIND_SPEED,
        col(ACTIVE_POWER).alias("value"),
    )
    samples = samples.join(fleet).rows.withColumn(
        "wind_bin", floor(wind_speed / bin_width) * bin_width
    )
    partial_aggregates = checkpointed(
        samples.groupingSets(
            [[*group_keys, "turbine_id"], [*group_keys, "value"]],
            *group_keys,
            "turbine_id",
            "value"
        ).agg(
            count("*").alias("count"),
            F.sum(wind_speed).alias("wind_sum"),
            F.sum("value").alias("power_sum"),
        )
    )
    means = (
        partial_aggregates.where(all_not_null("turbine_id"))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("readings"),
            count("*").alias("turbines"),
            (F.sum("wind_sum") / F.sum("count")).alias("mean_wind"),
            (F.sum("power_sum") / F.sum("count")).alias("mean_power_kw"),
        )
    )
    medians = compute_medians(
        repartition_by_key(
            partial_aggregates.where(all_not_null("value")).select(
                *group_keys, "value", "count"
            ),
            group_keys,
        )
    )
    return means.join(
        medians.select(*group_keys, col("median").alias("median_power_kw")), group_keys
    )


def find_underperformers(
    readings: DataFrame, fleet: DataFrame, max_per_farm: int = 3, min_readings: int = 30
) -> DataFrame:
    """Find each farm's turbines with the lowest `performance`, the ratio of actual to expected power while running."""
    totals = deduplicate_and_partition(
        "turbine_id",
        filter_running(readings, WIND_SPEED, ACTIVE_POWER),
        WIND_SPEED,
        ACTIVE_POWER,
    ).agg(
        count("*").alias("readings"),
        F.sum(ACTIVE_POWER).alias("given"),
        F.sum(expected_load()).alias("promised_load"),
    )
    expected_power_sum = col("promised_load") * col("rated_power_kw")
    eligible = totals.join(fleet).rows.where(
        (col("readings") >= min_readings) & (expected_power_sum > 0)
    )
    eligible = eligible.withColumn("performance", col("given") / expected_power_sum)
    rank = row_number().over(
        Window.partitionBy("farm_id").orderBy("performance", "turbine_id")
    )
    ranked = eligible.select(
        "farm_id", rank.alias("farm_rank"), "turbine_id", "readings", "performance"
    )
    return ranked.where(col("farm_rank") <= max_per_farm)


def yaw_misalignment(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute each turbine's circular mean of yaw minus wind direction, and its mean resultant length (0 to 1)."""
    yaw_error = radians((col(YAW) - col(WIND_DIRECTION)) % 360).alias("angle")
    mean_sin = avg(sin("angle"))
    mean_cos = avg(cos("angle"))
    resultant_length = least(hypot(mean_sin, mean_cos), lit(1.0))
    mean_degrees = degrees(atan2(mean_sin, mean_cos))
    offset = when(mean_degrees <= -180 + 1e-9, 180.0).otherwise(mean_degrees)
    per_turbine = deduplicate_and_partition(
        "turbine_id", filter_running(readings, YAW, WIND_DIRECTION), yaw_error
    ).agg(
        count("*").alias("readings"),
        when(resultant_length >= TOLERANCE, offset).alias("offset_deg"),
        resultant_length.alias("steadiness"),
    )
    return per_turbine.rows.where(col("readings") >= min_readings)
