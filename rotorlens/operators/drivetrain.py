"""Correlations between a turbine's drivetrain signals, and peer comparison within its farm."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rotorlens.functions.aggregates import varies
from rotorlens.functions.measurements import TOLERANCE, clamp, all_not_null
from rotorlens.functions.times import MINUTE, window_start
from rotorlens.operators.readings import (
    deduplicate_and_partition,
    deduplicate_and_partition_with_event_time,
    filter_running,
)
from rotorlens.scale.by_key import repartition_by_key
from rotorlens.scale.quantiles import with_median
from rotorlens.schemas import OIL_PRESSURE, ACTIVE_POWER, TEMPERATURE, VIBRATION
from rotorlens.sources.scratch import checkpointed

DRIVETRAIN_SIGNALS = (VIBRATION, TEMPERATURE, OIL_PRESSURE, ACTIVE_POWER)


def compute_correlations(
    readings: DataFrame,
    signals: Sequence[str] = DRIVETRAIN_SIGNALS,
    min_readings: int = 30,
) -> DataFrame:
    """Return the Pearson correlation per turbine and signal pair, over running readings where both are non-null."""

    def build_pair(signal_a: str, signal_b: str) -> Column:
        a, b = (
            when(all_not_null(signal_a, signal_b), col(name))
            for name in (signal_a, signal_b)
        )
        return struct(
            lit(signal_a).alias("signal_a"),
            lit(signal_b).alias("signal_b"),
            a.alias("a"),
            b.alias("b"),
        )

    pairs = inline(
        array(*(build_pair(*names) for names in combinations(sorted(signals), 2)))
    )
    samples = deduplicate_and_partition(
        "turbine_id", filter_running(readings), *signals
    )
    paired_samples = samples.map(lambda df: df.select("turbine_id", pairs))
    pearson = clamp(
        try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")), -1.0, 1.0
    )
    correlation = when(
        (count("a") >= min_readings) & varies("a") & varies("b"), pearson
    ).alias("correlation")
    return paired_samples.agg(
        count("a").alias("readings"), correlation, by=["signal_a", "signal_b"]
    ).rows


def find_peer_temperature_outliers(
    readings: DataFrame,
    fleet: DataFrame,
    threshold_degrees: float = 5.0,
    min_turbines: int = 3,
    window_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Return turbine windows whose mean bearing temperature is more than `threshold_degrees` above the farm median."""
    window = window_start("event_time", window_seconds).alias("window_start")
    samples = deduplicate_and_partition_with_event_time(
        "turbine_id", filter_running(readings, TEMPERATURE), window, TEMPERATURE
    )
    means = samples.agg(
        avg(TEMPERATURE).alias("value"), lit(1).alias("count"), by=["window_start"]
    )
    means = checkpointed(means.join(fleet.select("turbine_id", "farm_id")).rows)
    peer_stats = with_median(
        repartition_by_key(means, ["farm_id", "window_start"]), "turbine_id"
    ).rows
    peer_stats = peer_stats.withColumnsRenamed(
        {"value": "turbine_mean", "median": "farm_median", "size": "turbines"}
    )
    is_outlier = (
        col("turbine_mean") - col("farm_median") > threshold_degrees + TOLERANCE
    )
    outliers = peer_stats.where((col("turbines") >= min_turbines) & is_outlier)
    return outliers.select(
        "turbine_id",
        "window_start",
        "farm_id",
        "turbine_mean",
        "farm_median",
        "turbines",
    )
