"""Approximate distinct turbine counts per status, using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    xxhash64,
)

from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.times import MINUTE, window_start
from rotorlens.schemas import STATUSES

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def summarize(readings: DataFrame, window_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return the row count (including duplicates) and a `sketch` of turbine IDs per status and arrival-time window.

    IDs are hashed first because the sketch ignores empty strings.
    """
    valid_readings = readings.where(
        all_not_null("turbine_id") & col("status").isin(*STATUSES)
    )
    return valid_readings.groupBy(
        window_start("arrived_at", window_seconds).alias("period_start"), "status"
    ).agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64("turbine_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def roll_up_summaries(summaries: DataFrame, window_seconds: int) -> DataFrame:
    """Roll up summaries to a coarser time grain."""
    return summaries.groupBy(
        window_start("period_start", window_seconds).alias("period_start"), "status"
    ).agg(F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch"))


def estimate_distinct_turbines(summaries: DataFrame, grain: str) -> DataFrame:
    """Label the summaries with `grain` and replace each sketch with its estimated distinct count, `turbines`.

    An unmerged sketch's estimate depends on insertion order, so each sketch is first merged with itself.
    """
    turbine_count = hll_sketch_estimate(hll_union("sketch", "sketch")).alias("turbines")
    return summaries.select(
        lit(grain).alias("grain"), "period_start", "status", "readings", turbine_count
    )
