"""Exact quantiles per key, computed from cumulative counts because Spark's `percentile` holds each group in memory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when

from rotorlens.scale.by_key import ByKey
from rotorlens.scale.series import Series, lowest, total
from rotorlens.sources.scratch import checkpointed

# Maps a key's number of values to the 1-based position to select, in ascending order.
Position = Callable[[Column], Column]


def nearest_rank_position(percent: int) -> Position:
    """Return a function that computes the nearest-rank position, ceiling(size * percent / 100)."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


_MEDIAN_POSITIONS = {
    "lower": nearest_rank_position(50),
    "upper": lambda size: nearest_rank_position(50)(size + 1),
}


def value_counts(rows: ByKey, value: Column) -> ByKey:
    """Return the `count` of each `value` per key. The result is the input to the quantile functions below."""
    counts = rows.agg(count("*").alias("count"), by=[value.alias("value")])
    return counts.map(lambda df: df, checkpointed)


def compute_values_at_positions(
    counts: ByKey, *aggregates: Column, **positions: Position
) -> DataFrame:
    """Return one row per key with its `size`, the value at each named position, and extra aggregates of the counts."""
    value_exprs = (
        F.min(_value_at_or_after(position)).alias(name)
        for name, position in positions.items()
    )
    return (
        _with_cumulative_counts(counts)
        .agg(F.max("size").alias("size"), *value_exprs, *aggregates)
        .rows
    )


def compute_medians(counts: ByKey, *aggregates: Column) -> DataFrame:
    """Return one row per key with its `size` and `median`. For even sizes, average the two middle values."""
    return _average_middle_values(
        compute_values_at_positions(counts, *aggregates, **_MEDIAN_POSITIONS)
    )


def with_median(counts: ByKey, *tiebreak_cols: str) -> ByKey:
    """Add the key's `size` and `median` to each row. `tiebreak_cols` distinguish rows with the same value."""
    middle_aggs = {
        name: lowest(_value_at_or_after(position))
        for name, position in _MEDIAN_POSITIONS.items()
    }
    return (
        _with_cumulative_counts(counts, *tiebreak_cols)
        .overall(**middle_aggs)
        .map(_average_middle_values)
    )


def _with_cumulative_counts(counts: ByKey, *tiebreak_cols: str) -> Series:
    return (
        Series.over(counts, ["value", *tiebreak_cols])
        .so_far(reached=total("count"))
        .overall(size=total("count"))
    )


def _value_at_or_after(position: Position) -> Column:
    return when(col("reached") >= position(col("size")), col("value"))


def _average_middle_values(rows: DataFrame) -> DataFrame:
    return rows.withColumn("median", (col("lower") + col("upper")) / 2).drop(
        *_MEDIAN_POSITIONS
    )
