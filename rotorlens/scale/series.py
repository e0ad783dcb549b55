"""Skew-aware window functions over each key's ordered rows, spreading hot keys across tasks.

Non-hot keys use a plain Spark window. The rows of a hot key are split into consecutive segments at sampled
boundaries, and each segment is a separate window partition. Values needed from other segments (such as their
last row, sum or maximum) are aggregated to one row per segment, accumulated over those summary rows and
broadcast back. Results never depend on the segment boundaries, and there are only a few segments for each
task's share of rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rotorlens.functions.evaluation import evaluate_once
from rotorlens.scale.by_key import ByKey, repartition_by_key
from rotorlens.scale.sizing import HotKeys, estimate_tasks_by_row_count
from rotorlens.sources.scratch import checkpointed

_SEGMENT = "_segment"


@dataclass(frozen=True)
class MergeableAggregate:
    """An input column, its aggregate function, and a null-safe function that merges two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_if(condition: Column) -> MergeableAggregate:
    return total(when(condition, 1).otherwise(0))


def highest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


@dataclass(frozen=True)
class Series(ByKey):
    """Rows ordered within each key. Methods add columns named by keyword arguments; `rows` returns the result."""

    order: tuple[str, ...]

    @classmethod
    def over(cls, partitioned: ByKey, order_cols: Sequence[str]) -> "Series":
        """Create a series from rows partitioned by key. `order_cols` must uniquely identify a row within its key."""
        segmented = partitioned.map(
            lambda df: df.withColumn(_SEGMENT, lit(0)),
            lambda df: _assign_segments(df, partitioned.hot_keys, order_cols),
        )
        return cls(
            segmented.keys,
            segmented.hot_keys,
            segmented.ordinary,
            segmented.hot,
            tuple(order_cols),
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        drop_copies: bool = False,
        census: DataFrame | None = None,
    ) -> "Series":
        """Partition the rows with `repartition_by_key` and create a series ordered by `order_cols`."""
        return cls.over(repartition_by_key(df, keys, drop_copies, census), order_cols)

    @property
    def rows(self) -> DataFrame:
        return super().rows.drop(_SEGMENT)

    def with_previous(self, **columns: str) -> "Series":
        """Add columns from the key's previous row (lag); null for the first row."""
        return self._with_neighbour(columns, lag, max_by)

    def with_next(self, **columns: str) -> "Series":
        """Add columns from the key's next row (lead); null for the last row."""
        return self._with_neighbour(columns, lead, min_by)

    def so_far(self, **aggregates: MergeableAggregate) -> "Series":
        """Add running aggregates per key, including the current row."""
        return self._accumulate(aggregates, last_row=0, direction=asc)

    def before(self, **aggregates: MergeableAggregate) -> "Series":
        """Add running aggregates per key, excluding the current row."""
        return self._accumulate(aggregates, last_row=-1, direction=asc)

    def from_here_on(self, **aggregates: MergeableAggregate) -> "Series":
        """Add aggregates over the current row and all following rows of the key."""
        return self._accumulate(aggregates, last_row=0, direction=desc)

    def overall(self, **aggregates: MergeableAggregate) -> "Series":
        """Add aggregates over all rows of the key."""
        segment_window = Window.partitionBy(*self._partition)
        key_window = Window.partitionBy(*self.keys)
        return self._stitch(
            within={
                name: agg.aggregate(agg.value).over(segment_window)
                for name, agg in aggregates.items()
            },
            summary={
                name: agg.aggregate(agg.value) for name, agg in aggregates.items()
            },
            across={
                name: agg.aggregate(name).over(key_window)
                for name, agg in aggregates.items()
            },
            merge=lambda name, local, carried: coalesce(carried, local),
        )

    def trailing(self, window_size: int, **aggregates: Column) -> "Series":
        """Add arbitrary rolling aggregates over up to `window_size` preceding rows, excluding the current row."""
        rolling = {
            name: agg.over(self._window().rowsBetween(-window_size, -1))
            for name, agg in aggregates.items()
        }

        def aggregate_with_overlap(df: DataFrame) -> DataFrame:
            overlap_df = self._rows_before_segments(window_size).withColumn(
                "_borrowed", lit(True)
            )
            padded_df = self._by_segment(
                df.unionByName(overlap_df, allowMissingColumns=True)
            ).withColumns(rolling)
            return padded_df.where(col("_borrowed").isNull()).drop("_borrowed")

        return self.map(lambda df: df.withColumns(rolling), aggregate_with_overlap)

    def smoothed(self, value_col: str, alpha: float, output_col: str) -> "Series":
        """Add the exponential moving average (EMA) of a non-null column, seeded with the key's first value."""
        flagged = self.with_columns(
            _opens=row_number().over(self._window()) == 1,
            **{output_col: col(value_col)},
        )

        def compute_ema(df: DataFrame) -> DataFrame:
            return _with_moving_average(
                df.sortWithinPartitions(*self._partition, *self.order),
                output_col,
                alpha,
            )

        def compute_segmented_ema(df: DataFrame) -> DataFrame:
            df = self._join_segments(
                df,
                self._levels_before_segments(value_col, alpha),
                {"_level": col("level")},
            )
            first_ema = when(
                col("_opens"), alpha * col(output_col) + (1 - alpha) * col("_level")
            )
            return compute_ema(
                df.withColumn(output_col, coalesce(first_ema, output_col)).drop(
                    "_level"
                )
            )

        return flagged.map(compute_ema, compute_segmented_ema)

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, _SEGMENT)

    def _window(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*map(direction, self.order))

    def _segment_window(self, direction: Callable[[str], Column] = asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(_SEGMENT))

    def _by_segment(self, df: DataFrame) -> DataFrame:
        """Repartition large hot-key data by segment, since a window's own shuffle is sized by compressed bytes."""
        num_tasks = estimate_tasks_by_row_count(df.sparkSession, self.hot_keys.hot_rows)
        return df.repartition(num_tasks, *self._partition) if num_tasks else df

    def _with_neighbour(
        self, columns: dict[str, str], offset_fn: Callable, boundary_agg: Callable
    ) -> "Series":
        has_neighbour = offset_fn(lit(True), 1, False).over(self._window())
        return self._stitch(
            within={
                name: offset_fn(column).over(self._window())
                for name, column in columns.items()
            },
            summary={
                name: boundary_agg(column, struct(*self.order))
                for name, column in columns.items()
            },
            across={
                name: offset_fn(name).over(self._segment_window()) for name in columns
            },
            merge=lambda name, local, carried: when(has_neighbour, local).otherwise(
                carried
            ),
        )

    def _accumulate(
        self,
        aggregates: dict[str, MergeableAggregate],
        last_row: int,
        direction: Callable,
    ) -> "Series":
        row_window = self._window(direction).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        summary_window = self._segment_window(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._stitch(
            within={
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggregates.items()
            },
            summary={
                name: agg.aggregate(agg.value) for name, agg in aggregates.items()
            },
            across={
                name: agg.aggregate(name).over(summary_window)
                for name, agg in aggregates.items()
            },
            merge=lambda name, local, carried: aggregates[name].merge(local, carried),
        )

    def _stitch(
        self,
        within: dict[str, Column],
        summary: dict[str, Column],
        across: dict[str, Column],
        merge: Callable[[str, Column, Column], Column],
    ) -> "Series":
        """Add columns by merging values computed `within` a segment with those computed `across` segment summaries.

        The hot rows are used twice, so they are checkpointed first. Otherwise each step would double the query plan.
        """

        def merge_segments(df: DataFrame) -> DataFrame:
            df = checkpointed(df)
            summary_df = df.groupBy(*self._partition).agg(
                *(expr.alias(name) for name, expr in summary.items())
            )
            carried = {f"_carried_{name}": expr for name, expr in across.items()}
            merged = {
                name: merge(name, local, col(f"_carried_{name}"))
                for name, local in within.items()
            }
            return (
                self._join_segments(self._by_segment(df), summary_df, carried)
                .withColumns(merged)
                .drop(*carried)
            )

        return self.map(lambda df: df.withColumns(within), merge_segments)

    def _join_segments(
        self, df: DataFrame, segments_df: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        """Broadcast join columns from a table with one row per segment. The struct join key makes it null-safe."""
        join_key = struct(*self._partition)
        segments_df = segments_df.select(
            join_key.alias("_identity"),
            *(expr.alias(name) for name, expr in columns.items()),
        )
        return df.join(
            broadcast(segments_df), join_key == col("_identity"), "left"
        ).drop("_identity")

    def _rows_before_segments(self, num_rows: int) -> DataFrame:
        """Return copies of the `num_rows` rows before each segment, assigned to it. They may span several segments."""
        reverse_rank = row_number().over(self._window(desc))
        tail_df = self.hot.withColumn("_number", reverse_rank).where(
            col("_number") <= num_rows
        )
        tail_df = tail_df.withColumn(
            "_number",
            row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order)),
        )
        start = F.min("_number")
        lookup_df = tail_df.groupBy(*self._partition).agg(
            explode(sequence(start - num_rows, start - 1)).alias("_number")
        )
        join_key = struct(*self.keys, "_number")
        lookup_df = lookup_df.select(join_key.alias("_place"), _SEGMENT)
        return (
            tail_df.drop(_SEGMENT)
            .withColumn("_place", join_key)
            .join(lookup_df, "_place")
            .drop("_place", "_number")
        )

    def _levels_before_segments(self, value_col: str, alpha: float) -> DataFrame:
        """Return the initial EMA `level` of each segment. A segment updates the EMA to `level * decay + gain`."""
        rows_from_end = row_number().over(self._window(desc)) - 1
        coefficients_df = (
            self.hot.withColumn(
                "_gain", alpha * col(value_col) * F.pow(lit(1 - alpha), rows_from_end)
            )
            .groupBy(*self._partition)
            .agg(
                min_by(value_col, struct(*self.order)).alias("level"),
                F.pow(lit(1 - alpha), count("*")).alias("decay"),
                F.sum("_gain").alias("gain"),
            )
        )
        sorted_segments = sort_array(
            collect_list(struct(_SEGMENT, "level", "decay", "gain"))
        )
        segments = col("segments")
        levels = F.aggregate(
            segments,
            array(segments[0]["level"]),
            lambda acc, segment: array_append(
                acc, element_at(acc, -1) * segment["decay"] + segment["gain"]
            ),
        )
        segment_levels = arrays_zip(
            segments[_SEGMENT].alias(_SEGMENT),
            F.slice(levels, 1, size(segments)).alias("level"),
        )
        return (
            coefficients_df.groupBy(*self.keys)
            .agg(sorted_segments.alias("segments"))
            .select(*self.keys, inline(segment_levels))
        )


def _assign_segments(
    df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Assign each hot-key row a segment number by binary search over its key's sampled boundaries."""
    sort_key = struct(*order_cols)
    sample_df = df.where(pmod(xxhash64(*order_cols), lit(hot_keys.rows_per_piece)) == 0)
    bounds_df = sample_df.groupBy(hot_keys.fingerprint.alias("_key")).agg(
        sort_array(collect_set(sort_key)).alias("_cuts")
    )
    df = df.join(
        broadcast(checkpointed(bounds_df)), hot_keys.fingerprint == col("_key"), "left"
    )
    df = df.withColumn(_SEGMENT, lit(0))
    segment = col(_SEGMENT)
    for bit in reversed(range(max(hot_keys.pieces.values()).bit_length() + 1)):
        candidate = segment + 2**bit
        df = df.withColumn(
            _SEGMENT,
            when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(segment),
        )
    return df.drop("_key", "_cuts").withColumn(_SEGMENT, evaluate_once(segment))


def _with_moving_average(df: DataFrame, column: str, alpha: float) -> DataFrame:
    """Replace a column of sorted rows with its EMA, one Arrow batch at a time, resetting at rows flagged `_opens`."""

    def compute_ema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ema = None
        for batch in batches:
            is_start = batch["_opens"].to_numpy(zero_copy_only=False)
            values = batch[column].to_numpy(zero_copy_only=False, writable=True)
            if not is_start[0]:
                values[0] = alpha * values[0] + (1 - alpha) * last_ema
            ema = (
                pd.Series(values)
                .groupby(is_start.cumsum())
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()
            )
            last_ema = ema[-1]
            yield batch.set_column(batch.schema.get_field_index(column), column, ema)

    return df.mapInArrow(compute_ema, df.schema.toNullable()).drop("_opens")
