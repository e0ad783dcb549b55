"""Skew-aware partitioning: per-key transformations share one shuffle, and hot keys stay spread across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from rotorlens.scale.sizing import HotKeys, find_hot_keys, estimate_tasks_by_row_count

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ByKey:
    """A DataFrame split into ordinary and hot keys. Transformations apply to both parts; `rows` returns their union.

    The `ordinary` rows are partitioned by key, so deduplication, grouping, joins and windows need no further
    shuffle. This matters for high-cardinality keys, where partial aggregation of scattered rows would reduce nothing.
    The `hot` rows, if any, stay distributed across all tasks, where partial aggregation is highly effective.
    """

    keys: tuple[str, ...]
    hot_keys: HotKeys
    ordinary: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def map(self, transform: Transform, hot_transform: Transform | None = None) -> Self:
        """Apply a transformation that handles each key independently, using `hot_transform` for hot keys if given."""
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def where(self, condition: Column) -> Self:
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        return self.map(lambda df: df.withColumns(columns))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Join a lookup table with one row per key. Only its hot-key subset is known to be small and is broadcast."""
        join_keys = list(self.keys)
        return self.map(
            lambda df: df.join(lookup_df, join_keys, how),
            lambda df: df.join(
                broadcast(lookup_df.where(self.hot_keys.holds_row())), join_keys, how
            ),
        )

    def agg(self, *aggregates: Column, by: Sequence[Column | str] = ()) -> "ByKey":
        """Aggregate by key and any additional grouping columns in `by`."""
        aggregated = self.map(lambda df: df.groupBy(*self.keys, *by).agg(*aggregates))
        return ByKey(self.keys, self.hot_keys, aggregated.ordinary, aggregated.hot)


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    drop_copies: bool = False,
    census: DataFrame | None = None,
) -> ByKey:
    """Split off hot keys and repartition the rest by key, scaling the partition count with the row count.

    Hot-key detection requires a scan of the key columns. If `df` is expensive to compute, pass a cheaper
    DataFrame with at least as many rows per key as `census`.
    """
    hot_keys = find_hot_keys(df if census is None else census, keys)
    ordinary_df, hot_df = (
        (df.where(~hot_keys.holds_row()), df.where(hot_keys.holds_row()))
        if hot_keys
        else (df, None)
    )
    num_partitions = estimate_tasks_by_row_count(df.sparkSession, hot_keys.other_rows)
    ordinary_df = (
        ordinary_df.repartition(num_partitions, *keys)
        if num_partitions
        else ordinary_df.repartition(*keys)
    )
    partitioned = ByKey(tuple(keys), hot_keys, ordinary_df, hot_df)
    if not drop_copies:
        return partitioned
    return partitioned.map(
        lambda part_df: part_df.distinct(),
        lambda part_df: _drop_duplicates(part_df, hot_keys.hot_rows),
    )


def _drop_duplicates(df: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate `df`, sizing the partition count from `row_count` so that each partition fits in one task.

    Duplicates are first dropped per input partition, so that a heavily duplicated row does not overload one task.
    """
    num_partitions = estimate_tasks_by_row_count(df.sparkSession, row_count)
    if not num_partitions:
        return df.distinct()
    temp_columns = [f"_{i}" for i in range(len(df.columns))]
    tagged_df = df.toDF(*temp_columns).withColumn("_source", spark_partition_id())
    partially_deduped_df = (
        tagged_df.repartition(num_partitions, *temp_columns, "_source")
        .distinct()
        .drop("_source")
    )
    return (
        partially_deduped_df.repartition(num_partitions, *temp_columns)
        .distinct()
        .toDF(*df.columns)
    )
