"""Match alerts and readings against the maintenance schedule.

A turbine can have many readings and many periods, so this module avoids range joins. Period starts and ends are
unioned into each turbine's timeline as boundary events, and one ordered scan resolves all periods.
"""

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.rules import AlertRule, is_running
from rotorlens.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from rotorlens.operators.readings import filter_valid_event_time, with_event_time
from rotorlens.scale.series import Series, count_if, highest, lowest, total
from rotorlens.schemas import MAINTENANCE, TEMPERATURE, VIBRATION

_OPEN_END_SENTINEL = 2**63 - 1


def filter_outside_maintenance(
    df: DataFrame,
    periods: DataFrame,
    time_column: str,
    id_columns: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated rows whose `time_column` falls outside their turbine's maintenance periods.

    Rows with a null turbine ID or timestamp are kept.
    """
    timeline = (
        _with_boundaries(
            df, _build_period_boundaries(periods), time_column, id_columns, census
        )
        .so_far(open_periods=total("step"))
        .rows
    )
    return timeline.where(
        col("is_row") & (coalesce("open_periods", lit(0)) == 0)
    ).select(*df.columns)


def with_maintenance_period(
    df: DataFrame, periods: DataFrame, time_column: str, id_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add the lowest `period_id` open for their turbine at `time_column`, or null if none."""
    boundary_state = when(~col("is_row"), struct("at", "period_id", "lowest_open"))
    turbine_keys = df.select("turbine_id").union(
        _build_period_boundaries(periods).select("turbine_id")
    )
    timeline = (
        _merge_rows_and_boundaries(
            df, _sweep_open_periods(periods), time_column, id_columns, turbine_keys
        )
        .so_far(last=highest(boundary_state))
        .rows
    )
    return timeline.where("is_row").select(
        *df.columns, col("last.lowest_open").alias("period_id")
    )


def get_unsuppressed_alerts(
    readings: DataFrame, periods: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return alerts whose event time falls outside their turbine's scheduled maintenance."""
    alert_readings = readings.where(rule.column())
    alerts = with_event_time(alert_readings).select(
        "reading_id", "turbine_id", "event_time", VIBRATION, TEMPERATURE
    )
    return filter_outside_maintenance(
        alerts, periods, "event_time", ["reading_id"], census=alert_readings
    )


def join_last_maintenance(
    readings: DataFrame, periods: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """As-of join each alert to its turbine's most recently completed maintenance period, if any."""
    alert_readings = readings.where(rule.column())
    alerts = with_event_time(alert_readings).select(
        "reading_id", "turbine_id", "event_time"
    )
    period_ends = periods.where(
        all_not_null("turbine_id") & (col("starts_at") < col("ends_at"))
    ).select(
        "turbine_id",
        "period_id",
        unix_micros("ends_at").alias("at"),
        struct("ends_at", "period_id", "work_type").alias("service"),
    )
    timeline = (
        _with_boundaries(
            alerts, period_ends, "event_time", ["reading_id"], alert_readings
        )
        .so_far(last=highest("service"))
        .rows
    )
    hours_since = micros_between("last.ends_at", "event_time") / (
        HOUR * MICROS_PER_SECOND
    )
    enriched = timeline.where("is_row").withColumn("hours_since", hours_since)
    return enriched.select(
        *alerts.columns, "last.period_id", "last.work_type", "hours_since"
    )


def compute_compliance(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Count total, parked and still-running readings per period, and find the first and last parked timestamps.

    Each count is the cumulative count at the period's end minus the cumulative count at its start.
    """
    turbine_readings = readings.where(all_not_null("turbine_id"))
    is_parked = (col("status") == MAINTENANCE).alias("is_parked")
    flagged = filter_valid_event_time(turbine_readings).select(
        "reading_id",
        "turbine_id",
        "event_time",
        is_parked,
        is_running().alias("is_running"),
    )
    conditions = {
        "readings": col("is_row"),
        "parked": col("is_parked"),
        "still_running": col("is_running"),
    }
    parked_at = when(col("is_parked"), col("event_time"))
    boundaries = (
        _with_boundaries(
            flagged,
            _build_period_boundaries(periods),
            "event_time",
            ["reading_id"],
            turbine_readings,
        )
        .so_far(
            parked_before=highest(parked_at),
            **{name: count_if(condition) for name, condition in conditions.items()},
        )
        .from_here_on(parked_after=lowest(parked_at))
        .rows.where(~col("is_row"))
    )
    period_counts = {name: F.sum(-col("step") * col(name)) for name in conditions}
    period_stats = boundaries.groupBy("period_id").agg(
        *(count.alias(name) for name, count in period_counts.items()),
        when(period_counts["parked"] > 0, F.min("parked_after")).alias(
            "first_parked_at"
        ),
        when(period_counts["parked"] > 0, F.max("parked_before")).alias(
            "last_parked_at"
        ),
    )
    return (
        periods.select("period_id", "turbine_id")
        .join(period_stats, "period_id", "left")
        .fillna(0, list(conditions))
    )


def _build_period_boundaries(periods: DataFrame) -> DataFrame:
    """Emit two boundaries per non-empty period: `step` 1 at its start and -1 at its end (a sentinel if open-ended)."""
    start = unix_micros("starts_at")
    end = coalesce(unix_micros("ends_at"), lit(_OPEN_END_SENTINEL))
    boundaries = (
        struct(ts.alias("at"), lit(step).alias("step"))
        for ts, step in ((start, 1), (end, -1))
    )
    valid_periods = periods.where(all_not_null("turbine_id") & (start < end))
    return valid_periods.select("turbine_id", "period_id", inline(array(*boundaries)))


def _sweep_open_periods(periods: DataFrame) -> DataFrame:
    """Return each boundary with `lowest_open`, the lowest period ID still open after it.

    Uses a single sweep-line pass that tracks only the current turbine's open periods.
    """

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_heap, closed_ids = [], set()
        for batch in batches:
            lowest_open = []
            for period_id, step in zip(
                batch["period_id"].to_pylist(), batch["step"].to_pylist()
            ):
                if step > 0:
                    heapq.heappush(open_heap, period_id)
                else:
                    closed_ids.add(period_id)
                while open_heap and open_heap[0] in closed_ids:
                    closed_ids.remove(heapq.heappop(open_heap))
                lowest_open.append(open_heap[0] if open_heap else None)
            yield batch.append_column("lowest_open", pa.array(lowest_open, pa.int64()))

    boundaries = _build_period_boundaries(periods).repartition("turbine_id").distinct()
    boundaries = boundaries.sortWithinPartitions("turbine_id", "at", "period_id")
    return boundaries.mapInArrow(
        sweep_partition, f"{boundaries.schema.toNullable().toDDL()}, lowest_open long"
    )


def _with_boundaries(
    df: DataFrame,
    boundaries: DataFrame,
    time_column: str,
    id_columns: Sequence[str],
    census: DataFrame | None,
) -> Series:
    census = (
        (df if census is None else census)
        .select("turbine_id")
        .union(boundaries.select("turbine_id"))
    )
    return _merge_rows_and_boundaries(df, boundaries, time_column, id_columns, census)


def _merge_rows_and_boundaries(
    df: DataFrame,
    boundaries: DataFrame,
    time_column: str,
    id_columns: Sequence[str],
    census: DataFrame,
) -> Series:
    """Union rows and boundaries into a deduplicated timeline per turbine. Boundaries sort first on timestamp ties."""
    data_rows = df.withColumns({"at": unix_micros(time_column), "is_row": lit(True)})
    merged = data_rows.unionByName(
        boundaries.withColumn("is_row", lit(False)), allowMissingColumns=True
    )
    return Series.of(
        merged,
        ["turbine_id"],
        ["at", "is_row", "period_id", *id_columns],
        drop_copies=True,
        census=census,
    )
