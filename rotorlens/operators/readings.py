"""Common preprocessing steps: cleaning measurements, deduplicating, and ordering each turbine's readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from rotorlens.functions.evaluation import evaluate_once
from rotorlens.functions.measurements import (
    SensorRanges,
    null_if_implausible,
    all_not_null,
)
from rotorlens.functions.rules import is_running
from rotorlens.functions.times import (
    is_clock_skew_acceptable,
    millis_between,
    parse_event_time,
)
from rotorlens.scale.by_key import ByKey, repartition_by_key
from rotorlens.scale.series import Series
from rotorlens.schemas import MEASUREMENTS

# A reading stays valid until the turbine's next reading, up to this limit.
MAX_HOLD_MS = 60_000


def clean_measurements(
    readings: DataFrame, ranges: SensorRanges | None = None
) -> DataFrame:
    """Set measurements to null if they are non-finite or outside the optional `ranges`."""
    measurement_columns = [name for name in readings.columns if name in MEASUREMENTS]
    return readings.withColumns(
        {name: null_if_implausible(name, ranges or {}) for name in measurement_columns}
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `timestamp_text`. Invalid timestamps become null."""
    return readings.withColumn(
        "event_time", evaluate_once(parse_event_time(col("timestamp_text")))
    )


def filter_valid_event_time(readings: DataFrame) -> DataFrame:
    """Add `event_time` and drop readings where it is null."""
    return with_event_time(readings).where(all_not_null("event_time"))


def filter_running(readings: DataFrame, *measurements: str) -> DataFrame:
    """Keep readings from running turbines where `turbine_id` and all given measurements are non-null."""
    return readings.where(is_running() & all_not_null("turbine_id", *measurements))


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `reading_id` and the given columns, dropping duplicate readings.

    Rows with the same ID are exact duplicates, so this is a hash aggregate over only the required columns.
    """
    return readings.select("reading_id", *columns).distinct()


def deduplicate_and_partition(
    partition_key: str, readings: DataFrame, *columns: Column | str
) -> ByKey:
    """Deduplicate readings and partition them by turbine or farm, so downstream steps avoid a second shuffle."""
    return repartition_by_key(
        readings.select(partition_key, "reading_id", *columns),
        [partition_key],
        drop_copies=True,
        census=readings,
    )


def deduplicate_and_partition_with_event_time(
    partition_key: str, readings: DataFrame, *columns: Column | str
) -> ByKey:
    """Deduplicate and partition readings with a valid `event_time`, which `columns` may reference."""
    return repartition_by_key(
        filter_valid_event_time(readings).select(partition_key, "reading_id", *columns),
        [partition_key],
        drop_copies=True,
        census=readings,
    )


def build_timeline(readings: DataFrame, *columns: Column | str) -> Series:
    """Build a deduplicated time series per turbine, ordered by event time and then reading ID.

    Readings with an invalid event time or excessive clock skew are dropped.
    """
    readings = readings.where(all_not_null("turbine_id"))
    valid_readings = with_event_time(readings).where(is_clock_skew_acceptable())
    valid_readings = valid_readings.select(
        "turbine_id", "event_time", "reading_id", *columns
    )
    return Series.of(
        valid_readings,
        ["turbine_id"],
        ["event_time", "reading_id"],
        drop_copies=True,
        census=readings,
    )


def with_hold_duration(series: Series, max_hold_ms: int = MAX_HOLD_MS) -> Series:
    """Add `held_ms`, the time until the turbine's next reading, capped at `max_hold_ms`. The last reading gets 0."""
    time_to_next_ms = coalesce(millis_between("event_time", "next_time"), lit(0))
    return series.with_next(next_time="event_time").with_columns(
        held_ms=least(time_to_next_ms, lit(max_hold_ms))
    )
