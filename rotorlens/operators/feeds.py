"""The four feeds derived from raw readings. Each is one transform shared by the streaming job and the backfill.

Processing time comes from the `arrived_at` column, so replays are deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rotorlens import schemas
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.rules import AlertRule, PythonRule, SeverityRule, make_rule_udf
from rotorlens.functions.times import truncate_to_millis
from rotorlens.operators import power_grid
from rotorlens.schemas import (
    OIL_PRESSURE,
    ACTIVE_POWER,
    ROTOR_SPEED,
    RUNNING,
    TEMPERATURE,
    VIBRATION,
    WIND_SPEED,
)


def condition_monitoring(
    readings: DataFrame, rule: SeverityRule = SeverityRule()
) -> DataFrame:
    """Classify each reading as normal, warning or critical."""
    return readings.withColumns(
        {
            "severity": rule.column(),
            "original_status": col("status"),
            "processed_at": truncate_to_millis("arrived_at"),
            "original_ts": col("timestamp_text"),
        }
    )


def asset_events(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null status other than `running`."""
    not_running = readings.where(col("status") != RUNNING)
    return not_running.withColumns(
        {
            "event_time_str": col("timestamp_text"),
            "logged_at": truncate_to_millis("arrived_at"),
        }
    )


def power_by_arrival(
    readings: DataFrame,
    seconds: int = power_grid.WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Compute farm statistics per processing-time window, excluding readings with a null `timestamp_text`."""
    timestamped = readings.where(all_not_null("timestamp_text"))
    if slide_seconds:
        return power_grid.compute_sliding_statistics(
            timestamped, "arrived_at", seconds, slide_seconds
        )
    return power_grid.compute_tumbling_statistics(timestamped, "arrived_at", seconds)


def vibration_alerts(
    readings: DataFrame, rule: AlertRule | PythonRule | Column = AlertRule()
) -> DataFrame:
    """Return readings that match an `AlertRule`, a Python function or a boolean column (e.g. a model score cutoff)."""
    if isinstance(rule, AlertRule):
        rule = rule.column()
    elif not isinstance(rule, Column):
        rule = make_rule_udf(rule)(*AlertRule.INPUT_COLUMNS)
    reported_ts = col("timestamp_text")
    return readings.where(rule).withColumns(
        {"original_ts": reported_ts, "detected_at": reported_ts}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match a sink schema. Missing columns raise instead of being null-filled."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(
            f"the sink declares columns that the rows lack: {', '.join(missing)}"
        )
    return df.to(schema)


@dataclass(frozen=True)
class Feed:
    """An output topic with its schema, required input columns, transform and optional window duration."""

    topic: str
    schema: StructType
    reads: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame]
    window_seconds: int | None = None

    @property
    def clock(self) -> str:
        """The name of the feed's timestamp column."""
        return "window_start" if self.window_seconds else "arrived_at"

    def using(self, **overrides) -> "Feed":
        """Return a copy of the feed with a different `rule`, or different window `seconds` and `slide_seconds`."""
        window_seconds = overrides.get("seconds", self.window_seconds)
        return replace(
            self,
            transform=partial(self.transform, **overrides),
            window_seconds=window_seconds,
        )

    def rows(self, readings: DataFrame) -> DataFrame:
        """Transform the readings and conform the result to the feed's schema."""
        return conform_to_schema(self.transform(readings), self.schema)


_BASE_COLUMNS = ("turbine_id", "farm_id", "timestamp_text", "status")
_HEALTH_COLUMNS = (WIND_SPEED, ROTOR_SPEED, VIBRATION, TEMPERATURE, OIL_PRESSURE)

CONDITION = Feed(
    schemas.CONDITION_TOPIC,
    schemas.CONDITION_FEED,
    (*_BASE_COLUMNS, *_HEALTH_COLUMNS),
    condition_monitoring,
)
ASSETS = Feed(
    schemas.ASSET_TOPIC,
    schemas.ASSET_FEED,
    (*_BASE_COLUMNS, WIND_SPEED, ACTIVE_POWER),
    asset_events,
)
POWER_GRID = Feed(
    schemas.POWER_TOPIC,
    schemas.POWER_FEED,
    power_grid.INPUT_COLUMNS,
    power_by_arrival,
    power_grid.WINDOW_SECONDS,
)
ALERTS = Feed(
    schemas.ALERTS_TOPIC,
    schemas.ALERTS_FEED,
    (*_BASE_COLUMNS, *_HEALTH_COLUMNS, ACTIVE_POWER),
    vibration_alerts,
)
FEEDS = (CONDITION, ASSETS, POWER_GRID, ALERTS)


def build_feeds(
    severity: SeverityRule = SeverityRule(),
    alert_rule: AlertRule | PythonRule | Column = AlertRule(),
    window_seconds: int = power_grid.WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> tuple[Feed, ...]:
    """Build the four feeds with custom settings, using defaults for any that are omitted."""
    power_feed = POWER_GRID.using(seconds=window_seconds, slide_seconds=slide_seconds)
    return (
        CONDITION.using(rule=severity),
        ASSETS,
        power_feed,
        ALERTS.using(rule=alert_rule),
    )
