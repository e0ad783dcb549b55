"""Column names and schemas for readings, stored tables and output feeds."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WIND_SPEED = "wind_speed_m_s"
WIND_DIRECTION = "wind_direction_deg"
ROTOR_SPEED = "rotor_rpm"
ACTIVE_POWER = "active_power_kw"
REACTIVE_POWER = "reactive_power_kvar"
VIBRATION = "nacelle_vibration_mm_s"
TEMPERATURE = "bearing_temp_celsius"
OIL_PRESSURE = "oil_pressure_bar"
FREQUENCY = "grid_frequency_hz"
YAW = "yaw_angle_deg"

MEASUREMENTS = (
    WIND_SPEED,
    WIND_DIRECTION,
    ROTOR_SPEED,
    ACTIVE_POWER,
    REACTIVE_POWER,
    VIBRATION,
    TEMPERATURE,
    OIL_PRESSURE,
    FREQUENCY,
    YAW,
)

# Valid status values for a turbine controller.
RUNNING, IDLE, FAULT, MAINTENANCE = STATUSES = (
    "running",
    "idle",
    "fault",
    "maintenance",
)

# The raw input topic and the four output feeds derived from it.
SIGNALS_TOPIC = "turbine-signals"
CONDITION_TOPIC = "condition-monitoring"
ASSET_TOPIC = "asset-events"
POWER_TOPIC = "power-grid"
ALERTS_TOPIC = "alerts"

# Columns that locate a message within its topic, and the sort key for arrival order.
LOG_POSITION_COLUMNS = ("partition_id", "log_offset")
ARRIVAL_ORDER = ("arrived_at", *LOG_POSITION_COLUMNS)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
INSTANT = TimestampType()
FLAG = BooleanType()


def columns(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# A raw reading as sent by the gateways. Decoding renames `timestamp` to `timestamp_text`.
READING = StructType(
    columns(TEXT, "turbine_id", "farm_id", "timestamp")
    + columns(NUMBER, *MEASUREMENTS)
    + columns(TEXT, "status")
)
READING_COLUMNS = ("turbine_id", "farm_id", "timestamp_text", *MEASUREMENTS, "status")

CONDITION_FEED = StructType(
    columns(TEXT, "turbine_id", "farm_id")
    + columns(NUMBER, VIBRATION, TEMPERATURE, OIL_PRESSURE, ROTOR_SPEED, WIND_SPEED)
    + columns(TEXT, "severity", "original_status")
    + columns(INSTANT, "processed_at")
    + columns(TEXT, "original_ts")
)
ASSET_FEED = StructType(
    columns(TEXT, "turbine_id", "farm_id", "status")
    + columns(NUMBER, WIND_SPEED, ACTIVE_POWER)
    + columns(TEXT, "event_time_str")
    + columns(INSTANT, "logged_at")
)
POWER_FEED = StructType(
    columns(TEXT, "farm_id")
    + columns(INSTANT, "window_start", "window_end")
    + columns(
        NUMBER, "total_power_kw", "avg_power_kw", "avg_wind_speed", "max_wind_speed"
    )
    + columns(NUMBER, "avg_grid_freq_hz", "min_grid_freq_hz", "max_grid_freq_hz")
    + columns(INTEGER, "turbine_count", "running_count")
)
ALERTS_FEED = StructType(
    columns(TEXT, "turbine_id", "farm_id")
    + columns(NUMBER, VIBRATION, TEMPERATURE, ACTIVE_POWER)
    + columns(TEXT, "status", "original_ts", "detected_at")
)

SIGNAL_MESSAGES = StructType(
    columns(INTEGER, *LOG_POSITION_COLUMNS)
    + columns(INSTANT, "arrived_at")
    + columns(TEXT, "message_key")
    + columns(BinaryType(), "payload")
)
FEED_MESSAGES = StructType(
    columns(TEXT, "topic")
    + columns(INTEGER, *LOG_POSITION_COLUMNS)
    + columns(INSTANT, "arrived_at")
    + columns(BinaryType(), "payload")
)
TURBINE_SIGNALS = StructType(
    columns(INTEGER, "reading_id")
    + columns(TEXT, "turbine_id", "farm_id", "timestamp_text")
    + columns(NUMBER, *MEASUREMENTS)
    + columns(TEXT, "status")
    + columns(INSTANT, "arrived_at")
)
FLEET = StructType(
    columns(TEXT, "turbine_id", "farm_id", "site_type")
    + columns(NUMBER, "rated_power_kw")
    + columns(TEXT, "configured_status")
    + columns(FLAG, "bearing_degradation")
)
MAINTENANCE_PERIODS = StructType(
    columns(INTEGER, "period_id")
    + columns(TEXT, "turbine_id")
    + columns(INSTANT, "starts_at", "ends_at")
    + columns(TEXT, "work_type", "remarks")
)
READING_REVIEWS = StructType(
    columns(INTEGER, "review_id", "reading_id")
    + columns(FLAG, "bearing_fault")
    + columns(INSTANT, "reviewed_at")
)
CONSUMER_COMMITS = StructType(
    columns(INTEGER, "commit_id")
    + columns(TEXT, "group_id")
    + columns(INTEGER, "partition_id", "next_offset")
    + columns(INSTANT, "committed_at")
)
BEARINGS = StructType(
    columns(INTEGER, "bearing_id")
    + columns(TEXT, "turbine_id", "bearing_position", "design")
    + columns(INSTANT, "installed_at", "removed_at")
    + columns(TEXT, "removal_reason")
)
BEARING_MEASUREMENTS = (VIBRATION, TEMPERATURE, OIL_PRESSURE)
BEARING_CHECKS = StructType(
    columns(INTEGER, "check_id", "bearing_id")
    + columns(INSTANT, "checked_at")
    + columns(NUMBER, "load_share", *BEARING_MEASUREMENTS)
)
SENSOR_RANGES = StructType(
    columns(TEXT, "measurement", "unit_name")
    + columns(NUMBER, "min_value", "max_value")
)
