"""Shared CTEs and expressions for the DuckDB reference SQL. All timestamps are timezone-naive UTC."""

from rotorlens.schemas import MEASUREMENTS

SEVERITY = """CASE WHEN vibration > 10 OR temperature > 75 THEN 'critical'
    WHEN vibration > 5 OR temperature > 60 THEN 'warning' ELSE 'normal' END"""

IS_ALERT = """coalesce(status IS DISTINCT FROM 'maintenance'
    AND (vibration > if(starts_with(turbine_id, 'WTG-NA'), 4.0, 3.5) OR (vibration > 3 AND temperature > 65)), false)"""

NOMINAL_KW = """rated_power_kw
    * CASE WHEN wind < 3.5 OR wind > 25 THEN 0 WHEN wind >= 12 THEN 1 ELSE pow((wind - 3.5) / 8.5, 3) END"""

EVENT_ORDER_SPEC = "PARTITION BY turbine_id ORDER BY event_time, reading_id"
ARRIVAL_ORDER_SPEC = (
    "PARTITION BY turbine_id ORDER BY arrived_at, partition_id, log_offset"
)
HELD_MS = f"least(coalesce(epoch_ms(lead(event_time) OVER ({EVENT_ORDER_SPEC})) - epoch_ms(event_time), 0), 60000)"


def floor_time(timestamp_expr: str, window_seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned window containing the timestamp."""
    return f"time_bucket(INTERVAL {window_seconds} SECOND, {timestamp_expr}, TIMESTAMP '1970-01-01')"


def json_text(key: str) -> str:
    """Return SQL that extracts a text field from a parsed message."""
    return f"(fields['{key}'] ->> '$')"


def json_number(key: str) -> str:
    """Return SQL that extracts a numeric field from a parsed message, or NULL if it is not a finite number."""
    number = f"try_cast({json_text(key)} AS DOUBLE)"
    is_number = (
        rf"regexp_full_match({json_text(key)}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    )
    return f"if({is_number} AND isfinite({number}), {number}, NULL)"


def _to_utc(*columns: str) -> str:
    return ", ".join(f"make_timestamp(epoch_us({name})) AS {name}" for name in columns)


def _sensor_range_bound(bound: str, measurement: str) -> str:
    return f"(SELECT {bound} FROM sensor_ranges WHERE measurement = '{measurement}')"


_EVENT_TIME = r"""if(
    regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
    try_cast(timestamp_text[:19] AS TIMESTAMP)
        + to_milliseconds(rpad(regexp_extract(timestamp_text, '\.(\d{1,3})', 1), 3, '0')::INT)
        - to_minutes(coalesce(
            try_cast(regexp_extract(timestamp_text, '([+-]\d\d):\d\d$', 1) AS INT) * 60
            + try_cast(regexp_replace(timestamp_text, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0)),
    NULL)"""

_DERIVED_COLUMNS = f"""{_EVENT_TIME} AS event_time, wind_speed_m_s AS wind, active_power_kw AS power,
    nacelle_vibration_mm_s AS vibration, bearing_temp_celsius AS temperature, grid_frequency_hz AS frequency"""
_FINITE_MEASUREMENTS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASUREMENTS
)
_DECODED_MEASUREMENTS = ", ".join(
    f"{json_number(name)} AS {name}" for name in MEASUREMENTS
)
_IN_RANGE_MEASUREMENTS = ", ".join(
    f"if({name} < {_sensor_range_bound('min_value', name)} OR {name} > {_sensor_range_bound('max_value', name)}, NULL, {name}) AS {name}"
    for name in MEASUREMENTS
)
_TIMELINE_FILTER = "turbine_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 86400000000"

# Defines `archived` (all rows), `readings` (deduplicated), `plausible` (out-of-range values set to NULL), the two
# `timeline` CTEs (readings with a turbine ID and an event time within a day of arrival), `periods` and `labels`.
ARCHIVE_CTES = f"""
finite_rows AS (SELECT * REPLACE ({_FINITE_MEASUREMENTS}, {_to_utc("arrived_at")}) FROM turbine_signals),
archived AS (SELECT *, {_DERIVED_COLUMNS} FROM finite_rows),
readings AS (SELECT DISTINCT ON (reading_id) * FROM archived),
plausible AS (SELECT *, {_DERIVED_COLUMNS} FROM (SELECT DISTINCT ON (reading_id) * REPLACE ({_IN_RANGE_MEASUREMENTS}) FROM finite_rows)),
timeline AS (FROM readings WHERE {_TIMELINE_FILTER}),
plausible_timeline AS (FROM plausible WHERE {_TIMELINE_FILTER}),
running AS (FROM plausible WHERE turbine_id IS NOT NULL AND status = 'running'),
periods AS (SELECT * REPLACE ({_to_utc("starts_at", "ends_at")}) FROM maintenance_periods),
labels AS (
    SELECT DISTINCT ON (reading_id) reading_id, bearing_fault AS label FROM reading_reviews
    WHERE bearing_fault IS NOT NULL ORDER BY reading_id, reviewed_at DESC, review_id DESC
)"""

# Defines `messages` (all topics, with a `parsed` flag and a `fields` map), `signals` (raw topic only),
# and `live` and `plausible_live` (readings decoded from `signals`).
LOG_CTES = rf"""
texts AS (
    SELECT * REPLACE ({_to_utc("arrived_at")}), try(decode(payload)) AS body
    FROM (SELECT 'turbine-signals' AS topic, * FROM signal_messages UNION ALL BY NAME FROM feed_messages)
),
judged AS (
    SELECT *, coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{{')
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]'), false) AS parsed
    FROM texts
),
entries AS (
    SELECT topic, partition_id, log_offset, arrived_at, entry.key, entry.value, entry.type
    FROM judged, json_each(if(parsed, body, '{{}}')) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY topic, partition_id, log_offset, entry.key)
),
messages AS (
    SELECT judged.*, coalesce(found, MAP {{}}) AS fields FROM judged LEFT JOIN (
        SELECT topic, partition_id, log_offset, map_from_entries(list((key, value))) AS found FROM entries GROUP BY ALL
    ) USING (topic, partition_id, log_offset)
),
signals AS (FROM messages WHERE topic = 'turbine-signals'),
decoded AS (
    SELECT partition_id, log_offset, arrived_at, {json_text("turbine_id")} AS turbine_id,
        {json_text("farm_id")} AS farm_id, {json_text("timestamp")} AS timestamp_text, {_DECODED_MEASUREMENTS},
        {json_text("status")} AS status
    FROM signals WHERE parsed
),
live AS (SELECT *, {_DERIVED_COLUMNS} FROM decoded),
plausible_live AS (SELECT *, {_DERIVED_COLUMNS} FROM (SELECT * REPLACE ({_IN_RANGE_MEASUREMENTS}) FROM decoded))"""


def rounded_quotient(value: str, divisor: str, decimals: int) -> str:
    """Return a SQL aggregate dividing the exact decimal sum of `value` by `divisor`, rounded half away from zero."""
    scaled_sum = (
        f"sum(replace({value}::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT)"
    )
    scaled_divisor = f"({divisor} * {10 ** (18 - decimals)}::HUGEINT)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {scaled_divisor}) // (2 * {scaled_divisor})))::DOUBLE / {10**decimals}"


def build_farm_statistics_sql(
    source: str, window_start: str, window_seconds: int
) -> str:
    """Build a query that aggregates `source` into the power-grid feed's columns, per farm and time window."""
    return f"""
    SELECT farm_id, {window_start} AS window_start, {window_start} + INTERVAL {window_seconds} SECOND AS window_end,
        {rounded_quotient("power", "1", 1)} AS total_power_kw,
        {rounded_quotient("power", "count(power)", 1)} AS avg_power_kw,
        {rounded_quotient("wind", "count(wind)", 2)} AS avg_wind_speed,
        round(max(wind)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_wind_speed,
        {rounded_quotient("frequency", "count(frequency)", 3)} AS avg_grid_freq_hz,
        round(min(frequency)::VARCHAR::DECIMAL(38, 18), 3)::DOUBLE AS min_grid_freq_hz,
        round(max(frequency)::VARCHAR::DECIMAL(38, 18), 3)::DOUBLE AS max_grid_freq_hz,
        count(*) AS turbine_count, count(*) FILTER (status = 'running') AS running_count
    FROM {source} GROUP BY 1, 2, 3"""
