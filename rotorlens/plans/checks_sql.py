"""DuckDB reference SQL for the acceptance checks and audits."""

from rotorlens.plans.shared_sql import LOG_CTES, SEVERITY, json_number, json_text

_FEED_CTES = f"""{LOG_CTES},
required(topic, names) AS (VALUES
    ('turbine-signals', ['turbine_id', 'farm_id', 'active_power_kw', 'wind_speed_m_s', 'nacelle_vibration_mm_s',
        'bearing_temp_celsius']),
    ('condition-monitoring', ['turbine_id', 'farm_id', 'nacelle_vibration_mm_s', 'bearing_temp_celsius',
        'oil_pressure_bar', 'severity', 'original_status']),
    ('alerts', ['turbine_id', 'nacelle_vibration_mm_s', 'bearing_temp_celsius']),
    ('power-grid', ['farm_id', 'window_start', 'window_end', 'total_power_kw', 'avg_power_kw', 'avg_wind_speed',
        'turbine_count', 'running_count'])
),
typed AS (
    SELECT topic, partition_id, log_offset, map_keys(fields) AS keys, NOT list_has_all(keys, names) AS incomplete,
        {json_text("turbine_id")} AS turbine_id, {json_text("farm_id")} AS farm_id, {json_text("status")} AS status,
        {json_text("severity")} AS severity, {json_number("nacelle_vibration_mm_s")} AS vibration,
        {json_number("bearing_temp_celsius")} AS temperature, {json_number("avg_grid_freq_hz")} AS hz,
        {json_number("total_power_kw")}::VARCHAR::DECIMAL(30, 8) AS total,
        {json_number("avg_power_kw")}::VARCHAR::DECIMAL(20, 8) AS mean,
        {json_number("turbine_count")}::VARCHAR::DECIMAL(14, 4) AS samples
    FROM messages LEFT JOIN required USING (topic) WHERE parsed
),
feed AS (
    SELECT *, {SEVERITY} AS expected, NOT (coalesce(vibration, 0) > 2.5 OR coalesce(temperature, 0) > 60) AS baseless,
        samples > 0 AND abs(total - mean * samples) >= 0.2 * mean * samples + 1 AS mismatched,
        hz <= 49.8 OR hz >= 50.2 AS off_band
    FROM typed
)"""


def _build_checks_sql(source: str, **checks: tuple[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, {metric_expr} AS observed, observed {condition} AS passed FROM {source}"
        for name, (metric_expr, condition) in checks.items()
    )


VERIFY_SIGNAL_TOPIC = f"WITH {LOG_CTES} " + _build_checks_sql(
    "(SELECT *, map_keys(fields) AS keys, keys @> ['turbine_id', 'active_power_kw'] AS is_reading FROM signals)",
    partitions=("count(DISTINCT partition_id)", ">= 3"),
    parses=("count(*) FILTER (NOT parsed)", "= 0"),
    reading_fields=("count(*) FILTER (parsed AND NOT is_reading)", "= 0"),
    farm_fields=(
        """count(*) FILTER (is_reading
            AND NOT keys @> ['farm_id', 'wind_speed_m_s', 'nacelle_vibration_mm_s', 'bearing_temp_celsius'])""",
        "= 0",
    ),
)

VERIFY_CONDITION_FEED = f"WITH {_FEED_CTES} " + _build_checks_sql(
    "feed WHERE topic = 'condition-monitoring'",
    messages=("count(*)", "> 0"),
    required_fields=("count(*) FILTER (incomplete)", "= 0"),
    severity=(
        """count(*) FILTER (severity IS DISTINCT FROM expected
            AND keys @> ['severity', 'nacelle_vibration_mm_s', 'bearing_temp_celsius'])""",
        "= 0",
    ),
    turbines=("count(DISTINCT turbine_id)", ">= 2"),
)

VERIFY_ALERT_FEED = f"WITH {_FEED_CTES} " + _build_checks_sql(
    "feed LEFT JOIN fleet USING (turbine_id) WHERE topic = 'alerts'",
    messages=("count(*)", "> 0"),
    required_fields=("count(*) FILTER (incomplete)", "= 0"),
    elevated=("count(*) FILTER (baseless)", "= 0"),
    degraded_source=("count(*) FILTER (bearing_degradation)", "> 0"),
)

VERIFY_POWER_FEED = f"WITH {_FEED_CTES} " + _build_checks_sql(
    "feed WHERE topic = 'power-grid'",
    messages=("count(*)", "> 0"),
    farms=("count(DISTINCT farm_id)", ">= 2"),
    required_fields=("count(*) FILTER (incomplete)", "= 0"),
    positive_count=("count(*) FILTER (samples <= 0)", "= 0"),
    total_matches=("count(*) FILTER (mismatched)", "= 0"),
    frequency=("count(*) FILTER (off_band)", "= 0"),
)

MISSING_FIELDS = f"""WITH {_FEED_CTES}
SELECT topic, field_name, count(log_offset) AS messages,
    count(*) FILTER (NOT map_contains(fields, field_name)) AS missing,
    count(*) FILTER (map_contains(fields, field_name) AND (fields[field_name] ->> '$') IS NULL) AS set_to_null
FROM (SELECT topic, unnest(names) AS field_name FROM required) LEFT JOIN (FROM messages WHERE parsed) USING (topic)
GROUP BY ALL"""

SEVERITY_AUDIT = f"""WITH {_FEED_CTES}
SELECT severity AS stored_severity, expected AS expected_severity, count(*) AS messages,
    severity IS NOT DISTINCT FROM expected AS agrees
FROM feed WHERE topic = 'condition-monitoring' GROUP BY ALL"""

FEED_VIOLATIONS = f"""WITH {_FEED_CTES}
FROM (
    SELECT topic, partition_id, log_offset, unnest([
        if(topic = 'alerts' AND baseless, 'not_elevated', NULL),
        if(topic = 'asset-events' AND status = 'running', 'running', NULL),
        if(topic = 'power-grid' AND samples <= 0, 'empty_window', NULL),
        if(topic = 'power-grid' AND mismatched, 'total_mismatch', NULL),
        if(topic = 'power-grid' AND off_band, 'frequency', NULL)
    ]) AS rule_name, farm_id FROM feed
) WHERE rule_name IS NOT NULL"""

FEED_REDELIVERIES = f"""WITH {LOG_CTES}
SELECT topic, arrived_at, partition_id, log_offset, count(*) OVER alike - 1 AS repeats,
    max(arrived_at) OVER alike AS last_repeat_at
FROM messages
WHERE topic <> 'turbine-signals' AND coalesce({json_text("turbine_id")}, {json_text("farm_id")}) IS NOT NULL
    AND coalesce({json_text("original_ts")}, {json_text("event_time_str")}, {json_text("window_start")}) IS NOT NULL
WINDOW alike AS (PARTITION BY topic, payload)
QUALIFY repeats > 0 AND row_number() OVER (alike ORDER BY arrived_at, partition_id, log_offset) = 1"""

ALERT_SHARE = f"""WITH {_FEED_CTES}
SELECT turbine_id, count(*) AS alerts, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS alert_rank, bearing_degradation
FROM feed LEFT JOIN fleet USING (turbine_id) WHERE topic = 'alerts' GROUP BY turbine_id, bearing_degradation"""
