"""DuckDB reference SQL for the feed queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    IS_ALERT,
    LOG_CTES,
    SEVERITY,
    build_farm_statistics_sql,
    floor_time,
)

_ARRIVAL_WINDOW = floor_time("arrived_at", 30)
_CONDITION_COLUMNS = f"""turbine_id, farm_id, nacelle_vibration_mm_s, bearing_temp_celsius, oil_pressure_bar, rotor_rpm,
    wind_speed_m_s, {SEVERITY} AS severity, status AS original_status,
    date_trunc('millisecond', arrived_at) AS processed_at, timestamp_text AS original_ts"""
_ASSET_COLUMNS = """turbine_id, farm_id, status, wind_speed_m_s, active_power_kw, timestamp_text AS event_time_str,
    date_trunc('millisecond', arrived_at) AS logged_at"""
_ALERT_COLUMNS = """turbine_id, farm_id, nacelle_vibration_mm_s, bearing_temp_celsius, active_power_kw, status,
    timestamp_text AS original_ts, timestamp_text AS detected_at"""


def _build_arrival_windows_sql(source: str) -> str:
    return build_farm_statistics_sql(
        f"{source} WHERE timestamp_text IS NOT NULL", _ARRIVAL_WINDOW, 30
    )


def _build_feed_messages_sql(source: str) -> str:
    return f"""
    SELECT 'condition-monitoring' AS topic, farm_id, arrived_at FROM {source}
    UNION ALL SELECT 'asset-events', farm_id, arrived_at FROM {source} WHERE status <> 'running'
    UNION ALL SELECT DISTINCT 'power-grid', farm_id, {_ARRIVAL_WINDOW} FROM {source} WHERE timestamp_text IS NOT NULL
    UNION ALL SELECT 'alerts', farm_id, arrived_at FROM {source} WHERE {IS_ALERT}"""


CONDITION_MONITORING_JOB = f"WITH {LOG_CTES} SELECT {_CONDITION_COLUMNS} FROM live"

ASSET_EVENTS_JOB = (
    f"WITH {LOG_CTES} SELECT {_ASSET_COLUMNS} FROM live WHERE status <> 'running'"
)

POWER_GRID_JOB = f"WITH {LOG_CTES} {_build_arrival_windows_sql('live')}"

VIBRATION_ALERTS_JOB = (
    f"WITH {LOG_CTES} SELECT {_ALERT_COLUMNS} FROM live WHERE {IS_ALERT}"
)

FAN_OUT_JOB = f"WITH {LOG_CTES} SELECT topic, farm_id, count(*) AS messages FROM ({_build_feed_messages_sql('live')}) GROUP BY ALL"

FINITE_RUN_JOB = f"""WITH {ARCHIVE_CTES}
SELECT topic, farm_id, count(*) AS messages, count(*) AS readings, NULL::TIMESTAMP AS last_window_end
FROM ({_build_feed_messages_sql("readings")}) WHERE topic <> 'power-grid' GROUP BY ALL
UNION ALL SELECT 'power-grid', farm_id, count(*), sum(turbine_count)::BIGINT, max(window_end)
FROM ({_build_arrival_windows_sql("readings")}) GROUP BY ALL"""

USER_SETTINGS_JOB = f"""WITH {LOG_CTES}
SELECT topic, farm_id, turbine_id, severity, window_start, count(*) AS readings FROM (
    SELECT 'condition-monitoring' AS topic, farm_id, turbine_id,
        CASE WHEN vibration > 5 THEN 'critical' WHEN temperature > 70 THEN 'warning' ELSE 'normal' END AS severity
    FROM live
    UNION ALL BY NAME SELECT 'alerts' AS topic, farm_id, turbine_id FROM live
    WHERE turbine_id IS NOT NULL AND vibration + temperature IS NOT NULL AND status <> 'maintenance'
        AND (vibration > 5 OR temperature > 65)
    UNION ALL BY NAME SELECT 'power-grid' AS topic, farm_id,
        {_ARRIVAL_WINDOW} - to_seconds(unnest([0, 30, 60, 90])) AS window_start
    FROM live WHERE timestamp_text IS NOT NULL
) GROUP BY ALL"""

CRASH_RECOVERY_JOB = f"""WITH {LOG_CTES}
SELECT farm_id, window_start, total_power_kw, turbine_count, turbine_count AS graded
FROM ({_build_arrival_windows_sql('live')})"""

BACKFILL_FEEDS = f"""WITH {ARCHIVE_CTES}
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS row_count FROM ({_build_feed_messages_sql("archived")})
GROUP BY ALL"""

CUSTOM_RULE_ALERTS = f"""WITH {ARCHIVE_CTES}
SELECT {_ALERT_COLUMNS} FROM archived
WHERE {IS_ALERT} AND turbine_id IS NOT NULL AND temperature IS NOT NULL AND status IS NOT NULL"""

NAMED_RULES_CROSSTAB = f"""WITH {ARCHIVE_CTES}
SELECT farm_id, {SEVERITY} AS severity, {IS_ALERT} AS is_alert, count(*) AS readings FROM archived GROUP BY ALL"""

CONDITION_MONITORING = f"WITH {ARCHIVE_CTES} SELECT {_CONDITION_COLUMNS} FROM archived"

ASSET_EVENTS = f"WITH {ARCHIVE_CTES} SELECT {_ASSET_COLUMNS} FROM archived WHERE status <> 'running'"

POWER_GRID_PROC_TIME = f"WITH {ARCHIVE_CTES} {_build_arrival_windows_sql('archived')}"

VIBRATION_ALERTS = (
    f"WITH {ARCHIVE_CTES} SELECT {_ALERT_COLUMNS} FROM archived WHERE {IS_ALERT}"
)
