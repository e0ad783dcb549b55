"""What the condition-monitoring queries return, stated for DuckDB."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    ARRIVAL_ORDER_SPEC,
    EVENT_ORDER_SPEC,
    HELD_MS,
    LOG_CTES,
    SEVERITY,
    floor_time,
)

_TEN_MINUTE_WINDOW = floor_time("event_time", 600)


def _build_baseline_anomalies_sql(
    id_columns: str, source: str, window_spec: str
) -> str:
    return f"""
    SELECT {id_columns}, nacelle_vibration_mm_s, avg(vibration) OVER recent AS baseline_mean,
        avg(vibration) OVER recent + 3 * stddev_samp(vibration) OVER recent AS baseline_limit
    FROM {source} WHERE turbine_id IS NOT NULL AND vibration IS NOT NULL AND status IS DISTINCT FROM 'maintenance'
    WINDOW recent AS ({window_spec} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 30 AND vibration > baseline_limit + 1e-6"""


SEVERITY_BY_HOUR = f"""WITH {ARCHIVE_CTES},
hours AS (
    SELECT turbine_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (severity = 'normal') AS normal_count,
        count(*) FILTER (severity = 'warning') AS warning_count,
        count(*) FILTER (severity = 'critical') AS critical_count,
        arg_max(severity, list_position(['normal', 'warning', 'critical'], severity)) AS worst_severity
    FROM (SELECT *, {SEVERITY} AS severity FROM readings)
    WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.critical_count - earlier.critical_count AS critical_change
FROM hours this LEFT JOIN hours earlier
    ON earlier.turbine_id = this.turbine_id AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR"""

SEVERITY_ESCALATIONS = f"""WITH {ARCHIVE_CTES},
graded AS (
    SELECT *, {SEVERITY} AS severity, count(*) FILTER (severity = 'normal') OVER ({EVENT_ORDER_SPEC}) AS run
    FROM timeline
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, turbine_id, min(event_time) AS warned_at,
    min(event_time) FILTER (severity = 'critical') AS critical_at,
    list_position(list(severity ORDER BY event_time, reading_id), 'critical')::BIGINT - 1 AS warnings_before,
    count(*) AS readings
FROM graded WHERE severity <> 'normal' GROUP BY turbine_id, run HAVING warnings_before > 0"""

SUSTAINED_OVERHEATING = f"""WITH {ARCHIVE_CTES},
held AS (SELECT *, {HELD_MS} AS held FROM plausible_timeline WHERE temperature IS NOT NULL),
summed AS (
    SELECT *, sum((temperature::VARCHAR::DECIMAL(24, 9) - 60) * held::INT) OVER ({EVENT_ORDER_SPEC}) AS balance FROM held
),
heated AS (SELECT *, balance - least(0, min(balance) OVER ({EVENT_ORDER_SPEC})) AS heat FROM summed)
SELECT turbine_id, max(heat)::DOUBLE / 1000 AS peak_heat,
    last(heat ORDER BY event_time, reading_id)::DOUBLE / 1000 AS final_heat,
    min(event_time) FILTER (heat > 600000) AS alarm_at
FROM heated GROUP BY turbine_id"""

PEER_TEMPERATURE_DEVIATION = f"""WITH {ARCHIVE_CTES}
SELECT *, median(turbine_mean) OVER farm AS farm_median, count(*) OVER farm AS turbines
FROM (
    SELECT turbine_id, {_TEN_MINUTE_WINDOW} AS window_start, fleet.farm_id, avg(temperature) AS turbine_mean
    FROM running JOIN fleet USING (turbine_id) WHERE temperature IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
WINDOW farm AS (PARTITION BY farm_id, window_start) QUALIFY turbines >= 3 AND turbine_mean - farm_median > 5.000001"""

SIGNAL_CORRELATIONS = f"""WITH {ARCHIVE_CTES},
samples AS (
    SELECT reading_id, turbine_id, unnest([power, temperature, vibration, oil_pressure_bar]) AS value,
        unnest(['active_power_kw', 'bearing_temp_celsius', 'nacelle_vibration_mm_s', 'oil_pressure_bar']) AS name
    FROM running
)
SELECT a.turbine_id, a.name AS signal_a, b.name AS signal_b, count(a.value + b.value) AS readings,
    if(readings >= 30 AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1, corr(a.value, b.value), NULL) AS correlation
FROM samples a JOIN samples b ON a.reading_id = b.reading_id AND a.name < b.name GROUP BY 1, 2, 3"""

BASELINE_ANOMALIES = f"WITH {ARCHIVE_CTES} " + _build_baseline_anomalies_sql(
    "reading_id, turbine_id, event_time", "plausible_timeline", EVENT_ORDER_SPEC
)

BASELINE_ANOMALIES_STREAM = f"WITH {LOG_CTES} " + _build_baseline_anomalies_sql(
    "partition_id, log_offset, turbine_id", "plausible_live", ARRIVAL_ORDER_SPEC
)

HISTORICAL_BASELINE_STREAM = f"""WITH {ARCHIVE_CTES}, {LOG_CTES},
baselines AS (
    SELECT turbine_id, median(vibration) AS baseline_median, median(vibration) + 6 * mad(vibration) AS baseline_limit
    FROM running GROUP BY turbine_id HAVING count(vibration) >= 30
)
SELECT partition_id, log_offset, turbine_id, nacelle_vibration_mm_s, baseline_median, baseline_limit
FROM plausible_live JOIN baselines USING (turbine_id) WHERE status = 'running' AND vibration > baseline_limit + 1e-6"""

CLIPPED_BASELINES = f"""WITH RECURSIVE {ARCHIVE_CTES},
passes AS (
    SELECT turbine_id, count(*) AS readings, 0 AS rounds, list(vibration) AS remaining
    FROM running WHERE vibration IS NOT NULL GROUP BY turbine_id HAVING count(*) >= 30
    UNION ALL
    SELECT turbine_id, readings, rounds + 1, [x FOR x IN remaining IF abs(x - mean) <= 3 * spread + 1e-6] AS inside
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS spread FROM passes)
    WHERE len(inside) < len(remaining)
)
SELECT turbine_id, readings, len(remaining) AS kept, rounds, list_avg(remaining) AS baseline_mean,
    list_avg(remaining) + 3 * list_stddev_samp(remaining) AS baseline_limit
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY turbine_id)"""

VIBRATION_TREND = f"""WITH {ARCHIVE_CTES},
points AS (
    SELECT turbine_id, level, (epoch(start) - max(epoch(start)) OVER (PARTITION BY turbine_id)) / 3600 AS hours
    FROM (
        SELECT turbine_id, {_TEN_MINUTE_WINDOW} AS start, median(vibration) AS level
        FROM plausible_timeline WHERE status = 'running' AND vibration IS NOT NULL GROUP BY ALL
    )
)
SELECT turbine_id, count(*) AS points, regr_slope(level, hours) AS slope_per_hour,
    regr_intercept(level, hours) AS latest_level
FROM points GROUP BY turbine_id HAVING count(*) >= 6"""
