"""DuckDB reference SQL for the archive queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    EVENT_ORDER_SPEC,
    LOG_CTES,
    floor_time,
)
from rotorlens.schemas import MEASUREMENTS

_ALL_MEASUREMENTS = ", ".join(MEASUREMENTS)
_UNPIVOT_MEASUREMENTS = f"unnest({list(MEASUREMENTS)}) AS measurement, unnest([{_ALL_MEASUREMENTS}]) AS value"

WITH_EVENT_TIME = (
    f"WITH {ARCHIVE_CTES} SELECT reading_id, timestamp_text, event_time FROM archived"
)

WITH_FLEET = """
SELECT reading_id, s.turbine_id, s.farm_id, f.turbine_id IS NOT NULL AS registered, site_type, rated_power_kw,
    configured_status, bearing_degradation
FROM turbine_signals s LEFT JOIN fleet f ON s.turbine_id = f.turbine_id"""

REGISTRY_RECONCILIATION = f"""WITH {ARCHIVE_CTES},
reported AS (
    SELECT turbine_id, sum(n)::BIGINT AS total, first(farm_id ORDER BY farm_id IS NULL, n DESC, farm_id) AS usual_farm
    FROM (SELECT turbine_id, farm_id, count(*) AS n FROM readings WHERE turbine_id IS NOT NULL GROUP BY ALL)
    GROUP BY turbine_id
)
SELECT turbine_id, coalesce(total, 0) AS readings, usual_farm AS reported_farm_id, farm_id AS registry_farm_id,
    CASE WHEN farm_id IS NULL THEN 'unregistered' WHEN total IS NULL THEN 'silent'
        WHEN usual_farm <> farm_id THEN 'other_farm' ELSE 'ok' END AS finding
FROM reported FULL JOIN fleet USING (turbine_id)"""

ARCHIVE_MERGE = f"""WITH {ARCHIVE_CTES}, {LOG_CTES}
SELECT turbine_id, timestamp_text, farm_id, {_ALL_MEASUREMENTS}, status,
    CASE WHEN count(log_offset) OVER same = 0 THEN 'archive' WHEN count(reading_id) OVER same = 0 THEN 'new'
        ELSE 'corrected' END AS origin
FROM (FROM archived UNION ALL BY NAME FROM live) WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same AS (PARTITION BY turbine_id, timestamp_text)
QUALIFY row_number() OVER (
    same ORDER BY log_offset IS NULL, arrived_at DESC, partition_id DESC, log_offset DESC, reading_id DESC
) = 1"""

QUARANTINE_READINGS = f"""WITH {ARCHIVE_CTES},
counted AS (
    SELECT reading_id, count(value) AS known,
        (count(*) FILTER (value < min_value OR value > max_value))::INT AS out_of_range
    FROM (SELECT reading_id, {_UNPIVOT_MEASUREMENTS} FROM readings) LEFT JOIN sensor_ranges USING (measurement)
    GROUP BY reading_id
)
SELECT reading_id,
    CASE WHEN turbine_id IS NULL THEN 'no_turbine'
        WHEN turbine_id NOT IN (SELECT turbine_id FROM fleet) THEN 'unknown_turbine'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN event_time NOT BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 24 HOUR THEN 'bad_clock'
        WHEN known = 0 THEN 'no_values' WHEN out_of_range > 0 THEN 'out_of_range' ELSE 'accepted' END AS verdict,
    out_of_range
FROM readings JOIN counted USING (reading_id)"""

TEN_MINUTE_STATISTICS = f"""WITH {ARCHIVE_CTES},
placed AS (
    SELECT *, {floor_time("event_time", 600)} AS window_start,
        count(status) OVER (PARTITION BY turbine_id, window_start, status) AS alike
    FROM plausible WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT turbine_id, window_start, count(*) AS readings, avg(wind) AS wind_mean, max(wind) AS wind_max,
    avg(power) AS power_mean, min(power) AS power_min, max(power) AS power_max,
    sqrt(avg(vibration * vibration)) AS vibration_rms, max(temperature) AS temperature_max,
    first(status ORDER BY alike DESC, status) AS main_status
FROM placed GROUP BY ALL"""

RESAMPLE_SIGNALS = f"""WITH {ARCHIVE_CTES}
SELECT turbine_id, {floor_time("event_time", 10)} + to_seconds(ahead) AS grid_time, reading_id, status, wind_speed_m_s,
    active_power_kw, nacelle_vibration_mm_s, bearing_temp_celsius
FROM (SELECT *, unnest(range(0, 70, 10)) AS ahead FROM timeline)
WHERE grid_time >= event_time AND grid_time < event_time + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY turbine_id, grid_time ORDER BY event_time DESC, reading_id DESC) = 1"""

REPORTING_GAPS = f"""WITH {ARCHIVE_CTES}
SELECT *, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM (SELECT turbine_id, event_time AS gap_start, lead(event_time) OVER ({EVENT_ORDER_SPEC}) AS gap_end FROM timeline)
WHERE gap_ms > 60000"""

SENSOR_FLATLINES = f"""WITH {ARCHIVE_CTES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, measurement ORDER BY event_time, reading_id)
        - row_number() OVER (PARTITION BY turbine_id, measurement, value ORDER BY event_time, reading_id) AS run
    FROM (SELECT turbine_id, event_time, reading_id, {_UNPIVOT_MEASUREMENTS} FROM timeline)
    WHERE value IS NOT NULL
        AND measurement IN ('wind_speed_m_s', 'nacelle_vibration_mm_s', 'bearing_temp_celsius', 'oil_pressure_bar')
)
SELECT measurement, first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, turbine_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, value AS stuck_value
FROM runs GROUP BY turbine_id, measurement, value, run HAVING count(*) >= 10"""

SIGNAL_QUALITY_PROFILE = f"""
WITH judged AS (
    SELECT *, isfinite(value) AND coalesce(value BETWEEN min_value AND max_value, true) AS is_usable
    FROM (SELECT farm_id, {_UNPIVOT_MEASUREMENTS} FROM (SELECT DISTINCT ON (reading_id) * FROM turbine_signals))
    LEFT JOIN sensor_ranges USING (measurement)
)
SELECT farm_id, measurement, count(*) FILTER (value IS NULL) AS missing,
    count(*) FILTER (NOT isfinite(value)) AS non_finite,
    count(*) FILTER (isfinite(value) AND NOT is_usable) AS out_of_range, count(*) FILTER (is_usable) AS usable,
    min(value) FILTER (is_usable) AS lowest, max(value) FILTER (is_usable) AS highest,
    avg(value) FILTER (is_usable) AS average
FROM judged GROUP BY ALL"""
