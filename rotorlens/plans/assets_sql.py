"""DuckDB reference SQL for the asset management queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    ARRIVAL_ORDER_SPEC,
    EVENT_ORDER_SPEC,
    HELD_MS,
    LOG_CTES,
    SEVERITY,
)

_HISTORY_CTE = f"""
history AS (
    SELECT *, lag(status) OVER ({EVENT_ORDER_SPEC}) AS from_status, {HELD_MS} AS held FROM timeline WHERE status IS NOT NULL
)"""

DERIVED_STATUS = f"""WITH {ARCHIVE_CTES}
SELECT reading_id, turbine_id, status AS reported_status,
    CASE WHEN configured_status = 'maintenance' THEN 'maintenance'
        WHEN bearing_degradation AND vibration > 12 THEN 'fault'
        WHEN wind > 3.5 AND wind <= 25 AND rated_power_kw > 0 THEN 'running' ELSE 'idle' END AS derived_status,
    status IS DISTINCT FROM derived_status AS disagrees
FROM readings JOIN fleet USING (turbine_id)"""

STATUS_TRANSITIONS = f"""WITH {ARCHIVE_CTES}, {_HISTORY_CTE}
SELECT reading_id, turbine_id, event_time AS changed_at, from_status, status AS to_status
FROM history WHERE status <> from_status"""

STATUS_TRANSITIONS_STREAM = f"""WITH {LOG_CTES},
accepted AS (
    FROM live WHERE turbine_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
    QUALIFY coalesce(event_time > max(event_time)
        OVER ({ARRIVAL_ORDER_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT turbine_id, event_time AS changed_at, lag(status) OVER ({ARRIVAL_ORDER_SPEC}) AS from_status, status AS to_status
FROM accepted QUALIFY from_status <> to_status"""

STATUS_EPISODES = f"""WITH {ARCHIVE_CTES}, {_HISTORY_CTE}
SELECT turbine_id, episode_number, status, min(event_time) AS started_at,
    lead(min(event_time)) OVER (PARTITION BY turbine_id ORDER BY episode_number) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (status IS DISTINCT FROM from_status) OVER ({EVENT_ORDER_SPEC}) AS episode_number FROM history)
GROUP BY turbine_id, episode_number, status"""

TURBINE_AVAILABILITY = f"""WITH {ARCHIVE_CTES}
SELECT turbine_id, event_time::DATE AS event_date,
    sum(if(status = 'running', held, 0))::BIGINT AS running_ms, sum(if(status = 'idle', held, 0))::BIGINT AS idle_ms,
    sum(if(status = 'fault', held, 0))::BIGINT AS fault_ms,
    sum(if(status = 'maintenance', held, 0))::BIGINT AS maintenance_ms,
    sum(if(status IN ('running', 'idle', 'fault', 'maintenance'), 0, held))::BIGINT AS other_ms,
    (running_ms + idle_ms) / nullif(running_ms + idle_ms + fault_ms + maintenance_ms, 0) AS availability
FROM (SELECT *, {HELD_MS} AS held FROM timeline) GROUP BY 1, 2"""

FAULT_RELIABILITY = f"""WITH {ARCHIVE_CTES}, {_HISTORY_CTE}
SELECT turbine_id, count(*) FILTER (status = 'fault' AND from_status IS DISTINCT FROM 'fault') AS faults,
    sum(if(status = 'running', held, 0)) / 1000 / nullif(faults, 0) AS mtbf_seconds,
    sum(if(status = 'fault', held, 0)) / 1000 / nullif(faults, 0) AS mttr_seconds
FROM history GROUP BY turbine_id"""

MAINTENANCE_COMPLIANCE = f"""WITH {ARCHIVE_CTES}
SELECT period_id, p.turbine_id, count(reading_id) AS readings, count(*) FILTER (status = 'maintenance') AS parked,
    count(*) FILTER (status = 'running') AS still_running,
    min(event_time) FILTER (status = 'maintenance') AS first_parked_at,
    max(event_time) FILTER (status = 'maintenance') AS last_parked_at
FROM periods p LEFT JOIN readings r
    ON p.turbine_id = r.turbine_id AND event_time >= starts_at AND event_time < coalesce(ends_at, 'infinity')
GROUP BY ALL"""

TURBINE_STATE_UPSERT = f"""WITH {LOG_CTES}
SELECT turbine_id, farm_id, event_time, status, active_power_kw, nacelle_vibration_mm_s, bearing_temp_celsius,
    {SEVERITY} AS severity, count(*) OVER (PARTITION BY turbine_id) AS readings
FROM live WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY turbine_id ORDER BY event_time DESC, arrived_at DESC, partition_id DESC, log_offset DESC
) = 1"""

SILENT_TURBINES_STREAM = f"""WITH {LOG_CTES}
SELECT turbine_id, arrived_at AS last_heard_at, farm_id,
    lead(arrived_at) OVER (PARTITION BY turbine_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT turbine_id, arrived_at FROM live) JOIN fleet USING (turbine_id)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM signals)) > arrived_at + INTERVAL 60 SECOND"""
