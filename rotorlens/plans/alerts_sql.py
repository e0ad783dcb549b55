"""DuckDB reference SQL for the alert queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    ARRIVAL_ORDER_SPEC,
    IS_ALERT,
    LOG_CTES,
)


def _outside_maintenance(time_column: str) -> str:
    return f"""NOT EXISTS (
        FROM periods p
        WHERE p.turbine_id = r.turbine_id AND r.{time_column} >= starts_at AND r.{time_column} < coalesce(ends_at, 'infinity')
    )"""


SUPPRESS_IN_MAINTENANCE = f"""WITH {ARCHIVE_CTES}
SELECT reading_id, turbine_id, event_time, nacelle_vibration_mm_s, bearing_temp_celsius
FROM readings r WHERE {IS_ALERT} AND {_outside_maintenance("event_time")}"""

LAST_SERVICE_BEFORE_ALERT = f"""WITH {ARCHIVE_CTES}
SELECT reading_id, r.turbine_id, event_time, period_id, work_type,
    (epoch_us(event_time) - epoch_us(ends_at)) / 3.6e9 AS hours_since
FROM (FROM readings WHERE {IS_ALERT}) r
LEFT JOIN periods p ON p.turbine_id = r.turbine_id AND starts_at < ends_at AND ends_at <= event_time
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ends_at DESC, period_id DESC) = 1"""

THRESHOLD_BACKTEST = f"""WITH {ARCHIVE_CTES},
tried AS (
    SELECT *, coalesce(vibration > vibration_limit OR (vibration > 3 AND temperature > 65), false) AS raised
    FROM (
        SELECT site_type, vibration, temperature, label, unnest([3, 3.5, 4, 4.5, 5, 6]::DOUBLE[]) AS vibration_limit
        FROM readings JOIN fleet USING (turbine_id) LEFT JOIN labels USING (reading_id)
        WHERE status IS DISTINCT FROM 'maintenance'
    )
)
SELECT site_type, vibration_limit, count(*) FILTER (raised) AS alerts, count(*) FILTER (raised AND label) AS confirmed,
    count(*) FILTER (raised AND NOT label) AS false_alarms, count(*) FILTER (label AND NOT raised) AS missed
FROM tried GROUP BY ALL"""

ALERT_DISPATCH_STREAM = f"""WITH RECURSIVE {ARCHIVE_CTES}, {LOG_CTES},
kept AS MATERIALIZED (
    SELECT partition_id, log_offset, r.turbine_id, f.farm_id, arrived_at
    FROM (FROM live WHERE {IS_ALERT}) r JOIN fleet f ON f.turbine_id = r.turbine_id
    WHERE {_outside_maintenance("arrived_at")}
),
paged AS (
    SELECT *, 1::BIGINT AS page_number FROM kept QUALIFY row_number() OVER ({ARRIVAL_ORDER_SPEC}) = 1
    UNION ALL
    FROM (
        SELECT kept.*, page_number + 1 FROM kept JOIN paged
            ON kept.turbine_id = paged.turbine_id AND kept.arrived_at >= paged.arrived_at + INTERVAL 300 SECOND
    ) QUALIFY row_number() OVER ({ARRIVAL_ORDER_SPEC}) = 1
)
SELECT * RENAME (arrived_at AS paged_at) FROM paged"""

ALERT_INCIDENTS_STREAM = f"""WITH {LOG_CTES},
marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER ({ARRIVAL_ORDER_SPEC}) + INTERVAL 60 SECOND AS after_quiet
    FROM live WHERE turbine_id IS NOT NULL AND {IS_ALERT}
)
SELECT turbine_id, min(arrived_at) AS started_at, max(arrived_at) AS last_alert_at, count(*) AS alerts,
    max(vibration) AS peak_vibration
FROM (SELECT *, count(*) FILTER (after_quiet) OVER ({ARRIVAL_ORDER_SPEC}) AS incident FROM marked)
GROUP BY turbine_id, incident"""

ALERTS_BEFORE_FAULTS_STREAM = f"""WITH {LOG_CTES}
SELECT f.partition_id, f.log_offset, f.turbine_id, f.arrived_at AS fault_at, count(a.arrived_at) AS prior_alerts,
    min(a.arrived_at) AS first_alert_at
FROM live f LEFT JOIN (FROM live WHERE {IS_ALERT}) a
    ON a.turbine_id = f.turbine_id AND a.arrived_at < f.arrived_at
        AND a.arrived_at >= f.arrived_at - INTERVAL 120 SECOND
WHERE f.turbine_id IS NOT NULL AND f.status = 'fault' GROUP BY ALL"""

SCHEDULE_REFRESH_STREAM = f"""WITH {LOG_CTES}, {ARCHIVE_CTES},
clock AS (SELECT min(arrived_at) AS began, (epoch_us(began) + epoch_us(max(arrived_at))) // 2 AS cut FROM signals)
SELECT partition_id, log_offset, r.turbine_id, arrived_at, min(period_id) AS period_id,
    count(period_id) = 0 AS dispatched
FROM (FROM live, clock WHERE {IS_ALERT}) r
LEFT JOIN periods p ON p.turbine_id = r.turbine_id
    AND arrived_at >= starts_at AND arrived_at < coalesce(ends_at, 'infinity')
    AND (starts_at <= began OR epoch_us(arrived_at) > cut)
GROUP BY ALL"""
