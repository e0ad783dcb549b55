"""DuckDB reference SQL for the production and grid queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    HELD_MS,
    NOMINAL_KW,
    floor_time,
    rounded_quotient,
)

EXPECTED_POWER = f"""WITH {ARCHIVE_CTES}
SELECT reading_id, turbine_id, wind_speed_m_s, active_power_kw, {NOMINAL_KW} AS expected_power_kw,
    power - expected_power_kw AS deviation_kw
FROM readings LEFT JOIN fleet USING (turbine_id)"""

HOURLY_ENERGY = f"""WITH {ARCHIVE_CTES},
held AS (
    SELECT turbine_id, power, {HELD_MS} AS held, date_trunc('hour', event_time) AS own_hour,
        epoch_ms(own_hour) + 3600000 - epoch_ms(event_time) AS left_in_hour
    FROM plausible_timeline WHERE power IS NOT NULL
)
SELECT turbine_id, hour_start, sum(part)::BIGINT AS covered_ms, sum(power * part) / 3.6e6 AS energy_kwh
FROM (
    SELECT turbine_id, power, own_hour AS hour_start, least(held, left_in_hour) AS part FROM held
    UNION ALL SELECT turbine_id, power, own_hour + INTERVAL 1 HOUR, held - left_in_hour FROM held
) WHERE part > 0 GROUP BY ALL"""

LOST_ENERGY_BY_STATUS = f"""WITH {ARCHIVE_CTES}
SELECT farm_id, if(status IN ('running', 'idle', 'fault', 'maintenance'), status, 'other') AS cause,
    sum(held)::BIGINT AS held_ms, sum(greatest(shortfall, 0) * held) / 3.6e6 AS lost_kwh
FROM (
    SELECT fleet.farm_id, status, {NOMINAL_KW} - power AS shortfall, {HELD_MS} AS held
    FROM plausible_timeline JOIN fleet USING (turbine_id) WHERE wind IS NOT NULL AND power IS NOT NULL
) GROUP BY ALL"""

CAPACITY_FACTOR_ROLLUP = f"""WITH {ARCHIVE_CTES}
SELECT CASE WHEN site_type IS NULL THEN 'fleet' WHEN farm_id IS NULL THEN 'site_type'
        WHEN turbine_id IS NULL THEN 'farm' ELSE 'turbine' END AS grain,
    site_type, farm_id, turbine_id, count(*) AS turbines, sum(mean_kw) AS output_kw, sum(rated_power_kw) AS capacity_kw,
    output_kw / nullif(capacity_kw, 0) AS capacity_factor
FROM fleet JOIN (SELECT turbine_id, avg(power) AS mean_kw FROM plausible WHERE power IS NOT NULL GROUP BY 1)
    USING (turbine_id)
GROUP BY ROLLUP (site_type, farm_id, turbine_id) HAVING count(*) > 0"""

MEASURED_POWER_CURVE = f"""WITH {ARCHIVE_CTES}
SELECT rated_power_kw, floor(wind * 2) / 2 AS wind_bin, count(*) AS readings, count(DISTINCT turbine_id) AS turbines,
    avg(wind) AS mean_wind, avg(power) AS mean_power_kw, median(power) AS median_power_kw
FROM running JOIN fleet USING (turbine_id) WHERE wind IS NOT NULL AND power IS NOT NULL GROUP BY ALL"""

UNDERPERFORMING_TURBINES = f"""WITH {ARCHIVE_CTES}
SELECT farm_id, (row_number() OVER (PARTITION BY farm_id ORDER BY performance, turbine_id))::INT AS farm_rank,
    turbine_id, readings, performance
FROM (
    SELECT fleet.farm_id, turbine_id, count(*) AS readings, sum(power) / sum({NOMINAL_KW}) AS performance
    FROM running JOIN fleet USING (turbine_id) WHERE wind IS NOT NULL AND power IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 30 AND sum({NOMINAL_KW}) > 0
) QUALIFY farm_rank <= 3"""

YAW_MISALIGNMENT = f"""WITH {ARCHIVE_CTES}
SELECT turbine_id, readings, if(sqrt(x * x + y * y) >= 1e-6, degrees(atan2(y, x)), NULL) AS offset_deg,
    sqrt(x * x + y * y) AS steadiness
FROM (
    SELECT turbine_id, count(angle) AS readings, avg(cos(angle)) AS x, avg(sin(angle)) AS y
    FROM (SELECT turbine_id, radians(yaw_angle_deg - wind_direction_deg) AS angle FROM running) GROUP BY turbine_id
) WHERE readings >= 30"""

FARM_RAMP_EVENTS = f"""WITH {ARCHIVE_CTES},
outputs AS (
    SELECT turbine_id, date_trunc('minute', event_time) AS minute_start, avg(power) AS kw
    FROM plausible WHERE power IS NOT NULL GROUP BY ALL
)
SELECT farm_id, this.minute_start, count(*) AS turbines, sum(rated_power_kw) AS capacity_kw,
    sum(this.kw - earlier.kw) AS change_kw
FROM fleet JOIN outputs this USING (turbine_id) JOIN outputs earlier
    ON earlier.turbine_id = this.turbine_id AND earlier.minute_start = this.minute_start - INTERVAL 1 MINUTE
GROUP BY 1, 2 HAVING abs(change_kw) > capacity_kw / 10 + 1e-6"""

FREQUENCY_EXCURSIONS = f"""WITH {ARCHIVE_CTES},
means AS (
    SELECT farm_id, {floor_time("event_time", 30)} AS start, {rounded_quotient("frequency", "count(*)", 3)} AS hz,
        CASE WHEN hz <= 49.8 THEN 'low' WHEN hz >= 50.2 THEN 'high' END AS side
    FROM plausible WHERE farm_id IS NOT NULL AND frequency IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
),
marked AS (
    SELECT *, lag(start) OVER (PARTITION BY farm_id, side ORDER BY start)
        IS DISTINCT FROM start - INTERVAL 30 SECOND AS opens
    FROM means WHERE side IS NOT NULL
)
SELECT farm_id, min(start) AS started_at, max(start) + INTERVAL 30 SECOND AS ended_at, side,
    arg_max(hz, abs(hz - 50)) AS extreme_hz
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY farm_id ORDER BY start) AS spell FROM marked)
GROUP BY farm_id, side, spell"""
