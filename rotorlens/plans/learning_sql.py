"""DuckDB reference SQL for the bearing temperature and survival models. The other models are tested on accuracy."""

from rotorlens.plans.shared_sql import ARCHIVE_CTES, LOG_CTES

BEARING_TEMPERATURE_MODEL = f"""WITH {ARCHIVE_CTES}, {LOG_CTES},
samples AS (FROM running WHERE temperature + power + rotor_rpm IS NOT NULL),
beyond_power AS (
    SELECT *, rotor_rpm - regr_slope(rotor_rpm, power) OVER (PARTITION BY turbine_id) * power AS speed_left FROM samples
),
speed_fits AS (
    SELECT turbine_id, regr_slope(temperature, speed_left) AS c FROM beyond_power WHERE isfinite(speed_left)
    GROUP BY turbine_id
    HAVING count(*) >= 30 AND count(DISTINCT power) > 1 AND count(DISTINCT rotor_rpm) > 1
        AND var_pop(speed_left) > 1e-12 * var_pop(rotor_rpm)
),
fits AS (
    SELECT turbine_id, c, regr_intercept(temperature - c * rotor_rpm, power) AS a,
        regr_slope(temperature - c * rotor_rpm, power) AS b
    FROM samples JOIN speed_fits USING (turbine_id) GROUP BY ALL
),
models AS (
    SELECT turbine_id, a, b, c, sqrt(avg(pow(temperature - a - b * power - c * rotor_rpm, 2))) AS rmse
    FROM samples JOIN fits USING (turbine_id) GROUP BY ALL
)
SELECT partition_id, log_offset, turbine_id, bearing_temp_celsius, a + b * power + c * rotor_rpm AS predicted_temp, rmse
FROM plausible_live JOIN models USING (turbine_id)
WHERE status = 'running' AND temperature > predicted_temp + 3 * rmse + 1e-6"""

BEARING_SURVIVAL = """
WITH lives AS (
    SELECT bearing_position, design, epoch_us(TIMESTAMP '2026-02-28 22:00:00') AS stop,
        least(epoch_us(removed_at), stop) - epoch_us(installed_at) AS life, life // 86400000000 AS age_days,
        epoch_us(removed_at) <= stop AND removal_reason = 'failure' AS failed
    FROM bearings WHERE life > 0
),
steps AS (
    SELECT bearing_position, design, age_days, at_risk, count(*) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY bearing_position, design ORDER BY age_days DESC) AS at_risk FROM lives)
    WHERE failed GROUP BY ALL
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY bearing_position, design ORDER BY age_days) AS survival
FROM steps"""
