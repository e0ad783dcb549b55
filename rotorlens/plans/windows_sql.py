"""DuckDB reference SQL for the windowing and late-data queries."""

from rotorlens.plans.shared_sql import (
    ARCHIVE_CTES,
    LOG_CTES,
    build_farm_statistics_sql,
    floor_time,
)

_EVENT_WINDOW = floor_time("event_time", 30)
_ARRIVAL_WINDOW = floor_time("arrived_at", 30)

_EVENT_TIME_PROGRESS_CTE = f"""
progress AS (
    SELECT *, {_EVENT_WINDOW} + INTERVAL 30 SECOND AS window_end,
        max(event_time) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM readings
)"""

# Live readings, each with the watermark computed from all preceding ten-minute arrival windows.
_WATERMARK_CTE = f"""
spans AS (
    SELECT *, coalesce(max(event_time) OVER (
        ORDER BY epoch({floor_time("arrived_at", 600)}) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECOND, '-infinity') AS watermark
    FROM live WHERE event_time IS NOT NULL
)"""


def _build_sliding_statistics_sql(source: str, condition: str = "true") -> str:
    exploded = f"(SELECT *, unnest([0, 30, 60, 90]) AS back FROM {source} WHERE event_time IS NOT NULL) WHERE {condition}"
    return build_farm_statistics_sql(
        exploded, f"{_EVENT_WINDOW} - to_seconds(back)", 120
    )


POWER_GRID_STATS = f"WITH {ARCHIVE_CTES} " + build_farm_statistics_sql(
    "archived WHERE event_time IS NOT NULL", _EVENT_WINDOW, 30
)

POWER_GRID_SLIDING = f"WITH {ARCHIVE_CTES} " + _build_sliding_statistics_sql("archived")

POWER_GRID_CORRECTIONS = f"WITH {LOG_CTES} " + build_farm_statistics_sql(
    "live WHERE event_time IS NOT NULL", _EVENT_WINDOW, 30
)

POWER_GRID_EVENT_STREAM = f"""WITH {LOG_CTES}, {_WATERMARK_CTE}
FROM ({build_farm_statistics_sql(f"spans WHERE watermark < {_EVENT_WINDOW} + INTERVAL 30 SECOND", _EVENT_WINDOW, 30)})
WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(event_time) FROM live)"""

POWER_GRID_SLIDING_STREAM = f"""WITH {LOG_CTES}, {_WATERMARK_CTE}
FROM ({_build_sliding_statistics_sql("spans", f"watermark < {_EVENT_WINDOW} + to_seconds(120 - back)")})
WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(event_time) FROM live)"""

NETWORK_POWER_STREAM = f"""WITH {LOG_CTES}
SELECT site_type, window_start, count(*) AS turbines, sum(mean_kw) AS output_kw, sum(rated_power_kw) AS capacity_kw
FROM (
    SELECT turbine_id, {_ARRIVAL_WINDOW} AS window_start, avg(power) AS mean_kw
    FROM plausible_live WHERE power IS NOT NULL GROUP BY ALL
) JOIN fleet USING (turbine_id) GROUP BY ALL"""

LATE_READINGS = f"""WITH {ARCHIVE_CTES}, {_EVENT_TIME_PROGRESS_CTE}
SELECT reading_id, event_time, newest - INTERVAL 5 SECOND AS watermark,
    CASE WHEN event_time IS NULL THEN 'no_time' WHEN window_end <= watermark THEN 'dropped'
        WHEN event_time < watermark THEN 'late' ELSE 'on_time' END AS verdict
FROM progress"""

WATERMARK_DELAY_TUNING = f"""WITH {ARCHIVE_CTES}, {_EVENT_TIME_PROGRESS_CTE}
SELECT delay_seconds, count(event_time) AS readings,
    count(*) FILTER (newest >= window_end + to_seconds(delay_seconds)) AS dropped,
    count(DISTINCT (farm_id, window_end)) FILTER (newest >= window_end + to_seconds(delay_seconds)) AS windows_affected
FROM (SELECT unnest([0, 2, 5, 10, 30, 60, 300]) AS delay_seconds) LEFT JOIN progress ON event_time IS NOT NULL
GROUP BY delay_seconds"""

WINDOW_CLOCK_COMPARISON = f"""WITH {ARCHIVE_CTES},
placed AS (
    SELECT farm_id, {_EVENT_WINDOW} AS happened, {_ARRIVAL_WINDOW} AS arrived FROM readings WHERE event_time IS NOT NULL
)
SELECT farm_id, window_start, count(*) FILTER (happened = window_start) AS by_event,
    count(*) FILTER (arrived = window_start) AS by_arrival, count(*) FILTER (happened = arrived) AS by_both
FROM (SELECT *, happened AS window_start FROM placed UNION ALL SELECT *, arrived FROM placed WHERE arrived <> happened)
GROUP BY farm_id, window_start HAVING NOT (by_event = by_arrival AND by_event = by_both)"""

INGEST_DELAY_PROFILE = f"""WITH {ARCHIVE_CTES},
farms AS (
    SELECT farm_id, count(*) AS n, list(delay ORDER BY delay) AS delays, count(*) FILTER (delay > 5000) AS over_5s
    FROM (SELECT farm_id, floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay FROM readings)
    WHERE delay IS NOT NULL GROUP BY farm_id
)
SELECT farm_id, n AS readings, delays[1] AS min_ms, delays[ceil(n * 50 / 100)::BIGINT] AS p50_ms,
    delays[ceil(n * 95 / 100)::BIGINT] AS p95_ms, delays[ceil(n * 99 / 100)::BIGINT] AS p99_ms,
    delays[n] AS max_ms, over_5s
FROM farms"""

CLOCK_OFFSETS = f"""WITH {ARCHIVE_CTES}
SELECT turbine_id, count(*) AS readings, list(early ORDER BY early DESC)[ceil(count(*) / 20)::BIGINT] AS ahead_ms,
    ahead_ms > 5000 AS moves_watermark
FROM (SELECT turbine_id, ceil((epoch_us(event_time) - epoch_us(arrived_at)) / 1000)::BIGINT AS early FROM readings)
WHERE turbine_id IS NOT NULL AND early IS NOT NULL GROUP BY turbine_id HAVING count(*) >= 30"""

LINK_OUTAGES = f"""WITH {ARCHIVE_CTES},
gaps AS (
    SELECT farm_id, arrived_at AS down_at, lead(arrived_at) OVER (PARTITION BY farm_id ORDER BY arrived_at) AS up_at
    FROM readings QUALIFY up_at > down_at + INTERVAL 60 SECOND
)
SELECT farm_id, down_at, up_at, count(*) AS backlog, max(arrived_at) AS caught_up_at
FROM gaps JOIN readings USING (farm_id)
WHERE event_time BETWEEN down_at AND up_at AND arrived_at >= up_at
GROUP BY ALL HAVING min(event_time) <= up_at - INTERVAL 60 SECOND"""

LATE_DROPS_STREAM = f"""WITH {LOG_CTES}, {_WATERMARK_CTE}
SELECT farm_id, {_EVENT_WINDOW} AS window_start, count(*) AS readings,
    count(*) FILTER (watermark < {_EVENT_WINDOW} + INTERVAL 30 SECOND) AS counted, readings - counted AS dropped
FROM spans GROUP BY 1, 2"""
