"""DuckDB reference SQL for the message-log queries."""

from rotorlens.plans.shared_sql import LOG_CTES, json_text
from rotorlens.schemas import READING

_CONSUMER_GROUP_CTES = """
seen AS (
    SELECT *, max(log_offset) OVER (PARTITION BY partition_id) + 1 AS end_offset
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id FROM signals)
    LEFT JOIN (
        SELECT DISTINCT ON (group_id, partition_id) group_id, partition_id, next_offset FROM consumer_commits
        ORDER BY group_id, partition_id, committed_at DESC, commit_id DESC
    ) USING (group_id, partition_id)
)"""

DECODE_SIGNALS = f"WITH {LOG_CTES} SELECT * EXCLUDE (arrived_at) FROM decoded"

DECODE_SUBSET = f"""WITH {LOG_CTES}
SELECT partition_id, log_offset, turbine_id, farm_id, timestamp_text, status, wind_speed_m_s, rotor_rpm,
    nacelle_vibration_mm_s, bearing_temp_celsius, oil_pressure_bar, active_power_kw
FROM decoded"""

PREVIEW_SIGNALS = f"""WITH {LOG_CTES}
SELECT partition_id, log_offset, turbine_id, active_power_kw, nacelle_vibration_mm_s, status
FROM decoded ORDER BY arrived_at, partition_id, log_offset LIMIT 10"""

DEDUPE_SIGNALS_STREAM = f"""WITH {LOG_CTES}
SELECT partition_id, log_offset, turbine_id, timestamp_text, active_power_kw, nacelle_vibration_mm_s FROM live
QUALIFY turbine_id IS NULL OR event_time IS NULL
    OR row_number() OVER (PARTITION BY turbine_id, timestamp_text ORDER BY arrived_at, partition_id, log_offset) = 1"""

UNPARSEABLE_MESSAGES = f"""WITH {LOG_CTES}
SELECT topic, partition_id, log_offset,
    CASE WHEN size = 0 THEN 'empty' WHEN body IS NULL THEN 'not_utf8' ELSE 'not_json_object' END AS reason,
    size AS payload_bytes
FROM (SELECT *, coalesce(octet_length(payload), 0) AS size FROM messages WHERE NOT parsed)"""

PARTITION_PROFILE = f"""WITH {LOG_CTES}
SELECT topic, partition_id, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(DISTINCT message_key) AS distinct_keys, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM texts GROUP BY topic, partition_id"""

OFFSET_GAPS = f"""WITH {LOG_CTES}
SELECT *, before_offset - after_offset - 1 AS missing FROM (
    SELECT topic, partition_id,
        lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS after_offset,
        log_offset AS before_offset
    FROM texts
) WHERE missing > 0"""

KEY_ROUTING_AUDIT = f"""WITH {LOG_CTES},
routed AS (
    SELECT message_key, partition_id, {json_text("turbine_id")} AS turbine_id,
        count(*) OVER (PARTITION BY message_key, partition_id) AS together
    FROM signals
)
SELECT message_key, count(*) AS messages, count(DISTINCT partition_id) AS partition_count,
    first(partition_id ORDER BY together DESC, partition_id) AS main_partition_id, count(*) - max(together) AS strays,
    count(turbine_id) FILTER (turbine_id IS DISTINCT FROM message_key) AS mismatched
FROM routed GROUP BY message_key"""

SCHEMA_DRIFT = f"""WITH {LOG_CTES}
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number' END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_seen_at, key IN {tuple(READING.names)} AS declared
FROM entries WHERE topic = 'turbine-signals' GROUP BY ALL"""

CONSUMER_LAG = f"""WITH {LOG_CTES}, {_CONSUMER_GROUP_CTES}
SELECT group_id, partition_id, next_offset, end_offset,
    count(*) FILTER (coalesce(log_offset >= next_offset, true)) AS unread,
    min(arrived_at) FILTER (coalesce(log_offset >= next_offset, true)) AS oldest_unread_at
FROM seen GROUP BY ALL"""

CONSUMER_LAG_HISTORY = """
WITH raw AS (
    SELECT partition_id, log_offset, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute
    FROM signal_messages
),
states AS (
    SELECT *,
        (
            SELECT max(log_offset) + 1 FROM raw WHERE partition_id = p.partition_id AND minute <= window_start
        ) AS end_offset,
        (
            SELECT next_offset FROM consumer_commits
            WHERE group_id = g.group_id AND partition_id = p.partition_id
                AND epoch_us(committed_at) < epoch_us(window_start + INTERVAL 1 MINUTE)
            ORDER BY committed_at DESC, commit_id DESC LIMIT 1
        ) AS next_offset
    FROM (SELECT DISTINCT group_id FROM consumer_commits) g, (SELECT DISTINCT partition_id FROM raw) p,
        (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS window_start FROM raw)
)
SELECT *, (
    SELECT count(*) FROM raw
    WHERE partition_id = states.partition_id AND log_offset < end_offset AND coalesce(log_offset >= next_offset, true)
) AS unread
FROM states"""

CONSUMER_REWINDS = """
SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at),
    lag(next_offset) OVER (PARTITION BY group_id, partition_id ORDER BY committed_at, commit_id) AS previous_offset,
    previous_offset - next_offset AS offsets_back
FROM consumer_commits QUALIFY offsets_back > 0"""

RESUME_CONSUMER_GROUPS = f"""WITH {LOG_CTES}, {_CONSUMER_GROUP_CTES}
SELECT group_id, partition_id, log_offset, parsed,
    if(parsed, coalesce({json_text("turbine_id")}, message_key, '?'), NULL) AS turbine,
    if(parsed, coalesce({json_text("status")}, '?'), NULL) AS status
FROM seen WHERE next_offset IS NULL OR next_offset > end_offset OR log_offset >= next_offset"""

TAIL_FROM_LATEST = """
SELECT partition_id, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM signal_messages
WHERE 2 * epoch_us(arrived_at) > (SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) FROM signal_messages)
GROUP BY partition_id"""

SIGNAL_GROUP_TOPICS_JOB = f"""WITH {LOG_CTES}
SELECT topic, partition_id AS source_partition, log_offset AS source_offset, turbine_id AS message_key,
    turbine_id, farm_id, timestamp_text,
    if(topic = 'environmental', COLUMNS('^wind_'), NULL),
    if(topic = 'mechanical', COLUMNS('^rotor_'), NULL),
    if(topic = 'electrical', COLUMNS('active_power_'), NULL),
    if(topic = 'mechanical', COLUMNS('^(nacelle|bearing|oil)_'), NULL),
    if(topic = 'electrical', COLUMNS('^grid_'), NULL),
    if(topic = 'mechanical', COLUMNS('^yaw_'), NULL),
    if(topic = 'operational', status, NULL) AS status
FROM (SELECT *, unnest(['environmental', 'mechanical', 'electrical', 'operational']) AS topic FROM decoded)"""
