"""Builders for small test datasets. All readings and payloads, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorlens import schemas
from rotorlens.scale.sizing import MIN_HOT_ROWS_SETTING
from rotorlens.schemas import (
    WIND_DIRECTION,
    FREQUENCY,
    MEASUREMENTS,
    OIL_PRESSURE,
    ACTIVE_POWER,
    REACTIVE_POWER,
    ROTOR_SPEED,
    TEMPERATURE,
    VIBRATION,
    WIND_SPEED,
    YAW,
)

START = datetime(2026, 2, 28, 23, 20)
HOT_TURBINE_ID = "WTG-NA-01"

# Force small tables through the large-scale code paths: disable automatic broadcast joins and split hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "8",
}

TABLE_SCHEMAS = {
    "signal_messages": schemas.SIGNAL_MESSAGES,
    "feed_messages": schemas.FEED_MESSAGES,
    "turbine_signals": schemas.TURBINE_SIGNALS,
    "fleet": schemas.FLEET,
    "maintenance_periods": schemas.MAINTENANCE_PERIODS,
    "reading_reviews": schemas.READING_REVIEWS,
    "consumer_commits": schemas.CONSUMER_COMMITS,
    "sensor_ranges": schemas.SENSOR_RANGES,
    "bearings": schemas.BEARINGS,
    "bearing_checks": schemas.BEARING_CHECKS,
}

# Synthetic payloads, deliberately corrupted for the tests.
MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"null",
    b"417",
    b'"ping"',
    b'[{"turbine_id": "A"}]',
    b'{"turbine_id": "A"',
    b'{"turbine_id": "A"} trailing',
    b'{"turbine_id": "A"}{"turbine_id": "B"}',
    b'{"turbine_id": "A"},{"turbine_id": "B"}',
    b'{"turbine_id": "A"}]}',
    b'{"turbine_id":"A"}],"items":[{"turbine_id":"B"}',
    b'{"turbine_id":"A"},{"_end_of_payload":""}]} junk',
    b'{"rotor_rpm": "5"} trailing',
    b'{"turbine_id": "A",}',
    b"{'turbine_id': 'A'}",
    b'{"rotor_rpm": 01}',
    b'{"extra": [1,,2], "turbine_id": "A"}',
    b'{"turbine_id": "\xf8"}',
    b'\xef\xbb\xbf{"turbine_id": "A"}',
)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: StructType, records: list[dict]) -> DataFrame:
    """Create a DataFrame from the records, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_reading(
    reading_id: int, second: float, turbine_id: str | None = HOT_TURBINE_ID, **overrides
) -> dict:
    """Build an archived reading, by default from a running turbine and with no arrival delay."""
    defaults = {
        "farm_id": "North",
        "timestamp_text": at(second).isoformat(),
        "status": "running",
        "arrived_at": at(second),
    }
    return {"reading_id": reading_id, "turbine_id": turbine_id, **defaults, **overrides}


def message(
    offset: int, second: float, body: dict | bytes | None, partition_id: int = 0
) -> dict:
    """Build a message that arrived at the given second after `START`."""
    payload = json.dumps(body).encode() if isinstance(body, dict) else body
    return {
        "partition_id": partition_id,
        "log_offset": offset,
        "arrived_at": at(second),
        "payload": payload,
    }


def write_data_set(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet; tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build skewed tables where one turbine has a third of the rows and many times and values fall on boundaries.

    They also contain many kinds of invalid data, a reading duplicated 200 times in the archive, and a network outage.
    """
    rng = random.Random(seed)
    archive = [
        {**row, "reading_id": index}
        for index, row in enumerate(_readings(rng, 0, 4_800, 2_400))
    ]
    for row in archive:
        if row["farm_id"] in ("Nørre", "Åby") and at(3_000) < row["arrived_at"] < at(
            3_200
        ):
            row["arrived_at"] = at(3_200 + rng.randrange(3))
    archive += rng.choices(archive, k=60) + [archive[7]] * 200
    corrections = [
        {**row, ACTIVE_POWER: 1.05, "arrived_at": at(5_400)}
        for row in rng.sample(archive, 20)
    ]
    messages = _messages(rng, _readings(rng, 4_800, 1_500, 1_200) + corrections)
    rng.shuffle(archive)
    return {
        "turbine_signals": archive,
        "signal_messages": messages,
        "feed_messages": _generate_feed_messages(rng),
        "fleet": [dict(zip(schemas.FLEET.names, row)) for row in _FLEET],
        "maintenance_periods": [
            _generate_maintenance_period(rng, index) for index in range(60)
        ],
        "reading_reviews": [
            {
                "review_id": index,
                "reading_id": rng.randrange(2_500),
                "bearing_fault": rng.choice([True, False, False, None]),
                "reviewed_at": at(9_000 + rng.randrange(3)),
            }
            for index in range(900)
        ],
        "bearings": _generate_bearings(random.Random(seed)),
        "consumer_commits": [
            {
                "commit_id": index,
                "group_id": rng.choice(
                    ["desk", "Desk", "pager", "", "replay", "stalled"]
                ),
                "partition_id": rng.randrange(4),
                "next_offset": 2**33 + rng.randrange(-200, 1_500),
                "committed_at": at(rng.choice([0, 0, 5_100, 5_399.999, 5_400])),
            }
            for index in range(30)
        ],
        "sensor_ranges": [
            dict(zip(schemas.SENSOR_RANGES.names, row)) for row in _RANGES
        ],
    }


_FLEET = (
    (HOT_TURBINE_ID, "Nørre", "offshore", 8_000.0, "running", True),
    ("WTG-NA-02", "Nørre", "offshore", 8_000.0, "running", None),
    ("WTG-NA-03", "Nørre", "onshore", 3_500.0, "running", False),
    ("WTG-VB-01", "Nørre", "onshore", 3_500.0, "running", True),
    ("WTG-VB-02", "Åby", "onshore", 0.0, "maintenance", False),
    ("", "", "onshore", 2_000.0, "running", False),
    ("WTG-SILENT", "Åby", "onshore", 3_500.0, "running", True),
)
_RANGES = (
    (WIND_SPEED, "m/s", 0.0, 60.0),
    (ACTIVE_POWER, "kW", -100.0, 15_000.0),
    (VIBRATION, "mm/s", 0.0, 50.0),
    (TEMPERATURE, "°C", -40.0, 150.0),
    (FREQUENCY, "Hz", 45.0, 55.0),
    ("humidity", "%", 0.0, 100.0),
)
_TURBINES = (
    *[HOT_TURBINE_ID] * 5,
    *(row[0] for row in _FLEET[1:6]),
    "wtg-na-01",
    f"{HOT_TURBINE_ID} ",
    "WTG-UNKNOWN",
    None,
)
_STATUSES = (
    *["running"] * 9,
    "idle",
    "fault",
    "fault",
    "maintenance",
    "Running",
    "",
    None,
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "no-sync",
    "2026-02-30T00:00:00Z",
    "2026-03-01",
    " 2026-03-01T00:00:00Z",
    "2000-01-01T00:00:00Z",
)


def _readings(
    rng: random.Random, start_second: int, duration_seconds: int, count: int
) -> list[dict]:
    readings, last_by_turbine = [], {}
    for second in sorted(
        start_second + 5 * rng.randrange(duration_seconds // 5) for _ in range(count)
    ):
        turbine_id = rng.choice(_TURBINES)
        values = _generate_measurements(rng, turbine_id, second)
        previous = last_by_turbine.get(turbine_id, {})
        if second // 600 % 3 == 0 and previous.get(WIND_SPEED) is not None:
            values[WIND_SPEED] = previous[WIND_SPEED]
        status = (
            previous["status"]
            if previous and rng.random() < 0.6
            else rng.choice(_STATUSES)
        )
        last_by_turbine[turbine_id] = {**values, "status": status}
        for name in MEASUREMENTS:
            if rng.random() < 0.03:
                values[name] = rng.choice(
                    [None, math.nan, math.inf, -math.inf, -9_999.0]
                )
        if rng.random() < 0.005:
            values = dict.fromkeys(MEASUREMENTS)
        readings.append(
            {
                "turbine_id": turbine_id,
                "farm_id": rng.choice(["Nørre", "Nørre", "Nørre", "Åby", "", None]),
                "timestamp_text": _generate_timestamp_text(rng, second),
                **values,
                "status": status,
                "arrived_at": at(
                    second + rng.choice([0, 0, 0, 0, 0.000_999, 0.001, 5, 5, 35, 300])
                ),
            }
        )
    duplicates = [
        {
            **row,
            "arrived_at": row["arrived_at"] + timedelta(seconds=rng.choice([0, 90])),
        }
        for row in readings[::30]
    ]
    return readings + duplicates


def _generate_measurements(
    rng: random.Random, turbine_id: str | None, second: int
) -> dict:
    def sample_value(mean: float, stddev: float, *boundaries: float) -> float:
        return (
            rng.choice(boundaries)
            if boundaries and rng.random() < 0.2
            else round(rng.gauss(mean, stddev), 3)
        )

    power = sample_value(3_000, 1_500, -0.05, 0.25, 1.005)
    return {
        WIND_SPEED: sample_value(9, 3, 3.5, 12.0, 25.0, 25.005),
        WIND_DIRECTION: sample_value(355, 2),
        ROTOR_SPEED: power / 256 if turbine_id == "WTG-NA-02" else sample_value(12, 3),
        ACTIVE_POWER: power,
        REACTIVE_POWER: sample_value(0, 300),
        VIBRATION: sample_value(
            2.5, 0.5, 3.0, 3.5, 4.0, 4.001, 5.0, 5.001, 10.0, 12.0, 12.5, 3.2, 3.6
        ),
        TEMPERATURE: sample_value(
            64 if turbine_id == "WTG-VB-01" else 54, 5, 60.0, 65.0, 75.0, 75.1, 110.0
        ),
        OIL_PRESSURE: 4.1 if turbine_id == "WTG-NA-03" else sample_value(4, 0.2),
        FREQUENCY: sample_value(
            (49.8, 50.0, 50.2)[second // 240 % 3], 0.002, 49.8005, 50.1995
        ),
        YAW: sample_value(3, 4),
    }


def _generate_timestamp_text(rng: random.Random, second: int) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_INVALID_TIMESTAMPS)
    timestamp = at(second + rng.choice([0, 0, 0, 0.0009, 0.001, 4.9999]))
    localized = timestamp.replace(tzinfo=UTC).astimezone(
        timezone(timedelta(minutes=rng.choice([0, 60, -210])))
    )
    return rng.choice(
        [f"{timestamp.isoformat()}Z", timestamp.isoformat(" "), localized.isoformat()]
    )


def _generate_payload(rng: random.Random, body: dict) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_PAYLOADS)
    key = rng.choice(list(body))
    mutation = rng.randrange(20)
    if mutation == 0:
        body = {
            name.upper() if name == key else name: value for name, value in body.items()
        }
    elif mutation == 1:
        body = {
            **body,
            key: rng.choice(
                [None, True, 7, "n/a", " 5", "4,7", "", [1.5, 2], {"raw": 812}]
            ),
        }
    elif mutation == 2:
        body = {
            name: str(value) if isinstance(value, float) else value
            for name, value in body.items()
        }
    elif mutation == 3:
        body = rng.choice([{}, {"gateway": {"status": "fault"}, **body}])
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return (f'{{"{key}": 99, {text[1:]}' if mutation == 4 else text).encode()


def _assign_log_positions(rng: random.Random, messages: list[dict]) -> list[dict]:
    offsets = dict.fromkeys(range(3), 2**33)
    for msg in sorted(messages, key=lambda msg: msg["arrived_at"]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 64, 130], [300, 6, 1, 1])[0]
        msg.update(partition_id=partition, log_offset=offsets[partition])
    return rng.sample(messages, len(messages))


def _messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    messages = [
        {
            "arrived_at": row["arrived_at"],
            "message_key": (
                row["turbine_id"] if rng.random() < 0.9 else rng.choice(_TURBINES)
            ),
            "payload": _generate_payload(
                rng,
                dict(zip(schemas.READING.names, map(row.get, schemas.READING_COLUMNS))),
            ),
        }
        for row in readings
    ]
    return _assign_log_positions(rng, messages)


def _generate_bearings(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        *(
            at(-4_800) - timedelta(hours=hours)
            for hours in (-30, 0, 23, 24, 48, 100, 300, 301)
        ),
    ]
    choices_by_column = {
        "bearing_position": ("main", "gearbox"),
        "design": ("A", "a", None),
        "installed_at": timestamps,
        "removed_at": timestamps,
        "removal_reason": ("failure", "failure", "Failure", "preventive", None),
    }
    samples = (
        {name: rng.choice(choices) for name, choices in choices_by_column.items()}
        for _ in range(200)
    )
    return [{"bearing_id": index, **values} for index, values in enumerate(samples)]


def _generate_feed_messages(rng: random.Random) -> list[dict]:
    choices_by_column = {
        "turbine_id": _TURBINES,
        "farm_id": ("Nørre", "Åby", None),
        "severity": ("normal", "warning", "critical", "Critical", None),
        "status": _STATUSES,
        VIBRATION: (1.0, 2.5, 2.501, 5.0, 10.0, 10.5, None),
        TEMPERATURE: (50.0, 60.0, 60.1, 75.0, 80.0, None),
        "total_power_kw": (3.3, 4.96, 4.95, 1.64, -30.0, 0.0, None),
        "avg_power_kw": (1.1, 1.1, -10.0, 0.0, None),
        "turbine_count": (3, 3, 3, 2.5, 0, -1, None),
        "avg_grid_freq_hz": (49.8, 49.801, 50.0, 50.2, None),
    }
    schemas_by_topic = {
        schemas.CONDITION_TOPIC: schemas.CONDITION_FEED,
        schemas.ASSET_TOPIC: schemas.ASSET_FEED,
        schemas.POWER_TOPIC: schemas.POWER_FEED,
        schemas.ALERTS_TOPIC: schemas.ALERTS_FEED,
        "Alerts": schemas.ALERTS_FEED,
    }
    messages = []
    for topic, schema in schemas_by_topic.items():
        bodies = (
            {
                name: rng.choice(choices_by_column.get(name, [1.0]))
                for name in schema.names
            }
            for _ in range(150)
        )
        messages += _assign_log_positions(
            rng,
            [
                {
                    "topic": topic,
                    "arrived_at": at(0),
                    "payload": _generate_payload(rng, body),
                }
                for body in bodies
            ],
        )
    return messages


def _generate_maintenance_period(rng: random.Random, period_id: int) -> dict:
    start = 60 * rng.randrange(-10, 110)
    is_open = start > 5_700 and rng.random() < 0.5
    return {
        "period_id": period_id,
        "turbine_id": rng.choice(_TURBINES),
        "starts_at": None if rng.random() < 0.05 else at(start),
        "ends_at": (
            None if is_open else at(start + rng.choice([-120, 0, 60, 120, 120, 300]))
        ),
        "work_type": rng.choice(["bearing", "blade", None]),
    }
