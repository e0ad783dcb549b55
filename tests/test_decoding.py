"""Tests for decoding valid and malformed payloads and timestamp strings. All inputs are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, timestamp_millis

from rotorlens.functions.times import utc_date, window_start
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.message_audits import (
    get_first_readings,
    find_unparseable_messages,
    detect_schema_drift,
)
from rotorlens.operators.readings import with_event_time
from rotorlens.schemas import (
    READING_COLUMNS,
    ROTOR_SPEED,
    SIGNAL_MESSAGES,
    TURBINE_SIGNALS,
)
from rotorlens.session import session_settings
from tests.building import MALFORMED_PAYLOADS, make_df, message
from tests.comparing import rows

NUMBER_CASES = {
    "5.1": 5.1,
    "12": 12.0,
    "-1.5e2": -150.0,
    "123456789012345678901234567890": 1.2345678901234568e29,
    '"5.1"': 5.1,
    '"-2E3"': -2000.0,
    r'"5"': 5.0,
    **dict.fromkeys(
        [
            "null",
            "true",
            "NaN",
            "Infinity",
            "-Infinity",
            "1e400",
            "[1]",
            '{"rotor_rpm": 1}',
        ]
    ),
    **dict.fromkeys(
        [
            '""',
            '"hi"',
            '"NaN"',
            '"1e400"',
            '" 5"',
            r'"5\n"',
            '"+5"',
            '".5"',
            '"05"',
            '"5d"',
            '"0x1p3"',
        ]
    ),
}
STRING_CASES = {
    '" Running "': " Running ",
    '""': "",
    r'"Nørre \"🌬\""': 'Nørre "🌬"',
    "null": None,
    "7": "7",
    "false": "false",
    "NaN": "NaN",
    "-Infinity": "-Infinity",
    r'"\"NaN\""': '"NaN"',
    '"NaN, -INF]"': "NaN, -INF]",
    '[-1, NaN , "NaN"]': '[-1,NaN,"NaN"]',
    '[1, {"a": "ø"}]': '[1,{"a":"ø"}]',
}
TIMESTAMP_CASES = {
    "2024-01-01T00:00:07.179575+00:00": datetime(2024, 1, 1, 0, 0, 7, 179_000),
    "2024-01-01T02:00:07+02:00": datetime(2024, 1, 1, 0, 0, 7),
    "2023-12-31T20:30:07-03:30": datetime(2024, 1, 1, 0, 0, 7),
    "2024-02-29 23:59:59.9999999999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
    "1969-12-31T23:59:59.9996Z": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    **dict.fromkeys(
        [
            None,
            "",
            "junk",
            "2024-01-01",
            "1704067207000",
            "2024-01-01T00:00",
            "2024-1-1T00:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            " 2024-01-01T00:00:00",
            "2024-01-01T00:00:00\n",
            "2024-01-01t00:00:00z",
            "2024-01-01T00:00:00.",
        ]
    ),
    **dict.fromkeys(
        [
            "2023-02-29T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:60",
            "2024-01-01T00:00:00+0200",
        ]
    ),
}


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        SIGNAL_MESSAGES,
        [message(offset, offset, payload) for offset, payload in enumerate(payloads)],
    )


def decode_column(spark, payloads, column):
    return [
        value
        for _, value in rows(
            decode_readings(make_messages_df(spark, payloads)).select(
                "log_offset", column
            )
        )
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("neighbour", ["4.2", '"4.2"'])
@pytest.mark.parametrize(
    ("column", "cases"), [(ROTOR_SPEED, NUMBER_CASES), ("status", STRING_CASES)]
)
def test_fields_decode_independently(spark, either_sql_mode, column, cases, neighbour):
    payloads = [
        f'{{"{column}": {text}, "wind_speed_m_s": {neighbour}}}'.encode()
        for text in cases
    ]
    assert decode_column(spark, payloads, column) == list(cases.values())
    assert decode_column(spark, payloads, "wind_speed_m_s") == [4.2] * len(cases)


def test_duplicate_key_uses_last_value(spark):
    pairs = [("1", "2"), ("1", '"2"'), ('"x"', "2"), ("1", "null"), ("1", '"x"')]
    payloads = [
        f'{{"rotor_rpm": {first}, "rotor_rpm": {last}}}'.encode()
        for first, last in pairs
    ]
    assert decode_column(spark, payloads, ROTOR_SPEED) == [2.0, 2.0, 2.0, None, None]


def test_only_exact_top_level_keys_are_decoded(spark):
    payloads = [
        b" {} \n",
        {"STATUS": "idle"},
        {"gateway": {"status": "idle"}},
        {"items": [], "mismatch": "x"},
    ]
    readings = decode_readings(make_messages_df(spark, payloads)).select(
        *READING_COLUMNS
    )
    assert rows(readings) == [(None,) * len(READING_COLUMNS)] * len(payloads)


def test_malformed_payloads_are_rejected_and_reported_unchanged(spark, either_sql_mode):
    log = make_messages_df(spark, MALFORMED_PAYLOADS)
    assert decode_readings(log).isEmpty()
    assert detect_schema_drift(log).isEmpty()
    reasons = dict(rows(find_unparseable_messages(log).select("payload", "reason")))
    reason_overrides = {
        None: "empty",
        b"": "empty",
        b'{"turbine_id": "\xf8"}': "not_utf8",
    }
    assert reasons == {
        payload: reason_overrides.get(payload, "not_json_object")
        for payload in MALFORMED_PAYLOADS
    }


def test_rejects_nonstandard_tokens_other_than_nan_and_infinity_values(spark):
    tokens = [
        "+INF",
        "-INF",
        "INF",
        "+Infinity",
        "-NaN",
        "nan",
        "NaNNaN",
        "1NaN",
        "{NaN: 1}",
        "[+INF]",
    ]
    log = make_messages_df(
        spark,
        [
            f'{{"{key}": {token}}}'.encode()
            for key in ("status", ROTOR_SPEED, "x")
            for token in tokens
        ],
    )
    assert find_unparseable_messages(log).count() == log.count()
    assert decode_readings(log).isEmpty() and detect_schema_drift(log).isEmpty()


def generate_corrupt_payloads(count, seed=0):
    """Yield copies of a valid payload with a few random bytes inserted, replaced or deleted."""
    rng = random.Random(seed)
    valid_payload = rb'{"status": "a\u00f8\n", "rotor_rpm": -1.5e1, "more": [null, {"k": true}], "yaw_angle_deg": "20.5"}'
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ \n\t0.e-+/\x00\xc3'] + [
        b"",
        b"NaN",
        b'"rotor_rpm":',
        b"},{",
    ]
    for _ in range(count):
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            payload[position : position + rng.choice([0, 1, 1, 6])] = rng.choice(
                fragments
            )
        yield bytes(payload)


def parse_in_python(text):
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except ValueError:
        return None


def to_finite_float(value):
    if isinstance(value, str):
        value = parse_in_python(value) if value == value.strip() else None
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def test_corrupt_payload_decoding_matches_python_json(spark):
    payloads = list(generate_corrupt_payloads(20_000))
    bodies = {
        offset: body
        for offset, body in enumerate(map(parse_in_python, payloads))
        if isinstance(body, dict)
    }
    log = make_messages_df(spark, payloads)
    numeric_columns = (ROTOR_SPEED, "yaw_angle_deg")
    expected = [
        (offset, *(to_finite_float(body.get(name)) for name in numeric_columns))
        for offset, body in bodies.items()
    ]
    assert rows(decode_readings(log).select("log_offset", *numeric_columns)) == expected
    assert find_unparseable_messages(log).count() == len(payloads) - len(bodies)
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    expected_counts = Counter(
        (key, json_types.get(type(value), "number"))
        for body in bodies.values()
        for key, value in body.items()
    )
    assert {
        (key, json_type): count
        for key, json_type, count, *_ in rows(detect_schema_drift(log))
    } == expected_counts


def test_schema_drift_infers_json_types_in_large_payload(spark):
    body = {
        "": "",
        "text": '{"\\' * 30_000,
        "quoted": "1",
        "word": "true",
        "nan": float("nan"),
        "list": [0.5] * 20_000,
    }
    payload = (
        json.dumps(body)[:-1]
        + ', "twice": 1, "twice": null, "flag": false, "inner": {"deep": 1}}'
    )
    assert dict(
        rows(
            detect_schema_drift(make_messages_df(spark, [payload.encode()])).select(
                "field_name", "json_type"
            )
        )
    ) == {
        **dict.fromkeys(["", "text", "quoted", "word"], "string"),
        **{
            "nan": "number",
            "list": "array",
            "twice": "null",
            "flag": "boolean",
            "inner": "object",
        },
    }


def test_preview_skips_all_leading_malformed_messages(spark):
    log = make_messages_df(spark, [b"{"] * 50 + [{"status": "idle"}] * 5)
    assert rows(get_first_readings(log, 2, "status")) == [
        (0, 50, "idle"),
        (0, 51, "idle"),
    ]


def test_event_time_parses_only_iso_timestamps(spark, either_sql_mode):
    readings = make_df(
        spark, TURBINE_SIGNALS, [{"timestamp_text": text} for text in TIMESTAMP_CASES]
    )
    assert (
        dict(rows(with_event_time(readings).select("timestamp_text", "event_time")))
        == TIMESTAMP_CASES
    )


def test_windows_and_dates_floor_pre_epoch_timestamps(spark):
    timestamp = timestamp_millis(lit(-1))
    assert rows(
        spark.range(1).select(window_start(timestamp, 30), utc_date(timestamp))
    ) == [(datetime(1969, 12, 31, 23, 59, 30), datetime(1969, 12, 31).date())]
