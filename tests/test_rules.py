"""Boundary-value tests for the health rules, power curve and farm statistics."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from rotorlens.functions.power_curve import expected_power
from rotorlens.functions.rules import AlertRule, SeverityRule, register_rules
from rotorlens.operators import feeds, power_grid
from rotorlens.operators.readings import clean_measurements, filter_valid_event_time
from rotorlens.schemas import (
    FREQUENCY,
    ACTIVE_POWER,
    TEMPERATURE,
    TURBINE_SIGNALS,
    VIBRATION,
    WIND_SPEED,
)
from tests.building import at, make_df, make_reading
from tests.comparing import rows

# Inputs: turbine ID, vibration, temperature, status. Expected: severity, asset event flag, alert flag.
CASES = [
    ("WTG-NA-01", 4.0, 50.0, "running", "normal", False, False),
    ("WTG-NA-01", 4.001, 50.0, "running", "normal", False, True),
    ("WTG-VB-01", 3.5, 50.0, "running", "normal", False, False),
    ("WTG-VB-01", 3.501, 50.0, "idle", "normal", True, True),
    ("wtg-na-01", 3.6, 50.0, "Running", "normal", True, True),
    ("WTG-NA-01", 3.0, 65.1, "running", "warning", False, False),
    ("WTG-NA-01", 3.001, 65.0, "running", "warning", False, False),
    ("WTG-NA-01", 3.001, 65.1, "running", "warning", False, True),
    ("WTG-NA-03", 5.0, 60.0, "running", "normal", False, True),
    ("WTG-NA-03", 5.001, 50.0, "", "warning", True, True),
    ("WTG-NA-03", 10.0, 75.0, "running", "warning", False, True),
    ("WTG-NA-03", 10.001, 50.0, "fault", "critical", True, True),
    ("WTG-NA-01", 1.0, 75.1, "running", "critical", False, False),
    ("WTG-VB-02", 12.0, 80.0, "maintenance", "critical", True, False),
    ("WTG-NA-01", 6.0, 50.0, None, "warning", False, True),
    ("WTG-NA-01", 6.0, None, "running", "warning", False, True),
    ("WTG-NA-01", 3.2, None, "running", "normal", False, False),
    ("WTG-NA-01", None, 80.0, "running", "critical", False, False),
    ("WTG-NA-01", math.nan, math.inf, "running", "normal", False, False),
    (None, 3.6, 50.0, "running", "normal", False, True),
]


@pytest.fixture(scope="module")
def readings(spark):
    records = [
        make_reading(reading_id, 0, **dict(zip(AlertRule.INPUT_COLUMNS, case)))
        for reading_id, case in enumerate(CASES)
    ]
    return clean_measurements(make_df(spark, TURBINE_SIGNALS, records))


def ids(df):
    return [reading_id for (reading_id,) in rows(df.select("reading_id"))]


def test_severity(readings):
    severity_df = feeds.condition_monitoring(readings).select("reading_id", "severity")
    assert rows(severity_df) == [
        (reading_id, case[4]) for reading_id, case in enumerate(CASES)
    ]


def test_asset_events(readings):
    assert ids(feeds.asset_events(readings)) == [
        reading_id for reading_id, case in enumerate(CASES) if case[5]
    ]


def test_alerts(readings):
    assert ids(feeds.vibration_alerts(readings)) == [
        reading_id for reading_id, case in enumerate(CASES) if case[6]
    ]


def test_thresholds_are_configurable(readings):
    rule = AlertRule(
        offshore_prefix="it's\\", onshore_vibration=10, raised_vibration=1e9
    )
    assert ids(feeds.vibration_alerts(readings, rule)) == [11]
    severity_df = feeds.condition_monitoring(readings, SeverityRule(11, 99, 99, 99))
    assert ids(severity_df.where("severity <> 'normal'")) == [13]


def test_custom_rule_skips_rows_with_null_inputs(readings):
    def rule(turbine_id, vibration, temperature, status):
        return len(turbine_id + status) > 0 and vibration * temperature > 500

    assert ids(feeds.vibration_alerts(readings, rule)) == [10, 11, 13]
    assert ids(feeds.vibration_alerts(readings, col(TEMPERATURE) == 80)) == [13, 17]


def test_rules_can_be_called_from_sql(spark, readings):
    register_rules(
        spark,
        is_idle=lambda turbine_id, vibration, temperature, status: status == "idle",
    )
    arguments = ", ".join(AlertRule.INPUT_COLUMNS)
    rule_exprs = (
        f"reading_severity({VIBRATION}, {TEMPERATURE})",
        f"is_vibration_alert({arguments})",
        f"is_idle({arguments})",
    )
    expected = [
        (reading_id, case[4], case[6], case[3] == "idle")
        for reading_id, case in enumerate(CASES)
    ]
    assert rows(readings.selectExpr("reading_id", *rule_exprs)) == expected


def test_conform_to_schema_rejects_missing_columns(readings):
    with pytest.raises(ValueError, match="original_ts, detected_at"):
        feeds.conform_to_schema(readings, feeds.ALERTS.schema)


def test_power_curve(spark):
    expected = {
        None: None,
        -1.0: 0.0,
        3.49: 0.0,
        3.5: 0.0,
        7.75: 1_000.0,
        12.0: 8_000.0,
        25.0: 8_000.0,
        25.01: 0.0,
    }
    wind_df = make_df(
        spark, TURBINE_SIGNALS, [{WIND_SPEED: speed} for speed in expected]
    ).withColumn("rated_power_kw", lit(8e3))
    assert dict(rows(wind_df.select(WIND_SPEED, expected_power()))) == expected


def collect_tumbling_statistics(spark, **columns):
    records = [
        make_reading(0, 29.999, **dict(zip(columns, row)))
        for row in zip(*columns.values())
    ]
    return rows(
        power_grid.compute_tumbling_statistics(
            filter_valid_event_time(make_df(spark, TURBINE_SIGNALS, records))
        )
    )


def test_statistics_round_half_away_from_zero(spark):
    result = collect_tumbling_statistics(
        spark,
        **{
            ACTIVE_POWER: [-0.1, -0.2, None],
            WIND_SPEED: [1.005] * 3,
            FREQUENCY: [49.999, 50.0, None],
        },
    )
    assert result == [
        ("North", at(0), at(30), -0.3, -0.2, 1.01, 1.01, 50.0, 49.999, 50.0, 3, 3)
    ]


def test_statistics_handle_extreme_values(spark):
    assert collect_tumbling_statistics(spark, **{ACTIVE_POWER: [1e300, 5.0]})[0][
        3:7
    ] == (1e300, 5e299, None, None)
    assert collect_tumbling_statistics(spark, **{ACTIVE_POWER: [0.04999999999999999]})[
        0
    ][3:5] == (0.0, 0.0)
    assert (
        collect_tumbling_statistics(spark, **{ACTIVE_POWER: [0.0000005] * 100_000})[0][
            3
        ]
        == 0.1
    )


@pytest.mark.parametrize(("seconds", "slide_seconds"), [(120, 30), (100, 30), (30, 30)])
def test_reading_is_counted_in_every_containing_sliding_window(
    spark, seconds, slide_seconds
):
    event_seconds = [0, 9.999, 10, 29.999, 30, 500]
    readings = filter_valid_event_time(
        make_df(
            spark,
            TURBINE_SIGNALS,
            [make_reading(0, second) for second in event_seconds],
        )
    )
    result = power_grid.compute_sliding_statistics(
        readings, seconds=seconds, slide_seconds=slide_seconds
    )
    window_starts = range(-120, 600, slide_seconds)
    expected = Counter(
        at(start)
        for start in window_starts
        for second in event_seconds
        if start <= second < start + seconds
    )
    assert dict(rows(result.select("window_start", "turbine_count"))) == expected
