"""Analyses on small synthetic inputs, checked against hand-calculated values."""

from datetime import UTC

import pytest

from rotorlens import schemas
from rotorlens.models.bearing_survival import survival_curves
from rotorlens.operators import (
    condensing,
    consumers,
    health,
    lateness,
    maintenance,
    message_audits,
    status,
    vibration,
)
from rotorlens.operators.production import compute_hourly_energy
from rotorlens.schemas import ACTIVE_POWER, TEMPERATURE, VIBRATION
from tests.building import HOT_TURBINE_ID, at, make_df, message, make_reading
from tests.comparing import assert_rows_equal, rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def archive(spark):
    return lambda readings: make_df(spark, schemas.TURBINE_SIGNALS, list(readings))


@pytest.fixture
def table(spark):
    return lambda schema, *records: make_df(
        spark, schema, [dict(zip(schema.names, record)) for record in records]
    )


@pytest.fixture
def statuses(archive):
    history = [
        (0, "running"),
        (10, "running"),
        (20, "fault"),
        (200, "idle"),
        (230, "running"),
    ]
    return archive(
        make_reading(reading_id, second, status=state)
        for reading_id, (second, state) in [*enumerate(history)] * 2
    )


def test_late_readings(archive):
    event_and_arrival_times = [
        (20, 0.1),
        (34, 0.5),
        (28, 0.5),
        (28, 0.7),
        (29, 3),
        (35, 4),
        (29, 2 * SECONDS_PER_DAY),
        (30, 2 * SECONDS_PER_DAY),
    ]
    readings = [
        make_reading(reading_id, event_time, arrived_at=at(arrival_time))
        for reading_id, (event_time, arrival_time) in enumerate(event_and_arrival_times)
    ]
    readings += [readings[3], make_reading(8, 5, timestamp_text="junk")]
    assert rows(lateness.classify_lateness(archive(readings)).drop("event_time")) == [
        (0, None, "on_time"),
        (1, at(15), "on_time"),
        (2, at(15), "on_time"),
        (3, at(29), "late"),
        (4, at(29), "on_time"),
        (5, at(29), "on_time"),
        (6, at(30), "dropped"),
        (7, at(30), "on_time"),
        (8, at(30), "no_time"),
    ]


def test_link_outages_count_final_minute_readings_and_ignore_pauses(archive):
    event_and_arrival_times = [
        (0, 0),
        (30, 200),
        (150, 201),
        (199, 207),
        (202, 202),
        (499, 500),
    ]
    readings = [
        make_reading(reading_id, event_time, arrived_at=at(arrival_time))
        for reading_id, (event_time, arrival_time) in enumerate(event_and_arrival_times)
    ]
    assert rows(lateness.detect_link_outages(archive(readings * 2))) == [
        ("North", at(0), at(200), 3, at(207))
    ]


def test_status_transitions_and_episodes(statuses):
    assert rows(status.transitions(statuses).drop("reading_id", "turbine_id")) == [
        (at(20), "running", "fault"),
        (at(200), "fault", "idle"),
        (at(230), "idle", "running"),
    ]
    assert rows(status.build_episodes(statuses).drop("turbine_id")) == [
        (1, "running", at(0), at(20), 2),
        (2, "fault", at(20), at(200), 1),
        (3, "idle", at(200), at(230), 1),
        (4, "running", at(230), None, 1),
    ]


def test_availability_forward_fills_status_for_at_most_one_minute(statuses):
    availability_df = status.availability(statuses).select(
        "running_ms", "fault_ms", "idle_ms", "availability"
    )
    assert_rows_equal(rows(availability_df), [(20_000, 60_000, 30_000, 5 / 11)])


def test_baseline_uses_only_preceding_readings(archive):
    values = [1, 2, 3, 4, 6.1, 9]
    readings = archive(
        make_reading(i, i, **{VIBRATION: value}) for i, value in enumerate(values)
    )
    anomalies = vibration.detect_baseline_anomalies(readings, length=3).select(
        "reading_id", "baseline_mean", "baseline_limit"
    )
    assert_rows_equal(rows(anomalies), [(4, 3.0, 6.0)])


def test_hourly_energy_splits_at_hour_boundary_and_caps_forward_fill_at_one_minute(
    archive,
):
    samples = {2_370: 1_200, 2_430: -60, 3_000: 500}
    readings = archive(
        make_reading(second, second, **{ACTIVE_POWER: power})
        for second, power in samples.items()
    )
    energy = compute_hourly_energy(readings).select(
        "hour_start", "covered_ms", "energy_kwh"
    )
    assert_rows_equal(
        rows(energy), [(at(-1_200), 30_000, 10.0), (at(2_400), 90_000, 9.0)]
    )


def test_cumulative_overheating_is_floored_at_zero(archive):
    temperatures = [70, 40, 75, 70, 55, 60]
    readings = archive(
        make_reading(i, 30 * i, **{TEMPERATURE: temperature})
        for i, temperature in enumerate(temperatures)
    )
    assert rows(health.sustained_overheating(readings)) == [
        (HOT_TURBINE_ID, 750.0, 600.0, at(90))
    ]


def test_resample_uses_latest_reading_within_max_age(archive):
    readings = archive(
        make_reading(reading_id, second, **{ACTIVE_POWER: second})
        for reading_id, second in enumerate([1, 9, 20, 100])
    )
    power_by_second = {
        10: 9.0,
        20: 20.0,
        30: 20.0,
        40: 20.0,
        100: 100.0,
        110: 100.0,
        120: 100.0,
    }
    expected = [(at(second), power) for second, power in power_by_second.items()]
    assert (
        rows(
            condensing.resample(readings, max_age_ms=30_000).select(
                "grid_time", ACTIVE_POWER
            )
        )
        == expected
    )


def test_maintenance_period_includes_start_and_excludes_end(archive, table):
    period_records = [
        (1, HOT_TURBINE_ID, at(10), at(30)),
        (2, HOT_TURBINE_ID, at(50), None),
        (3, HOT_TURBINE_ID, at(9), at(0)),
    ]
    periods = table(schemas.MAINTENANCE_PERIODS, *period_records)
    alerts = archive(
        make_reading(second, second, **{VIBRATION: 9}) for second in (5, 10, 29, 30, 60)
    )
    assert rows(
        maintenance.get_unsuppressed_alerts(alerts, periods).select("reading_id")
    ) == [(5,), (30,)]
    with_maintenance = alerts.union(
        archive([make_reading(20, 20, status="maintenance")])
    )
    assert rows(
        maintenance.compute_compliance(with_maintenance, periods).drop("turbine_id")
    ) == [
        (1, 3, 1, 2, at(20), at(20)),
        (2, 1, 0, 1, None, None),
        (3, 0, 0, 0, None, None),
    ]


def test_consumer_lag_counts_messages_not_offsets_per_partition_and_minute(
    spark, table
):
    log_entries = [(1_000, 0, 0), (1_030, 1, 0), (5_000, 130, 0), (7, 125, 1)]
    log = make_df(
        spark,
        schemas.SIGNAL_MESSAGES,
        [
            message(offset, second, b"", partition_id)
            for offset, second, partition_id in log_entries
        ],
    )
    commits = table(
        schemas.CONSUMER_COMMITS,
        (0, "desk", 0, 3, at(-900)),
        (1, "desk", 0, 1_001, at(70)),
    )
    assert rows(consumers.compute_lag(log, consumers.positions(log, commits))) == [
        ("desk", 0, 1_001, 5_001, 2, at(1)),
        ("desk", 1, None, 8, 1, at(125)),
    ]
    assert rows(consumers.compute_lag_history(log, commits).drop("group_id")) == [
        (0, at(0), 1_031, 3, 2),
        (0, at(60), 1_031, 1_001, 1),
        (0, at(120), 5_001, 1_001, 2),
        (1, at(0), None, None, 0),
        (1, at(60), None, None, 0),
        (1, at(120), 8, None, 1),
    ]


def test_duplicate_invalid_payloads_are_not_redeliveries(spark):
    bodies = [
        b'"ping"',
        {},
        {"turbine_id": HOT_TURBINE_ID},
        {"turbine_id": HOT_TURBINE_ID, "original_ts": "noon"},
    ] * 3
    messages = [
        {"topic": "alerts", **message(offset, offset, body)}
        for offset, body in enumerate(bodies)
    ]
    redeliveries = message_audits.find_redeliveries(
        make_df(spark, schemas.FEED_MESSAGES, messages)
    )
    assert rows(redeliveries) == [("alerts", at(3), 0, 3, 2, at(11))]


def test_survival_curve_counts_bearings_at_risk_until_censored(table):
    failed = [(0, 2.5), (6, 50), (0, 5), (0, 7), (3, 3)]
    lifetimes = [*((*lifetime, "failure") for lifetime in failed), (0, 2, "preventive")]
    bearings = [
        (
            0,
            HOT_TURBINE_ID,
            "main",
            None,
            at(start * SECONDS_PER_DAY),
            at(end * SECONDS_PER_DAY),
            reason,
        )
        for start, end, reason in lifetimes
    ]
    curve = survival_curves(
        table(schemas.BEARINGS, *bearings), at(10 * SECONDS_PER_DAY).replace(tzinfo=UTC)
    )
    assert_rows_equal(
        rows(curve.drop("bearing_position", "design")),
        [(2, 5, 1, 0.8), (5, 2, 1, 0.4), (7, 1, 1, 0.0)],
    )
