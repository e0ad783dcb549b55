"""Analyses that require a minimum number of readings or turbines first return results exactly at that threshold."""

import random

import pytest
from rotorlens.operators import drivetrain
from rotorlens.schemas import (
    FLEET,
    MEASUREMENTS,
    TEMPERATURE,
    TURBINE_SIGNALS,
    WIND_SPEED,
)
from tests.building import make_df, make_reading
from tests.comparing import rows


def make_fleet_df(spark, farm_by_turbine: dict[str, str]):
    turbines = [
        {"turbine_id": turbine, "farm_id": farm, "rated_power_kw": 1_000.0}
        for turbine, farm in farm_by_turbine.items()
    ]
    return make_df(spark, FLEET, turbines)


def test_temperature_outlier_requires_at_least_two_peers(spark):
    temperatures = {"A1": 90.0, "A2": 50.0, "A3": 52.0, "B1": 90.0, "B2": 50.0}
    records = [
        make_reading(reading_id, 0, turbine, **{TEMPERATURE: temperature})
        for reading_id, (turbine, temperature) in enumerate(temperatures.items())
    ]
    fleet = make_fleet_df(spark, {turbine: turbine[0] for turbine in temperatures})
    outliers = drivetrain.find_peer_temperature_outliers(
        make_df(spark, TURBINE_SIGNALS, records), fleet
    )
    assert rows(outliers.select("turbine_id", "farm_median", "turbines")) == [
        ("A1", 52.0, 3)
    ]
