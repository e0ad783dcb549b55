"""The nominal power curve."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rotorlens.functions.measurements import clamp
from rotorlens.schemas import WIND_SPEED

# Wind speeds in m/s at which a turbine starts producing, reaches rated power and shuts down.
CUT_IN_WIND = 3.5
RATED_WIND = 12.0
CUT_OUT_WIND = 25.0


def nominal_load(wind_speed: Column) -> Column:
    """Return a running turbine's fraction of rated power: cubic from cut-in to rated wind speed, then constant."""
    return F.pow(
        clamp((wind_speed - CUT_IN_WIND) / (RATED_WIND - CUT_IN_WIND), 0.0, 1.0), 3
    )


def expected_load() -> Column:
    """Return the expected fraction of rated power at the reading's wind speed, or zero above the cut-out speed."""
    return when(col(WIND_SPEED) > CUT_OUT_WIND, 0.0).otherwise(
        nominal_load(col(WIND_SPEED))
    )


def expected_power() -> Column:
    """Return the expected power in kW, given the reading's wind speed and the turbine's `rated_power_kw`."""
    return col("rated_power_kw") * expected_load()
