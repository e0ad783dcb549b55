"""Column expressions for validating and cleaning sensor measurements."""

import sys
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Inclusive (min, max) range of plausible values for each measurement.
SensorRanges = Mapping[str, tuple[float, float]]

# A value must cross a computed threshold by this margin, so that floating-point error cannot affect the result.
TOLERANCE = 1e-6

_MAX_DOUBLE = sys.float_info.max


def is_finite(value: Column) -> Column:
    """Check that the value is not NaN or infinite. Spark sorts NaN above every number, so it exceeds any threshold."""
    return F.abs(value) <= _MAX_DOUBLE


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_plausible(measurement: str, ranges: SensorRanges) -> Column:
    """Check that the measurement is finite and within its sensor range, if one is defined."""
    if measurement not in ranges:
        return is_finite(col(measurement))
    lower_bound, upper_bound = ranges[measurement]
    return col(measurement).between(
        max(-_MAX_DOUBLE, lower_bound), min(_MAX_DOUBLE, upper_bound)
    )


def null_if_implausible(measurement: str, ranges: SensorRanges) -> Column:
    """Replace non-finite and out-of-range measurements with null."""
    return when(is_plausible(measurement, ranges), col(measurement))


def all_not_null(*column_names: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
