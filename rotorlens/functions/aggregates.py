"""Shared aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


def most_frequent(value: str, count: str) -> Column:
    """Return the most frequent non-null value from (value, count) rows, breaking ties by the lowest value."""
    return min_by(value, when(col(value).isNotNull(), struct(-col(count), value)))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def varies(value: Column | str) -> Column:
    """Check whether the group has more than one distinct value.

    Compares min and max because the computed variance of a constant is not always exactly zero.
    """
    return F.min(value) < F.max(value)
