"""Bearing survival curves using the Kaplan-Meier (1958) estimator, which accounts for right-censored lifetimes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    exp,
    least,
    lit,
    log,
    when,
)

from rotorlens.functions.times import DAY, MICROS_PER_SECOND, micros_between

FAILURE = "failure"

_GROUP_COLUMNS = ("bearing_position", "design")


def survival_curves(bearings: DataFrame, observed_until: datetime) -> DataFrame:
    """Return `at_risk`, `failures` and `survival` per bearing position, design and failure age in days.

    Bearings still in service or removed for another reason are right-censored at their last observed age. Lifetimes
    with a null start or a non-positive duration are ignored. Each group is pre-aggregated to one row per day of age
    before the window functions run.
    """
    cutoff = lit(observed_until)
    lifetime_micros = micros_between("installed_at", least("removed_at", cutoff))
    has_failed = (col("removed_at") <= cutoff) & (col("removal_reason") == FAILURE)
    age_days = call_function(
        "div", lifetime_micros, lit(DAY * MICROS_PER_SECOND)
    ).alias("age_days")
    by_age = bearings.where(lifetime_micros > 0).groupBy(*_GROUP_COLUMNS, age_days)
    by_age = by_age.agg(
        count("*").alias("ended"), count_if(has_failed).alias("failures")
    )

    window = Window.partitionBy(*_GROUP_COLUMNS)
    steps = by_age.withColumn(
        "at_risk", F.sum("ended").over(window.orderBy(desc("age_days")))
    ).where("failures > 0")
    step_survival = 1 - col("failures") / col("at_risk")
    survival = when(
        step_survival > 0,
        exp(F.sum(log(step_survival)).over(window.orderBy("age_days"))),
    ).otherwise(0.0)
    return steps.select(
        *_GROUP_COLUMNS, "age_days", "at_risk", "failures", survival.alias("survival")
    )
