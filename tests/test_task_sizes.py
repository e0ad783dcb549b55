"""Ordered scans use more tasks as the input grows, keeping the rows sorted per task bounded."""

import re

import pytest
from pyspark.sql.functions import col, lit

from rotorlens.operators import condensing, maintenance, sensors
from rotorlens.operators.readings import build_timeline
from rotorlens.scale.series import Series, total
from rotorlens.scale.sizing import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from rotorlens.schemas import MAINTENANCE_PERIODS, TURBINE_SIGNALS, WIND_SPEED
from rotorlens.session import session_settings
from tests.building import at, make_df, make_reading
from tests.comparing import max_partition_rows, rows

TASK_ROWS = 200


@pytest.fixture(params=[2, 4])
def tasks(spark, request):
    with session_settings(
        spark, {TASK_ROWS_SETTING: str(TASK_ROWS), MIN_HOT_ROWS_SETTING: "50"}
    ):
        yield request.param * spark.sparkContext.defaultParallelism


@pytest.fixture
def readings(spark, tasks):
    """Create ten constant-value readings per turbine, ten seconds apart, for enough turbines to fill all tasks."""
    records = [
        make_reading(i, i % 10 * 10, str(i // 10), **{WIND_SPEED: 5.0})
        for i in range(tasks * TASK_ROWS - 10)
    ]
    return make_df(spark, TURBINE_SIGNALS, records)


def get_turbine_repartition_counts(df) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(turbine_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def test_hot_key_partitions_scale_with_row_count(spark, tasks):
    single_key_df = spark.range(tasks * TASK_ROWS).withColumn("key", col("id") < 0)
    numbered_df = (
        Series.of(single_key_df, ["key"], ["id"]).so_far(number=total(lit(1))).rows
    )
    assert numbered_df.where("number = id + 1").count() == tasks * TASK_ROWS
    assert max_partition_rows(numbered_df) < 5 * TASK_ROWS


def test_compliance_partitions_scale_with_row_count(spark, readings, tasks):
    periods = make_df(
        spark,
        MAINTENANCE_PERIODS,
        [{"period_id": 1, "turbine_id": "3", "starts_at": at(30)}],
    )
    result = maintenance.compute_compliance(readings, periods)
    assert get_turbine_repartition_counts(result) == [tasks]
    assert rows(result.select("period_id", "readings")) == [(1, 7)]


def test_flatline_partitions_scale_with_row_count(readings, tasks):
    result = sensors.detect_flatlines(readings, [WIND_SPEED])
    assert get_turbine_repartition_counts(result) == [tasks]
    assert rows(result.groupBy("readings").count()) == [(10, readings.count() // 10)]


def test_flatline_detection_avoids_extra_sort_and_full_shuffle(spark, as_if_huge):
    hot_records = [
        make_reading(i, i, "busy", **{WIND_SPEED: float(i // 95)}) for i in range(199)
    ]
    cold_records = [
        make_reading(500 + i, i, "quiet", **{WIND_SPEED: 5.0}) for i in range(10)
    ]
    result = sensors.detect_flatlines(
        make_df(spark, TURBINE_SIGNALS, hot_records + cold_records), [WIND_SPEED]
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Sort \[.*measurement", plan)
    assert plan.index("Union") < plan.index("Exchange")
    assert rows(result) == [
        (WIND_SPEED, 0, "busy", at(0), at(94), 95, 0.0),
        (WIND_SPEED, 95, "busy", at(95), at(189), 95, 1.0),
        (WIND_SPEED, 500, "quiet", at(0), at(9), 10, 5.0),
    ]


def test_resample_partitions_scale_with_row_count(readings, tasks):
    result = condensing.resample(readings)
    assert get_turbine_repartition_counts(result) == [tasks]
    observed_range_df = result.where(col("grid_time") <= at(90))
    assert max_partition_rows(observed_range_df) < 2 * TASK_ROWS
    assert observed_range_df.count() == readings.count()
    # Each turbine's last reading is forward-filled for five more grid timestamps.
    assert result.count() == readings.count() // 10 * 15


def test_hot_turbine_deduplication_partitions_scale_with_row_count(spark, tasks):
    unique_count = tasks * TASK_ROWS // 2
    records = [make_reading(i, i * 10, "busy") for i in range(unique_count)]
    readings = make_df(
        spark,
        TURBINE_SIGNALS,
        records + records[::2] + records[:1] * (unique_count // 2),
    )
    assert (
        max_partition_rows(build_timeline(readings, *condensing.MAIN_SIGNALS).rows)
        < TASK_ROWS
    )
    resampled_df = condensing.resample(readings).select("reading_id")
    assert (
        rows(resampled_df)
        == [(i,) for i in range(unique_count)] + [(unique_count - 1,)] * 5
    )
