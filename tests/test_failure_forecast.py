"""Backtest the bearing failure forecast against outcomes observed after its as-of date."""

from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.ml.regression import AFTSurvivalRegression

from rotorlens.models.failure_forecast import (
    NOTICE_DAYS,
    LifeModel,
    build_weekly_features,
)
from rotorlens.plans.learning import bearing_failure_forecast
from rotorlens.scale.sizing import TASK_ROWS_SETTING
from rotorlens.schemas import VIBRATION
from rotorlens.session import session_settings
from rotorlens.sources.scratch import materialize
from rotorlens.sources.tables import Tables
from tests.building import write_data_set
from tests.comparing import to_arrow, max_partition_rows, rows

AS_OF = datetime(2025, 3, 1, tzinfo=UTC)


def day(offset_days: float) -> datetime:
    return AS_OF + timedelta(days=offset_days)


def test_backtest_predicts_observed_failures(spark, data_root):
    data_dir = data_root / "sf0.1"
    forecast = to_arrow(
        bearing_failure_forecast(spark, str(data_dir), AS_OF)
    ).to_pandas()
    outcomes = pd.read_parquet(data_dir / "bearings.parquet")
    scored = forecast.dropna(subset="failure_chance").merge(outcomes, on="bearing_id")
    days_to_removal = (pd.to_datetime(scored.removed_at, utc=True) - AS_OF) / timedelta(
        days=1
    )
    failed = scored.removal_reason == "failure"
    removed_in_horizon = days_to_removal <= NOTICE_DAYS

    positive_scores, negative_scores = (
        scored.failure_chance[mask].to_numpy()
        for mask in (failed & removed_in_horizon, ~removed_in_horizon)
    )
    area_under_roc = (positive_scores[:, None] > negative_scores).mean()
    eval_mask = failed & (scored.remaining_days <= 2 * NOTICE_DAYS)
    median_error = (scored.remaining_days - days_to_removal)[eval_mask].abs().median()
    early_failure_rate = (days_to_removal < scored.earliest_days)[eval_mask].mean()
    expected_failures = positive_scores.sum() + negative_scores.sum()

    assert len(scored) > 0.95 * len(forecast)
    assert area_under_roc > 0.9
    assert expected_failures == pytest.approx(len(positive_scores), rel=0.35)
    assert median_error < 15
    assert early_failure_rate < 0.2


@pytest.fixture(scope="module")
def few_bearings(tmp_path_factory) -> str:
    lifetimes = {
        1: (day(-100), day(-20), "failure"),
        2: (day(-100), day(5), "failure"),
        3: (day(-100), day(-20), "preventive"),
        4: (day(-3), None, None),
        5: (None, None, None),
        6: (day(2), None, None),
    }
    columns = ("bearing_id", "installed_at", "removed_at", "removal_reason")
    bearings = [
        dict(zip(columns, (bearing_id, *lifetime)))
        for bearing_id, lifetime in lifetimes.items()
    ]
    usable = [
        (1, day(-30), 9.0),
        (1, day(-30), 9.0),
        (2, day(-30), -9999.0),
        (2, day(-10), 4.0),
        (3, day(-30), None),
    ]
    unusable = [
        (1, day(-7_000), 2.0),
        (2, day(1), 9.0),
        (2, None, 2.0),
        (5, day(-30), 2.0),
        (99, day(-30), 2.0),
    ]
    columns = ("check_id", "bearing_id", "checked_at", VIBRATION)
    checks = [
        dict(zip(columns, (check_id, *check)))
        for check_id, check in enumerate(usable + unusable)
    ]
    return write_data_set(
        tmp_path_factory.mktemp("bearings"), bearings=bearings, bearing_checks=checks
    )


def test_training_examples_do_not_leak_future_data(spark, few_bearings):
    tables = Tables(spark, few_bearings)
    weekly_features = build_weekly_features(
        tables.plausible_checks, tables.bearings, AS_OF
    )
    valid_examples = weekly_features.where(
        "forall(features, value -> abs(value) < 100)"
    )
    expected = [(1, 10, True), (2, 10, False), (2, 30, False), (3, 10, False)]
    assert rows(valid_examples.select("bearing_id", "days_left", "failed")) == expected


def test_in_service_bearings_get_null_forecast_when_too_few_failures_to_train(
    spark, few_bearings, empty_dir
):
    forecast = bearing_failure_forecast(spark, few_bearings, AS_OF)
    assert rows(forecast.select("bearing_id", "failure_chance", "remaining_days")) == [
        (2, None, None),
        (4, None, None),
    ]
    assert bearing_failure_forecast(spark, empty_dir).isEmpty()


def test_model_fit_uses_bounded_partition_sizes(spark, monkeypatch):
    partition_sizes = []
    original_fit = AFTSurvivalRegression.fit
    monkeypatch.setattr(
        AFTSurvivalRegression,
        "fit",
        lambda self, examples: partition_sizes.append(max_partition_rows(examples))
        or original_fit(self, examples),
    )
    ids = spark.range(300 * spark.sparkContext.defaultParallelism, numPartitions=1)
    weekly_features = ids.selectExpr(
        "array(id % 7 * 1d) AS features",
        "1d + id % 50 AS days_left",
        "id % 3 = 0 AS failed",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert LifeModel.fit(materialize(weekly_features)).shape > 0
    assert max(partition_sizes) <= 200
