"""Tests for ML models, validated on holdout data or against NumPy reference implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col

from rotorlens.models.bearing_fault import BearingFaultModel, labelled_readings
from rotorlens.models.bearing_life import (
    load_normalized_vibration,
    estimate_remaining_life,
)
from rotorlens.models.regimes import FEATURE_COLUMNS, Regimes
from rotorlens.operators.vibration import fit_trend_lines
from rotorlens.plans import learning
from rotorlens.plans.condition import smoothed_vibration
from rotorlens.plans.replay import split_at_arrival_midpoint, create_job
from rotorlens.plans.shared_sql import ARCHIVE_CTES, LOG_CTES
from rotorlens.scale.sizing import TASK_ROWS_SETTING
from rotorlens.schemas import (
    MAINTENANCE_PERIODS,
    ACTIVE_POWER,
    ROTOR_SPEED,
    VIBRATION,
    WIND_SPEED,
)
from rotorlens.session import session_settings
from rotorlens.sources.folders import Folder
from rotorlens.sources.message_log import MessageLog
from rotorlens.sources.scratch import materialize
from rotorlens.sources.tables import Tables
from rotorlens.streaming.scoring import start_fault_scoring
from tests.building import (
    HOT_TURBINE_ID,
    at,
    make_edge_case_tables,
    make_reading,
    write_data_set,
)
from tests.comparing import (
    to_arrow,
    assert_rows_equal,
    assert_results_equal,
    connect_duckdb,
    max_partition_rows,
    rows,
)


def run_reference_sql(dataset_dir, sql):
    return connect_duckdb(dataset_dir).sql(f"WITH {ARCHIVE_CTES}, {LOG_CTES} {sql}")


def to_pandas(result):
    return to_arrow(result).to_pandas()


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.85), ("sf0.1", 0.93)])
def test_fault_model_meets_minimum_holdout_auc(spark, data_root, scale, least_area):
    scored = to_pandas(learning.bearing_fault_classifier(spark, str(data_root / scale)))
    n_pos = scored.label.sum()
    n_neg = (~scored.label).sum()
    assert (scored.score.rank()[scored.label].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) >= least_area


def test_fault_model_scores_every_holdout_reading(spark, any_dir):
    scored = rows(learning.bearing_fault_classifier(spark, any_dir))
    holdout = run_reference_sql(
        any_dir,
        "SELECT reading_id, label FROM readings JOIN labels USING (reading_id) WHERE reading_id % 5 = 0",
    )
    assert [row[:2] for row in scored] == rows(holdout)
    assert all(0 <= score <= 1 for *_, score in scored)


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    for review in tables["reading_reviews"]:
        if review["reading_id"] % 5 == 0 and review["bearing_fault"] is not None:
            review["bearing_fault"] = not review["bearing_fault"]
    flipped = learning.bearing_fault_classifier(
        spark, write_data_set(tmp_path, **tables)
    )
    original = learning.bearing_fault_classifier(spark, awkward_dir)
    assert_results_equal(flipped.drop("label"), original.drop("label"))


def test_streaming_scores_separate_high_and_low_vibration(spark, sample_dir):
    scored = to_pandas(learning.model_scoring_stream(spark, sample_dir))
    assert (
        scored.score[scored[VIBRATION] > 10].mean()
        - scored.score[scored[VIBRATION] < 3].mean()
        >= 0.5
    )
    assert (scored.is_alert == (scored.score >= 0.5)).all()


def test_streaming_scoring_resumes_with_saved_model(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    model_dir = Folder(spark, tmp_path / "model")
    model = BearingFaultModel.fit(
        labelled_readings(tables.plausible_readings, tables.reviews)
    )
    model.save(model_dir)
    assert BearingFaultModel.load(model_dir) == model
    job = create_job(tables, MessageLog(spark, tmp_path / "log"))
    for batch_df in split_at_arrival_midpoint(tables.messages):
        job.source.append(batch_df)
        scored = start_fault_scoring(job, model_dir.path, tables.ranges).finish()
    is_scorable = f"{VIBRATION} + bearing_temp_celsius IS NOT NULL AND status IS DISTINCT FROM 'maintenance'"
    expected = (
        tables.plausible_live_readings()
        .where(is_scorable)
        .withColumn("score", model.score())
    )
    assert_results_equal(
        scored.drop("is_alert"), expected.select(*scored.drop("is_alert").columns)
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, any_dir):
    signals = "vibration, temperature, oil_pressure_bar, power"
    samples = (
        run_reference_sql(
            any_dir, f"SELECT reading_id, turbine_id, {signals} FROM running"
        )
        .df()
        .dropna()
    )
    expected = []
    for turbine_id, group in samples.groupby("turbine_id"):
        centred = (group.iloc[:, 2:] - group.iloc[:, 2:].mean()).to_numpy()
        if len(group) >= 50 and np.linalg.matrix_rank(centred) == 4:
            scores = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
            expected += [
                (reading_id, turbine_id, float(score))
                for reading_id, score in zip(group.reading_id, scores)
                if score > 20
            ]
    assert_rows_equal(
        rows(learning.multisignal_anomaly_scores(spark, any_dir)), expected
    )


def test_smoothed_vibration_matches_exponential_moving_average(spark, any_dir):
    ordered_sql = """SELECT reading_id, turbine_id, event_time, vibration FROM plausible_timeline
        WHERE vibration IS NOT NULL ORDER BY event_time, reading_id"""
    expected, ewma = [], {}
    for reading_id, turbine_id, event_time, vibration in run_reference_sql(
        any_dir, ordered_sql
    ).fetchall():
        ewma[turbine_id] = 0.1 * vibration + 0.9 * ewma.get(turbine_id, vibration)
        expected.append(
            (reading_id, turbine_id, event_time, vibration, ewma[turbine_id])
        )
    assert_rows_equal(rows(smoothed_vibration(spark, any_dir)), expected)


def test_learned_power_curve_outperforms_nominal_curve_on_live_readings(
    spark, sample_dir
):
    predictions = to_pandas(
        learning.learned_power_curve(spark, sample_dir).join(
            Tables(spark, sample_dir).fleet, "turbine_id"
        )
    )
    load = predictions[ACTIVE_POWER] / predictions.rated_power_kw
    learned_mae = (
        (predictions.predicted_kw / predictions.rated_power_kw - load).abs().mean()
    )
    assert learned_mae <= 0.025
    assert (
        learned_mae
        < (((predictions[WIND_SPEED] - 3.5) / 8.5).clip(0, 1) ** 3 - load).abs().mean()
    )


def test_every_valid_live_reading_has_finite_prediction(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["turbine_signals"] = [
        row for row in tables["turbine_signals"] if row["turbine_id"] != HOT_TURBINE_ID
    ]
    dataset_dir = write_data_set(tmp_path, **tables)
    predictions = rows(learning.learned_power_curve(spark, dataset_dir))
    valid_sql = """SELECT partition_id, log_offset, turbine_id, wind, power FROM plausible_live JOIN fleet USING (turbine_id)
        WHERE status = 'running' AND wind + power IS NOT NULL AND rated_power_kw > 0"""
    assert [row[:-1] for row in predictions] == rows(
        run_reference_sql(dataset_dir, valid_sql)
    )
    assert all(math.isfinite(row[-1]) for row in predictions)


def test_forecast_outperforms_persistence_baseline(spark, sample_dir):
    backtest = to_pandas(learning.farm_power_forecast(spark, sample_dir))
    mse = (
        backtest[["forecast_load", "earlier_load"]].sub(backtest.actual_load, axis=0)
        ** 2
    ).mean()
    assert mse.forecast_load < mse.earlier_load


def test_forecast_covers_every_minute_with_lagged_load(spark, any_dir):
    loads_sql = """, loads AS (
        SELECT fleet.farm_id, date_trunc('minute', arrived_at) AS start, avg(power / rated_power_kw) AS share
        FROM plausible_live JOIN fleet USING (turbine_id) WHERE power IS NOT NULL AND rated_power_kw > 0 GROUP BY ALL
    ) SELECT this.*, earlier.share AS earlier_share FROM loads this
    JOIN loads earlier ON earlier.farm_id = this.farm_id AND earlier.start = this.start - INTERVAL 5 MINUTE"""
    assert_rows_equal(
        rows(learning.farm_power_forecast(spark, any_dir).drop("forecast_load")),
        rows(run_reference_sql(any_dir, loads_sql)),
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    cutoff_seconds = 5_400
    for message in tables["signal_messages"]:
        if message["arrived_at"] >= at(cutoff_seconds):
            message["payload"] = (
                f'{{"turbine_id": "{HOT_TURBINE_ID}", "{ACTIVE_POWER}": 1}}'.encode()
            )
    modified = to_pandas(
        learning.farm_power_forecast(spark, write_data_set(tmp_path, **tables))
    )
    original = to_pandas(learning.farm_power_forecast(spark, awkward_dir))
    merged = modified.merge(original, on=["farm_id", "minute_start"])
    is_unchanged = np.isclose(merged.forecast_load_x, merged.forecast_load_y)
    assert list(is_unchanged) == list(merged.minute_start < at(cutoff_seconds + 300))


def test_regimes_are_compact_and_ordered_by_wind_speed(spark, sample_dir):
    features_sql = """SELECT reading_id, wind, rotor_rpm, power / rated_power_kw
        FROM plausible JOIN fleet USING (turbine_id)"""
    points = (
        run_reference_sql(sample_dir, features_sql)
        .df()
        .dropna()
        .set_index("reading_id")
        .sort_index()
    )
    points = (points - points.mean()) / points.std()
    regimes = (
        to_pandas(learning.operating_regimes(spark, sample_dir))
        .set_index("reading_id")
        .sort_index()
        .regime
    )
    assert regimes.index.equals(points.index)
    centroids = points.groupby(regimes).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.wind.is_monotonic_increasing
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), regimes].sum()
        <= 0.2 * (points**2).to_numpy().sum()
    )


def test_identical_points_share_regime_with_fewer_than_five_distinct_points(
    spark, empty_dir, tmp_path
):
    readings = [
        make_reading(
            i, 0, **{WIND_SPEED: 9 - i % 2, ROTOR_SPEED: 0.1, ACTIVE_POWER: 700}
        )
        for i in range(6)
    ]
    dataset_dir = write_data_set(
        tmp_path, turbine_signals=readings, fleet=make_edge_case_tables()["fleet"]
    )
    assert rows(learning.operating_regimes(spark, dataset_dir)) == [
        (i, 1 - i % 2) for i in range(6)
    ]
    assert learning.operating_regimes(spark, empty_dir).isEmpty()


def test_two_compact_clusters_still_produce_five_regimes(spark, tmp_path):
    rng = random.Random(0)
    centroids = [
        {WIND_SPEED: 2, ROTOR_SPEED: 1, ACTIVE_POWER: 5},
        {WIND_SPEED: 14, ROTOR_SPEED: 12, ACTIVE_POWER: 900},
    ]
    readings = [
        make_reading(
            i,
            0,
            **{
                name: value + rng.random() / 100
                for name, value in centroids[i % 2].items()
            },
        )
        for i in range(2_000)
    ]
    dataset_dir = write_data_set(
        tmp_path, turbine_signals=readings, fleet=make_edge_case_tables()["fleet"]
    )
    assert rows(
        learning.operating_regimes(spark, dataset_dir).select("regime").distinct()
    ) == [(regime,) for regime in range(5)]


def test_wear_trends_outperform_persistence_baseline_on_half_hour_holdout(
    spark, data_root
):
    tables = Tables(spark, str(data_root / "sf0.1"))
    degraded_df = tables.fleet.where("bearing_degradation")
    train_df = tables.readings.where("arrived_at < TIMESTAMP '2026-03-01T00:00:00Z'")
    holdout_df = load_normalized_vibration(tables.readings).where(
        "window_start >= TIMESTAMP '2026-03-01T00:30:00Z'"
    )
    backtest = to_pandas(
        fit_trend_lines(load_normalized_vibration(train_df))
        .join(degraded_df, "turbine_id")
        .join(holdout_df, "turbine_id")
    )
    actual_change = backtest["median"] - backtest.latest_level
    predicted_change = (
        backtest.slope_per_hour
        * (backtest.window_start - backtest.latest_at).dt.total_seconds()
        / 3_600
    )
    assert (
        actual_change - predicted_change
    ).abs().mean() < 0.75 * actual_change.abs().mean()


def test_remaining_life_recovers_known_wear_rate(spark, empty_dir, tmp_path):
    rng, hour = random.Random(3), 3_600
    wear_profiles = {
        "wearing": (False, lambda hours: 4 + 0.5 * hours),
        "booked": (True, lambda hours: 4 + 0.5 * hours),
        "spent": (None, lambda hours: 11),
        "steady": (True, lambda hours: 5 - 0.05 * hours),
        "repaired": (
            True,
            lambda hours: 5 + 3 * hours if hours < 2 else 2.5 - 0.1 * hours,
        ),
        **{f"healthy-{i}": (False, lambda hours: 2.5) for i in range(20)},
    }
    readings = []
    for turbine_id, (_, full_load_vibration) in wear_profiles.items():
        for second in range(0, 4 * hour, 30):
            # Simulate steadily rising wind speed, which alone would look like wear, plus occasional vibration spikes.
            load = min(0.6 * second / (4 * hour) + 0.5 * rng.random(), 1)
            vibration = (
                full_load_vibration(second / hour)
                - (1 - load)
                + rng.gauss(0, 0.05)
                + 20 * (rng.random() < 0.05)
            )
            values = {VIBRATION: vibration, WIND_SPEED: 3.5 + 8.5 * load ** (1 / 3)}
            readings.append(make_reading(len(readings), second, turbine_id, **values))
    degradation_flags = {
        turbine_id: flag for turbine_id, (flag, _) in wear_profiles.items()
    } | {"silent": True}
    maintenance_rows = [
        (0, "booked", at(6 * hour), at(7 * hour), "bearing"),
        (1, "wearing", at(6 * hour), at(7 * hour), "blade"),
        (2, "repaired", at(hour), at(2 * hour), "bearing"),
    ]
    periods = [dict(zip(MAINTENANCE_PERIODS.names, row)) for row in maintenance_rows]
    fleet = [
        {"turbine_id": turbine_id, "bearing_degradation": flag}
        for turbine_id, flag in degradation_flags.items()
    ]
    dataset_dir = write_data_set(
        tmp_path, turbine_signals=readings, fleet=fleet, maintenance_periods=periods
    )
    estimates_df = learning.remaining_bearing_life(spark, dataset_dir).select(
        "turbine_id", "advice", "remaining_hours"
    )
    assert rows(estimates_df) == [
        ("booked", "covered", pytest.approx(8, abs=0.3)),
        ("repaired", "monitor", None),
        ("silent", "too_little_data", None),
        ("spent", "schedule", 0),
        ("steady", "monitor", None),
        ("wearing", "schedule", pytest.approx(8, abs=0.3)),
    ]
    tables = Tables(spark, dataset_dir)
    short_horizon_df = estimate_remaining_life(
        tables.readings, tables.fleet, tables.maintenance, horizon_hours=5
    )
    short_horizon_df = short_horizon_df.where("turbine_id = 'wearing'")
    assert rows(short_horizon_df.select("advice", "predicted_failure_at")) == [
        ("beyond_horizon", None)
    ]
    assert learning.remaining_bearing_life(spark, empty_dir).isEmpty()


def test_regimes_are_fitted_on_partitions_of_bounded_size(spark, monkeypatch):
    partition_sizes, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda self, points: partition_sizes.append(max_partition_rows(points))
        or original_fit(self, points),
    )
    ids_df = spark.range(300 * spark.sparkContext.defaultParallelism, numPartitions=1)
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        points = materialize(
            ids_df.select(
                *((col("id") % 5 * 1.0).alias(feature) for feature in FEATURE_COLUMNS)
            )
        )
        assert len(Regimes.fit(points, starts=1).centres) == 5
    assert max(partition_sizes) <= 200
