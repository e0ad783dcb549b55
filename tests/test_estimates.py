"""Sketches stay within their error bounds, measured against exact counts."""

from bisect import bisect_left, bisect_right

import pytest

from rotorlens.operators import activity
from rotorlens.operators.message_audits import find_heavy_hitters
from rotorlens.plans.assets import active_turbines_approx
from rotorlens.plans.condition import vibration_quantiles_approx
from rotorlens.plans.messages import heavy_senders_approx
from rotorlens.plans.shared_sql import ARCHIVE_CTES, floor_time
from tests.comparing import connect_duckdb, rows


def test_active_turbines(spark, any_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{grain}', {floor_time("arrived_at", seconds)}, status, count(*), count(DISTINCT turbine_id)
        FROM archived WHERE turbine_id IS NOT NULL AND status IN ('running', 'idle', 'fault', 'maintenance')
        GROUP BY ALL"""
        for grain, seconds in (("ten_minutes", 600), ("day", 86_400))
    )
    exact = rows(connect_duckdb(any_dir).sql(f"WITH {ARCHIVE_CTES} {query}"))
    for (*actual, estimate), (*expected, turbine_count) in zip(
        rows(active_turbines_approx(spark, any_dir)), exact, strict=True
    ):
        assert actual == expected
        assert abs(estimate - turbine_count) <= max(2, 0.05 * turbine_count)


def test_merged_sketches_do_not_double_count_large_fleet(spark):
    readings = spark.range(600_000).selectExpr(
        "string(id % 200000) AS turbine_id",
        "'idle' AS status",
        "timestamp_seconds(id div 100) AS arrived_at",
    )
    [(*_, reading_count, turbine_count)] = rows(
        activity.estimate_distinct_turbines(
            activity.roll_up_summaries(activity.summarize(readings), 86_400), "day"
        )
    )
    assert reading_count == 600_000
    assert turbine_count == pytest.approx(200_000, rel=0.05)


def test_distinct_estimate_ignores_order_and_duplicates(spark):
    def estimate_turbine_count(turbine_id_expr, num_rows):
        readings = spark.range(num_rows, numPartitions=1).selectExpr(
            f"string({turbine_id_expr}) AS turbine_id",
            "'idle' AS status",
            "timestamp_seconds(0) AS arrived_at",
        )
        return (
            activity.estimate_distinct_turbines(
                activity.summarize(readings), "ten_minutes"
            )
            .first()
            .turbines
        )

    assert estimate_turbine_count("id", 30_000) == estimate_turbine_count(
        "29999 - id % 30000", 90_000
    )


def test_vibration_quantiles(spark, any_dir):
    query = f"""WITH {ARCHIVE_CTES} SELECT farm_id, list(vibration ORDER BY vibration) FROM archived, sensor_ranges
        WHERE measurement = 'nacelle_vibration_mm_s' AND vibration BETWEEN min_value AND max_value
            AND status = 'running'
        GROUP BY farm_id"""
    exact = dict(connect_duckdb(any_dir).sql(query).fetchall())
    result = rows(vibration_quantiles_approx(spark, any_dir))
    assert {farm: count for farm, count, *_ in result} == {
        farm: len(values) for farm, values in exact.items()
    }
    for farm, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert bisect_left(exact[farm], estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(exact[farm], estimate) >= (quantile - 0.005) * count - 1


def test_heavy_senders(spark, any_dir):
    query = "SELECT message_key, count(*) FROM signal_messages WHERE message_key IS NOT NULL GROUP BY 1"
    exact = dict(connect_duckdb(any_dir).sql(query).fetchall())
    estimates = dict(rows(heavy_senders_approx(spark, any_dir)))
    one_percent = sum(exact.values()) / 100
    assert {key for key, count in exact.items() if count >= 2 * one_percent} <= set(
        estimates
    )
    assert all(
        exact[key] >= one_percent and abs(count - exact[key]) <= one_percent
        for key, count in estimates.items()
    )


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 101 = 1 THEN 'light' ELSE string(id) END AS message_key"
    [(key, count)] = rows(find_heavy_hitters(spark.range(500_000).selectExpr(key_expr)))
    assert key == "heavy"
    assert count == pytest.approx(10_000, abs=1_000)
