"""Tests for physical plan properties that determine query cost at scale."""

import re

import pytest

from rotorlens.plans.catalog import discover_queries
from rotorlens.session import session_settings

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            discover_queries()[name](spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["sustained_overheating", "status_episodes"])
def test_hot_key_splitting_keeps_shuffle_count_bounded(as_if_huge, plan_of, name):
    plan = plan_of(name)
    assert "Union" in plan and len(re.findall(r"\bExchange ", plan)) <= 5


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("yaw_misalignment")
    assert "EqualTo(status,running)" in plan
    scanned_columns = re.findall(
        r"(\w+):\w+", re.search(r"ReadSchema: struct<(.*?)>", plan)[1]
    )
    assert scanned_columns == [
        "reading_id",
        "turbine_id",
        "wind_direction_deg",
        "yaw_angle_deg",
        "status",
    ]


def test_timestamps_are_parsed_once(plan_of):
    assert plan_of("status_transitions").count("try_cast(") == 1


def test_payloads_are_parsed_once_with_one_fallback(plan_of):
    assert plan_of("decode_signals").count("from_json(") == 2


@pytest.mark.parametrize(
    "name", ["decode_signals", "signal_correlations", "signal_quality_profile"]
)
def test_generated_code_stays_within_jit_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_LIMIT
