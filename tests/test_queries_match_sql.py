"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from functools import partial
from importlib import import_module

import pytest

from rotorlens.plans.catalog import discover_queries
from tests.building import LARGE_SCALE_SETTINGS
from tests.comparing import assert_results_equal, connect_duckdb
from tests.side_by_side import start_concurrent_cases

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Scenario name -> (dataset directory fixture, Spark session settings).
SCENARIOS = {
    "sample": ("data_dir", {}),
    "awkward": ("awkward_dir", {}),
    "keys_split_and_nothing_broadcast": ("awkward_dir", LARGE_SCALE_SETTINGS),
    "empty": ("empty_dir", {}),
}


def compare(spark, name, folder, settings):
    query, reference_sql = QUERIES_WITH_SQL[name]
    session = spark.newSession()
    for setting in settings.items():
        session.conf.set(*setting)
    return assert_results_equal(
        query(session, folder), connect_duckdb(folder).sql(reference_sql)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def build_comparison(name, scenario):
        fixture_name, settings = SCENARIOS[scenario]
        return partial(
            compare, spark, name, request.getfixturevalue(fixture_name), settings
        )

    yield from start_concurrent_cases(request, build_comparison)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(comparisons, scenario, name):
    row_count = comparisons[name, scenario].result()
    assert row_count > 0 or SCENARIOS[scenario][0] != "awkward_dir"
