"""Check that skew-aware operations split hot keys and match plain Python with or without splitting."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from rotorlens.scale.by_key import repartition_by_key
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.quantiles import (
    compute_medians,
    nearest_rank_position,
    value_counts,
    compute_values_at_positions,
    with_median,
)
from rotorlens.scale.series import Series, highest, lowest, total
from rotorlens.scale.sizing import find_hot_keys
from rotorlens.session import session_settings
from tests.comparing import assert_rows_equal, assert_results_equal, rows

SCHEMA = "key string, time int, id int, value double"


@pytest.fixture(params=["whole", "split"])
def either_way(spark, request):
    if request.param == "split":
        request.getfixturevalue("as_if_huge")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(scope="module")
def records():
    """Generate skewed records: two hot keys (one null, one with a constant timestamp) and many low-volume keys."""
    rng = random.Random(1)
    keys = rng.choices(["busy", None, *map(str, range(60))], [60, 30] + [1] * 60, k=900)
    return [
        (
            key,
            5 if key == "busy" else rng.randrange(50),
            record_id,
            rng.choice([None, *map(float, range(-3, 9))]),
        )
        for record_id, key in enumerate(keys)
    ]


def iter_record_positions(records):
    """Yield each record's ID, its key's values ordered by (time, id), and its index in that list."""
    groups = defaultdict(list)
    for key, _, record_id, value in sorted(records, key=lambda record: record[1:3]):
        groups[key].append((record_id, value))
    for group in groups.values():
        yield from (
            (record_id, [value for _, value in group], index)
            for index, (record_id, _) in enumerate(group)
        )


def aggregate_non_null(agg_fn, values):
    non_null_values = [value for value in values if value is not None]
    return agg_fn(non_null_values) if non_null_values else None


def make_series(spark, records):
    with_duplicates = records + records[:50] + records[:1] * 300
    return Series.of(
        spark.createDataFrame(with_duplicates, SCHEMA),
        ["key"],
        ["time", "id"],
        drop_copies=True,
    )


SERIES_OPERATIONS = {
    "previous": (
        lambda series: series.with_previous(got="value"),
        lambda values, index: [None, *values][index],
    ),
    "next": (
        lambda series: series.with_next(got="value"),
        lambda values, index: [*values, None][index + 1],
    ),
    "so_far": (
        lambda series: series.so_far(got=total("value")),
        lambda values, index: aggregate_non_null(sum, values[: index + 1]),
    ),
    "before": (
        lambda series: series.before(got=highest("value")),
        lambda values, index: aggregate_non_null(max, values[:index]),
    ),
    "from_here_on": (
        lambda series: series.from_here_on(got=lowest("value")),
        lambda values, index: aggregate_non_null(min, values[index:]),
    ),
    "overall": (
        lambda series: series.overall(got=total("value")),
        lambda values, index: aggregate_non_null(sum, values),
    ),
    "trailing": (
        lambda series: series.trailing(30, got=F.sum("value")),
        lambda values, index: aggregate_non_null(
            sum, values[max(index - 30, 0) : index]
        ),
    ),
}


@pytest.mark.parametrize("name", SERIES_OPERATIONS)
def test_series_operations_match_python_reference(spark, either_way, records, name):
    operation, reference_fn = SERIES_OPERATIONS[name]
    result = operation(make_series(spark, records)).rows
    assert result.columns == ["key", "time", "id", "value", "got"]
    expected = [
        (record_id, reference_fn(values, index))
        for record_id, values, index in iter_record_positions(records)
    ]
    assert_rows_equal(rows(result.select("id", "got")), expected)


def test_lag_skips_segments_emptied_by_filter(spark, either_way, records):
    result = (
        make_series(spark, records)
        .where(col("id") % 40 == 0)
        .with_previous(got="value")
        .rows
    )
    filtered_records = [record for record in records if record[2] % 40 == 0]
    assert_rows_equal(
        rows(result.select("id", "got")),
        [
            (record_id, [None, *values][index])
            for record_id, values, index in iter_record_positions(filtered_records)
        ],
    )


def test_exponential_smoothing(spark, either_way, records):
    non_null_records = [record for record in records if record[3] is not None]
    expected, ewma = [], None
    for record_id, values, index in iter_record_positions(non_null_records):
        ewma = values[0] if index == 0 else 0.1 * values[index] + 0.9 * ewma
        expected.append((record_id, ewma))
    assert_rows_equal(
        rows(
            make_series(spark, non_null_records)
            .smoothed("value", 0.1, "got")
            .rows.select("id", "got")
        ),
        expected,
    )


def test_quantiles(spark, either_way, records):
    groups = defaultdict(list)
    for key, _, record_id, _ in records:
        groups[key].append(float(record_id**2 % 211))
    counts = value_counts(
        repartition_by_key(spark.createDataFrame(records, SCHEMA), ["key"]),
        F.pow("id", 2) % 211,
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows_equal(rows(compute_medians(counts)), expected)
    assert_rows_equal(
        rows(with_median(counts).rows.select("key", "size", "median").distinct()),
        expected,
    )
    expected = [
        (key, len(values), sorted(values)[-(-len(values) * 95 // 100) - 1])
        for key, values in groups.items()
    ]
    assert_rows_equal(
        rows(compute_values_at_positions(counts, p95=nearest_rank_position(95))),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, either_way, records, how):
    facts_df = spark.createDataFrame(records, SCHEMA)
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, found int",
    )
    assert_results_equal(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_split_across_partitions(spark):
    row_count = 600_000
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000)
    skewed_df = spark.range(row_count, numPartitions=64).withColumn("key", key)
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert len(find_hot_keys(skewed_df, ["key"]).pieces) == 1
        lookup_df = spark.range(-1, 5_000).select(
            col("id").alias("key"), col("id").alias("got")
        )
        running_total_df = (
            Series.of(skewed_df, ["key"], ["id"]).so_far(got=total("id")).rows
        )
        for result in (running_total_df, lookup_join(skewed_df, lookup_df, ["key"])):
            partition_stats = rows(
                result.groupBy(spark_partition_id()).agg(F.count("*"), F.max("got"))
            )
            assert sum(count for _, count, _ in partition_stats) == row_count
            assert max(count for _, count, _ in partition_stats) < row_count / 8
