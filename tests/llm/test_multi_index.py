"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rotorlens.llm.multi_index import Codebooks, build_multi_index, recall
from rotorlens.llm.queries import nearest_neighbours
from rotorlens.session import session_settings
from tests.comparing import assert_rows_equal, rows
from tests.llm.building import with_conflicting_columns


def table(spark, vectors):
    return with_conflicting_columns(
        spark.createDataFrame(list(vectors), "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(vectors: dict, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return neighbours


def test_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = [
        math.dist([*first, *second], query)
        for first in codebooks.first
        for second in codebooks.second
    ]
    assert list(codebooks.cells_by_distance(query)) == np.argsort(distances).tolist()


def test_clustered_vectors_need_few_probes_and_full_search_is_exact(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(50, 9)), 40, 0) + rng.normal(0, 0.1, (2_000, 9))
    vectors = dict(enumerate(points.tolist()))
    index = build_multi_index(
        table(spark, vectors.items()), sample_size=1_000, entries_per_shard=150
    )
    queries_df = table(spark, list(vectors.items())[::50])
    exact_df = index.search(queries_df, share=1.0)
    assert_rows_equal(
        rows(exact_df), brute_force_neighbours(vectors, range(0, 2_000, 50))
    )
    assert index.entries.count() == 2_000 and index.share < 0.2
    assert recall(index.search(queries_df), exact_df) >= 0.95


def test_duplicate_vectors_across_shards_break_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(600, 4))
    points[::3] = 0.5
    vectors = dict(enumerate(points.tolist()))
    index = build_multi_index(table(spark, vectors.items()), entries_per_shard=20)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            index.search(
                table(spark, [(vec_id, vectors[vec_id]) for vec_id in (0, 300)])
            )
        )
    assert_rows_equal(actual, brute_force_neighbours(vectors, [0, 300]))


def test_handles_edge_case_rows(spark):
    valid_vectors = {0: [1.0, 0.0], -7: [0.0, 1.0], 5: [0.0, -1.0], 2**62: [3e38, 3e38]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
            (0, [1.0, 0.0]),
        ],
    )
    assert_rows_equal(
        rows(build_multi_index(df).search(df)),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("vectors", [{}, {0: [2.0]}, {0: [2.0], 1: [3.0]}])
def test_handles_empty_and_small_tables(spark, vectors):
    df = table(spark, vectors.items())
    assert_rows_equal(
        rows(build_multi_index(df).search(df)), brute_force_neighbours(vectors, vectors)
    )


def test_recall_on_sample_data(spark, data_root):
    sample_dir = data_root / "sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(sample_dir / "embeddings.parquet").to_pylist()
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = rows(nearest_neighbours(spark, str(sample_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        distance == pytest.approx(math.dist(vectors[a], vectors[b]), abs=1e-12)
        for a, _, b, distance in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
