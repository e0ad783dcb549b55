"""Tests for counting quotient filters, and for exact deduplication against a SQL reference."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rotorlens.llm.queries import exact_duplicate_groups
from rotorlens.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from rotorlens.llm.quotient_filter import CountingQuotientFilter
from tests.comparing import assert_results_equal, connect_duckdb
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
)


def find_duplicates_with_sql(texts: dict):
    connection = duckdb.connect()
    columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
    }
    return connection.register("documents", pa.table(columns)).sql(
        EXACT_DUPLICATE_GROUPS
    )


def test_slot_layout_matches_hand_computed_example():
    quotient_filter = CountingQuotientFilter.of(
        np.array([0o13, 0o11, 0o13, 0o13, 0o25]), fingerprint_bits=6
    )
    assert quotient_filter.slots.tolist() == [0, 1, 3, 2, 5, 0, 0, 0]
    assert [
        np.flatnonzero(flags).tolist()
        for flags in (
            quotient_filter.occupied,
            quotient_filter.run_ends,
            quotient_filter.counters,
        )
    ] == [
        [1, 2],
        [3, 4],
        [3],
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sampled_from([2, 5, 9, 60]),
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**60 - 1), st.sampled_from([1, 2, 3, 700]))),
        min_size=1,
        max_size=4,
    ),
)
def test_merging_filters_preserves_counts(bits, partitions):
    partition_fingerprints = [
        [value % 2**bits for value, count in partition for _ in range(count)]
        for partition in partitions
    ]
    serialized = [
        CountingQuotientFilter.of(np.array(fingerprints, np.int64), bits).to_bytes()
        for fingerprints in partition_fingerprints
    ]
    merged = CountingQuotientFilter.merge(
        [CountingQuotientFilter.from_bytes(blob) for blob in serialized]
    )
    assert list(zip(*merged.items())) == sorted(
        Counter(sum(partition_fingerprints, [])).items()
    )


def test_normalizes_only_ascii_whitespace_without_trimming(spark):
    texts = {
        5: "a b",
        4: "a\t\x0b\x0c\r\n b",
        3: "a\nb",
        6: " a b",
        7: "a b",
        8: "A b",
        9: "\n\na  b",
    }
    assert collect_by_doc_id(
        find_exact_duplicates(make_corpus(spark, texts.items())),
        "keep_id",
        "group_size",
    ) == {
        3: (3, 3),
        4: (3, 3),
        5: (3, 3),
        6: (6, 2),
        9: (6, 2),
        7: (7, 1),
        8: (8, 1),
    }


def test_fingerprint_collisions_and_large_group_are_resolved_by_byte_comparison(
    spark, as_if_huge
):
    texts = {
        doc_id: f"text {doc_id % 200 if doc_id % 3 else 'common'}"
        for doc_id in range(360)
    }
    assert_results_equal(
        find_exact_duplicates(make_corpus(spark, texts.items(), 7), fingerprint_bits=5),
        find_duplicates_with_sql(texts),
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_results_equal(
        find_exact_duplicates(make_edge_case_corpus(spark)),
        find_duplicates_with_sql(make_edge_case_texts()),
    )
    assert_results_equal(
        find_exact_duplicates(make_corpus(spark, [])), find_duplicates_with_sql({})
    )


def test_deduplication_keeps_first_document_of_each_group_unchanged(spark):
    deduplicated = drop_exact_duplicates(make_edge_case_corpus(spark))
    assert deduplicated.columns == make_edge_case_corpus(spark).columns
    assert collect_by_doc_id(deduplicated, "text") == {
        doc_id: text
        for doc_id, text in make_edge_case_texts().items()
        if doc_id not in (0, 7, 8, 9)
    }


def test_sample_duplicate_groups_match_sql_reference(spark, data_dir):
    assert_results_equal(
        exact_duplicate_groups(spark, data_dir),
        connect_duckdb(data_dir).sql(EXACT_DUPLICATE_GROUPS),
    )
