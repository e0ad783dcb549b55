"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from rotorlens.llm.components import connected_components
from rotorlens.llm.queries import near_duplicate_groups
from rotorlens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
    simhash,
)
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
    capture_write_plans,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> list:
    return [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def test_simhash_is_hash_of_one_shingle_and_bitwise_and_of_two(spark):
    first_hash, second_hash = (
        spark.range(1).select(xxhash64(lit("a É c")), xxhash64(lit("É c d"))).first()
    )
    assert simhash(" A\tÉ\n\nc ".encode()) == first_hash
    assert simhash("a É c d".encode()) == first_hash & second_hash
    assert simhash(b" \n") == 0


def test_hashes_long_text_without_truncation():
    text = generate_text(0, 70_000) + " same words again" * 30_000
    assert simhash(text.encode()) == to_signed_int64(reference_simhash(text))


@pytest.mark.parametrize(
    ("distance", "most_paired"), [(2, 1_000), (2, 4), (2, 1), (3, 4), (1, 1), (0, 4)]
)
def test_edges_produce_same_components_as_all_pairs_comparison(
    spark, distance, most_paired
):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        bits = [
            0,
            31,
            32,
            63,
            *rng.sample(range(1, 31), 10),
            *rng.sample(range(33, 63), 10),
        ]
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            for _ in range(50)
        }
    fingerprints = dict(enumerate(values))
    rows = [(node, to_signed_int64(value)) for node, value in fingerprints.items()]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(rows, "node long, fingerprint long"),
        distance,
        most_paired,
    ).collect()
    expected = find_pairs_within_distance(fingerprints, distance)
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


@pytest.mark.parametrize(
    ("operator", "rows"), [(drop_near_duplicates, 10), (near_duplicates, 20)]
)
def test_signatures_and_midpoints_are_never_broadcast(
    spark, monkeypatch, operator, rows
):
    plans = capture_write_plans("simhash", monkeypatch)
    assert (
        operator(
            make_corpus(
                spark,
                ((doc_id, generate_text(doc_id % 10, 50)) for doc_id in range(20)),
            )
        ).count()
        == rows
    )
    assert (
        re.findall(r"(\w+Join) \[(?:variant|midpoint)", "".join(plans))
        == ["SortMergeJoin"] * 3
    )


def test_edges_are_never_broadcast(spark, monkeypatch):
    plans = capture_write_plans("components", monkeypatch)
    edges_df = spark.range(8).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 9)
    ]
    assert set(re.findall(r"\w+Join", "".join(plans))) == {"SortMergeJoin"}


def test_roots_are_never_broadcast(spark, monkeypatch):
    plans = capture_write_plans("simhash", monkeypatch)
    components_df = near_duplicates(
        make_corpus(
            spark, ((doc_id, generate_text(doc_id % 10, 50)) for doc_id in range(20))
        )
    )
    assert collect_by_doc_id(components_df, "component_id") == {
        doc_id: doc_id % 10 for doc_id in range(20)
    }
    assert set(re.findall(r"\w+Join", "".join(plans))) == {"SortMergeJoin"}


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (-1, -1),
        (-3, -2),
        (-2, -3),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_case_rows_and_empty_input(spark, as_if_huge):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in make_edge_case_texts().items()
    }
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    actual = collect_by_doc_id(
        near_duplicates(make_edge_case_corpus(spark)), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), root)
        for doc_id, root in roots.items()
    }
    deduplicated_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert deduplicated_df.columns == make_edge_case_corpus(spark).columns
    assert collect_by_doc_id(deduplicated_df, "text") == {
        root: make_edge_case_texts()[root] for root in roots.values()
    }
    assert near_duplicates(make_corpus(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    actual = collect_by_doc_id(
        near_duplicate_groups(spark, data_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    }
