"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorlens.llm.parcels import FAN_OUT_SETTING, Buckets
from rotorlens.llm.queries import repeated_passage_report
from rotorlens.llm.repeated_passages import (
    MIN_PASS_BYTES_SETTING,
    remove_repeated_passages,
    find_repeated_spans,
    window_keys,
)
from rotorlens.llm.suffix_sort import BASES, Suffixes, suffix_array
from rotorlens.session import session_settings
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
    capture_write_plans,
    generate_text,
)


def brute_force_spans(texts: dict, window_size: int = 50) -> dict:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        spans[doc_id] = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


def make_overlapping_documents(seed: int) -> dict:
    """Build documents from overlapping substrings of a few passages, with many substrings close to the window size."""
    rng = random.Random(seed)
    passages = [
        generate_text(seed, 60),
        "=" * 400,
        "abc" * 150,
        "".join(rng.choices("01", k=400)),
    ]

    def sample_substring() -> str:
        start = rng.randrange(200)
        return rng.choice(passages)[
            start : start + rng.choice([30, 48, 49, 50, 51, 99, 100, 300])
        ]

    doc_ids = rng.sample(range(-500, 500), 150)
    return {
        doc_id: "".join(
            sample_substring() + generate_text(doc_id + n, rng.randrange(4))
            for n in range(doc_id % 5)
        )
        for doc_id in doc_ids
    }


def build_all_suffixes(data: bytes) -> Suffixes:
    return Suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), np.arange(len(data), 0, -1)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("ab\x00", min_size=1, max_size=150).map(str.encode), st.integers(0, 150))
def test_suffix_and_lcp_arrays_match_brute_force_per_group(data, split_index):
    groups = [
        group
        for group in (range(len(data))[:split_index], range(len(data))[split_index:])
        if group
    ]
    order, lcp = suffix_array(
        build_all_suffixes(data), np.array([len(group) for group in groups])
    )
    expected = [sorted(group, key=lambda start: data[start:]) for group in groups]
    assert order.tolist() == sum(expected, [])
    expected_lcp = [
        [
            len(os.path.commonprefix([data[a:], data[b:]]))
            for a, b in zip(group, group[1:])
        ]
        for group in expected
    ]
    assert lcp.tolist() == [
        length for group_lcp in expected_lcp for length in [0, *group_lcp]
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    data = b"abxbaxabybay"
    group_sizes = np.array([len(data)])
    with pytest.raises(ArithmeticError):
        suffix_array(build_all_suffixes(data), group_sizes, bases=[1])
    order, _ = suffix_array(build_all_suffixes(data), group_sizes, bases=[1, BASES[0]])
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_window_key_depends_only_on_window_contents():
    data = np.random.default_rng(0).integers(0, 256, 70_000, np.uint8)
    keys = window_keys(data, 50)
    for start in [0, *range(32_700, 32_800), 69_950]:
        assert window_keys(data[start : start + 50], 50) == keys[start]


def test_spans_match_known_values(spark):
    passage = generate_text(3, 60, "ka lo mi su te")[:120]
    texts = {
        1: passage,
        2: f"<{passage[:49]}>",
        3: f"<{passage[:50]}>",
        4: passage[70:] + passage[:60],
        5: "z" * 200,
    }
    assert collect_by_doc_id(
        find_repeated_spans(make_corpus(spark, texts.items())), "spans"
    ) == {
        1: [],
        2: [],
        3: [{"start": 0, "end": 51}],
        4: [{"start": 0, "end": 110}],
        5: [],
    }


@pytest.mark.parametrize(
    ("window", "crowded_excerpts", "fan_out", "partitions"),
    [(50, 2_000, 4_096, 1), (50, 3, 4_096, 7), (17, 40, 3, 4), (50, 6, 2, 16)],
)
def test_spans_in_overlapping_documents_match_brute_force(
    spark, window, crowded_excerpts, fan_out, partitions
):
    texts = make_overlapping_documents(window + partitions)
    with session_settings(spark, {FAN_OUT_SETTING: str(fan_out)}):
        spans_df = find_repeated_spans(
            make_corpus(spark, texts.items(), partitions), window, crowded_excerpts
        )
    assert collect_by_doc_id(spans_df, "spans") == brute_force_spans(texts, window)


def test_sorts_in_multiple_passes_when_excerpts_exceed_corpus_size(spark, monkeypatch):
    texts = make_overlapping_documents(1)
    plans = capture_write_plans("repeated_passages", monkeypatch)
    with session_settings(spark, {MIN_PASS_BYTES_SETTING: "0"}):
        spans_df = find_repeated_spans(
            make_corpus(spark, texts.items()), crowded_excerpts=20
        )
    assert collect_by_doc_id(spans_df, "spans") == brute_force_spans(texts)
    sort_plans = [plan for plan in plans if "starts#" in plan]
    assert len(sort_plans) > 1 and not any("Join" in plan for plan in sort_plans)


def test_packing_coalesces_small_batches():
    buckets = Buckets(8, 4_096)
    values = np.arange(1_000)
    [packed] = buckets.pack_together(
        buckets.address(batch, value=batch) for batch in np.split(values, 10)
    )
    assert packed == buckets.pack(values, value=values)


def test_two_stage_shuffle_has_balanced_fan_out():
    assert len(Buckets(10_000, 4_096).pack(np.arange(100_000))) == 100


def test_handles_edge_case_rows(spark):
    assert collect_by_doc_id(
        find_repeated_spans(make_edge_case_corpus(spark)), "spans"
    ) == brute_force_spans(make_edge_case_texts())


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}, {1: "short", 2: "short"}])
def test_empty_or_short_input_has_no_spans(spark, texts):
    assert collect_by_doc_id(
        find_repeated_spans(make_corpus(spark, texts.items())), "spans"
    ) == dict.fromkeys(texts, [])


def test_report_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    expected = {}
    for doc_id, spans in brute_force_spans(sample_texts).items():
        deduplicated = bytearray(data := sample_texts[doc_id].encode())
        for span in reversed(spans):
            del deduplicated[span["start"] : span["end"]]
        expected[doc_id] = (
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
    assert (
        collect_by_doc_id(
            repeated_passage_report(spark, data_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(4, 30)
    texts = {1: f"é{passage}🙂", 2: f"©{passage}🙃", 3: passage, 4: None, 5: ""}
    deduplicated_df = remove_repeated_passages(make_corpus(spark, texts.items()))
    assert collect_by_doc_id(deduplicated_df, "text") == {
        1: texts[1],
        2: "©🙃",
        4: None,
        5: "",
    }
