"""Tests for cross-entropy difference against a plain Python bigram model."""

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from rotorlens.llm.cross_entropy import DISCOUNT, cross_entropy_difference
from rotorlens.llm.parcels import FAN_OUT_SETTING
from rotorlens.llm.queries import quality_likeness
from rotorlens.session import session_settings
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
    generate_text,
)

COLUMNS = ("n_tokens", "target_entropy", "background_entropy", "score")
ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def words(text):
    return re.findall(
        rf"[{ESCAPED_PUNCTUATION}]+|[^\s{ESCAPED_PUNCTUATION}]+",
        (text or "").lower(),
        re.ASCII,
    )


def reference_scores(texts: dict, target_texts: list, min_count: int = 2) -> dict:
    word_counts = Counter(word for text in target_texts for word in words(text))
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    def extract_bigrams(text):
        tokens = [
            "<edge>",
            *(word if word in vocabulary else "<unknown>" for word in words(text)),
            "<edge>",
        ]
        return list(zip(tokens, tokens[1:]))

    def compute_cross_entropies(training_texts):
        bigram_counts = Counter(
            bigram for text in training_texts for bigram in extract_bigrams(text)
        )
        unigram_counts = Counter(first for first, _ in bigram_counts.elements())
        distinct_successors = Counter(first for first, _ in bigram_counts)
        smoothed_total = bigram_counts.total() + len(vocabulary) + 2

        def estimate_probability(first, second):
            unigram_prob = (unigram_counts[second] + 1) / smoothed_total
            discounted_count = max(bigram_counts[first, second] - DISCOUNT, 0)
            return (
                (
                    discounted_count
                    + DISCOUNT * distinct_successors[first] * unigram_prob
                )
                / unigram_counts[first]
                if unigram_counts[first]
                else unigram_prob
            )

        return [
            np.mean(
                [
                    -math.log2(estimate_probability(*bigram))
                    for bigram in extract_bigrams(text)
                ]
            )
            for text in texts.values()
        ]

    return {
        doc_id: pytest.approx(
            (
                len(extract_bigrams(text)),
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            ),
            abs=1e-5,
        )
        for (doc_id, text), target_entropy, background_entropy in zip(
            texts.items(),
            compute_cross_entropies(target_texts),
            compute_cross_entropies(texts.values()),
        )
    }


def test_unseen_in_domain_documents_score_lowest_under_any_execution_plan(spark):
    texts = {
        doc_id: generate_text(doc_id, 200, "ka lo mi" if doc_id < 10 else "ka su te")
        for doc_id in range(40)
    }
    target_texts = [generate_text(seed, 300, "ka lo mi") for seed in range(100, 120)]
    results = []
    for num_partitions, broadcast_limit, fan_out in [
        (1, 10**6, 4_096),
        (9, 20, 3),
        (3, 0, 4_096),
    ]:
        docs = make_corpus(spark, texts.items(), num_partitions)
        with session_settings(spark, {FAN_OUT_SETTING: str(fan_out)}):
            scores = cross_entropy_difference(
                docs,
                make_corpus(spark, enumerate(target_texts)),
                broadcast_bigrams=broadcast_limit,
            )
        results.append(collect_by_doc_id(scores, *COLUMNS))
    assert (
        results[0] == results[1] == results[2] == reference_scores(texts, target_texts)
    )
    assert set(sorted(texts, key=lambda doc_id: results[0][doc_id][-1])[:10]) == set(
        range(10)
    )


@pytest.mark.parametrize("min_count", [2, 3])
def test_vocabulary_membership_depends_only_on_word_count(spark, min_count):
    texts = {1: "A, b c d!?", 2: "b b a"}
    target_texts = ["a a a a b b b c c d d"]
    docs = make_corpus(spark, texts.items())
    target_docs = make_corpus(spark, enumerate(target_texts))
    scores = cross_entropy_difference(docs, target_docs, min_count, broadcast_words=3)
    assert collect_by_doc_id(scores, *COLUMNS) == reference_scores(
        texts, target_texts, min_count
    )


def test_vocabulary_too_large_to_broadcast_distinguishes_rare_from_unknown_words(spark):
    lines = [
        " ".join(f"w{line}x{position}" for position in range(1_024))
        for line in range(1_025)
    ]
    texts = {1: "the w7x1 w7x2 w7x3", 2: "the zz yy xx"}
    target_texts = ["the the the", *lines, *lines]
    scores = cross_entropy_difference(
        make_corpus(spark, texts.items()), make_corpus(spark, enumerate(target_texts))
    )
    actual = collect_by_doc_id(scores, *COLUMNS)
    assert actual[1][-1] < actual[2][-1]
    assert actual == reference_scores(texts, target_texts)


def test_edge_case_scores_are_independent_of_word_broadcast_limit(spark, as_if_huge):
    target_texts = [generate_text(9, 2_000), None, "", "elsewhere elsewhere"]
    docs = make_edge_case_corpus(spark)
    target_docs = make_corpus(spark, enumerate(target_texts))
    no_broadcast, partial_broadcast, full_broadcast = (
        collect_by_doc_id(
            cross_entropy_difference(
                docs, target_docs, broadcast_words=broadcast_limit, broadcast_bigrams=50
            ),
            *COLUMNS,
        )
        for broadcast_limit in (0, 40, 10**6)
    )
    assert (
        no_broadcast
        == partial_broadcast
        == full_broadcast
        == reference_scores(make_edge_case_texts(), target_texts)
    )


def test_handles_empty_input_without_vocabulary_broadcast(spark):
    assert cross_entropy_difference(
        make_corpus(spark, []), make_corpus(spark, [(1, "a a")]), broadcast_words=0
    ).isEmpty()


@pytest.mark.parametrize("target", [[generate_text(9, 2_000), None, ""], []])
def test_edge_case_scores_match_reference(spark, target):
    scores = cross_entropy_difference(
        make_edge_case_corpus(spark),
        make_corpus(spark, enumerate(target)),
        broadcast_bigrams=50,
    )
    assert collect_by_doc_id(scores, *COLUMNS) == reference_scores(
        make_edge_case_texts(), target
    )


def test_handles_empty_input(spark):
    assert cross_entropy_difference(
        make_corpus(spark, []), make_corpus(spark, [])
    ).isEmpty()


def test_sample_scores_match_reference_with_high_quality_target(
    spark, data_dir, sample_texts
):
    quality = collect_by_doc_id(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "quality"
    )
    high_quality_texts = [
        text for doc_id, text in sample_texts.items() if quality.get(doc_id) == 1
    ]
    assert collect_by_doc_id(
        quality_likeness(spark, data_dir), *COLUMNS
    ) == reference_scores(sample_texts, high_quality_texts)
