"""Tests for segmentation sampling against exhaustive enumeration, and for encoding and decoding against sentencepiece."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rotorlens.llm.piece_lattice import PieceVocabulary
from rotorlens.llm.piece_sampling import (
    decode_pieces,
    encode_pieces,
    sample_segmentations,
)
from rotorlens.llm.queries import sampled_segmentations
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
)


@pytest.fixture(scope="module")
def vocabulary(piece_path):
    return PieceVocabulary(Path(piece_path).read_bytes())


def compute_segmentation_probabilities(vocabulary, text, alpha):
    """Return the probability of each segmentation of `text`, assuming every character is in the vocabulary."""
    processor = vocabulary.processor

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in enumerate_segmentations(suffix[length:])
                )

    segmentations = enumerate_segmentations(processor.normalize(text))
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def collect_samples_by_document(df):
    samples_by_doc = defaultdict(list)
    for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["draw"]):
        samples_by_doc[row["doc_id"]].append({**row, "ids": tuple(row["ids"])})
    return samples_by_doc


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, piece_path, vocabulary
):
    expected = compute_segmentation_probabilities(vocabulary, "the rotor", 0.5)
    samples = collect_samples_by_document(
        sample_segmentations(
            make_corpus(spark, [(1, "the rotor")]), piece_path, samples=1_000
        )
    )[1]
    assert len(samples) == len(expected) > 50
    assert {
        sample["ids"]: math.exp(sample["log_probability"]) for sample in samples
    } == pytest.approx(expected)
    scores = [sample["perturbed_score"] for sample in samples]
    assert scores == sorted(scores, reverse=True) and all(
        sample["log_inclusion"] == 0 for sample in samples
    )


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    spark, piece_path, vocabulary
):
    probabilities = compute_segmentation_probabilities(vocabulary, "the a", 0.1)
    num_docs = 20_000
    docs = spark.range(num_docs).select(
        col("id").alias("doc_id"), lit("the a").alias("text")
    )
    sample_lists = collect_samples_by_document(
        sample_segmentations(docs, piece_path, samples=3, alpha=0.1)
    ).values()

    order_probabilities, estimates = {(): 1.0}, Counter()
    for rank in range(3):
        order_probabilities = {
            (*order, ids): prefix_probability
            * probability
            / (1 - sum(map(probabilities.get, order)))
            for order, prefix_probability in order_probabilities.items()
            for ids, probability in probabilities.items()
            if ids not in order
        }
        observed = Counter(samples[rank]["ids"] for samples in sample_lists)
        for ids in probabilities:
            expected = num_docs * sum(
                probability
                for order, probability in order_probabilities.items()
                if order[-1] == ids
            )
            assert abs(observed[ids] - expected) < 4.5 * math.sqrt(expected) + 1
        for samples in sample_lists:
            estimates[samples[rank]["ids"]] += math.exp(
                samples[rank]["log_probability"] - samples[rank]["log_inclusion"]
            )
    assert {ids: total / num_docs for ids, total in estimates.items()} == pytest.approx(
        probabilities, abs=0.01
    )


def test_edge_case_samples_round_trip_and_are_deterministic_per_key_and_seed(
    spark, piece_path, vocabulary
):
    docs = make_edge_case_corpus(spark).where("doc_id IS DISTINCT FROM 7")
    samples_by_doc = collect_samples_by_document(
        sample_segmentations(docs, piece_path, samples=3)
    )
    texts = {**make_edge_case_texts(), None: "nameless"}
    assert set(samples_by_doc) == set(texts) - {7}
    for doc_id, samples in samples_by_doc.items():
        assert all(sample["decodes_back"] for sample in samples)
        assert {
            vocabulary.processor.decode(list(sample["ids"])) for sample in samples
        } == {texts[doc_id] or ""}
    assert [
        (sample["ids"], sample["log_inclusion"])
        for sample in samples_by_doc[-5] + samples_by_doc[0]
    ] == [((), 0), ((), 0)]
    assert (
        len({sample["ids"] for sample in samples_by_doc[4]}) == 3
        and samples_by_doc[3][::2] == samples_by_doc[3][1::2]
    )
    assert samples_by_doc == collect_samples_by_document(
        sample_segmentations(docs.coalesce(1), piece_path, samples=3)
    )
    assert (
        samples_by_doc[4]
        != collect_samples_by_document(
            sample_segmentations(docs, piece_path, samples=3, seed=1)
        )[4]
    )


def test_flags_texts_that_do_not_round_trip(spark, piece_path):
    # Synthetic test data; the last text is deliberately invalid UTF-8.
    texts = [
        b"wind farm",
        b"  wind farm ",
        "wind \ufffd".encode(),
        "wind\u2581farm".encode(),
        b"wind \xff",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    samples_by_doc = collect_samples_by_document(
        sample_segmentations(
            docs.withColumn("text", col("text").cast("string")), piece_path
        )
    )
    round_trip_flags = [
        [sample["decodes_back"] for sample in samples_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]
    assert round_trip_flags == [[True, True]] * 3 + [[False, False]] * 2


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, piece_path, texts):
    assert len(
        sample_segmentations(make_corpus(spark, texts), piece_path).collect()
    ) == len(texts)


def test_encoding_and_decoding_match_sentencepiece(spark, piece_path, vocabulary):
    encoded_df = make_corpus(spark, make_edge_case_texts().items()).withColumn(
        "ids", encode_pieces(spark, col("text"), piece_path)
    )
    decoded_df = encoded_df.withColumn(
        "again", decode_pieces(spark, col("ids"), piece_path)
    )
    expected = {
        doc_id: (vocabulary.processor.encode(text or ""), text or "")
        for doc_id, text in make_edge_case_texts().items()
    }
    assert collect_by_doc_id(decoded_df, "ids", "again") == expected


def test_decoding_handles_nulls_control_tokens_and_incomplete_utf8(
    spark, piece_path, vocabulary
):
    word_ids = vocabulary.processor.encode("wind")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = spark.createDataFrame(
        [(1, None), (2, [1, *word_ids, None, 2]), (3, [lead_byte_id])],
        "doc_id long, ids array<int>",
    )
    decoded_df = ids_df.withColumn("text", decode_pieces(spark, col("ids"), piece_path))
    assert collect_by_doc_id(decoded_df, "text") == {1: "", 2: "wind", 3: "�"}


def test_segmentations_are_distinct_and_round_trip_on_sample_data(
    spark, data_dir, sample_texts, vocabulary
):
    samples_by_doc = collect_samples_by_document(sampled_segmentations(spark, data_dir))
    for doc_id, text in sample_texts.items():
        first, second = (list(sample["ids"]) for sample in samples_by_doc[doc_id])
        assert first != second and vocabulary.processor.decode([first, second]) == [
            text,
            text,
        ]
