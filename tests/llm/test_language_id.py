"""Tests for language identification, evaluated on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from rotorlens.llm.language_id import filter_by_language_score, train_language_model
from rotorlens.llm.linear_svm import OneVersusOne, fit_svm
from rotorlens.llm.queries import predicted_languages
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages: two similar pairs with real language codes, and one whose code belongs to no family.
SYLLABLES = {
    "da": "sk or en het ig ø ej af",
    "sv": "sk or en het ig ö ck av",
    "es": "ra do que la mi ñ ll ue",
    "pt": "ra do que la mi ão lh ou",
    "zz": "ку ми ло ва",
}


def make_labelled_df(spark, languages, texts_per_language=30):
    rows = [
        (lang, generate_text(seed, 60, SYLLABLES[lang]))
        for lang in languages
        for seed in range(texts_per_language)
    ]
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = spark.createDataFrame(
        [(None, "no label"), ("xx", None), ("xx", "123")], "lang string, text string"
    )
    duplicates_df = spark.range(500).select(
        lit("da").alias("lang"),
        lit(generate_text(0, 60, SYLLABLES["da"])).alias("text"),
    )
    return train_language_model(
        with_conflicting_columns(
            make_labelled_df(spark, SYLLABLES).union(invalid_df).union(duplicates_df)
        ),
        25,
    )


def test_svm_converges_to_known_optimum():
    examples = [
        (np.array([0]), np.array([1.0])),
        (np.array([0]), np.array([-1.0])),
        (np.array([0]), np.array([5.0])),
    ]
    assert fit_svm(examples, [1, -1, 1], 2, tolerance=1e-9) == pytest.approx([0.8, 0])


def test_vote_tie_is_broken_by_smallest_losing_margin():
    classifier = OneVersusOne(("a", "b", "c"), np.array([[0.1, -1.0, 1.0]]))
    label, confidence = classifier.vote((np.array([0]), np.array([1.0])))
    assert label == "b" and confidence < 0.5


def test_groups_languages_by_family(model):
    assert {
        family: classifier.classes for family, classifier in model.members.items()
    } == {
        "Germanic": ("da", "sv"),
        "Romance": ("es", "pt"),
        "zz": ("zz",),
    }
    assert model.families.weights.shape[1] == 3


def test_distinguishes_similar_languages(model):
    for lang, syllables in SYLLABLES.items():
        assert {
            model.identify(generate_text(seed, 20, syllables))[0]
            for seed in range(100, 130)
        } == {lang}


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            generate_text(0, 15_000, SYLLABLES["es"])
            + generate_text(0, 200_000, SYLLABLES["sv"])
        )[0]
        == "sv"
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_corpus(spark)
    predictions = docs.select(
        "doc_id", model.prediction(spark).alias("found")
    ).collect()
    assert len(predictions) == docs.count()
    assert {
        doc_id for doc_id, prediction in predictions if prediction == ("und", 0.0)
    } == {-5, 0, 1, 2, 9}
    assert all(
        prediction.lang in (*SYLLABLES, "und") and 0 <= prediction.score <= 1
        for _, prediction in predictions
    )
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(predictions) - 5
    )


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0.0)), (["sv"], ("sv", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, languages, expected):
    model = train_language_model(make_labelled_df(spark, languages))
    assert model.identify("text") == expected
    assert collect_by_doc_id(
        filter_by_language_score(make_corpus(spark, [(1, "text"), (2, "?")]), model),
        "text",
    ) == {1: "text"}
    assert filter_by_language_score(make_corpus(spark, []), model).isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = collect_by_doc_id(docs, "lang")
    predictions = collect_by_doc_id(
        predicted_languages(spark, data_dir), "held_out", "lang_pred", "score"
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row[0]} == set(
        held_out_ids
    )
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        >= 0.99
    )

    mislabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_by_doc_id(
            predicted_languages(spark, str(tmp_path)), "held_out", "lang_pred", "score"
        )
        == predictions
    )
