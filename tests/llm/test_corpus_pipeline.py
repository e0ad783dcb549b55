"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

SYLLABLES = {
    "en": "th er on ing st",
    "de": "sch ei ung ü ver",
    "fr": "eau é oi ment qu",
}


def with_document_metadata(df):
    return df.withColumns(
        {
            "lang": when(col("doc_id") % 2 == 0, "en"),
            "n_chars": length("text").cast("long"),
        }
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 60 clean documents plus one document for each cleaning stage to drop or modify."""
    languages = list(SYLLABLES) * 20
    texts = {
        doc_id: generate_text(doc_id, 300, SYLLABLES[lang])
        for doc_id, lang in enumerate(languages)
    }
    texts |= {
        100: "404 -- 500",
        101: texts[0].replace(" ", "\n"),
        102: texts[3].upper(),
        103: f"Thing {texts[6][:700]}|sting",
    }
    rows = [
        (doc_id, text, languages[doc_id] if doc_id < 100 else "en", "web", len(text))
        for doc_id, text in texts.items()
    ]
    folder = tmp_path_factory.mktemp("planted")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "documents.parquet"))
    return str(folder), texts


def test_each_stage_changes_only_its_target_document(spark, planted):
    folder, texts = planted
    docs, expected = spark.read.parquet(f"{folder}/documents.parquet"), dict(texts)
    for (_, stage), target_id in zip(corpus_pipeline.STAGES, [100, 101, 102, 103]):
        input_docs = docs
        docs = stage(spark, docs, folder)
        del expected[target_id]
        expected |= {103: "Thing |sting"} if target_id == 103 else {}
        assert docs.dtypes == input_docs.dtypes
        assert collect_by_doc_id(docs, "text", "n_chars") == {
            doc_id: (text, len(text)) for doc_id, text in expected.items()
        }
        docs = spark.createDataFrame(docs.toArrow())


def test_packed_token_ids_decode_to_cleaned_texts(spark, planted, bpe_path):
    folder, texts = planted
    tokens_by_doc = defaultdict(list)
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    decoded = dict(
        zip(
            tokens_by_doc,
            Tokenizer.from_file(bpe_path).decode_batch(
                [ids[:-1] for ids in tokens_by_doc.values()]
            ),
        )
    )
    assert decoded == {
        **{doc_id: texts[doc_id] for doc_id in range(60)},
        103: "Thing |sting",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    edge_case_docs = with_document_metadata(make_edge_case_corpus(spark))
    result = stage(spark, edge_case_docs, "")
    assert 4 in {row.doc_id for row in result.collect()}
    assert name == "packing" or result.dtypes == edge_case_docs.dtypes
    assert (
        stage(spark, with_document_metadata(make_corpus(spark, [])), "").collect() == []
    )
