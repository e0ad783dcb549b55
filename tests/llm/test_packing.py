"""Tests for Hilbert curve ordering and lossless sequence packing."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from rotorlens.llm.hilbert import hilbert_keys
from rotorlens.llm.packing import assemble_sequences, pack_documents
from rotorlens.llm.queries import packed_pieces
from rotorlens.session import session_settings
from tests.llm.building import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
    generate_text,
)


def sort_and_validate_pieces(pieces_df, sequence_length):
    """Return pieces sorted by sequence and offset, asserting that they are contiguous and in Hilbert order."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    assert sorted_pieces == sorted(
        sorted_pieces, key=lambda piece: (piece.curve_key, piece.doc_id, piece.start)
    )
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip(spark, bpe_path, plain_ids):
    ids_by_doc = defaultdict(list)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pieces = sort_and_validate_pieces(
            pack_documents(
                make_edge_case_corpus(spark), bpe_path, 1, sequence_length=64
            ),
            64,
        )
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in make_edge_case_texts().items()
    }
    assert pieces == sort_and_validate_pieces(
        pack_documents(
            make_corpus(spark, make_edge_case_texts().items(), 1), bpe_path, 1, 64
        ),
        64,
    )


def test_splits_stored_ids_without_sort_or_python_workers(
    spark, bpe_path, plain_ids, as_if_huge
):
    texts = {
        word_count: " a" * word_count
        for word_count in (0, 1, 94, 95, 96, 97, 98, 191, 192, 500)
    }
    pieces_df = pack_documents(
        make_corpus(spark, texts.items()), bpe_path, 1, sequence_length=3
    )
    plan = pieces_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Arrow" not in plan
    ids_by_doc = defaultdict(list)
    for piece in sort_and_validate_pieces(pieces_df, 3):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()
    }


def test_handles_empty_input(spark, bpe_path):
    assert assemble_sequences(
        pack_documents(make_corpus(spark, []), bpe_path, 1), 0
    ).isEmpty()


def test_adjacent_documents_mostly_share_a_topic(spark, bpe_path):
    topics = ["ka lo mi", "st ur bin", "que rez", "wh ee zy", "on of at", "gu ba xo"]
    docs = make_corpus(
        spark,
        (
            (doc_id, generate_text(doc_id, 300, topics[doc_id % 6]))
            for doc_id in range(240)
        ),
    )
    topic_ids = [
        piece.doc_id % 6
        for piece in sort_and_validate_pieces(pack_documents(docs, bpe_path, 1), 2048)
        if not piece.start
    ]
    assert np.mean(np.diff(topic_ids) == 0) > 0.8


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [7, 7, 7, 300, 300, 300, 300, 300]), (12, [7] * 4)]
)
def test_pads_only_last_sequence_unless_its_length_is_a_power_of_two(
    spark, bpe_path, documents, last
):
    pieces_df = pack_documents(
        make_corpus(spark, ((doc_id, "") for doc_id in range(documents))),
        bpe_path,
        7,
        sequence_length=8,
    )
    first, second = sorted(assemble_sequences(pieces_df, 300, 8).collect())
    assert first.doc_ids == first.offsets == list(range(8))
    assert [
        np.frombuffer(sequence.ids, "<u4").tolist() for sequence in (first, second)
    ] == [[7] * 8, last]


def test_checksums_match_on_sample_data(spark, data_dir, sample_texts, plain_ids):
    ids_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    pieces = sort_and_validate_pieces(packed_pieces(spark, data_dir), 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
