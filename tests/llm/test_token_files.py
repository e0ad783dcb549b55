"""Round-trip tests for Simple-8b encoding and token shards."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from rotorlens.llm import simple8b
from rotorlens.llm.queries import token_file_index
from rotorlens.llm.token_files import Shard, read_token_files, write_token_files
from rotorlens.session import session_settings
from tests.llm.building import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_texts,
)


def expected_index(texts, tokenize):
    index, start = {}, 0
    for doc_id in sorted(texts):
        ids = np.array([*tokenize(texts[doc_id]), 0], "<u4")
        index[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    return index


def test_encoded_words_match_known_values():
    packed = simple8b.encode(np.array([0] * 240 + [1, 2] * 15 + [9], np.uint64))
    assert (packed.escape, packed.excesses.tolist()) == (3, [6])
    assert packed.words.tolist() == [0, 0x3999_9999_9999_9999, 15 << 60 | 3]


def test_outliers_do_not_increase_bit_width_of_adjacent_values():
    values = np.full(10_000, 5, np.uint32)
    values[::50] = 2**31
    packed = simple8b.encode(values)
    assert len(packed.excesses) == 200 and len(packed.words) < 10_000 / 19


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(0, 900)), max_size=8),
    st.sampled_from([1, 2, 4, 8]),
    st.data(),
)
def test_arbitrary_values_and_slices_round_trip(segment_specs, itemsize, data):
    rng = np.random.default_rng(0)
    segments = [
        rng.integers(0, 2 ** min(bits, 8 * itemsize), count, f"u{itemsize}")
        for bits, count in [(0, 0), *segment_specs]
    ]
    values = np.concatenate(segments)
    shard = Shard(np.array([7]), np.array([0, len(values)]), simple8b.encode(values))
    packed = Shard.from_bytes(shard.to_bytes()).ids
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.decode().tolist() == values.tolist()
    assert packed.decode(start, stop).tolist() == values[start:stop].tolist()


def test_large_array_round_trips():
    values = np.random.default_rng(0).zipf(1.3, 2_500_000).astype(np.uint16)
    assert (simple8b.encode(values).decode() == values).all()


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, tmp_path, bpe_path, plain_ids
):
    output_dir = tmp_path / "token files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            make_edge_case_corpus(spark),
            str(output_dir),
            bpe_path,
            0,
            ids_per_shard=100,
        ).collect()
    assert len(manifest) > 4
    (output_dir / "tokens-left-by-a-lost-task.s8b").write_bytes(b"")
    stored_df = read_token_files(spark, str(output_dir)).withColumn("crc", crc32("ids"))
    assert collect_by_doc_id(stored_df, "start", "n_tokens", "crc") == expected_index(
        make_edge_case_texts(), plain_ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_edge_case_corpus(spark), str(output_dir), bpe_path, 0)

    corrupt_path = output_dir / manifest[0].file
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, tmp_path, bpe_path):
    assert write_token_files(
        make_corpus(spark, []), str(tmp_path), bpe_path, 0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_index_matches_reference_on_sample_data(
    spark, data_dir, sample_texts, plain_ids
):
    index = collect_by_doc_id(
        token_file_index(spark, data_dir), "start", "n_tokens", "ids_crc32"
    )
    assert index == expected_index(sample_texts, plain_ids)
