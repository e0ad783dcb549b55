"""Tests that encoding deduplicated words gives the same token IDs as encoding full texts with the tokenizers library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rotorlens.llm.tokens import BlockTokenizer, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　.,!'_aZs7éß×ªͅ٣漢🙂",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def forgetful(bpe_path):
    return BlockTokenizer(Path(bpe_path).read_bytes(), remembered_words=40)


def encode_to_lists(tokenizer, texts, eos_id=1):
    ids, lengths = tokenizer.encode(
        pa.array(["skipped", *texts], pa.string())[1:], eos_id
    )
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_texts(forgetful, plain_ids, texts):
    assert encode_to_lists(forgetful, texts) == [
        [*plain_ids(text), 1] for text in texts
    ]


def test_matches_reference_for_low_code_points_at_each_split_boundary(
    forgetful, plain_ids
):
    texts = [
        f"{char}..{char}  {char}\n{char}'s{char}\n\n{char}"
        for char in map(chr, range(0x3100))
    ]
    assert encode_to_lists(forgetful, texts) == [
        [*plain_ids(text), 1] for text in texts
    ]


def test_accepts_eos_id_outside_vocabulary(forgetful):
    assert encode_to_lists(forgetful, [""], 70_000) == [[70_000]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["It's  a TEST, twice.\nA test", " ", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert encode_to_lists(BlockTokenizer(Path(path).read_bytes()), texts) == expected


def test_alphabetic_words_bypass_regex_pretokenizer(bpe_path, plain_ids, monkeypatch):
    tokenizer = BlockTokenizer(Path(bpe_path).read_bytes())
    regex_inputs = []
    original_encode = tokenizer._encode_words
    monkeypatch.setattr(
        tokenizer,
        "_encode_words",
        lambda words: regex_inputs.extend(words.to_pylist()) or original_encode(words),
    )
    text = "Große éoliennes крутятся 24"
    assert encode_to_lists(tokenizer, [text]) == [[*plain_ids(text), 1]]
    assert regex_inputs == [b" 24"]
