"""Batch tokenization with a `tokenizers` file, several times faster than encoding each text separately.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those splits. A block of texts
can therefore be split wherever the regex is guaranteed to split, and only uncached words need encoding. Most of those
are plain runs of letters, which the regex never splits, so they are passed directly to the tokenizer's model.
"""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from rotorlens.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from rotorlens.llm.texts import MEBIBYTE, Texts, slices_by_size

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Preferred block size for encoding. Each block has a fixed overhead of one scan of the word cache.
BLOCK_BYTES = 6 * MEBIBYTE

_WORD_CACHE_SIZE = 2**19
_BYTES_PER_CALL = 2**13

# Latin and Cyrillic letters, with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+$"

# Byte-level vocabulary alphabet: visible bytes map to themselves, and the rest to code points starting at U+0100.
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = range(0x100, 0x144)

# Bit flags. A split is safe before a byte if its class shares a flag with the split table entry of the preceding bytes.
_SPACE, _SYMBOL = 1, 2
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL

# Bytes that may start a whitespace character: ASCII controls, space, and the UTF-8 lead bytes of Unicode spaces.
_MAY_START_SPACE = np.zeros(256, bool)
_MAY_START_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _build_split_table() -> np.ndarray:
    """Build a lookup table from the two preceding bytes to the ASCII byte classes that guarantee a split."""
    split_flags = np.zeros((256, 256), np.uint8)
    for character in map(chr, range(0x21, 0x800)):
        if character.isprintable() and not character.isspace():
            *lead, last = character.encode()
            split_flags[lead or slice(None), last] = _SPACE | (
                _SYMBOL if character.isalpha() else 0
            )
    return split_flags.ravel()


_SPLIT_TABLE = _build_split_table()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes so executors need no access to it. Its size is independent of the data."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class BlockTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: bytes, remembered_words: int = _WORD_CACHE_SIZE):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._can_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        model = tokenizer.model
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._model_alone = Tokenizer(model)
        self._tokens_spell_words = (
            isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        )
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.binary())
        self._word_ids = to_list_array(np.zeros(0, self._id_type), np.zeros(0, int))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in the narrowest dtype, with `end_id` after each text, and the token count per text."""
        data, offsets = Texts.of(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[:-1] &= np.repeat(self._may_cut(texts), np.diff(offsets))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_ids = self._ids_of(to_binary_array(data, np.diff(boundaries)))
        token_offsets = word_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)
        ids = (
            word_ids.flatten()
            .to_numpy()
            .astype(np.promote_types(self._id_type, np.min_scalar_type(end_id)))
        )
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _may_cut(self, texts: pa.Array) -> np.ndarray:
        """Flag texts that are safe to split: they contain no added token, and the tokenizer is plain byte-level."""
        can_split = np.full(len(texts), self._can_cut)
        for token in self._added_tokens:
            can_split &= (
                ~pc.match_substring(texts, token)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        return can_split

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. On cache overflow, evict the words seen in the fewest blocks, oldest first."""
        dict_encoded = words.dictionary_encode()
        codes = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(codes >= 0)
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[codes[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = self._are_plain(dict_encoded.dictionary.take(misses))
        misses = np.r_[misses[is_plain], misses[~is_plain]]
        num_plain = is_plain.sum()
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = self._encode_plain_words(new_words[:num_plain]) + self._encode_words(
            new_words[num_plain:]
        )
        self._word_ids = word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._uses = np.append(
            self._uses + (codes >= 0), np.ones(len(misses), np.int32)
        )
        if len(word_ids) > self._remembered_words:
            keep_idx = np.sort(
                np.argsort(self._uses, kind="stable")[
                    len(word_ids) - self._remembered_words * 3 // 4 :
                ]
            )
            self._words, self._word_ids, self._uses = (
                self._words.take(keep_idx),
                word_ids.take(keep_idx),
                self._uses[keep_idx],
            )
        return word_ids.take(cache_idx).take(dict_encoded.indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_alphabetic = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        return is_alphabetic & self._may_cut(words) & self._tokens_spell_words

    def _encode_plain_words(self, words: pa.Array) -> list[pa.ListArray]:
        """Encode without pre-tokenization or offset tracking, recovering word boundaries from the token lengths."""
        encoded = []
        for word_slice in slices_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            data, offsets = Texts.of(words[word_slice])
            pretokens = (
                np.insert(_BYTE_TO_UNICODE[data], offsets[1:-1], ord(" "))
                .tobytes()
                .decode("utf-16-le")
                .split(" ")
            )
            [encoding] = self._model_alone.encode_batch_fast(
                [pretokens], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self._id_type)
            encoded.append(
                to_list_array(
                    ids,
                    np.diff(
                        np.searchsorted(
                            lengths_to_offsets(self._token_bytes[ids]), offsets
                        )
                    ),
                )
            )
        return encoded

    def _encode_words(self, words: pa.Array) -> list[pa.ListArray]:
        encoded = []
        for word_slice in slices_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            word_batch = (
                words[word_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            encoded.append(
                to_list_array(np.array(encoding.ids, self._id_type), lengths)
            )
        return encoded


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions before whitespace or punctuation that ends a word, and after a single newline."""
    is_boundary = np.zeros(len(data) + 1, bool)
    byte_classes = np.frombuffer(
        data[2:].tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    candidates = np.flatnonzero(byte_classes != 0)
    preceding_bytes = data[candidates].astype(np.uint16) << 8 | data[1:][candidates]
    is_boundary[2:][candidates] = (
        _SPLIT_TABLE.take(preceding_bytes) & byte_classes[candidates]
    )
    after_newline = np.flatnonzero(is_boundary[:-2] & (data[:-1] == ord("\n"))) + 1
    is_boundary[after_newline] = ~_MAY_START_SPACE[data[after_newline]]
    return is_boundary


@lru_cache(maxsize=1)
def block_tokenizer(definition: bytes) -> BlockTokenizer:
    """Return this Python worker's cached tokenizer, so that its word cache is reused across tasks."""
    return BlockTokenizer(definition)
