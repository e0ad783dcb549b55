"""Executor-side text helpers: size-bounded batching, raw byte access and word hashing."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorlens.llm.arrays import lengths_to_offsets, hash_slices

MEBIBYTE = 2**20

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE


class Texts(NamedTuple):
    """Texts concatenated into one byte buffer: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = 2 * MEBIBYTE,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with at most `max_bytes` in `column`, to bound task memory. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_size(sizes, max_bytes):
            yield batch[row_slice]


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased words, in order, and the word count of each text.

    Words are split on ASCII whitespace, and a run of ASCII punctuation counts as a separate word.
    """
    data, offsets = Texts.of(pc.utf8_lower(column))
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[word_idx]
    return hash_slices(data, starts, boundaries[word_idx + 1] - starts), np.diff(
        np.searchsorted(starts, offsets)
    )
