"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010), with blocks and escape values.

The top four bits of a 64-bit word select how many values its other 60 bits hold. Words never span blocks, and each
block's word offset is stored, so any range of blocks can be decoded independently with vectorized operations. An
outlier would force its neighbours into wide slots, so values >= `escape` are encoded as `escape` and the excess is
stored separately.
"""

from dataclasses import dataclass

import numpy as np

from rotorlens.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

BLOCK_VALUES = 1024

_SELECTOR_SHIFT = 60
_BLOCKS_PER_CHUNK = 1024


@dataclass(frozen=True)
class PackedIntegers:
    """`size` encoded values. Block i's words start at `word_offsets[i]` and its excesses at `excess_offsets[i]`."""

    size: int
    escape: int
    words: np.ndarray
    word_offsets: np.ndarray
    excesses: np.ndarray
    excess_offsets: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in `[start, stop)`, reading only the blocks that contain them."""
        stop = self.size if stop is None else stop
        start_block = start // BLOCK_VALUES
        stop_block = -(-stop // BLOCK_VALUES)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        value_offsets = lengths_to_offsets(COUNTS[selectors])
        values = np.zeros(value_offsets[-1], np.uint64)
        for selector in np.flatnonzero(WIDTHS):
            word_idx = np.flatnonzero(selectors == selector)
            slots, shifts = _slot_layout(selector)
            values[value_offsets[word_idx] + slots] = (
                words[word_idx] >> shifts & (1 << int(WIDTHS[selector])) - 1
            )
        values[values == self.escape] += self.excesses[
            self.excess_offsets[start_block] : self.excess_offsets[stop_block]
        ]
        return values[
            start - start_block * BLOCK_VALUES : stop - start_block * BLOCK_VALUES
        ]


def encode(values: np.ndarray) -> PackedIntegers:
    """Encode an array of any unsigned dtype, using the escape value that minimizes the estimated size."""
    escape = _choose_escape_value(values)
    escaped_idx = np.flatnonzero(values >= escape)
    words = [np.zeros(0, np.uint64)]
    words_per_block = [np.zeros(0, np.int64)]
    for start in range(0, len(values), BLOCK_VALUES * _BLOCKS_PER_CHUNK):
        capped = np.minimum(
            values[start : start + BLOCK_VALUES * _BLOCKS_PER_CHUNK],
            escape,
            dtype=np.uint64,
        )
        word_starts, selectors = _greedy_words(capped)
        words.append(_pack(capped, word_starts, selectors))
        words_per_block.append(np.bincount(word_starts // BLOCK_VALUES))
    word_offsets = lengths_to_offsets(np.concatenate(words_per_block))
    excesses = (values[escaped_idx] - np.uint64(escape)).astype(values.dtype)
    excess_offsets = np.searchsorted(
        escaped_idx, BLOCK_VALUES * np.arange(len(word_offsets))
    )
    return PackedIntegers(
        len(values),
        escape,
        np.concatenate(words),
        word_offsets,
        excesses,
        excess_offsets,
    )


def _choose_escape_value(values: np.ndarray) -> int:
    def estimate_max_bits(selector: int) -> float:
        num_escaped = np.count_nonzero(values >= (1 << int(WIDTHS[selector])) - 1)
        return 64 * len(values) / COUNTS[selector] + 8 * values.itemsize * num_escaped

    return (1 << int(WIDTHS[min(np.flatnonzero(WIDTHS), key=estimate_max_bits)])) - 1


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit shifts for a selector, as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _greedy_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and the densest selector that fits there. Vectorized across blocks."""
    num_blocks = -(-len(values) // BLOCK_VALUES)
    best_selectors = np.full((num_blocks, BLOCK_VALUES), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        fits = np.zeros(best_selectors.shape, bool)
        fits.ravel()[: len(values)] = values < 1 << width
        window_size = 1
        while step := min(window_size, count - window_size):
            fits = fits[:, :-step] & fits[:, step:]
            window_size += step
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits
    best_selectors = best_selectors.ravel()
    is_word_start = np.zeros(len(values), bool)
    positions = BLOCK_VALUES * np.arange(num_blocks)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(values))
        ]
    word_starts = np.flatnonzero(is_word_start)
    return word_starts, best_selectors[word_starts]


def _pack(
    values: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(WIDTHS):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            values[word_starts[word_idx] + slots] << shifts, axis=0
        )
    return words
