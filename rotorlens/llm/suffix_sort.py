"""Suffix sorting by mergesort, using prefix hashes for comparisons.

With polynomial hashes of all prefixes of a text, any two substrings can be tested for equality in constant time. A
binary search over such tests finds the longest common prefix (LCP) of two suffixes, and the next byte orders them, so
a comparison takes logarithmic time regardless of the LCP length. A hash collision can only overestimate an LCP.
The final order is therefore verified against the raw bytes, and the sort is retried with another base on failure.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from rotorlens.llm.arrays import (
    sliding_uint64,
    keep_low_bytes,
    mix64,
    ranges,
    find_runs,
)

BASES = tuple((mix64(np.arange(1, 9)) | 1).tolist())


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of a byte buffer. Suffix i is `data[starts[i]:]`, truncated to `lengths[i]` bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def byte_at(self, indices: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the byte at offset `depth` of each selected suffix, or -1 past the end of the suffix."""
        byte_values = self.data.take(self.starts[indices] + depth, mode="clip").astype(
            np.int16
        )
        return np.where(depth < self.lengths[indices], byte_values, -1)

    def really_share(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> bool:
        """Check, without hashing, whether every pair of suffixes matches on its first `length` bytes."""
        chunks = sliding_uint64(self.data)
        a, b = self.starts[a], self.starts[b]
        while len(remaining := np.flatnonzero(length > 0)):
            a = a[remaining]
            b = b[remaining]
            length = length[remaining]
            if keep_low_bytes(chunks[a] ^ chunks[b], length).any():
                return False
            a, b, length = a + 8, b + 8, length - 8
        return True


class HashComparer:
    """Vectorized suffix comparator using polynomial prefix hashes modulo 2^64."""

    def __init__(self, suffixes: Suffixes, base: int):
        self._suffixes = suffixes
        self._prefix = terms = np.full(len(suffixes.data) + 1, base, np.uint64)
        np.cumprod(terms, out=terms)
        self._scale = terms[suffixes.starts]
        terms[1:] *= suffixes.data
        np.cumsum(terms, out=terms)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes. A hash collision can overestimate it."""
        starts = self._suffixes.starts
        lengths = self._suffixes.lengths
        prefix = self._prefix

        def hashes_match(
            a: np.ndarray, b: np.ndarray, length: np.ndarray
        ) -> np.ndarray:
            i, j = starts[a], starts[b]
            hash_a = prefix[i + length] - prefix[i]
            hash_b = prefix[j + length] - prefix[j]
            return hash_a * self._scale[b] == hash_b * self._scale[a]

        lcp = np.minimum(lengths[a], lengths[b])
        mismatched = np.flatnonzero(~hashes_match(a, b, lcp))
        a, b, high = a[mismatched], b[mismatched], lcp[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = hashes_match(a, b, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatched] = low
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether suffix `a` <= suffix `b` lexicographically, for each pair."""
        lcp = self.common_extension(a, b)
        return self._suffixes.byte_at(a, lcp) <= self._suffixes.byte_at(b, lcp)


def _mergesort(comparer: HashComparer, group_sizes: np.ndarray) -> np.ndarray:
    """Sort each contiguous group of suffixes by bottom-up mergesort, batching all merges of the same width."""
    order = np.arange(group_sizes.sum())
    ends = np.cumsum(group_sizes)
    width = 1
    while (unsorted := group_sizes > width).any():
        group_sizes = group_sizes[unsorted]
        ends = ends[unsorted]
        merge_counts = (group_sizes + width - 1) // (2 * width)
        left = np.repeat(ends - group_sizes, merge_counts) + 2 * width * ranges(
            0, merge_counts
        )
        right_sizes = np.minimum(np.repeat(ends, merge_counts) - left - width, width)
        needs_merge = ~comparer.in_order(order[left + width - 1], order[left + width])
        _merge(comparer, order, left[needs_merge], width, right_sizes[needs_merge])
        width *= 2
    return order


def _merge(
    comparer: HashComparer,
    order: np.ndarray,
    left: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
) -> None:
    """Merge, in place, each sorted run of `width` suffixes that starts at `left` with the next sorted run."""
    right_positions = ranges(left + width, right_sizes)
    left_suffixes = order[ranges(left, np.full(len(left), width))]
    right_suffixes = order[right_positions]
    run_starts = np.repeat(left, right_sizes)
    rank_in_left = np.zeros(len(right_suffixes), np.int64)
    for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
        rank_in_left += step * comparer.in_order(
            order[run_starts + rank_in_left + step - 1], right_suffixes
        )
    positions = ranges(left, width + right_sizes)
    order[positions] = -1
    order[right_positions - width + rank_in_left] = right_suffixes
    order[positions[order[positions] < 0]] = left_suffixes


def suffix_array(
    suffixes: Suffixes, group_sizes: np.ndarray, bases: Iterable[int] = BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each contiguous group.

    Returns the sorted suffix indices and the LCP length of each suffix with its predecessor in the group.
    """
    non_first_idx = np.flatnonzero(ranges(0, group_sizes))
    for base in bases:
        comparer = HashComparer(suffixes, base)
        order = _mergesort(comparer, group_sizes)
        a = order[non_first_idx - 1]
        b = order[non_first_idx]
        lcp = comparer.common_extension(a, b)
        next_a = suffixes.byte_at(a, lcp)
        next_b = suffixes.byte_at(b, lcp)
        if ((next_a < next_b) | (next_a < 0)).all() and suffixes.really_share(
            a, b, lcp
        ):
            lcp_array = np.zeros(len(order), np.int64)
            lcp_array[non_first_idx] = lcp
            return order, lcp_array
    raise ArithmeticError("the prefix hashes collided under every base")


def min_label_per_suffix_class(
    suffixes: Suffixes, groups: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical suffixes into classes and return each suffix's class id and the minimum label in that class.

    `groups` is an initial coarse bucketing, in which identical suffixes must have the same value.
    """
    group_order = np.argsort(groups)
    grouped = Suffixes(
        suffixes.data, suffixes.starts[group_order], suffixes.lengths[group_order]
    )
    order, lcp_array = suffix_array(grouped, find_runs(groups[group_order])[1])
    is_class_start = lcp_array < grouped.lengths[order]
    order = group_order[order]
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(is_class_start) - 1
    return (
        class_ids,
        np.minimum.reduceat(labels[order], np.flatnonzero(is_class_start))[class_ids],
    )
