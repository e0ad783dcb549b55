"""Counting quotient filter (Pandey et al., 2017): an exact multiset of fingerprints with little space overhead.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted run that starts at the home slot, or is shifted right past earlier runs. Bit vectors track
which quotients have a run, where runs end, and which slots hold counter digits for the preceding remainder. A
left-to-right scan therefore yields the fingerprints in sorted order, which allows lossless merging.
"""

import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rotorlens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    find_runs,
)

_MAX_LOAD = 0.95
_HEADER = struct.Struct("<BBI")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints of up to 63 bits. Runs that overflow the last home slot extend into extra slots."""

    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, fingerprint_bits: int
    ) -> "CountingQuotientFilter":
        """Build a filter that counts the occurrences of each fingerprint."""
        return cls._from_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merge(
        cls, filters: Sequence["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters of any size by summing counts. The result grows by moving remainder bits to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="mergesort")
        run_starts, _ = find_runs(fingerprints[order])
        totals = np.add.reduceat(counts[order], run_starts)
        return cls._from_sorted(
            fingerprints[order[run_starts]], totals, filters[0].fingerprint_bits
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "CountingQuotientFilter":
        required_slots = (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD
        remainder_bits = max(
            fingerprint_bits - math.ceil(math.log2(max(required_slots, 2))), 1
        )
        mask = (1 << remainder_bits) - 1
        num_home_slots = 1 << (fingerprint_bits - remainder_bits)
        quotients = fingerprints >> remainder_bits
        num_digits = sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        offsets = lengths_to_offsets(1 + num_digits)[:-1]
        positions = offsets + np.maximum.accumulate(quotients - offsets)

        num_slots = max(
            num_home_slots, int((positions + num_digits).max(initial=0)) + 1
        )
        occupied, run_ends, counters = np.zeros((3, num_slots), bool)
        slots = np.zeros(num_slots, np.int64)
        slots[positions] = fingerprints & mask
        digit_positions = ranges(positions + 1, num_digits)
        slots[digit_positions] = (
            np.repeat(counts - 1, num_digits)
            >> (remainder_bits * ranges(0, num_digits))
            & mask
        )
        run_starts, run_lengths = find_runs(quotients)
        occupied[quotients] = counters[digit_positions] = run_ends[
            (positions + num_digits)[run_starts + run_lengths - 1]
        ] = True
        return cls(
            fingerprint_bits, remainder_bits, occupied, run_ends, counters, slots
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts. The nth quotient maps to the nth run end."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.r_[0, ends][:-1])
        positions = ranges(starts, ends - starts)
        run_ids = lengths_to_run_ids(ends - starts)
        entries = np.flatnonzero(~self.counters[positions])
        num_digits = np.diff(entries, append=len(positions)) - 1
        counts = np.ones(len(entries), np.int64)
        np.add.at(
            counts,
            lengths_to_run_ids(num_digits),
            self.slots[self.counters] << (self.remainder_bits * ranges(0, num_digits)),
        )
        return (
            quotients[run_ids[entries]] << self.remainder_bits
            | self.slots[positions[entries]],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header followed by three flag bits and the remainder bits for each slot."""
        remainders = np.unpackbits(
            self.slots.astype("<i8").view(np.uint8).reshape(-1, 8),
            axis=1,
            count=self.remainder_bits,
            bitorder="little",
        )
        bits = np.column_stack(
            [self.occupied, self.run_ends, self.counters, remainders]
        )
        return (
            _HEADER.pack(self.fingerprint_bits, self.remainder_bits, len(bits))
            + np.packbits(bits).tobytes()
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "CountingQuotientFilter":
        fingerprint_bits, remainder_bits, num_slots = _HEADER.unpack_from(packed)
        body = np.frombuffer(packed, np.uint8, offset=_HEADER.size)
        bits = np.unpackbits(body, count=num_slots * (3 + remainder_bits)).reshape(
            num_slots, -1
        )
        slots = bits[:, 3:] @ (1 << np.arange(remainder_bits))
        return cls(fingerprint_bits, remainder_bits, *bits[:, :3].T.astype(bool), slots)
