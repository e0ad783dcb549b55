"""Small NumPy and Arrow idioms for ragged data, used inside tasks."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every start and length, one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which no key changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers: the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position up to the end, the next eight bytes as a little-endian integer; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Little-endian integers reduced to their first `count` bytes, of which there is at least one."""
    return values << (64 - 8 * np.minimum(count, 8)).astype(np.uint64)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A signed 64-bit hash of each of some non-empty slices of the bytes."""
    chunks = (lengths + 7) // 8
    skipped = 8 * ranges(0, chunks)
    values = sliding_uint64(data)[np.repeat(starts, chunks) + skipped]
    left = np.repeat(lengths, chunks) - skipped
    terms = mix64(
        keep_low_bytes(values, left) + left.view(np.uint64) * 0x9E3779B97F4A7C15
    )
    return np.add.reduceat(terms, lengths_to_offsets(chunks)[:-1]).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The values cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of the values, cut after the given numbers of values."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """The named columns, which hold no nulls, as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]
