"""Vectorised NumPy helpers for text batches stored as ragged arrays: flat values plus row lengths."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_UNMERGED_KEYS = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_keys(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across batches and their counts. Memory scales only with key cardinality."""
    partial_counts, num_unmerged = [], 0
    for batch in batches:
        keys = np.sort(batch)
        starts = find_run_starts(keys)
        partial_counts.append((keys[starts], np.diff(starts, append=len(keys))))
        num_unmerged += len(starts)
        if num_unmerged > max(_UNMERGED_KEYS, len(partial_counts[0][0])):
            partial_counts = [_merge_counts(partial_counts)]
            num_unmerged = 0
    return (
        _merge_counts(partial_counts)
        if partial_counts
        else (np.empty(0, np.uint64), np.empty(0, np.int64))
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
