"""NumPy helpers for ragged arrays: many short segments stored contiguously in a flat array.

Segment `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_seeds(count: int) -> np.ndarray:
    """Generate a deterministic sequence of pseudorandom 64-bit seeds."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to a float64. Empty segments reduce to 0."""
    is_nonempty = np.diff(offsets) > 0
    result = np.zeros(len(is_nonempty))
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return result


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts within the segment, and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return (
        values[first_indices[:-1]],
        np.diff(first_indices),
        np.searchsorted(first_indices, offsets),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


class SpanHashes:
    """64-bit rolling hash over a sequence of hashes, in constant time per span. Equal spans have equal hashes."""

    def __init__(self, hashes: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes) + 1, base, np.uint64))

        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE)[:-1])]
        )
        self._shifts = powers(pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans with the given starts and lengths."""
        return mix(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
            + np.uint64(_BASE)
        )
