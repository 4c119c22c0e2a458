"""Ragged arrays, stored as flat ``values`` and ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 128 * 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``limit`` bytes or list items in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        bounds = lengths_to_bounds(
            np.asarray(length_fn(batch[column]).fill_null(0)) + 1
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
    # The Python worker is reused across tasks and would otherwise retain the memory this task freed.
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow pool and by glibc, which NumPy allocates from, back to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(values: np.ndarray, split_points: np.ndarray | int = 0) -> np.ndarray:
    """Return the bounds of the runs of equal values, also splitting at each of ``split_points``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[runs(sorted_values)[:-1]]


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and their row bounds."""
    sorted_values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        sorted_values[start:stop].sort()
    run_bounds = runs(sorted_values, bounds)
    return (
        sorted_values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bounds),
    )


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices.

    Packing each key's index into its low bits and sorting directly is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every window of ``width`` values by combining successively wider, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow lists to flat values and bounds, treating nulls as empty."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_bounds(
        np.asarray(pc.list_value_length(lists).fill_null(0))
    )


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat bytes and bounds, treating nulls as empty."""
    binaries = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_binaries(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
