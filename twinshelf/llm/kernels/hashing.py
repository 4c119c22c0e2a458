"""Whitespace tokenization and 64-bit hashing of UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from twinshelf.llm.kernels.arrays import lengths_to_bounds, concat_ranges, row_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two unsigned values into a cheap, order-sensitive hash."""
    combined = first * GOLDEN
    combined ^= combined >> 29
    combined += second
    return combined


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges may have any length."""
    n_chunks = (ends - starts + 7) >> 3
    offsets = np.repeat(starts & 7, n_chunks) + 8 * concat_ranges(starts >> 3, n_chunks)
    bytes_remaining = np.repeat(ends, n_chunks) - offsets
    chunks = sliding_uint64(data)[offsets] << (
        8 * np.maximum(8 - bytes_remaining, 0)
    ).astype(np.uint64)
    return row_sums(
        mix64(chunks ^ mix64(bytes_remaining)), lengths_to_bounds(n_chunks), np.uint64
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return word start offsets, end offsets, and the bounds of each text's words."""
    is_word_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
        np.searchsorted(starts, bounds),
    )
