"""Build word shingle sets, compute their PartEnum signatures, and count exact overlaps within a tile."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.llm.kernels.arrays import (
    lengths_to_bounds,
    distinct_per_row,
    from_texts,
    concat_ranges,
    row_numbers,
    runs,
)
from twinshelf.llm.kernels.hashing import chain, hash_ranges, mix64, words

_SHINGLES_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes and their row bounds.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    data, bounds = from_texts(pc.ascii_lower(texts))
    starts, ends, word_bounds = words(data, bounds)
    word_hashes = hash_ranges(data, starts, ends)
    n_words = np.diff(word_bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    first_words = concat_ranges(word_bounds[:-1], n_shingles)
    text_lengths = np.repeat(n_words, n_shingles)
    shingles = np.zeros(len(first_words), np.uint64)
    for offset in range(width):
        shingles = chain(
            shingles,
            word_hashes.take(first_words + offset, mode="clip")
            * (offset < text_lengths),
        )
    hashes, _, set_bounds = distinct_per_row(
        mix64(shingles).view(np.int64), lengths_to_bounds(n_shingles)
    )
    return hashes, set_bounds


def compute_signatures(
    hashes: np.ndarray,
    bounds: np.ndarray,
    bands: np.ndarray,
    n_groups: np.ndarray,
    n_parts: int,
    n_omitted: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, group and hash of every PartEnum signature of the given sets.

    For each set, the shingle domain is partitioned into ``n_groups`` groups of ``n_parts`` parts. A signature hashes
    the set's content in all but ``n_omitted`` parts of one group, salted with the band, group and subset of parts.
    """
    shingles = hashes.view(np.uint64)
    set_rows = row_numbers(bounds)
    group_bounds = lengths_to_bounds(n_groups)
    part_ids = (shingles % (n_groups * n_parts).astype(np.uint64)[set_rows]).astype(
        np.int64
    )
    part_sums = np.zeros(group_bounds[-1] * n_parts, np.uint64)
    np.add.at(part_sums, group_bounds[set_rows] * n_parts + part_ids, shingles)

    rows = row_numbers(group_bounds)
    groups = np.arange(len(rows)) - group_bounds[rows]
    subsets = np.array(list(combinations(range(n_parts), n_parts - n_omitted)))
    salts = mix64(
        chain(mix64(bands[rows]), mix64(groups))[:, None]
        + np.arange(len(subsets), dtype=np.uint64)
    )
    signatures = salts + part_sums.reshape(-1, n_parts)[:, subsets].sum(axis=2)
    return (
        rows.repeat(len(subsets)),
        groups.repeat(len(subsets)),
        signatures.ravel().view(np.int64),
    )


def count_shared_shingles(
    hashes: np.ndarray, bounds: np.ndarray, n_left: int, ids: np.ndarray
) -> np.ndarray:
    """Count the shingles that each of the first ``n_left`` sets shares with each remaining set with a different id."""
    order = np.argsort(hashes)
    rows = row_numbers(bounds)[order]
    offsets = runs(hashes[order])
    shared = (np.minimum.reduceat(rows, offsets[:-1]) < n_left) & (
        np.maximum.reduceat(rows, offsets[:-1]) >= n_left
    )
    shared &= np.minimum.reduceat(ids[rows], offsets[:-1]) < np.maximum.reduceat(
        ids[rows], offsets[:-1]
    )
    rows = rows[np.repeat(shared, np.diff(offsets))]
    offsets = lengths_to_bounds(np.diff(offsets)[shared])

    counts = np.zeros((n_left, len(ids) - n_left), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLES_PER_PRODUCT):
        block_offsets = offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(ids), len(block_offsets) - 1), np.float32)
        incidence[
            rows[block_offsets[0] : block_offsets[-1]], row_numbers(block_offsets)
        ] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return counts
