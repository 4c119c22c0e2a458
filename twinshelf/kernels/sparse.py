"""Operations on batches of sparse vectors, stored as ``terms`` and ``weights`` lists and a normalizing ``length``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Approximate limits per step: the number of weight lookups, and the total terms in the vectors being probed.
_LOOKUPS_PER_STEP = 100_000
_TERMS_PER_STEP = 1_000


def suffix_norms(weights: pa.Array) -> pa.Array:
    """Compute the L2 norm of the suffix starting at each position of each list."""
    sizes = np.asarray(pc.list_value_length(weights))
    offsets = _offsets(sizes)
    sums = _offsets(np.asarray(weights.flatten()) ** 2)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        np.sqrt(np.repeat(sums[offsets[1:]], sizes) - sums[:-1]),
    )


def top_k_cosine_neighbours(
    a: pa.Table, b: pa.Table, k: int, decimals: int
) -> pa.Table:
    """For each row of ``a``, return the top ``k`` rows of ``b`` by rounded cosine similarity, breaking ties by ``id``.

    A row is compared only with rows of ``b`` in the same ``tile`` whose ``rest`` (at most 1) exceeds its ``needs``
    value. Similarities below the row's ``floor`` are dropped.
    """
    tiles = 4 * pd.factorize(np.concatenate([a["tile"], b["tile"]]))[0]
    a_tiles = tiles[: len(a)]
    sort_keys = tiles[len(a) :] - np.asarray(b["rest"])
    b = b.take(np.argsort(sort_keys))
    sort_keys = np.sort(sort_keys)
    starts = np.searchsorted(sort_keys, a_tiles - 2)
    ends = np.searchsorted(sort_keys, a_tiles - np.asarray(a["needs"]))
    query_rows = np.flatnonzero(ends > starts)
    query_rows = query_rows[np.argsort(starts[query_rows])]
    a = a.take(query_rows)
    min_cosines = np.asarray(a["floor"])
    id_ranks = np.argsort(
        np.asarray(
            pc.array_sort_indices(b["id"].combine_chunks(), null_placement="at_start")
        )
    )

    results = [(query_rows[:0], query_rows[:0], np.zeros(0))]
    for a_rows, b_rows, cosines in _dot_products(
        a, b, starts[query_rows], ends[query_rows]
    ):
        cosines = np.rint(cosines * 10.0**decimals) / 10.0**decimals
        selected = np.flatnonzero(cosines >= min_cosines[a_rows])
        selected = selected[
            np.lexsort(
                (id_ranks[b_rows[selected]], -cosines[selected], a_rows[selected])
            )
        ]
        selected = selected[
            np.arange(len(selected))
            - np.searchsorted(a_rows[selected], a_rows[selected])
            < k
        ]
        results.append((a_rows[selected], b_rows[selected], cosines[selected]))
    a_rows, b_rows, cosines = map(np.concatenate, zip(*results))
    neighbours = b.select(["key", "id"]).take(b_rows)
    return pa.table(
        {
            "a_key": a["key"].take(a_rows),
            "b_key": neighbours["key"],
            "id": neighbours["id"],
            "cosine": cosines,
        }
    )


def _dot_products(
    a: pa.Table, b: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row of ``a`` with its range of ``b`` rows, yielding row indices and dot products in bounded batches."""
    (a_offsets, a_terms, a_weights), (b_offsets, b_terms, b_weights) = _flatten(
        a
    ), _flatten(b)
    term_ids, unique_terms = pd.factorize(np.concatenate([a_terms, b_terms]))
    a_terms, b_terms = np.split(term_ids, [len(a_terms)])
    a_sizes = np.diff(a_offsets)
    lookups = b_offsets[ends] - b_offsets[starts]
    step_ids = _offsets(lookups / _LOOKUPS_PER_STEP + a_sizes / _TERMS_PER_STEP)[
        :-1
    ].astype(np.int64)
    columns = np.zeros(len(unique_terms), dtype=np.int64)
    for start, stop in pairwise([*np.unique(step_ids, return_index=True)[1], len(a)]):
        row_slice = slice(start, stop)
        term_slice = slice(a_offsets[start], a_offsets[stop])
        # Build a dense matrix of this step's rows over only their terms. All other terms map to the all-zero column 0.
        width = term_slice.stop - term_slice.start + 1
        columns[a_terms[term_slice]] = np.arange(1, width)
        dense = np.zeros((stop - start) * width)
        row_offsets = np.arange(stop - start) * width
        dense[
            np.repeat(row_offsets, a_sizes[row_slice]) + columns[a_terms[term_slice]]
        ] = a_weights[term_slice]

        b_entries = _concat_ranges(b_offsets[starts[row_slice]], lookups[row_slice])
        products = (
            dense[
                np.repeat(row_offsets, lookups[row_slice]) + columns[b_terms[b_entries]]
            ]
            * b_weights[b_entries]
        )
        columns[a_terms[term_slice]] = 0
        counts = ends[row_slice] - starts[row_slice]
        b_rows = _concat_ranges(starts[row_slice], counts)
        pair_offsets = _offsets(b_offsets[b_rows + 1] - b_offsets[b_rows])[:-1]
        yield np.repeat(np.arange(start, stop), counts), b_rows, np.add.reduceat(
            products, pair_offsets
        )


def _flatten(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.asarray(pc.list_value_length(vectors["terms"]))
    terms, weights = (
        np.asarray(pc.list_flatten(vectors[name])) for name in ("terms", "weights")
    )
    return (
        _offsets(sizes),
        terms,
        weights / np.repeat(np.asarray(vectors["length"]), sizes),
    )


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    offsets = _offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
