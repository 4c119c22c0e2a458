"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from twinshelf.llm.kernels.arrays import lengths_to_bounds, runs, stable_sort
from twinshelf.llm.kernels.hashing import mix64


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``len(terminals)`` map to token ids; the rest expand to their rule's pair."""

    terminals: np.ndarray
    rules: np.ndarray
    # Number of token ids that each symbol expands to.
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_count: int) -> Grammar:
    """Replace adjacent symbol pairs with new symbols until no pair occurs ``min_count`` times.

    Each pass replaces many pairs. When two overlap, the more frequent takes priority, as it would in sequential
    replacement. The next pass considers only the pairs that were skipped or newly formed.
    """
    is_present = np.bincount(ids) > 0
    symbols = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    rules = [np.empty((0, 2), np.int64)]
    lengths = np.ones(is_present.sum(), np.int64)
    next_pos = np.arange(1, len(ids) + 1, dtype=np.int32)
    prev_pos = np.arange(-1, len(ids), dtype=np.int32)
    is_active = np.ones(len(ids), bool)
    positions = np.arange(len(ids) - 1)

    while len(positions):
        n_symbols = len(lengths)
        pairs, positions, pair_ids = _find_frequent_pairs(
            symbols[positions] * np.int64(n_symbols)
            + symbols.take(next_pos[positions]),
            positions,
            min_count,
        )
        selected = np.flatnonzero(
            _select_non_overlapping(pair_ids, next_pos[positions[:-1]] == positions[1:])
        )
        should_replace = (
            np.bincount(pair_ids[selected], minlength=len(pairs))
            >= (min_count + 1) // 2
        )
        selected = selected[should_replace.take(pair_ids[selected])]
        rules.append(np.stack(np.divmod(pairs[should_replace], n_symbols), axis=1))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        left_pos = positions[selected]
        right_pos = next_pos[left_pos].astype(np.intp)
        symbols[left_pos] = (
            np.cumsum(should_replace, dtype=np.int32) + (n_symbols - 1)
        ).take(pair_ids[selected])
        next_pos[left_pos] = successor_pos = next_pos[right_pos]
        prev_pos[successor_pos] = left_pos
        is_active[right_pos] = False

        is_pending = np.zeros(len(ids) + 1, bool)
        is_pending[positions] = is_pending[prev_pos[left_pos]] = True
        is_pending[prev_pos[-1]] = False
        positions = np.flatnonzero(is_pending[:-1] & is_active)
    return Grammar(
        np.flatnonzero(is_present),
        np.concatenate(rules),
        lengths,
        symbols.compress(is_active),
    )


def expand(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, using the stored lengths to skip symbols outside that range."""
    terminals, rules, lengths, symbols = (array.astype(np.intp) for array in grammar)
    bounds = lengths_to_bounds(lengths[symbols])
    first = np.searchsorted(bounds, start, "right") - 1
    last = np.searchsorted(bounds, stop)
    symbols = symbols[first:last]
    offsets = bounds[first:last] - bounds[first]
    decoded = np.empty(bounds[last] - bounds[first], np.intp)
    while len(symbols):
        decoded[offsets] = symbols
        nonterminal_idx = np.flatnonzero(symbols >= len(terminals))
        left, right = rules.take(symbols[nonterminal_idx] - len(terminals), axis=0).T
        offsets = offsets[nonterminal_idx]
        symbols = np.concatenate([left, right])
        offsets = np.concatenate([offsets, offsets + lengths[left]])
    return terminals.astype("<u4")[
        decoded[start - bounds[first] : stop - bounds[first]]
    ]


def to_bytes(grammar: Grammar) -> bytes:
    """Serialize the grammar as four consecutive ``.npy`` arrays, each in the smallest dtype that fits."""
    stream = io.BytesIO()
    for array in grammar:
        np.save(stream, array.astype(np.min_scalar_type(array.max(initial=0))))
    return stream.getvalue()


def from_bytes(serialized: bytes) -> Grammar:
    stream = io.BytesIO(serialized)
    return Grammar(*(np.load(stream) for _ in Grammar._fields))


def _find_frequent_pairs(
    pairs: np.ndarray, positions: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, the positions where they occur, and the pair index at each."""
    sorted_pairs, order = stable_sort(pairs)
    run_bounds = runs(sorted_pairs)
    counts = np.diff(run_bounds)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[
        stable_sort(counts[frequent] << 16 | (mix64(frequent) >> 48).astype(np.int64))[
            1
        ]
    ]
    ranks = np.full(len(counts), -1, np.int32)
    ranks[frequent] = np.arange(len(frequent))
    pair_ids = np.empty(len(pairs), np.int32)
    pair_ids[order] = np.repeat(ranks, counts)
    occurrence_idx = np.flatnonzero(pair_ids >= 0)
    return (
        sorted_pairs[run_bounds[frequent]],
        positions[occurrence_idx],
        pair_ids[occurrence_idx],
    )


def _select_non_overlapping(
    priority: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences that outrank those they overlap. In a run of one symbol, select every other."""
    is_selected = np.ones(len(priority), bool)
    is_selected[:-1] &= ~(overlaps_next & (priority[1:] > priority[:-1]))
    is_selected[1:] &= ~(overlaps_next & (priority[:-1] > priority[1:]))
    repeats = np.flatnonzero(overlaps_next & (priority[1:] == priority[:-1])) + 1
    run_bounds = runs(repeats - np.arange(len(repeats)))
    offset_in_run = repeats - np.repeat(repeats[run_bounds[:-1]], np.diff(run_bounds))
    is_selected[repeats[offset_in_run % 2 == 0]] = False
    return is_selected
