"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009) and permuted longest common prefix (PLCP) arrays."""

from __future__ import annotations

import numpy as np

from twinshelf.llm.kernels.arrays import (
    lengths_to_bounds,
    concat_ranges,
    runs,
    stable_sort,
)
from twinshelf.llm.kernels.hashing import sliding_uint64

# Below this many suffixes, a scalar loop is faster than vectorized induction.
_SMALL_BLOCK = 48
_LOOK_AHEAD = 2048


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the PLCP array: each position's common prefix length with its predecessor in the suffix array.

    Most values are the previous value minus one. Only the irreducible ones (Kärkkäinen, Manzini and
    Puglisi, 2009) are computed by direct comparison, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data.take(prev_suffix[:-1], mode="clip")
    )

    windows = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    starts = pos = np.flatnonzero(~is_reducible)
    prev_pos = prev_suffix[starts].astype(np.int64)
    while len(starts):
        diff_bits = windows[pos] ^ windows[prev_pos]
        n_matched = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(pos, prev_pos),
        )
        match_ends[starts] = pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def first_occurrences(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the first eligible position of each distinct ``length``-byte substring, in ascending order."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_common_prefixes(data, suffixes) < length)[suffixes]
    )
    first_positions = np.minimum.reduceat(
        np.where(eligible[suffixes], suffixes, len(data)), group_starts
    )
    is_first = np.zeros(len(data) + 1, bool)
    is_first[first_positions] = True
    return np.flatnonzero(is_first[:-1])


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an integer sequence terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    run_bounds = runs(text)
    symbols = text[run_bounds[:-1]]
    is_s_type = np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds)
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    buckets = _SuffixBuckets(text, is_s_type)
    partially_sorted = buckets.induce(
        lms_positions[stable_sort(text[lms_positions])[1]]
    )
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index[partially_sorted.compress(is_lms[partially_sorted])].astype(
        np.int64
    )
    ranks = _name_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings by ``order``. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_len = np.flatnonzero(lengths[1:] == lengths[:-1])
    left = concat_ranges(starts[same_len], lengths[same_len])
    right = left + np.repeat(starts[same_len + 1] - starts[same_len], lengths[same_len])
    differs = np.ones(len(order) - 1, bool)
    differs[same_len] = (
        np.diff(
            lengths_to_bounds(text[left] != text[right])[
                lengths_to_bounds(lengths[same_len])
            ]
        )
        > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_bounds(differs)
    return ranks


class _SuffixBuckets:
    """Suffixes bucketed by first symbol, with L-type (larger than the next suffix) before S-type (smaller)."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self.text = text
        counts = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self.n_larger = counts[0::2]
        self.n_smaller = counts[1::2]
        # Target bucket of each suffix's predecessor in each scan, or -1. The second scan indexes buckets in reverse.
        self.upward = np.append(np.int32(0), (text[:-1] + 1) * ~is_s_type[:-1]) - 1
        self.downward = (
            np.append(np.int32(0), (len(self.n_larger) - text[:-1]) * is_s_type[:-1])
            - 1
        )

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes: L-type first, then S-type."""
        n_lms = np.bincount(self.text[lms_suffixes], minlength=len(self.n_larger))
        forward, is_induced = _scan(lms_suffixes, n_lms, self.n_larger, self.upward)
        # The sentinel is the only S-type suffix that is not induced from another suffix.
        backward, _ = _scan(
            forward[is_induced][::-1],
            self.n_larger[:0:-1],
            self.n_smaller[:0:-1],
            self.downward,
        )
        return np.append(len(self.text) - 1, backward[::-1])


def _scan(
    seeds: np.ndarray,
    n_seeds: np.ndarray,
    n_empty: np.ndarray,
    predecessor_buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one induction pass, writing each suffix's predecessor to the next empty slot of its target bucket.

    Each bucket starts as empty slots followed by seed suffixes. All suffixes before the first empty slot are final,
    so they are processed as one block. Returns the filled slots and a mask of those that were initially empty.
    """
    sizes = np.stack([n_empty, n_seeds], axis=1).ravel()
    heads = lengths_to_bounds(sizes)[:-1:2].copy()
    is_induced = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    slots = np.full(len(is_induced) + 1, -1)
    slots[:-1][~is_induced] = seeds
    slots_view = slots.data
    heads_view = heads.data
    buckets_view = predecessor_buckets.data

    cursor = block_size = 0
    while cursor < len(is_induced):
        window = slots[cursor : cursor + 2 * block_size + _LOOK_AHEAD]
        min_index = int(window.argmin())
        block_size = min_index if window[min_index] < 0 else len(window)
        if block_size < _SMALL_BLOCK:
            block_size = min(_SMALL_BLOCK, len(is_induced) - cursor)
            for suffix in slots_view[cursor : cursor + block_size]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            buckets = predecessor_buckets[window[:block_size]]
            active = (buckets >= 0).nonzero()[0]
            keys = np.left_shift(buckets[active], 32, dtype=np.int64) | active
            keys.sort()
            bounds = runs(keys >> 32)
            targets = keys[bounds[:-1]] >> 32
            counts = bounds[1:] - bounds[:-1]
            slots[
                (heads[targets] - bounds[:-1]).repeat(counts) + np.arange(len(keys))
            ] = (window[keys & 0xFFFFFFFF] - 1)
            heads[targets] += counts
        cursor += block_size
    return slots[:-1], is_induced
