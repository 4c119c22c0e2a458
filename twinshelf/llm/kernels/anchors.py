"""Minimizers: group the windows of a text so that identical windows get the same anchor regardless of position."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from twinshelf.llm.kernels.arrays import SLICE_BYTES, runs, sliding_window_reduce
from twinshelf.llm.kernels.hashing import chain, mix64

# Maximum windows per run. The anchor of a periodic text never changes, so its runs would otherwise be unbounded.
MAX_RUN = 1024

_POSITION_MASK = np.uint64(0xFFFFFF)


class Runs(NamedTuple):
    """Runs of consecutive windows in one text that share an anchor. Windows are identified by starting byte offset."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    # Number of positions within the run at which the anchor occurs.
    occurrences: np.ndarray


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the substring of ``width`` bytes starting at each position."""
    return mix64(sliding_window_reduce(data.astype(np.uint64), width, chain))


def anchored_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    window: int,
    width: int,
    stop_hashes: np.ndarray | None = None,
) -> Iterator[Runs]:
    """Yield each text's windows of ``window`` bytes in runs by anchor, the minimum hash of ``width`` bytes in a window.

    A hash in ``stop_hashes``, which must be sorted, is selected only if the window has no alternative.

    Input with several texts must total at most ``SLICE_BYTES``. A longer text is passed alone and processed in blocks
    of that size, so the runs of a text never depend on adjacent texts.
    """
    for base in range(0, len(data) - window + 1, SLICE_BYTES):
        ranks = hashes = substring_hashes(
            data[base : base + SLICE_BYTES + window - 1], width
        )
        if stop_hashes is not None and len(stop_hashes):
            is_stop_hash = (
                stop_hashes.take(np.searchsorted(stop_hashes, hashes), mode="clip")
                == hashes
            )
            ranks = is_stop_hash.astype(np.uint64) << 63 | hashes >> 1
        minima = sliding_window_reduce(
            ranks & ~_POSITION_MASK | np.arange(len(ranks), dtype=np.uint64),
            window - width + 1,
            np.minimum,
        )
        run_bounds = (
            runs(
                minima,
                np.clip(
                    np.concatenate([bounds, bounds - window + 1]) - base, 0, len(minima)
                ),
            )
            + base
        )
        rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        valid = np.flatnonzero(run_bounds[:-1] + window <= bounds[rows + 1])
        anchors = hashes[minima[run_bounds[valid] - base] & _POSITION_MASK].view(
            np.int64
        )
        rows = rows[valid]
        starts = (run_bounds[valid] - bounds[rows]).astype(np.int32)
        stops = run_bounds[valid + 1] - bounds[rows]

        merged_bounds = runs(
            anchors, np.concatenate([runs(rows), runs(starts // MAX_RUN)])
        )
        first = merged_bounds[:-1]
        last = merged_bounds[1:] - 1
        yield Runs(
            rows[first],
            starts[first],
            stops[last].astype(np.int32),
            anchors[first],
            np.diff(merged_bounds),
        )
