"""Set kernels: MinHash banding, connected components and sorting by rank."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.kernels.matrices import to_lists


def minhash_bands(sets: pa.Array, multipliers: np.ndarray) -> pa.ListArray:
    """Compute one MinHash band hash per row of ``multipliers`` for each non-empty set of 64-bit hashes."""
    members = np.asarray(pc.list_flatten(sets)).view(np.uint64)
    sizes = np.asarray(pc.list_value_length(sets))
    starts = np.cumsum(sizes) - sizes
    bands = np.zeros((len(multipliers), len(sets)), dtype=np.uint64)
    for band, band_multipliers in zip(bands, multipliers):
        for multiplier in band_multipliers:
            band ^= np.minimum.reduceat(members * multiplier, starts)
    return to_lists(bands.T.view(np.int64))


def label_connected_components(
    u: np.ndarray, v: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the lowest node ID in its component, given zero-based IDs and edges (u, v)."""
    root = np.arange(n_nodes)
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root != root[root]).any():
            root = root[root]
    return root


def filter_and_sort_by_rank(ranking: pd.Index, sets: pa.ListArray) -> pa.ListArray:
    """Drop each set's members that are missing from ``ranking`` and sort the rest by rank."""
    members = np.asarray(sets.flatten())
    set_ids = np.repeat(np.arange(len(sets)), np.asarray(sets.value_lengths()))
    ranks = ranking.get_indexer(members)
    selected = np.flatnonzero(ranks >= 0)
    selected = selected[np.argsort((set_ids * len(ranking) + ranks)[selected])]
    offsets = np.searchsorted(set_ids[selected], np.arange(len(sets) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), members[selected])
