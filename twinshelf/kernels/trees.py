"""Decision tree kernels for blocks of binned rows, stored as uint8 matrices of shape (features, rows).

A tree is an array of nodes. Rows whose bin for ``feature`` is at most ``cut`` go to node ``left``, and the rest go to
``left + 1``. Leaves have ``left == 0``. The statistics of a set of rows are its weighted target sum, its total weight
and, last, the quantity that the minimum leaf size applies to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

MAX_BINS = 256
NODE_DTYPE = np.dtype(
    [("left", "<i4"), ("feature", "<u2"), ("cut", "u1"), ("value", "<f4")]
)

_ROWS_PER_BLOCK = 100_000


def to_bins(
    columns: Sequence[pa.Array | pa.ChunkedArray], bin_edges: Sequence[Sequence[float]]
) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(edges, np.asarray(column))
            for edges, column in zip(bin_edges, columns)
        ],
        dtype=np.uint8,
    )


def iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows in blocks whose boundaries are independent of the input batch size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, _ROWS_PER_BLOCK)
            buffer = table.slice(_ROWS_PER_BLOCK).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def make_leaves(values: Sequence[float]) -> np.ndarray:
    nodes = np.zeros(len(values), dtype=NODE_DTYPE)
    nodes["value"] = values
    return nodes


def find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf ID. For small trees, testing all rows at every node is faster than per-row traversal."""
    n_rows = bins.shape[1]
    if len(tree) <= np.iinfo(np.uint8).max:
        leaf_ids = np.zeros(n_rows, dtype=np.uint8)
        for node, (left, feature, cut, _) in enumerate(tree.tolist()):
            if left:
                leaf_ids += (leaf_ids == node).view(np.uint8) * (
                    (bins[feature] > cut).view(np.uint8) + (left - node)
                )
        return leaf_ids
    is_internal = tree["left"] > 0
    left_children = np.where(is_internal, tree["left"], np.arange(len(tree)))
    cuts = np.where(is_internal, tree["cut"], MAX_BINS - 1)
    feature_offsets = tree["feature"].astype(np.intp) * n_rows
    flat_bins = bins.ravel()
    leaf_ids = np.zeros(n_rows, dtype=np.intp)
    rows = np.arange(n_rows)
    node_ids = np.zeros(n_rows, dtype=np.intp)
    while len(rows):
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        for _ in range(5):
            node_ids = left_children.take(node_ids) + (
                flat_bins.take(feature_offsets.take(node_ids) + rows)
                > cuts.take(node_ids)
            )
        leaf_ids[rows] = node_ids
        active = np.flatnonzero(is_internal.take(node_ids))
        rows = rows.take(active)
        node_ids = node_ids.take(active)
    return leaf_ids


def split_gains(
    left: np.ndarray, parent: np.ndarray, min_leaf_size: float
) -> np.ndarray:
    """Compute the squared error reduction from splitting ``left`` off ``parent``, or 0 if either child is too small.

    For 0/1 targets, this is half the reduction in Gini impurity.
    """
    smaller_size = np.minimum(left[-1], parent[-1] - left[-1])
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (left[0] * parent[1] - parent[0] * left[1]) ** 2 / (
            left[1] * (parent[1] - left[1]) * parent[1]
        )
    return np.where((smaller_size >= min_leaf_size) & (smaller_size > 0), gains, 0)


def split_leaf(
    tree: np.ndarray,
    gains: np.ndarray,
    leaf: int,
    features: np.ndarray,
    histogram: np.ndarray,
    min_leaf_size: float,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Split a leaf at the feature and bin with the highest gain, and add that gain to the feature's entry in ``gains``.

    Returns the tree and the statistics of each new leaf. No leaves are added if no split has a positive gain.
    """
    left_stats = histogram.cumsum(axis=2)
    parent_stats = left_stats[:, 0, -1]
    candidate_gains = split_gains(left_stats, left_stats[:, :, -1:], min_leaf_size)
    feature_index, cut = np.unravel_index(
        candidate_gains.argmax(), candidate_gains.shape
    )
    tree["value"][leaf] = parent_stats[0] / parent_stats[1] if parent_stats[1] else 0
    if candidate_gains[feature_index, cut] <= 0:
        return tree, {}
    tree[leaf] = (len(tree), features[feature_index], cut, 0)
    gains[features[feature_index]] += candidate_gains[feature_index, cut]
    child_stats = {
        len(tree): left_stats[:, feature_index, cut],
        len(tree) + 1: parent_stats - left_stats[:, feature_index, cut],
    }
    return (
        np.append(
            tree, make_leaves([stats[0] / stats[1] for stats in child_stats.values()])
        ),
        child_stats,
    )
