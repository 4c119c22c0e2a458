"""Per-block gradient boosting kernels. A block of rows is a tuple of (key, bins, labels, margins)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from twinshelf.kernels.trees import MAX_BINS, find_leaves

# Multiples of this step sum exactly, so results don't depend on how blocks are partitioned across tasks.
_QUANTIZATION_STEP = 2.0**-20


def predict_margins(trees: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    margins = np.zeros(bins.shape[1])
    for tree in trees:
        margins += tree["value"].astype(np.float64).take(find_leaves(tree, bins))
    return margins


def add_trees(
    trees: Sequence[Sequence[np.ndarray]], lines: Sequence[list[int]], block: tuple
) -> tuple:
    """Return the block with each model's tree predictions added to that model's row of margins.

    ``lines`` holds each model's feature indices into the bin matrix.
    """
    key, bins, labels, *margins = block
    deltas = np.array(
        [
            predict_margins(model_trees, bins[features])
            for model_trees, features in zip(trees, lines)
        ]
    )
    return key, bins, labels, sum(margins, deltas).astype(np.float32)


def residual_histograms(
    block: tuple,
    tree: np.ndarray,
    leaves: Sequence[int],
    recent: Sequence[np.ndarray],
    class_weights: np.ndarray,
    row_share: float,
    seed: Sequence[int],
) -> np.ndarray:
    """Sum the weighted log-loss residuals and the weights of sampled rows by leaf, feature and bin.

    ``recent`` holds the completed trees not yet included in the block's margins.
    """
    key, bins, labels, margins = block
    sample_mask = (
        np.random.default_rng([*seed, *key]).random(len(labels), dtype=np.float32)
        < row_share
    )
    leaf_ids = find_leaves(tree, bins)
    rows_by_leaf = [np.flatnonzero((leaf_ids == leaf) & sample_mask) for leaf in leaves]
    row_indices = np.concatenate(rows_by_leaf)
    bins = bins.take(row_indices, axis=1)
    labels = labels.take(row_indices)
    signs = 2.0 * labels - 1
    weights = class_weights.take(labels)
    residuals = 2 * (
        signs - np.tanh(margins.take(row_indices) + predict_margins(recent, bins))
    )
    # Pack residuals and weights into complex numbers to compute both sums in one pass.
    values = np.empty(len(row_indices), dtype=np.complex128)
    values.real = np.rint(residuals * weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    values.imag = (
        np.ceil(class_weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    ).take(labels)
    leaf_indices = np.repeat(
        np.arange(len(leaves), dtype=np.uint32),
        [len(leaf_rows) for leaf_rows in rows_by_leaf],
    )
    histograms = _build_histograms(leaf_indices, len(leaves), bins, values)
    return np.stack([histograms.real, histograms.imag], axis=1)


def bundle_features(num_bins: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group features so their bin counts multiply to at most ``max_cells``; a larger feature gets its own group."""
    groups = []
    for feature in sorted(range(len(num_bins)), key=lambda feature: num_bins[feature]):
        if (
            groups
            and math.prod(num_bins[member] for member in (*groups[-1], feature))
            <= max_cells
        ):
            groups[-1].append(feature)
        else:
            groups.append([feature])
    return groups


def _build_histograms(
    leaf_indices: np.ndarray, leaves: int, bins: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum values by leaf, feature and bin. Features with few bins, such as flags, share one pass over the rows."""
    num_bins = [max_bin + 1 for max_bin in bins.max(axis=1, initial=1).tolist()]
    histograms = np.zeros((leaves, len(bins), MAX_BINS), dtype=np.complex128)
    for group in bundle_features(num_bins, MAX_BINS):
        cell_indices = leaf_indices
        joint_hist = np.zeros(
            (leaves, *[num_bins[feature] for feature in group]), dtype=np.complex128
        )
        for feature in group:
            cell_indices = cell_indices * num_bins[feature] + bins[feature]
        np.add.at(joint_hist.reshape(-1), cell_indices.astype(np.intp), values)
        for feature in group:
            other_axes = tuple(
                axis for axis, member in enumerate(group, start=1) if member != feature
            )
            histograms[:, feature, : num_bins[feature]] = joint_hist.sum(
                axis=other_axes
            )
    return histograms
