"""Test that per-block histograms are exact, including when features are bundled into a single pass."""

from __future__ import annotations

import numpy as np
import pytest

from twinshelf.kernels.boosting import bundle_features, residual_histograms
from twinshelf.kernels.trees import MAX_BINS, NODE_DTYPE

WIDTHS = [256, 2, 1, 100, 2, 3]


def test_bundles_low_cardinality_features():
    assert bundle_features(WIDTHS, MAX_BINS) == [[2, 1, 4, 5], [3], [0]]


@pytest.mark.parametrize(("cut", "leaves"), [(99, [2, 1]), (255, [2])])
def test_histograms_match_row_by_row_reference(cut, leaves):
    rng = np.random.default_rng(0)
    class_weights = np.array([1, 4.5])
    bins = np.array(
        [rng.integers(n_bins, size=500) for n_bins in WIDTHS], dtype=np.uint8
    )
    labels = rng.integers(2, size=500, dtype=np.uint8)
    margins = rng.normal(size=500).astype(np.float32)
    tree = np.array([(1, 0, cut, 0), (0, 0, 0, 0), (0, 0, 0, 0)], dtype=NODE_DTYPE)
    expected = np.zeros((len(tree), 2, len(WIDTHS), MAX_BINS))
    for row, label, margin in zip(bins.T, labels.tolist(), margins.tolist()):
        for index, value in enumerate([2 * (2 * label - 1 - np.tanh(margin)), 1]):
            expected[1 + (row[0] > cut), index, range(len(WIDTHS)), row] += (
                value * class_weights[label]
            )
    actual = residual_histograms(
        ([0, 0], bins, labels, margins), tree, leaves, [], class_weights, 1.0, [42]
    )
    np.testing.assert_allclose(actual, expected[leaves], atol=1e-4)
