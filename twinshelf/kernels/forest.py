"""Random forest training kernels: per-block histograms, and in-memory subtree building for small leaves.

Each row of a bootstrap sample has a sample code: the number of times it was drawn, plus 16 if it is a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from twinshelf.kernels.trees import (
    MAX_BINS,
    find_leaves,
    make_leaves,
    split_gains,
    split_leaf,
)

_MATCH_OFFSET = 16
_POISSON_TABLE_SIZE = 2**16
# Number of lookup table entries for each bootstrap count (0, 1, ...), following a Poisson distribution with mean 1.
_POISSON_FREQUENCIES = np.diff(
    np.rint(
        np.cumsum(
            [0]
            + [
                _POISSON_TABLE_SIZE / math.e / math.factorial(count)
                for count in range(_MATCH_OFFSET)
            ]
        )
    )
).astype(int)
# Maps a sample code to packed counts: non-matches in the low 32 bits and matches in the high 32 bits.
_PACKED_BOOTSTRAP_COUNTS = np.concatenate(
    [np.arange(_MATCH_OFFSET), np.arange(_MATCH_OFFSET) << 32]
)


class ForestBuilder(NamedTuple):
    """Random forest hyperparameters and training steps.

    ``tops`` maps each tree ID to a partial tree: its nodes so far, its gain per feature and its oversized leaves.
    """

    features: int
    class_weights: np.ndarray
    max_depth: int
    min_leaf_rows: int
    rows_per_subtree: int
    seed: int

    def count(
        self, tops: Mapping[int, tuple], block: tuple
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's bootstrap counts for the block by oversized leaf, candidate feature, label and bin."""
        block_key, bins, labels = block
        for tree_id, (tree, _, oversized_leaves) in tops.items():
            sample_counts = self._draws(tree_id, block_key, len(labels))
            leaf_ids = find_leaves(tree, bins)
            histograms = []
            for leaf in oversized_leaves:
                rows = np.flatnonzero((leaf_ids == leaf) & (sample_counts > 0))
                offsets = labels.take(rows).astype(np.intp) * MAX_BINS
                weights = sample_counts.take(rows).astype(np.float64)
                for feature in self._tried_at(tree_id, leaf):
                    histograms.append(
                        np.bincount(
                            offsets + bins[feature].take(rows), weights, 2 * MAX_BINS
                        )
                    )
            yield tree_id, np.array(histograms, dtype=np.uint32).reshape(
                len(oversized_leaves), -1, 2, MAX_BINS
            )

    def extend(
        self, tops: Mapping[int, tuple], tree_histograms: tuple[int, np.ndarray]
    ) -> tuple[int, tuple]:
        """Split a tree's oversized leaves using the histograms aggregated over all blocks."""
        tree_id, histograms = tree_histograms
        tree, gains, oversized_leaves = tops[tree_id]
        tree = tree.copy()
        gains = gains.copy()
        still_oversized = []
        for leaf, histogram in zip(oversized_leaves, histograms):
            stats = self._sums(histogram[:, 0], histogram[:, 1])
            tree, children = split_leaf(
                tree,
                gains,
                leaf,
                self._tried_at(tree_id, leaf),
                stats,
                self.min_leaf_rows,
            )
            still_oversized += [
                child
                for child, (_, _, n_rows) in children.items()
                if n_rows > self.rows_per_subtree
            ]
        return tree_id, (tree, gains, still_oversized)

    def deal(
        self, tops: Mapping[int, tuple], block: tuple
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        """Yield the bins and sample codes of the block's sampled rows, keyed by tree, leaf and depth.

        Only leaves that have a depth in ``tops`` are included.
        """
        block_key, bins, labels = block
        for tree_id, (tree, _, depths) in tops.items():
            sample_counts = self._draws(tree_id, block_key, len(labels))
            rows = np.flatnonzero(sample_counts > 0)
            leaf_ids = find_leaves(tree, bins).take(rows)
            samples = np.vstack([bins, sample_counts + labels * _MATCH_OFFSET]).take(
                rows[np.argsort(leaf_ids, kind="stable")], axis=1
            )
            for leaf, chunk in enumerate(
                np.split(samples, np.bincount(leaf_ids).cumsum(), axis=1)
            ):
                if leaf in depths and chunk.size:
                    yield (tree_id, leaf, depths[leaf]), chunk.copy()

    def grow(
        self, leaf_chunks: tuple[tuple, Iterable[np.ndarray]]
    ) -> tuple[int, tuple]:
        """Build a leaf's subtree and feature gains from all of its row chunks, regardless of their order."""
        (tree_id, leaf, depth), chunks = leaf_chunks
        samples = np.concatenate(list(chunks), axis=1)
        n_rows = samples.shape[1]
        rng = np.random.default_rng([self.seed, 2, tree_id, leaf])
        rows = np.arange(n_rows)
        node_ids = np.zeros(n_rows, dtype=np.intp)
        totals = _PACKED_BOOTSTRAP_COUNTS.take(samples[-1]).sum(keepdims=True)
        levels = [self._leaves(totals)]
        gains = np.zeros(self.features)
        for _ in range(depth, self.max_depth):
            non_matches, matches = _unpack_counts(totals)
            splittable = np.flatnonzero(
                (non_matches > 0)
                & (matches > 0)
                & (non_matches + matches >= 2 * self.min_leaf_rows)
            )
            if not len(splittable):
                break
            # Rows of unsplit leaves point to two sentinel slots after the last node and are dropped here.
            positions = np.full(len(totals) + 2, -1)
            positions[splittable] = np.arange(len(splittable))
            node_ids = positions.take(node_ids)
            totals = totals[splittable]
            active = np.flatnonzero(node_ids >= 0)
            rows = rows.take(active)
            node_ids = node_ids.take(active)
            node_gains, features, cuts, left_counts = self._best_splits(
                samples, rows, node_ids, totals, rng
            )
            split_nodes = np.flatnonzero(node_gains > 0)
            children = np.full(len(splittable), 2 * len(split_nodes))
            children[split_nodes] = 2 * np.arange(len(split_nodes))
            n_nodes = sum(map(len, levels))
            for field, values in {
                "left": n_nodes + children,
                "feature": features,
                "cut": cuts,
            }.items():
                levels[-1][field][splittable[split_nodes]] = values[split_nodes]
            gains += np.bincount(features, node_gains, self.features)
            node_ids = children.take(node_ids) + (
                samples.take((features * n_rows).take(node_ids) + rows)
                > cuts.take(node_ids)
            )
            totals = np.column_stack([left_counts, totals - left_counts])[
                split_nodes
            ].ravel()
            levels.append(self._leaves(totals))
        return tree_id, (leaf, np.concatenate(levels), gains)

    def _best_splits(
        self,
        samples: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray,
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Return the gain, feature, cut and packed left counts of each node's best split, skipping empty bins."""
        n_nodes = len(totals)
        best = [
            np.zeros(n_nodes, dtype=dtype)
            for dtype in (np.float64, np.intp, np.uint8, np.int64)
        ]
        # An unpickled array has its own copy of its dtype, which makes ``add.at`` 20x slower without this view.
        offsets = node_ids * MAX_BINS
        packed_counts = _PACKED_BOOTSTRAP_COUNTS.view(np.int64).take(
            samples[-1].take(rows)
        )
        preceding_totals = totals.cumsum() - totals
        parent_stats = self._sums(*_unpack_counts(totals))
        histogram = np.zeros(n_nodes * MAX_BINS, dtype=np.int64)
        for features in self._tried(rng, n_nodes).T:
            np.add.at(
                histogram,
                offsets
                + samples.take((features * samples.shape[1]).take(node_ids) + rows),
                packed_counts,
            )
            cells = np.flatnonzero(histogram > 0)
            cell_nodes = cells // MAX_BINS
            left_counts = histogram.take(cells).cumsum() - preceding_totals.take(
                cell_nodes
            )
            histogram[cells] = 0
            gains = split_gains(
                self._sums(*_unpack_counts(left_counts)),
                parent_stats.take(cell_nodes, axis=1),
                self.min_leaf_rows,
            )
            max_gains = best[0].copy()
            np.maximum.at(max_gains, cell_nodes, gains)
            selected = np.flatnonzero(
                gains == np.where(max_gains > best[0], max_gains, -1).take(cell_nodes)
            )
            selected = selected[np.diff(cell_nodes[selected], prepend=-1) > 0]
            improved_nodes = cell_nodes[selected]
            for best_values, values in zip(
                best,
                (
                    gains[selected],
                    features[improved_nodes],
                    cells[selected] % MAX_BINS,
                    left_counts[selected],
                ),
            ):
                best_values[improved_nodes] = values
        return best

    def _draws(self, tree_id: int, block_key: tuple, n_rows: int) -> np.ndarray:
        indices = np.random.default_rng([self.seed, 0, tree_id, *block_key]).integers(
            _POISSON_TABLE_SIZE, size=n_rows, dtype=np.uint16
        )
        return np.repeat(
            np.arange(_MATCH_OFFSET, dtype=np.uint8), _POISSON_FREQUENCIES
        ).take(indices)

    def _tried(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        return rng.random((n_nodes, self.features)).argsort(axis=1)[
            :, : math.ceil(math.sqrt(self.features))
        ]

    def _tried_at(self, tree_id: int, leaf: int) -> np.ndarray:
        return self._tried(np.random.default_rng([self.seed, 1, tree_id, leaf]), 1)[0]

    def _sums(self, non_matches: np.ndarray, matches: np.ndarray) -> np.ndarray:
        targets = matches * self.class_weights[1]
        return np.array(
            [
                targets,
                targets + non_matches * self.class_weights[0],
                non_matches + matches,
            ]
        )

    def _leaves(self, totals: np.ndarray) -> np.ndarray:
        targets, weights, _ = self._sums(*_unpack_counts(totals))
        return make_leaves(targets / weights)


def graft(
    tops: Mapping[int, tuple], grown: tuple[int, Iterable[tuple | None]]
) -> tuple[int, bytes, list[float]]:
    """Replace leaves with their subtrees and return the tree ID, serialized nodes and normalized gain per feature."""
    tree_id, subtrees = grown
    partial_tree, gains, _ = tops[tree_id]
    parts = [partial_tree.copy()]
    n_nodes = len(partial_tree)
    for leaf, nodes, subtree_gains in sorted(
        filter(None, subtrees), key=lambda subtree: subtree[0]
    ):
        nodes = nodes.copy()
        nodes["left"][nodes["left"] > 0] += n_nodes - 1
        parts[0][leaf] = nodes[0]
        parts.append(nodes[1:])
        n_nodes = n_nodes + len(nodes) - 1
        gains = gains + subtree_gains
    return (
        tree_id,
        np.concatenate(parts).tobytes(),
        (gains / (gains.sum() or 1)).tolist(),
    )


def _unpack_counts(packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed_counts & (2**32 - 1), packed_counts >> 32
