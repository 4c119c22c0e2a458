"""Gradient boosting on binned rows. Each tree level is one Spark stage that aggregates histograms without a shuffle.

The model matches Spark ML's: the first tree fits labels of -1 and 1, and later trees fit the log loss gradient.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from twinshelf.kernels.boosting import add_trees, predict_margins, residual_histograms
from twinshelf.kernels.trees import NODE_DTYPE, make_leaves, split_leaf, to_bins
from twinshelf.kernels.workers import settle_worker, without_delays
from twinshelf.models.binning import BinnedRows, as_doubles

if TYPE_CHECKING:
    from twinshelf.models.classifiers import GradientBoostingLearner

_TREES_PER_UPDATE = 5
_TREES_PER_CHECKPOINT = 50
# Below this many rows, task startup takes longer than the aggregation itself.
_ROWS_WORTH_A_TASK = 200_000
# Above this many tasks, histograms are merged with treeReduce so that the driver receives only a few.
_MAX_DIRECT_TASKS = 64
_LEVEL_PROPERTY = "twinshelf.boosting.level"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to half the log-odds. Model size is independent of training set size."""

    edges: list[list[float]]
    trees: list[np.ndarray]

    def score(self, df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
        edges, trees = self.edges, self.trees

        @arrow_udf("double")
        def probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                (1 + np.tanh(predict_margins(trees, to_bins(columns, edges)))) / 2
            )

        return df.withColumn(output, probability(*as_doubles(features)))

    def first(self, rounds: int) -> BoostedTrees:
        return replace(self, trees=self.trees[:rounds])

    def table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "tree_no": range(len(self.trees)),
            "nodes": [tree.tobytes() for tree in self.trees],
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, edges: list[list[float]], table: DataFrame) -> BoostedTrees:
        return cls(
            edges,
            [
                np.frombuffer(row.nodes, NODE_DTYPE)
                for row in table.orderBy("tree_no").collect()
            ],
        )


def fit_boosted_trees(
    train: BinnedRows, model_specs: Sequence[tuple[GradientBoostingLearner, list[int]]]
) -> list[tuple[BoostedTrees, np.ndarray]]:
    """Fit one model per (learner, feature indices) pair and return its trees and per-feature split gains.

    The models are trained together level by level, so they need no more passes over the data than the largest one.
    """
    n_tasks = min(
        math.ceil(len(model_specs) * train.rows / _ROWS_WORTH_A_TASK),
        train.blocks.context.defaultParallelism,
    )
    indexed_blocks = train.blocks.zipWithIndex().map(lambda pair: pair[::-1])
    blocks = indexed_blocks.partitionBy(min(n_tasks, train.blocks.count())).values()
    cached_rdds = []
    feature_indices = [indices for _, indices in model_specs]
    subsample_rates = [learner.row_share for learner, _ in model_specs]
    trees, gains, n_applied = (
        [[] for _ in model_specs],
        [np.zeros(len(indices)) for indices in feature_indices],
        0,
    )
    try:
        for round_index in range(max(learner.rounds for learner, _ in model_specs)):
            if round_index % _TREES_PER_UPDATE == 0:
                update_margins, n_applied = (
                    partial(
                        add_trees,
                        [ensemble[n_applied:] for ensemble in trees],
                        feature_indices,
                    ),
                    round_index,
                )
                blocks = blocks.map(update_margins).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
                cached_rdds.append(blocks)
                if round_index and round_index % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                aggregate_histograms = _build_histogram_job(
                    blocks, feature_indices, train.class_weights, subsample_rates
                )
            active_learners = {
                model_id: learner
                for model_id, (learner, _) in enumerate(model_specs)
                if round_index < learner.rounds
            }
            growing_trees = {
                model_id: _GrowingTree(
                    learner,
                    len(feature_indices[model_id]),
                    round_index,
                    trees[model_id][n_applied:],
                )
                for model_id, learner in active_learners.items()
            }
            while unfinished := {
                model_id: tree
                for model_id, tree in growing_trees.items()
                if tree.wanted
            }:
                for tree, histograms in zip(
                    unfinished.values(), aggregate_histograms(unfinished)
                ):
                    tree.extend(histograms)
            for model_id, tree in growing_trees.items():
                # At a margin of 0 the gradient is twice the label.
                tree.nodes["value"] *= (
                    active_learners[model_id].learning_rate if round_index else 0.5
                )
                gains[model_id] += tree.gains if round_index else tree.gains / 4
                trees[model_id].append(tree.nodes)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    edges = [[train.edges[index] for index in indices] for indices in feature_indices]
    return list(zip(map(BoostedTrees, edges, trees), gains))


def _build_histogram_job(
    blocks: RDD,
    feature_indices: list[list[int]],
    class_weights: np.ndarray,
    subsample_rates: list[float],
) -> Callable[[Mapping[int, _GrowingTree]], list[np.ndarray]]:
    """Return a function that aggregates, across all blocks, the histograms requested by each model's current tree.

    Defining the RDD takes as long as running it here, so it is reused across levels, with each level's requests
    passed in a Spark local property.
    """

    def merge_histograms(
        left: list[np.ndarray], right: list[np.ndarray]
    ) -> list[np.ndarray]:
        return list(map(add, left, right))

    def compute_block_histograms(
        block: tuple,
        model_id: int,
        serialized_trees: list[str],
        leaves: list[int],
        seed: list[int],
    ) -> np.ndarray:
        key, bins, labels, margins = block
        tree, *recent_trees = (
            np.frombuffer(bytes.fromhex(nodes), NODE_DTYPE)
            for nodes in serialized_trees
        )
        model_block = key, bins[feature_indices[model_id]], labels, margins[model_id]
        return residual_histograms(
            model_block,
            tree,
            leaves,
            recent_trees,
            class_weights,
            subsample_rates[model_id],
            seed,
        )

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        settle_worker()
        requests = json.loads(TaskContext.get().getLocalProperty(_LEVEL_PROPERTY))
        yield reduce(
            merge_histograms,
            (
                [compute_block_histograms(block, *request) for request in requests]
                for block in without_delays(partition)
            ),
        )

    histogram_rdd = blocks.mapPartitions(aggregate_partition)
    reduce_on_driver = blocks.getNumPartitions() <= _MAX_DIRECT_TASKS

    def aggregate_histograms(
        growing_trees: Mapping[int, _GrowingTree],
    ) -> list[np.ndarray]:
        requests = [
            (
                model_id,
                [nodes.tobytes().hex() for nodes in (tree.nodes, *tree.recent)],
                tree.wanted,
                tree.row_seed,
            )
            for model_id, tree in growing_trees.items()
        ]
        histogram_rdd.context.setLocalProperty(_LEVEL_PROPERTY, json.dumps(requests))
        try:
            return (
                reduce(merge_histograms, histogram_rdd.collect())
                if reduce_on_driver
                else histogram_rdd.treeReduce(merge_histograms)
            )
        finally:
            histogram_rdd.context.setLocalProperty(_LEVEL_PROPERTY, None)

    return aggregate_histograms


class _GrowingTree:
    """A partially built tree. ``wanted`` lists the leaves whose histograms are needed next.

    ``recent`` holds the preceding trees that have not yet been applied to the blocks' margins.
    """

    def __init__(
        self,
        learner: GradientBoostingLearner,
        features: int,
        number: int,
        recent_trees: list[np.ndarray],
    ) -> None:
        seed = [learner.seed % 2**32, number]
        self.nodes = make_leaves([0])
        self.gains = np.zeros(features)
        self.wanted = [0]
        self.recent = recent_trees
        self.row_seed = [*seed, 0]
        self._learner = learner
        self._random = np.random.default_rng([*seed, 1])
        self._depth, self._siblings = 0, {}

    def extend(self, histograms: np.ndarray) -> None:
        """Grow the tree by one level using histogram subtraction.

        Only the lower-weight sibling's histogram is aggregated; subtracting it from the parent's gives the other.
        """
        learner = self._learner
        n_features = len(self.gains)
        leaf_histograms = {}
        for leaf, histogram in zip(self.wanted, histograms):
            leaf_histograms[leaf] = histogram
            if leaf in self._siblings:
                larger_child, parent_histogram = self._siblings.pop(leaf)
                leaf_histograms[larger_child] = parent_histogram - histogram
        min_leaf_weight = learner.min_leaf_weight if learner.max_depth else math.inf
        for leaf, histogram in leaf_histograms.items():
            sampled_features = np.sort(
                self._random.permutation(n_features)[
                    : math.ceil(learner.feature_share * n_features)
                ]
            )
            self.nodes, child_stats = split_leaf(
                self.nodes,
                self.gains,
                leaf,
                sampled_features,
                histogram[:, sampled_features],
                min_leaf_weight,
            )
            if child_stats:
                smaller_child, larger_child = sorted(
                    child_stats, key=lambda child: child_stats[child][-1]
                )
                self._siblings[smaller_child] = larger_child, histogram
        self._depth += 1
        self.wanted = list(self._siblings) if self._depth < learner.max_depth else []
