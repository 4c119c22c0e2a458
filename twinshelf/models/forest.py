"""A random forest on binned rows. Model size scales with the training set, so trees stay in a table, never collected.

Large leaves are split using histograms aggregated over all blocks. The rows of each remaining leaf are shuffled to a
single task that builds the whole subtree, so the millions of small nodes need no extra pass over the training set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from twinshelf.kernels.forest import ForestBuilder, graft
from twinshelf.kernels.trees import (
    NODE_DTYPE,
    find_leaves,
    iter_row_blocks,
    make_leaves,
    to_bins,
)
from twinshelf.models.binning import BinnedRows, as_doubles
from twinshelf.session import run_concurrently
from twinshelf.sources.workspace import materialize

if TYPE_CHECKING:
    from twinshelf.models.classifiers import RandomForestLearner

_DRAWS_PER_TASK = 4_000_000
_LEAVES_PER_TASK = 500
# Votes are fixed-point integers, so their sum doesn't depend on the aggregation order.
_VOTE_SCALE = 2**24


@dataclass(frozen=True)
class ForestTrees:
    """A fitted forest, stored as a materialized table with the ``nodes`` of each tree."""

    edges: list[list[float]]
    trees: DataFrame

    def score(
        self, matrix: DataFrame, features: Sequence[str], output: str
    ) -> DataFrame:
        """Score rows by cross joining row blocks with trees. A task holds only a few of each at a time."""
        edges = self.edges
        max_votes = self.trees.count() * _VOTE_SCALE

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_row_blocks(batches):
                ids = np.asarray(block["_row"])
                bins = to_bins(block.columns, edges)
                yield pa.record_batch(
                    {"block": ids[:1], "ids": [ids.tobytes()], "bins": [bins.tobytes()]}
                )

        def predict_block(block_and_tree: tuple[Row, Row]) -> tuple[int, np.ndarray]:
            (block_id, bins), (nodes,) = block_and_tree
            tree = np.frombuffer(nodes, NODE_DTYPE)
            bins = np.frombuffer(bins, np.uint8).reshape(len(edges), -1)
            return block_id, np.rint(
                tree["value"][find_leaves(tree, bins)] * _VOTE_SCALE
            ).astype(np.int64)

        def unpack_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                ids, votes = (
                    np.frombuffer(block[name], np.int64) for name in ("ids", "votes")
                )
                yield pa.record_batch({"_row": ids, "_share": votes / max_votes})

        indexed = materialize(matrix.withColumn("_row", monotonically_increasing_id()))
        packed = indexed.select(*as_doubles(features), "_row").mapInArrow(
            pack_blocks, "block bigint, ids binary, bins binary"
        )
        blocks = materialize(packed)
        votes = (
            blocks.select("block", "bins")
            .rdd.cartesian(self.trees.select("nodes").rdd)
            .map(predict_block)
        )
        summed = votes.reduceByKey(
            add, max(blocks.rdd.getNumPartitions(), 1)
        ).mapValues(lambda sums: sums.tobytes())
        totals = matrix.sparkSession.createDataFrame(
            summed, "block bigint, votes binary"
        )
        with_ids = totals.join(blocks.select("block", "ids").hint("merge"), "block")
        scores = with_ids.mapInArrow(unpack_scores, "_row bigint, _share double")
        return indexed.join(scores.hint("merge"), "_row").select(
            *matrix.columns, col("_share").alias(output)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return self.trees

    @classmethod
    def from_table(cls, edges: list[list[float]], table: DataFrame) -> ForestTrees:
        return cls(edges, table)


def grow_forest(
    spark: SparkSession, train: BinnedRows, learner: RandomForestLearner
) -> tuple[ForestTrees, np.ndarray]:
    """Train a forest and return it with its feature importances: each feature's share of gain, summed over trees."""
    limits = learner.max_depth, learner.min_leaf_rows, learner.rows_per_subtree
    grower = ForestBuilder(
        len(train.edges), train.class_weights, *limits, learner.seed % 2**32
    )
    tree_ids = range(learner.trees)
    batches = [
        tree_ids[start : start + learner.trees_per_part]
        for start in tree_ids[:: learner.trees_per_part]
    ]
    tree_rdd = spark.sparkContext.union(
        run_concurrently(
            spark,
            [partial(_grow_tree_batch, train, grower, batch) for batch in batches],
        )
    )
    trees = materialize(
        spark.createDataFrame(
            tree_rdd, "tree_no bigint, nodes binary, shares array<double>"
        )
    )
    importances = [
        row.shares for row in sorted(trees.select("tree_no", "shares").collect())
    ]
    return ForestTrees(train.edges, trees.drop("shares")), np.sum(importances, axis=0)


def _grow_tree_batch(train: BinnedRows, grower: ForestBuilder, numbers: range) -> RDD:
    top_levels = _grow_top_levels(train, grower, numbers)
    n_tasks = math.ceil(len(numbers) * train.rows / _DRAWS_PER_TASK)
    subtrees = (
        train.blocks.flatMap(partial(grower.deal, top_levels))
        .groupByKey(n_tasks)
        .map(grower.grow)
    )
    # Add a placeholder per tree, so trees without subtrees aren't dropped.
    placeholders = train.blocks.context.parallelize(
        [(tree_id, None) for tree_id in numbers], 1
    )
    return (
        subtrees.union(placeholders)
        .groupByKey(min(n_tasks, len(numbers)))
        .map(partial(graft, top_levels))
    )


def _grow_top_levels(
    train: BinnedRows, grower: ForestBuilder, numbers: range
) -> dict[int, tuple]:
    """Split leaves too large for one task while possible. Return each tree's nodes, gains and open leaf depths."""
    large_leaves = (
        [0] if train.rows > grower.rows_per_subtree or not grower.max_depth else []
    )
    states = {
        tree_id: (make_leaves([0]), np.zeros(grower.features), large_leaves)
        for tree_id in numbers
    }
    closed_nodes = {tree_id: set(large_leaves) for tree_id in numbers}
    splitter = grower if grower.max_depth else grower._replace(min_leaf_rows=math.inf)
    for _ in range(max(grower.max_depth, 1)):
        if not (
            active_trees := {
                tree_id: state for tree_id, state in states.items() if state[-1]
            }
        ):
            break
        n_tasks = math.ceil(
            sum(len(state[-1]) for state in active_trees.values()) / _LEAVES_PER_TASK
        )
        histograms = train.blocks.flatMap(
            partial(grower.count, active_trees)
        ).reduceByKey(add, n_tasks)
        for tree_id, state in histograms.map(
            partial(splitter.extend, active_trees)
        ).collect():
            states[tree_id] = state
            closed_nodes[tree_id].update(state[-1])
    return {
        tree_id: (tree, gains, _open_leaf_depths(tree, closed_nodes[tree_id]))
        for tree_id, (tree, gains, _) in states.items()
    }


def _open_leaf_depths(tree: np.ndarray, closed_nodes: set[int]) -> dict[int, int]:
    depths = {0: 0}
    for node, left in enumerate(tree["left"].tolist()):
        if left:
            depths[left] = depths[left + 1] = depths[node] + 1
    return {node: depth for node, depth in depths.items() if node not in closed_nodes}
