"""Partition vectors into cells of bounded size using hierarchical k-means, with as many levels as the data needs.

Each point has a bigint id ``node``, a ``vector``, and an initial bigint ``cell``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from twinshelf.kernels.matrices import (
    pairwise_squared_distances,
    k_means,
    to_lists,
    top_k_indices,
    extract_vector_matrix,
)
from twinshelf.operators.ordering import top_per_key
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.operators.tiles import compare_in_tiles
from twinshelf.sources.workspace import materialize, materialize_with_count

MAX_CHILDREN = 256
# Child centroids are fitted on a deterministic sample of the parent cell, with about this many points per child.
SAMPLE_PER_CHILD = 64

_POINTS_PER_BLOCK = 8_192


def fit_centroid_levels(points: DataFrame, max_cell_rows: int) -> list[DataFrame]:
    """Recursively split every ``cell`` with more than ``max_cell_rows`` points and return each level's centroids.

    Centroids stay in distributed tables, so there is no limit on the number of cells.
    """

    def fit_child_centroids(sample: pa.Table) -> pa.Table:
        centroids = k_means(
            extract_vector_matrix(sample.sort_by("node")), sample["children"][0].as_py()
        )
        parents = sample.select(["cell", "left_blocks"]).take(
            np.zeros(len(centroids), np.int64)
        )
        return parents.append_column(
            "child", pa.array(range(len(centroids)))
        ).append_column("vector", to_lists(centroids))

    levels = []
    while True:
        oversized, n_oversized = materialize_with_count(
            points.groupBy("cell").count().filter(col("count") > max_cell_rows)
        )
        if not n_oversized:
            return levels
        split_plans = oversized.selectExpr(
            "*",
            f"least(ceil(2 * count / {max_cell_rows}), {MAX_CHILDREN}) AS children",
            f"ceil(count / {_POINTS_PER_BLOCK}) AS left_blocks",
        )
        is_sampled = deterministic_uniform("node", "cell") * col(
            "count"
        ) < SAMPLE_PER_CHILD * col("children")
        samples = points.join(split_plans, "cell").filter(is_sampled).groupBy("cell")
        centroids = samples.applyInArrow(
            fit_child_centroids,
            "cell bigint, left_blocks bigint, child bigint, vector array<double>",
        )
        levels.append(
            materialize(
                centroids.selectExpr(
                    "cell", "left_blocks", "xxhash64(cell, child) AS node", "vector"
                )
            )
        )
        points = materialize(_assign_child_cells(points, levels[-1], 1))


def assign_nearest_cells(
    points: DataFrame, levels: Sequence[DataFrame], k: int
) -> DataFrame:
    """Assign each point (``node``, ``vector``) to its ``k`` nearest cells, one row per ``cell`` with its ``rank``."""
    assignments = points.selectExpr(
        "node", "vector", "cell", "0D AS distance", "1 AS rank"
    )
    for centroids in levels:
        leaf_assignments = assignments.join(centroids, "cell", "left_anti").drop("rank")
        candidates = leaf_assignments.unionByName(
            _assign_child_cells(assignments, centroids, k)
        )
        assignments = materialize(
            top_per_key(candidates, ["node"], ["distance", "cell"], k, "rank")
        )
    return assignments


def _assign_child_cells(points: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Assign the points of cells split at this level to their ``k`` nearest child cells."""

    def find_nearest_children(block: pa.Table, children: pa.Table) -> pa.Table:
        cell_ids = np.asarray(children["node"])
        # A tiny jitter breaks ties between equidistant centroids, so that every split makes progress.
        jitter = (
            (np.asarray(block["node"])[:, None] ^ cell_ids)
            * (cell_ids | 1)
            * (1e-12 / 2**64)
        )
        distances = (
            pairwise_squared_distances(
                extract_vector_matrix(block), extract_vector_matrix(children)
            )
            + jitter
        )
        rows, columns = top_k_indices(-distances, k)
        assignments = (
            block.select(["node", "vector"])
            .take(rows)
            .append_column("cell", pa.array(cell_ids[columns]))
        )
        return assignments.append_column("distance", pa.array(distances[rows, columns]))

    centroids = centroids.withColumn("right_blocks", lit(1))
    block_counts = materialize(
        centroids.select("cell", "left_blocks", "right_blocks").distinct()
    )
    cell_points = points.select("node", "vector", "cell")
    schema = f"{cell_points.schema.toNullable().toDDL()}, distance double"
    return compare_in_tiles(
        cell_points.join(block_counts, "cell"),
        centroids,
        ["cell"],
        find_nearest_children,
        schema,
    )
