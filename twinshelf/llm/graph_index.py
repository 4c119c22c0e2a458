"""Sharded proximity graphs stored as a table, for nearest-neighbour and range searches.

Points have a ``node`` id, a ``vector`` and a ``cell``; only points in the same cell are compared. Each cell is
hash-partitioned into shards according to its size, and a separate graph is built for each shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    exists,
    explode,
    forall,
    lit,
    sequence,
)

from twinshelf.kernels.matrices import extract_vector_matrix
from twinshelf.llm.kernels import proximity_graph
from twinshelf.llm.kernels.arrays import as_lists, lengths_to_bounds, from_lists
from twinshelf.operators.joins import repartition_by_keys
from twinshelf.operators.tiles import compare_in_tiles
from twinshelf.sources.workspace import materialize

QUERIES_PER_BLOCK = 8_192


@dataclass(frozen=True)
class GraphSettings:
    """Graph build settings: ``degree`` after pruning, pruning relaxation factor ``alpha`` and ``build_beam`` width."""

    shard_rows: int = 4_096
    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


class Shard:
    """A shard's rows, sorted by node. Vectors are centred and scaled for graph search in single precision."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.nodes = np.asarray(rows["node"])
        self.vectors = extract_vector_matrix(rows)
        self._centre = np.median(self.vectors, axis=0)
        max_deviations = np.abs(self.vectors - self._centre).max(axis=1)
        self._scale = np.median(max_deviations) or max_deviations.max() or 1.0

    def fit(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def fit_squared_distance(self, distance: float) -> float:
        return min(distance / self._scale**2, 1e38)

    def graph(self) -> proximity_graph.Graph:
        """Return the subgraph of stored edges between this shard's nodes."""
        neighbours, bounds = from_lists(self.rows["neighbours"])
        indices = np.searchsorted(self.nodes, neighbours)
        in_shard = self.nodes.take(indices, mode="clip") == neighbours
        degrees = np.diff(lengths_to_bounds(in_shard)[bounds])
        edges = np.full((len(self.nodes), max(degrees.max(), 1)), -1, np.int32)
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = indices[in_shard]
        return proximity_graph.Graph(
            self.fit(self.vectors),
            edges,
            np.flatnonzero(np.asarray(self.rows["is_medoid"])),
        )


def is_valid_vector(vector_col: str) -> Column:
    """Check that all elements of a vector are finite and at least one is non-zero."""
    all_finite = forall(
        vector_col, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return coalesce(all_finite & exists(vector_col, lambda x: x != 0), lit(False))


def deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows (``vec_id``, ``cell``, ``vector``) into points with a ``copies`` count and an id-to-node map.

    A point's ``node`` is the smallest id among its duplicates.
    """
    points = rows.groupBy("cell", "vector").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    points = materialize(points)
    return points, rows.join(points, ["cell", "vector"]).select("vec_id", "node")


def build_graphs(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Index materialized points, returning each with its ``shard``, ``neighbours`` and ``is_medoid`` (entry point)."""

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        shard = Shard(rows.sort_by("node"))
        graph = proximity_graph.build(
            shard.fit(shard.vectors),
            settings.degree,
            settings.build_beam,
            settings.alpha,
        )
        edge_mask = graph.edges >= 0
        neighbours = as_lists(
            shard.nodes[graph.edges[edge_mask]],
            lengths_to_bounds(edge_mask.sum(axis=1)),
        )
        is_medoid = np.isin(np.arange(len(shard.nodes)), graph.entries)
        return shard.rows.append_column("neighbours", neighbours).append_column(
            "is_medoid", pa.array(is_medoid)
        )

    shard_counts = materialize(
        points.groupBy("cell").agg(
            ceil(count("*") / settings.shard_rows).alias("shards")
        )
    )
    sharded_points = points.join(shard_counts, "cell").selectExpr(
        "cell", "pmod(xxhash64(node), shards) AS shard", "node", "vector"
    )
    schema = f"{sharded_points.schema.toNullable().toDDL()}, neighbours array<bigint>, is_medoid boolean"
    return (
        repartition_by_keys(sharded_points, ["cell", "shard"])
        .groupBy("cell", "shard")
        .applyInArrow(build_shard_graph, schema)
    )


def search_graphs(
    graphs: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, Shard], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to each query block and each shard in its cell. Both inputs should be materialized."""
    blocks = queries.groupBy("cell").agg(
        ceil(count("*") / QUERIES_PER_BLOCK).alias("left_blocks")
    )
    shards = graphs.groupBy("cell").agg(F.max("shard").alias("last_shard"))
    cells = materialize(blocks.join(shards, "cell").withColumn("right_blocks", lit(1)))
    shard_queries = queries.join(cells, "cell").withColumn(
        "shard", explode(sequence(lit(0), "last_shard"))
    )
    return compare_in_tiles(
        shard_queries,
        graphs.join(cells, "cell"),
        ["cell", "shard"],
        lambda block, rows: search(block, Shard(rows)),
        schema,
    )
