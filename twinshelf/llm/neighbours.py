"""Approximate nearest neighbours by Euclidean distance, using beam search over a robust-pruned graph per shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinshelf.kernels.matrices import row_dot_products, extract_vector_matrix
from twinshelf.llm.graph_index import (
    GraphSettings,
    Shard,
    build_graphs,
    deduplicate_vectors,
    is_valid_vector,
    search_graphs,
)
from twinshelf.llm.kernels import proximity_graph
from twinshelf.llm.rows import deduplicate_by_key, working_space
from twinshelf.operators.ordering import top_per_key
from twinshelf.sources.workspace import materialize

# Number of queries sampled per block to estimate each shard's recall against brute-force search.
AUDITED_QUERIES = 32


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of two persistable tables: ``graphs`` over distinct vectors, and ``members`` mapping rows to nodes."""

    graphs: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: GraphSettings = GraphSettings()
    ) -> NeighbourIndex:
        """Build an index from (``vec_id``, ``embedding``) rows. Identical vectors share a single node.

        Null, empty and zero vectors are excluded, as are those with null or non-finite components. Rows with a null
        id are dropped, and the rest are deduplicated by id, keeping the smallest vector. Other columns are ignored.
        """
        with working_space(embeddings.sparkSession) as keep:
            distinct_vectors, members = deduplicate_vectors(
                _select_valid_vectors(embeddings)
            )
            return cls(keep(build_graphs(distinct_vectors, settings)), keep(members))

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = 64, min_recall: float = 0.97
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Queries follow the same schema and validation as indexed rows, and never match their own id. Only vectors of
        equal dimension are compared. The score is the double-precision distance, with ties broken by the smaller id.
        Each query block searches every shard, doubling the beam width until sampled recall reaches ``min_recall``.
        """

        def search_shard(block: pa.Table, shard: Shard) -> pa.Table:
            graph = shard.graph()
            vectors = extract_vector_matrix(block)
            sample = vectors[:: math.ceil(len(vectors) / AUDITED_QUERIES)]
            width = max(beam, k + 1)
            while (
                width < len(shard.nodes)
                and _measure_recall(shard, graph, sample, k + 1, width) < min_recall
            ):
                width *= 2
            batches = np.array_split(
                vectors, math.ceil(len(vectors) / proximity_graph.SEARCH_BATCH_SIZE)
            )
            results = [
                _search_top_k(shard, graph, batch, k + 1, width) for batch in batches
            ]
            indices, scores = (np.vstack(parts) for parts in zip(*results))
            query_ids = np.asarray(block["node"]).repeat(indices.shape[1])
            return pa.table(
                {
                    "query_id": query_ids,
                    "node": shard.nodes[indices.ravel()],
                    "score": scores.ravel(),
                }
            )

        with working_space(queries.sparkSession) as keep:
            valid_queries = materialize(
                _select_valid_vectors(queries).withColumnRenamed("vec_id", "node")
            )
            hits = search_graphs(
                self.graphs,
                valid_queries,
                search_shard,
                "query_id bigint, node bigint, score double",
            )
            # Keep k + 1 nodes, and k + 1 rows per node, so that k results remain after dropping the self-match.
            top_nodes = top_per_key(
                hits, ["query_id"], ["score", "node"], k + 1, "rank"
            ).drop("rank")
            top_members = materialize(
                top_per_key(self.members, ["node"], ["vec_id"], k + 1, "rank").drop(
                    "rank"
                )
            )
            candidates = top_nodes.join(top_members, "node").filter(
                "vec_id != query_id"
            )
            ranked = top_per_key(
                candidates, ["query_id"], ["score", "vec_id"], k, "rank"
            )
            return keep(ranked.select("query_id", "rank", "vec_id", "score"))


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    return df.filter(is_valid_vector("embedding")).selectExpr(
        "vec_id", "size(embedding) AS cell", "embedding AS vector"
    )


def _search_top_k(
    shard: Shard, graph: proximity_graph.Graph, queries: np.ndarray, k: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local indices and exact distances of the top ``k`` candidates in each query's final beam."""
    candidates = np.sort(
        proximity_graph.search(graph, shard.fit(queries), beam)[0], axis=1
    )
    rows = np.arange(len(queries))
    sq_dists = proximity_graph.pair_distances(
        queries, rows.repeat(candidates.shape[1]), shard.vectors, candidates.ravel()
    )
    top_k = candidates[
        rows[:, None],
        np.argsort(sq_dists.reshape(candidates.shape), axis=1, kind="stable")[:, :k],
    ]
    differences = shard.vectors[top_k.ravel()] - queries.repeat(top_k.shape[1], axis=0)
    return top_k, np.sqrt(row_dot_products(differences, differences)).reshape(
        top_k.shape
    )


def _measure_recall(
    shard: Shard, graph: proximity_graph.Graph, queries: np.ndarray, k: int, beam: int
) -> float:
    """Return recall@k: the fraction of results no farther away than the true ``k``-th nearest neighbour."""
    cutoffs = [
        np.partition(np.linalg.norm(shard.vectors - query, axis=1), k - 1)[k - 1]
        for query in queries
    ]
    return float(
        (
            _search_top_k(shard, graph, queries, k, beam)[1]
            <= np.array(cutoffs)[:, None] * (1 + 1e-12)
        ).mean()
    )
