"""Test nearest-neighbour search and near-duplicate vector detection against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import reference_components, documents
from tests.support import assert_same_rows, data_folder, collect_rows, query_duckdb
from twinshelf.llm import queries
from twinshelf.llm.embedding_dedup import (
    RangeSearchSettings,
    _estimate_recall,
    near_duplicate_vectors,
)
from twinshelf.llm.graph_index import GraphSettings
from twinshelf.llm.kernels import proximity_graph
from twinshelf.llm.neighbours import NeighbourIndex
from twinshelf.operators.frames import local_table

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] + [1.0] * 15,
    [math.inf] + [1.0] * 15,
]


def embeddings(spark, vectors: list, labels: list | None = None):
    """Build a DataFrame with ids from 0, appending each invalid vector twice, a null-id row and a duplicate row."""
    labelled = [
        *zip(vectors, labels or [0] * len(vectors)),
        *((vector, 0) for vector in INVALID_VECTORS * 2),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    return documents(
        spark,
        [*rows, (None, *labelled[0]), rows[0]],
        "vec_id bigint, embedding array<float>, label int",
    )


def stack_to_lists(*matrices: np.ndarray) -> list:
    return np.vstack(matrices).astype(np.float32).tolist()


def assert_high_recall(
    result_df, vectors: dict[int, list], query_ids: list[int]
) -> None:
    result_pdf = pd.DataFrame(collect_rows(result_df)).sort_values("rank")
    hits = []
    assert set(result_pdf.query_id) == set(query_ids)
    for query_id, neighbours in result_pdf.groupby("query_id"):
        query = vectors[query_id]
        distances = {
            n: math.dist(query, v)
            for n, v in vectors.items()
            if n != query_id and len(v) == len(query)
        }
        expected_ids = sorted(distances, key=lambda n: (distances[n], n))[:10]
        assert neighbours["rank"].tolist() == list(range(1, len(expected_ids) + 1))
        assert neighbours.score.tolist() == pytest.approx(
            [distances[n] for n in neighbours.vec_id], rel=1e-12
        )
        assert list(zip(neighbours.score, neighbours.vec_id)) == sorted(
            zip(neighbours.score, neighbours.vec_id)
        )
        hits += [n in expected_ids for n in neighbours.vec_id]
    assert np.mean(hits) >= 0.97


def test_robust_prune_prefers_diverse_neighbours_and_relaxes_with_alpha():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [1, -3]], np.float32)
    candidates = np.array([[4, 3, 2, 1, 1, 0]])

    def prune(degree: int, alpha: float) -> set[int]:
        return set(
            proximity_graph.robust_prune(
                points, np.array([0]), candidates, degree, alpha
            )[0]
        )

    assert (prune(2, 1.2), prune(4, 1.0), prune(4, 1.2), prune(4, 2.5)) == (
        {1, 3},
        {1, 3, -1},
        {1, 3, 4, -1},
        {1, 2, 3, 4},
    )


@pytest.mark.parametrize("size", [1, 2, 9, 400])
def test_all_graph_nodes_are_reachable(size):
    points = np.random.default_rng(size).integers(0, 3, (size, 4)).astype(np.float32)
    graph = proximity_graph.build(points, degree=4, beam=8, alpha=1.2)
    assert sorted(proximity_graph.search(graph, points[:1], size)[0][0]) == list(
        range(size)
    )


def test_sharded_search_handles_duplicates_dense_clusters_and_outliers(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 16))
    cluster = base[1] + rng.normal(size=(400, 16)) * 1e-3
    vectors = [
        *stack_to_lists(base, np.tile(base[0], (300, 1)), cluster, base[:2] * 1e30),
        [1, 2],
        [1, 3],
        [4, 6],
        [9.0],
    ]
    embeddings_df = embeddings(spark, vectors)
    index = NeighbourIndex.build(
        embeddings_df, GraphSettings(shard_rows=400, degree=8, build_beam=16)
    )
    result_df = index.search(
        embeddings_df.where("vec_id % 20 = 0 OR vec_id > 1601"), beam=4
    )
    assert_high_recall(
        result_df, dict(enumerate(vectors)), [*range(0, 1_601, 20), 1_602, 1_603, 1_604]
    )
    assert [
        row.vec_id
        for row in result_df.where("query_id = 900").orderBy("rank").collect()
    ] == [0, *range(901, 910)]


def test_nearest_neighbours_query_has_high_recall(spark):
    data_dir = data_folder("sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in query_duckdb(data_dir, "FROM embeddings")
    }
    assert_high_recall(
        queries.nearest_neighbours(spark, data_dir),
        vectors,
        [n for n in vectors if n % 100 == 0],
    )


def reference_vector_duplicates(vectors: list, labels: list, n_rows: int) -> list[dict]:
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    groups = np.array(labels, float)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (groups[:, None] == groups)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_components(range(n_rows), np.argwhere(adjacency).tolist())
    degrees = dict(enumerate(adjacency.sum(axis=1).tolist()))
    return [
        {"vec_id": n, "n_links": degrees.get(n, 0), "component_id": c, "kept": c == n}
        for n, c in components.items()
    ]


def test_recall_audit_widens_search_until_all_duplicates_are_found(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 16))
    near_threshold = base[:200] + rng.normal(size=(200, 16)) * 0.38
    arc = np.pad(
        np.c_[np.cos(np.arange(15) * 0.3), np.sin(np.arange(15) * 0.3)],
        ((0, 0), (0, 14)),
    )
    cluster = (
        base[300] + rng.normal(size=(300, 16)) * np.linspace(0.01, 0.35, 300)[:, None]
    )
    vectors = stack_to_lists(
        base,
        near_threshold,
        arc,
        cluster,
        base[301] * np.repeat([[1], [1], [3]], 20, axis=0),
    )
    labels = [None if n % 23 == 0 else int(n % 50 == 7) for n in range(len(vectors))]
    narrow_settings = RangeSearchSettings(
        cell_rows=150,
        overlap=1,
        probes=1,
        beam=8,
        min_recall=1,
        graph=GraphSettings(200, 8, 16),
    )

    result_df = near_duplicate_vectors(
        embeddings(spark, [*vectors, [1.0, 0.0]], [*labels, 0]),
        settings=narrow_settings,
    )
    expected = reference_vector_duplicates(
        vectors, labels, len(vectors) + 1 + 2 * len(INVALID_VECTORS)
    )
    assert_same_rows(
        collect_rows(result_df), [row | {"audited_recall": 1.0} for row in expected]
    )


def test_embedding_duplicates_query_matches_reference(spark, tiny):
    rows = query_duckdb(tiny, "FROM embeddings ORDER BY vec_id")
    expected = reference_vector_duplicates(
        [row["embedding"] for row in rows], [row["label"] for row in rows], len(rows)
    )
    result_df = queries.embedding_duplicates(spark, tiny)
    assert_same_rows(collect_rows(result_df.drop("audited_recall")), expected)
    assert {(row.n_links, row.audited_recall) for row in result_df.collect()} == {
        (0, None)
    }


def test_recall_audit_detects_one_missed_pair_despite_dense_cluster(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 64))
    vectors = np.vstack(
        [base, base[[0] * 300 + [1]] + rng.normal(size=(301, 64)) * 0.01]
    )
    normalized = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
    rows = [
        (n, 0, vector, 0 if 600 <= n < 900 else n)
        for n, vector in enumerate(normalized)
    ]
    components_df = local_table(
        spark, rows, "node bigint, cell bigint, vector array<double>, component bigint"
    )
    assert _estimate_recall(
        components_df, 0.93, RangeSearchSettings(audit_rows=60)
    ) == pytest.approx(1 / 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [[1.0]]).limit(0)
    assert (
        near_duplicate_vectors(empty_df).count()
        == NeighbourIndex.build(empty_df).search(empty_df).count()
        == 0
    )
