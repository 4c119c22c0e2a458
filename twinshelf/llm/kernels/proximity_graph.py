"""A directed Vamana proximity graph with robust pruning over the vectors of one shard (Subramanya et al., 2019).

Searches are vectorized, with one matrix row per query. Distances are squared, and node lists are padded with -1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from twinshelf.kernels.matrices import pairwise_squared_distances, k_means
from twinshelf.llm.kernels.arrays import distinct, runs

SEARCH_BATCH_SIZE = 256

_NUM_ENTRY_POINTS = 8
_PAIR_BATCH_SIZE = 2048
# A beam entry packs a distance, a node id and an expanded flag, so that a single sort orders by all three.
_EMPTY_ENTRY = np.uint64(0x7F800000_FFFFFFFF)


class Graph(NamedTuple):
    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build(points: np.ndarray, degree: int, beam: int, alpha: float) -> Graph:
    """Build the graph in growing batches: search for each point, prune the visited nodes, and add reverse edges.

    Finally, add an edge from each node to the next. This ring keeps every node reachable regardless of pruning.
    """
    n_points = len(points)
    graph = Graph(
        points,
        np.full((n_points, degree + degree // 2), -1, np.int32),
        medoids(points, _NUM_ENTRY_POINTS),
    )
    order = np.random.default_rng(n_points).permutation(n_points)
    n_inserted = 0
    while n_inserted < n_points:
        batch = order[
            n_inserted : n_inserted
            + min(max(n_inserted, _NUM_ENTRY_POINTS), SEARCH_BATCH_SIZE)
        ]
        _, _, visited = search(graph, points[batch], beam)
        neighbours = robust_prune(
            points, batch, np.hstack([visited, graph.edges[batch]]), degree, alpha
        )
        graph.edges[batch] = -1
        graph.edges[batch, :degree] = neighbours
        _add_reverse_edges(graph, batch, neighbours, alpha)
        n_inserted += len(batch)
    ring = np.roll(np.arange(n_points, dtype=np.int32), -1)[:, None]
    return graph._replace(
        edges=_deduplicate_neighbours(
            np.hstack([graph.edges, ring]), np.arange(n_points)
        )
    )


def search(
    graph: Graph, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a beam search, expanding each query's nearest unexpanded node until its ``beam`` nearest are all expanded.

    Returns those nodes, nearest first, their distances, and all the nodes expanded during the search.
    """
    seen = np.zeros((len(queries), len(graph.points) + 1), bool)
    seen[:, -1] = True
    beams = np.full((len(queries), min(beam, len(graph.points))), _EMPTY_ENTRY)
    active = np.arange(len(queries))
    candidates = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while len(active):
        flat_idx = (active * seen.shape[1])[:, None] + candidates
        unseen = np.flatnonzero(~seen.ravel()[flat_idx])
        seen.ravel()[flat_idx.ravel()[unseen]] = True
        nodes = candidates.ravel()[unseen]
        distances = pair_distances(
            queries, active[unseen // candidates.shape[1]], graph.points, nodes
        )
        entries = np.full(candidates.shape, _EMPTY_ENTRY)
        entries.ravel()[unseen] = (
            distances.view(np.uint32).astype(np.uint64) << 32
            | nodes.astype(np.uint64) << 1
        )

        best = np.sort(np.hstack([beams[active], entries]), axis=1)[:, : beams.shape[1]]
        first_unexpanded = (best & 1).argmin(axis=1)
        unfinished = np.flatnonzero(
            best[np.arange(len(best)), first_unexpanded] & 1 == 0
        )
        nodes = _unpack_node_ids(best[unfinished, first_unexpanded[unfinished]])
        best[unfinished, first_unexpanded[unfinished]] |= 1
        beams[active] = best
        active = active[unfinished]
        candidates = graph.edges[nodes]
        expanded.append(np.full(len(queries), -1, np.int32))
        expanded[-1][active] = nodes
    return (
        _unpack_node_ids(beams),
        (beams >> 32).astype(np.uint32).view(np.float32),
        np.stack(expanded, axis=1),
    )


def range_search(
    graph: Graph, queries: np.ndarray, beam: int, squared_radius: float
) -> np.ndarray:
    """Return a mask of the nodes found within ``squared_radius`` of each query.

    A beam search finds the initial matches. The search then expands the neighbours of every match until no new node
    is within the radius, so the beam width does not limit the number of results.
    """
    nodes, distances, _ = search(graph, queries, beam)
    rows, cols = np.nonzero(distances <= squared_radius)
    found = np.zeros((len(queries), len(graph.points) + 1), bool)
    seen = found.copy()
    seen[np.arange(len(queries))[:, None], nodes] = seen[:, -1] = True
    frontier = [rows * seen.shape[1] + nodes[rows, cols]]
    while frontier:
        flat_idx = frontier.pop()
        found.ravel()[flat_idx] = True
        for start in range(0, len(flat_idx), 8 * _PAIR_BATCH_SIZE):
            rows, nodes = np.divmod(
                flat_idx[start : start + 8 * _PAIR_BATCH_SIZE], seen.shape[1]
            )
            candidates = ((rows * seen.shape[1])[:, None] + graph.edges[nodes]).ravel()
            unseen = distinct(candidates[~seen.ravel()[candidates]])
            seen.ravel()[unseen] = True
            rows, nodes = np.divmod(unseen, seen.shape[1])
            frontier.append(
                unseen[
                    pair_distances(queries, rows, graph.points, nodes) <= squared_radius
                ]
            )
    return found[:, :-1]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, skipping candidates closer to a selected neighbour.

    A second pass fills any remaining slots, skipping only candidates that are closer to a selected neighbour than to
    the node by a factor of ``alpha``.
    """
    candidates = _deduplicate_neighbours(candidates, nodes)
    rows = np.arange(len(nodes))[:, None]
    distances = pair_distances(
        points, nodes.repeat(candidates.shape[1]), points, candidates.ravel()
    )
    distances = np.where(candidates < 0, np.inf, distances.reshape(candidates.shape))
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : max(degree, (candidates >= 0).sum(axis=1).max())
    ]
    candidates = candidates[rows, order]
    distances = distances[rows, order]
    offsets = points[candidates] - points[nodes][:, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)

    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    min_selected_dist = np.full(candidates.shape, np.inf, np.float32)
    for factor in (1.0, alpha**2):
        for col in range(candidates.shape[1]):
            not_occluded = factor * min_selected_dist[:, col] > distances[:, col]
            accepted = np.flatnonzero(
                not_occluded & ~is_selected[:, col] & (free_slots > 0)
            )
            is_selected[accepted, col] = True
            free_slots[accepted] -= 1
            dist = (
                distances[accepted, col, None]
                + distances[accepted, col:]
                - 2 * dot_products[accepted, col, col:]
            )
            min_selected_dist[accepted, col:] = np.minimum(
                min_selected_dist[accepted, col:], dist
            )
    return -np.sort(-np.where(is_selected, candidates, -1), axis=1)[:, :degree]


def medoids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the indices of the points nearest to up to ``n_clusters`` k-means centroids."""
    return distinct(
        pairwise_squared_distances(points, k_means(points, n_clusters)).argmin(axis=0)
    ).astype(np.int32)


def pair_distances(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(a_rows), a.dtype)
    for start in range(0, len(a_rows), _PAIR_BATCH_SIZE):
        block = slice(start, start + _PAIR_BATCH_SIZE)
        differences = a.take(a_rows[block], axis=0)
        differences -= b.take(b_rows[block], axis=0)
        distances[block] = np.einsum("ij,ij->i", differences, differences)
    return distances


def _add_reverse_edges(
    graph: Graph, sources: np.ndarray, neighbours: np.ndarray, alpha: float
) -> None:
    """Add an edge from each neighbour back to its source, pruning adjacency lists that would overflow."""
    rows, cols = np.nonzero(neighbours >= 0)
    order = np.argsort(neighbours[rows, cols], kind="stable")
    targets = neighbours[rows, cols][order]
    edge_sources = sources[rows[order]]
    bounds = runs(targets)
    ranks = np.arange(len(targets)) - np.repeat(bounds[:-1], np.diff(bounds))
    degree = neighbours.shape[1]
    capacity = graph.edges.shape[1]
    for first_rank in range(0, ranks.max(initial=-1) + 1, degree):
        in_round = (ranks >= first_rank) & (ranks < first_rank + degree)
        nodes, node_rows = np.unique(targets[in_round], return_inverse=True)
        adjacency = np.hstack(
            [graph.edges[nodes], np.full((len(nodes), degree), -1, np.int32)]
        )
        adjacency[node_rows, capacity + ranks[in_round] - first_rank] = edge_sources[
            in_round
        ]
        adjacency = _deduplicate_neighbours(adjacency, nodes)
        overflow_rows = np.flatnonzero(adjacency[:, capacity] >= 0)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            adjacency[batch, :degree] = robust_prune(
                graph.points, nodes[batch], adjacency[batch], degree, alpha
            )
            adjacency[batch, degree:] = -1
        graph.edges[nodes] = adjacency[:, :capacity]


def _deduplicate_neighbours(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Remove duplicates and self-loops from each adjacency list, moving the padding to the end."""
    neighbours = np.sort(np.where(adjacency == nodes[:, None], -1, adjacency), axis=1)
    neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
    return -np.sort(-neighbours, axis=1)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32).view(np.int32) >> 1
