"""Find near-duplicate embeddings using range search over a robust-pruned proximity graph.

1. Cluster each label's vectors and assign every vector to its nearest clusters, producing overlapping shards.
2. Build a graph per shard and merge each vector's neighbour lists.
3. Search each vector's nearest shards from their medoids, widening the search while it finds vectors in range.
   Verify the candidates in double precision.
4. Estimate recall by comparing a sample, grown until it has enough links, with all rows. If recall is too low,
   retry with a wider search.
5. Compute exact link counts within each connected component.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    xxhash64,
)

from twinshelf.functions.similarity import dot, l2_normalize
from twinshelf.kernels.matrices import extract_vector_matrix
from twinshelf.kernels.sets import label_connected_components
from twinshelf.llm.graph_index import (
    GraphSettings,
    Shard,
    build_graphs,
    deduplicate_vectors,
    is_valid_vector,
    search_graphs,
)
from twinshelf.llm.kernels.arrays import slice_batches
from twinshelf.llm.kernels.proximity_graph import SEARCH_BATCH_SIZE, range_search
from twinshelf.llm.rows import deduplicate_by_key, working_space
from twinshelf.operators.cells import fit_centroid_levels, assign_nearest_cells
from twinshelf.operators.graphs import connected_components_by_min_node
from twinshelf.operators.joins import MAX_BROADCAST_BYTES
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.operators.tiles import compare_in_tiles
from twinshelf.sources.workspace import materialize

_ROWS_PER_BLOCK = 2_000


@dataclass(frozen=True)
class RangeSearchSettings:
    """Settings for building and searching the index.

    Clusters hold up to ``cell_rows`` vectors. Each vector is indexed in its ``overlap`` nearest clusters and queries
    the ``probes`` nearest. The recall audit samples about ``audit_rows`` vectors, then more until it has linked vectors
    from ``audit_components`` components or covers all vectors. Recall below ``min_recall`` doubles probes and beam.
    """

    cell_rows: int = 2_048
    overlap: int = 2
    probes: int = 3
    beam: int = 24
    audit_rows: int = 2_000
    min_recall: float = 0.98
    graph: GraphSettings = GraphSettings(shard_rows=6_000, degree=24, build_beam=32)
    audit_components: int = 200


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    settings: RangeSearchSettings = RangeSearchSettings(),
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine of at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` to others, ``component_id`` (the component's smallest id),
    ``kept`` (whether the two ids are equal) and the run's ``audited_recall`` (null if no distinct vectors are linked).

    A vector has no links if its label is null, if it is null, empty or zero, or if it has a null or non-finite element.
    Vectors of different dimensions are never linked; identical vectors always are. Rows with a null id are dropped,
    and duplicate ids keep only the smallest vector. Other columns are ignored.
    """
    with working_space(embeddings.sparkSession) as persist_result:
        df = embeddings.select(
            col("vec_id").cast("bigint"),
            col("embedding").cast("array<double>"),
            "label",
        )
        df = deduplicate_by_key(df, "vec_id", "embedding")
        cell = xxhash64("label", size("embedding"))
        valid_df = df.filter(is_valid_vector("embedding") & col("label").isNotNull())
        valid_df = valid_df.select(
            "vec_id", cell.alias("cell"), l2_normalize(col("embedding")).alias("vector")
        )
        points, node_map = deduplicate_vectors(materialize(valid_df))
        labelled_points, recall = _find_components(points, min_cosine, settings)
        link_counts = materialize(_count_links(labelled_points, min_cosine))
        component = coalesce("component", "vec_id")
        return persist_result(
            df.join(node_map.join(link_counts, "node"), "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _find_components(
    points: DataFrame, min_cosine: float, settings: RangeSearchSettings
) -> tuple[DataFrame, float | None]:
    """Return the points labelled with their ``component``, and the estimated recall."""
    probes = max(settings.probes, settings.overlap)
    beam_width = settings.beam
    levels = fit_centroid_levels(points, settings.cell_rows)
    assignments = assign_nearest_cells(points, levels, probes)
    graphs = materialize(
        build_graphs(
            assignments.filter(col("rank") <= settings.overlap), settings.graph
        )
    )
    neighbours = sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
        "neighbours"
    )
    merged_graphs = materialize(
        graphs.drop("neighbours").join(graphs.groupBy("node").agg(neighbours), "node")
    )
    while True:
        components = connected_components_by_min_node(
            materialize(
                _find_spanning_edges(merged_graphs, assignments, min_cosine, beam_width)
            )
        )
        labelled_points = points.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        labelled_points = materialize(labelled_points)
        recall = _estimate_recall(labelled_points, min_cosine, settings)
        if recall is None or recall >= min(settings.min_recall, 1):
            return labelled_points, recall
        probes, beam_width = 2 * probes, 2 * beam_width
        assignments = assign_nearest_cells(points, levels, probes)


def _find_spanning_edges(
    graphs: DataFrame, assignments: DataFrame, min_cosine: float, beam_width: int
) -> DataFrame:
    """Return edges (``u``, ``v``) spanning the components of the verified links, at most one per vector per shard."""

    def search_shard(block: pa.Table, shard: Shard) -> pa.Table:
        graph = shard.graph()
        vectors = extract_vector_matrix(block)
        squared_radius = shard.fit_squared_distance(2 - 2 * min_cosine + 1e-5)
        nodes, node_indices = np.unique(
            np.concatenate([shard.nodes, np.asarray(block["node"])]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        for start in range(0, len(vectors), SEARCH_BATCH_SIZE):
            queries = vectors[start : start + SEARCH_BATCH_SIZE]
            in_range = range_search(
                graph, shard.fit(queries), beam_width, squared_radius
            )
            candidates = np.flatnonzero(in_range.any(axis=0))
            rows, columns = np.nonzero(
                in_range[:, candidates]
                & (queries @ shard.vectors[candidates].T >= min_cosine)
            )
            endpoints = (
                roots[node_indices[len(shard.nodes) + start + rows]],
                roots[node_indices[candidates[columns]]],
            )
            roots = label_connected_components(*endpoints, len(nodes))[roots]
        is_non_root = nodes != nodes[roots]
        return pa.table({"u": nodes[is_non_root], "v": nodes[roots][is_non_root]})

    return search_graphs(
        graphs,
        assignments.select("cell", "node", "vector"),
        search_shard,
        "u bigint, v bigint",
    )


def _estimate_recall(
    labelled_points: DataFrame, min_cosine: float, settings: RangeSearchSettings
) -> float | None:
    """Return the mean fraction of a sampled vector's true links within its component, or None if there are no links.

    Uses the lower of the per-vector and per-component averages, so a large component cannot mask missed pairs.
    The sample grows in batches that each fit within the broadcast limit.
    """
    n_points, dimension = labelled_points.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    sample_position = deterministic_uniform("node") * n_points
    max_batch_size = MAX_BROADCAST_BYTES // (8 * (dimension + 4))
    n_sampled = 0
    vector_counts = Counter()
    recall_sums = Counter()
    while n_sampled < n_points and (
        n_sampled < settings.audit_rows
        or len(vector_counts) < settings.audit_components
    ):
        batch_size = max(min(3 * n_sampled or settings.audit_rows, max_batch_size), 1)
        sample = labelled_points.filter(
            (sample_position >= n_sampled) & (sample_position < n_sampled + batch_size)
        )
        for component, n_vectors, recall_sum in _sum_recall_by_component(
            sample, labelled_points, min_cosine
        ):
            vector_counts[component] += n_vectors
            recall_sums[component] += recall_sum
        n_sampled += batch_size
    if not vector_counts:
        return None
    return min(
        recall_sums.total() / vector_counts.total(),
        sum(recall_sums[key] / vector_counts[key] for key in vector_counts)
        / len(vector_counts),
    )


def _sum_recall_by_component(
    sample: DataFrame, labelled_points: DataFrame, min_cosine: float
) -> list[Row]:
    """Return the number of sampled vectors with links and the sum of their recall for each component."""
    broadcast_sample = labelled_points.sparkSession.sparkContext.broadcast(
        sample.toArrow().combine_chunks()
    )

    def count_sample_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampled_cells = np.asarray(broadcast_sample.value["cell"])
        for batch in slice_batches(batches, "vector"):
            cells = np.asarray(batch["cell"])
            for cell in np.intersect1d(cells, sampled_cells):
                targets = batch.filter(cells == cell)
                for queries in broadcast_sample.value.filter(
                    sampled_cells == cell
                ).to_batches(_ROWS_PER_BLOCK):
                    keys = {
                        name: np.asarray(queries[name])
                        for name in ("node", "component")
                    }
                    is_same = {
                        name: np.equal.outer(keys[name], targets[name]) for name in keys
                    }
                    linked = (
                        extract_vector_matrix(queries)
                        @ extract_vector_matrix(targets).T
                        >= min_cosine + 1e-12
                    ) & ~is_same["node"]
                    counts = {
                        "links": linked.sum(axis=1),
                        "found": (linked & is_same["component"]).sum(axis=1),
                    }
                    yield pa.record_batch(keys | counts).filter(counts["links"] > 0)

    counts = labelled_points.mapInArrow(
        count_sample_links, "node bigint, component bigint, links bigint, found bigint"
    )
    recall_by_node = counts.groupBy("node", "component").agg(
        (F.sum("found") / F.sum("links")).alias("share")
    )
    component_totals = (
        recall_by_node.groupBy("component").agg(count("*"), F.sum("share")).collect()
    )
    broadcast_sample.destroy()
    return sorted(component_totals)


def _count_links(labelled_points: DataFrame, min_cosine: float) -> DataFrame:
    """Return each ``node`` with its ``component`` and ``n_links`` to rows in it, including the node's exact duplicates.

    Vectors within half the threshold angle of their component's centroid are all linked to each other, so dense
    clusters are counted without pairwise comparison. Only peripheral vectors are compared with the rest, in tiles.
    """
    multi_node_components = materialize(
        labelled_points.filter("node != component").select("component").distinct()
    )
    clustered_points = labelled_points.join(multi_node_components, "component")
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    means = clustered_points.groupBy("component").agg(mean.alias("centre"))
    centroids = materialize(means.withColumn("centre", l2_normalize(col("centre"))))
    is_near_centroid = coalesce(
        dot("vector", "centre") > sqrt((1 + min_cosine) / 2) + 1e-9, lit(True)
    )
    flagged_points = materialize(
        labelled_points.join(centroids, "component", "left")
        .withColumn("central", is_near_centroid)
        .drop("centre")
    )
    component_stats = flagged_points.groupBy("component").agg(
        expr("sum(if(central, copies, 0)) AS central_rows"),
        expr(f"ceil(count_if(NOT central) / {_ROWS_PER_BLOCK}) AS left_blocks"),
        expr(f"ceil(count(*) / {_ROWS_PER_BLOCK}) AS right_blocks"),
    )
    members = flagged_points.join(materialize(component_stats), "component")

    def count_tile_links(peripheral: pa.Table, targets: pa.Table) -> pa.Table:
        linked = (
            extract_vector_matrix(peripheral) @ extract_vector_matrix(targets).T
            >= min_cosine
        )
        linked |= np.equal.outer(peripheral["node"], targets["node"])
        is_central = np.asarray(targets["central"])
        nodes = [
            np.asarray(peripheral["node"]),
            np.asarray(targets["node"])[is_central],
        ]
        link_counts = [
            linked @ np.asarray(targets["copies"]),
            np.asarray(peripheral["copies"]) @ linked[:, is_central],
        ]
        return pa.table(
            {"node": np.concatenate(nodes), "rows": np.concatenate(link_counts)}
        )

    partial_counts = compare_in_tiles(
        members.filter("NOT central"),
        members.filter("left_blocks > 0"),
        ["component"],
        count_tile_links,
        "node bigint, rows bigint",
    )
    return members.join(
        partial_counts.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
    ).selectExpr(
        "node",
        "component",
        "if(central, central_rows, 0) + coalesce(rows, 0) - 1 AS n_links",
    )
