"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, min_by, when

from twinshelf.kernels.sets import label_connected_components
from twinshelf.operators.sampling import random_sort_key
from twinshelf.sources.workspace import materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Label each ``node`` of a materialized edge list (``u``, ``v``) with a representative node as its ``component``.

    Each round contracts every node into the lowest-hashing node among itself and its neighbours. This shrinks any
    graph, including chains and stars, by a constant factor on average, so recursion depth is logarithmic in its size.
    Once at most ``edges_per_task`` edges remain, they are processed in a single task.
    """
    min_hash_endpoint = when(
        random_sort_key(["u"], depth) < random_sort_key(["v"], depth), col("u")
    ).otherwise(col("v"))
    leaders = materialize(
        edges.select(
            explode(array("u", "v")).alias("node"), min_hash_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(min_by("choice", random_sort_key(["choice"], depth)).alias("leader"))
    )
    contracted_edges, edge_count = materialize_with_count(
        edges.join(leaders.toDF("u", "u_leader"), "u")
        .join(leaders.toDF("v", "v_leader"), "v")
        .filter("u_leader != v_leader")
        .selectExpr(
            "least(u_leader, v_leader) AS u", "greatest(u_leader, v_leader) AS v"
        )
        .distinct()
    )
    if not edge_count:
        return leaders.toDF("node", "component")
    if edge_count <= edges_per_task:
        leader_components = _label_components_in_one_task(contracted_edges)
    else:
        leader_components = connected_components(
            contracted_edges, edges_per_task, depth + 1
        )
    labelled = leaders.join(
        leader_components.toDF("leader", "component"), "leader", "left"
    )
    return materialize(
        labelled.selectExpr("node", "coalesce(component, leader) AS component")
    )


def connected_components_by_min_node(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run :func:`connected_components` and label each ``component`` with its minimum node ID."""
    components = connected_components(edges, edges_per_task)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components.join(min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _label_components_in_one_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("u", "v") for batch in edge_batches]
            ).dictionary_encode()
            roots = label_connected_components(
                *np.asarray(endpoints.indices).reshape(2, -1), len(endpoints.dictionary)
            )
            yield pa.record_batch(
                {
                    "node": endpoints.dictionary,
                    "component": endpoints.dictionary.take(roots),
                }
            )

    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "component").schema
    )
