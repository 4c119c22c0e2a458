"""Entity resolution: turn pairwise matches into record clusters, merged products and one-to-one links."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from twinshelf.datasets import SIDES, Catalog
from twinshelf.linking.records import one_side
from twinshelf.operators.frames import union_with_source, union_all
from twinshelf.operators.graphs import EDGES_PER_TASK, connected_components
from twinshelf.operators.ordering import add_running_totals
from twinshelf.sources.workspace import materialize, materialize_with_count

_NODES = ("'a' || a_id AS u", "'b' || b_id AS v")
# An iteration that leaves more than this fraction of the candidates unresolved has stalled on long chains.
_STALLED_SHARE = 0.8


def match_clusters(
    matches: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked record (``side``, ``id``) with its cluster's smallest ``a_id`` and record count per side."""
    links = materialize(matches.select("a_id", "b_id").dropna().distinct())
    components = connected_components(links.selectExpr(*_NODES), edges_per_task)
    id_type = matches.schema["a_id"].dataType.simpleString()
    records = components.selectExpr(
        "left(node, 1) AS side",
        f"CAST(substr(node, 2) AS {id_type}) AS id",
        "component",
    )
    clusters = records.groupBy("component").agg(
        expr("min(id) FILTER (WHERE side = 'a') AS cluster_id"),
        expr("count_if(side = 'a') AS records_a"),
        expr("count_if(side = 'b') AS records_b"),
    )
    return records.join(materialize(clusters), "component").drop("component")


def merge_products(
    catalogs: Sequence[Catalog], links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge two cleaned catalogs into a product table and a mapping of records to ``product_side`` and ``product_id``.

    A product is a connected component of records under ``links`` (``a_id``, ``b_id``); links to unknown records are
    ignored. With its records ordered by side and id, a product takes the first record's key and the first non-empty
    value of each text field. It also includes the record count and minimum price for each side.
    """
    records = materialize(
        union_with_source({catalog.side: catalog.rows for catalog in catalogs}, "side")
    )
    for side in SIDES:
        links = links.join(one_side(records, side, "id"), f"{side}_id", "left_semi")
    components = connected_components(materialize(links.selectExpr(*_NODES).distinct()))
    members = records.withColumn("node", concat_ws("", "side", "id")).join(
        components, "node", "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))

    sort_key = struct("side", "id")
    text_fields = dict.fromkeys(
        name for catalog in catalogs for name in catalog.text_fields
    )
    products = materialize(
        members.groupBy("component").agg(
            *[F.min(sort_key)[name].alias(name) for name in ("side", "id")],
            *[
                min_by(name, when(col(name) != "", sort_key)).alias(name)
                for name in text_fields
            ],
            *[expr(f"count_if(side = '{side}') AS records_{side}") for side in SIDES],
            *[
                expr(f"min(price) FILTER (WHERE side = '{side}') AS min_price_{side}")
                for side in SIDES
            ],
        )
    )
    product_ids = products.selectExpr(
        "component", "side AS product_side", "id AS product_id"
    )
    record_map = members.select("side", "id", "component").join(
        product_ids, "component"
    )
    return products.drop("component"), record_map.drop("component")


def one_to_one_links(
    candidates: DataFrame,
    score: str,
    min_score: float,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return the greedy one-to-one matching of candidates ordered by descending score, then ascending ids.

    Duplicate pairs keep their highest score, and pairs below ``min_score`` are dropped.

    Mutual best pairs always belong to the greedy matching, so each iteration accepts them all and drops conflicting
    candidates. On a chain this resolves only one link per iteration, so when progress stalls, connected components
    are also processed in parallel with a sequential greedy pass over each, ``edges_per_task`` candidates at a time.
    Components are recomputed only after the number of candidates has halved.
    """
    best_scores = (
        candidates.groupBy("a_id", "b_id").agg(F.max(score).alias("score")).dropna()
    )
    pending_pairs, pending_count = materialize_with_count(
        best_scores.filter(col("score") >= min_score)
    )
    match_dfs = [pending_pairs.limit(0)]
    stalled = False
    count_at_last_grouping = math.inf
    while pending_count:
        if len(match_dfs) > 1 and pending_count <= edges_per_task:
            match_dfs.append(
                materialize(_walk(pending_pairs.withColumn("component", lit(""))))
            )
            break
        matches = _find_mutual_best_pairs(pending_pairs)
        if stalled:
            if pending_count < count_at_last_grouping / 2:
                pending_pairs = materialize(
                    _with_components(pending_pairs, edges_per_task)
                )
                count_at_last_grouping = pending_count
            matches = matches.union(
                _walk(_top_n_per_component(pending_pairs, edges_per_task))
            ).distinct()
        match_dfs.append(matches := materialize(matches))
        previous_count = pending_count
        unmatched_pairs = pending_pairs.join(matches, "a_id", "left_anti").join(
            matches, "b_id", "left_anti"
        )
        pending_pairs, pending_count = materialize_with_count(unmatched_pairs)
        stalled = pending_count > _STALLED_SHARE * previous_count
    return union_all(match_dfs).withColumnRenamed("score", score)


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_pair = expr("min(struct(-score AS rank, a_id, b_id, score)) AS best")
    best_per_record = (
        pairs.groupBy("a_id")
        .agg(best_pair)
        .select("best")
        .union(pairs.groupBy("b_id").agg(best_pair).select("best"))
    )
    return (
        best_per_record.groupBy("best.a_id", "best.b_id", "best.score")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def _with_components(pairs: DataFrame, edges_per_task: int) -> DataFrame:
    edges = pairs.selectExpr("a_id", "b_id", "score", *_NODES)
    components = connected_components(edges.select("u", "v"), edges_per_task).toDF(
        "u", "component"
    )
    return edges.join(components, "u").drop("u", "v")


def _top_n_per_component(grouped: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` candidates per component, using range partitions so no task sorts a whole component."""
    ranked = add_running_totals(
        grouped.withColumn("place", lit(1)),
        ["component"],
        _candidate_sort_order(),
        ["place"],
    )
    return ranked.filter(col("running_place") <= n)


def _candidate_sort_order() -> list[Column | str]:
    return [desc("score"), "a_id", "b_id"]


def _walk(grouped: DataFrame) -> DataFrame:
    """Scan each component's candidates in order, greedily accepting pairs whose records are both unmatched."""
    partitioned = grouped.select("component", "a_id", "b_id", "score").repartition(
        "component"
    )

    def match_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component = None
        matched_a_ids = set()
        matched_b_ids = set()
        for batch in batches:
            match_mask = []
            for component, a_id, b_id in zip(
                *(column.to_pylist() for column in batch.columns[:3])
            ):
                if component != current_component:
                    current_component = component
                    matched_a_ids = set()
                    matched_b_ids = set()
                match_mask.append(
                    a_id not in matched_a_ids and b_id not in matched_b_ids
                )
                if match_mask[-1]:
                    matched_a_ids.add(a_id)
                    matched_b_ids.add(b_id)
            yield batch.filter(pa.array(match_mask, pa.bool_()))

    sorted_pairs = partitioned.sortWithinPartitions(
        "component", *_candidate_sort_order()
    )
    return sorted_pairs.mapInArrow(match_greedily, partitioned.schema).drop("component")
