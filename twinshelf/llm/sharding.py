"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start in random shards of equal size. Each pass proposes moving
every document to the most common shard among its neighbours, and approves as many moves as shard capacity allows.
Unlinked documents have no locality constraint and are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from twinshelf.llm.rows import deduplicate_by_key, with_shuffled_offsets, working_space
from twinshelf.operators.frames import local_table
from twinshelf.operators.sampling import SEED, random_sort_key
from twinshelf.sources.workspace import materialize

MAX_SHARDS = 512

# Moves are approved in hash buckets (the ``lot`` column). There are at most max(_MOVE_BUCKETS, shards**2) buckets.
_MOVE_BUCKETS = 16_384


def link_exact_duplicates(docs: DataFrame, column: str) -> DataFrame:
    """Return an edge (``u``, ``v``) from each duplicate to the lowest id with the same non-null ``column`` value."""
    groups = (
        docs.groupBy(column)
        .agg(F.min("doc_id").alias("v"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    canonical_ids = materialize(groups.select(column, "v"))
    return (
        docs.select(col("doc_id").alias("u"), column)
        .join(canonical_ids, column)
        .filter("u != v")
        .select("u", "v")
    )


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    max_passes: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Assign documents to balanced shards and return ``doc_id``, ``size``, ``shard`` and ``slot``.

    ``slot`` is the document's position in a random ordering of its shard. Both ``shard`` and ``slot`` are zero-based.

    ``docs`` has columns ``doc_id`` and ``size``; ``links`` has the document ids ``u`` and ``v``. No move pushes a
    shard above ``1 + slack`` times the mean shard size, so a group larger than a shard is split. The result is
    deterministic for the same rows and seed.

    Sizes that are null or below 1 are treated as 1. Rows with a null id are dropped, and duplicate ids keep the
    smallest size. Self-links and links to unknown or null ids are ignored; duplicate links add weight. Ties between
    shards favour the current shard and are otherwise broken by hash. Other columns are ignored.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    with working_space(docs.sparkSession) as persist_result:
        sizes = docs.select(
            "doc_id", greatest(col("size").cast("bigint"), lit(1)).alias("size")
        )
        both_directions = inline(
            array(struct("u", "v"), struct(col("v").alias("u"), col("u").alias("v")))
        )
        edges = materialize(
            links.filter("u != v").select(both_directions).toDF("doc_id", "neighbour")
        )
        linked_ids = edges.select("doc_id", lit(True).alias("linked")).distinct()
        nodes = materialize(
            deduplicate_by_key(sizes, "doc_id", "size").join(
                linked_ids, "doc_id", "left"
            )
        )
        total_size, mean_size = (
            value or 0 for value in nodes.agg(F.sum("size"), avg("size")).first()
        )

        assignments, loads = _fill_least_loaded_shards(
            nodes.filter("linked"), [0] * shards, seed
        )
        assignments, loads = _propagate_shard_labels(
            assignments,
            edges,
            loads,
            (1 + slack) * total_size / shards,
            max_passes,
            seed,
        )
        # Assign small documents last so they can correct the imbalance left by large ones.
        for size_filter in (col("size") > mean_size, col("size") <= mean_size):
            new_assignments, loads = _fill_least_loaded_shards(
                nodes.filter(col("linked").isNull() & size_filter), loads, seed
            )
            assignments = assignments.union(new_assignments)
        return persist_result(
            with_shuffled_offsets(
                assignments, "shard", "doc_id", lit(1), seed + 1
            ).withColumnRenamed("offset", "slot")
        )


def _fill_least_loaded_shards(
    nodes: DataFrame, loads: Sequence[int], seed: int
) -> tuple[DataFrame, list[int]]:
    """Assign documents in random order to equalize the least-loaded shards. Return the assignments and new loads."""
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = lit(list(accumulate(max(target_load - load, 0.0) for load in loads)))
    ranked = with_shuffled_offsets(
        nodes.fillna(False, ["linked"]), "linked", "doc_id", col("size"), seed
    )
    shard = size(
        F.filter(
            boundaries, lambda boundary: boundary <= col("offset") + col("size") / 2
        )
    )
    assignments = materialize(
        ranked.select(
            "doc_id", "size", least(shard, lit(len(loads) - 1)).alias("shard")
        )
    )
    added_loads = dict(assignments.groupBy("shard").sum("size").take(len(loads)))
    return assignments, [
        load + added_loads.get(shard, 0) for shard, load in enumerate(loads)
    ]


def _propagate_shard_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_passes: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Move documents to their neighbours' shards until no move is proposed or feasible, for up to ``max_passes``."""
    bucket_keys = ["shard", "target", "lot"]
    shards = len(loads)
    buckets_per_pair = max(1, _MOVE_BUCKETS // shards**2)
    idle_passes = 0
    for pass_index in range(max_passes):
        bucket_id = pmod(
            random_sort_key(["doc_id"], seed + pass_index), buckets_per_pair
        )
        proposals = materialize(
            _propose_moves(assignments, edges).withColumn("lot", bucket_id)
        )
        totals = (
            proposals.filter("target != shard")
            .groupBy(*bucket_keys)
            .sum("size", "gain")
            .toDF(*bucket_keys, "size", "gain")
        )
        buckets = totals.take(buckets_per_pair * shards**2)
        eligible_buckets = [
            row
            for row in buckets
            if _is_clockwise(row.shard, row.target, shards) == (pass_index % 2 == 0)
        ]
        approved, loads = _approve_moves(eligible_buckets, loads, capacity)
        idle_passes = 0 if approved else idle_passes + 1
        if not buckets or idle_passes == 2:
            break
        moves = [(row.shard, row.target, row.lot, row.target) for row in approved]
        moves = broadcast(
            local_table(
                assignments.sparkSession,
                moves,
                "shard int, target int, lot bigint, moved int",
            )
        )
        assignments = proposals.join(moves, bucket_keys, "left").selectExpr(
            "doc_id", "size", "coalesce(moved, shard) AS shard"
        )
    return assignments, loads


def _is_clockwise(shard: int, target: int, shards: int) -> bool:
    """Return whether a move's shortest path on the shard ring is clockwise. If so, the reverse move's is not.

    Passes alternate between the two directions. This prevents neighbours from swapping shards, while cyclic moves
    around the ring can still free capacity for each other.
    """
    return ((target - shard) % shards, shard) < ((shard - target) % shards, target)


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``target``, the most common shard among a document's neighbours, and ``gain``, the reduction in cut edges."""
    neighbour_shards = edges.join(
        assignments.selectExpr("doc_id AS neighbour", "shard AS target"), "neighbour"
    )
    neighbour_counts = (
        neighbour_shards.groupBy("doc_id", "target")
        .count()
        .join(assignments, "doc_id", "right")
    )
    is_current_shard = col("target") == col("shard")
    return neighbour_counts.groupBy("doc_id", "size", "shard").agg(
        max_by(
            "target", struct("count", is_current_shard, xxhash64("doc_id", "target"))
        ).alias("target"),
        (
            F.max("count") - F.sum(when(is_current_shard, col("count")).otherwise(0))
        ).alias("gain"),
    )


def _approve_moves(
    buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Approve all move buckets, then roll back moves into overloaded shards, lowest gain per byte first."""
    new_loads = list(loads)
    incoming = defaultdict(list)
    for bucket in sorted(
        buckets,
        key=lambda bucket: (-bucket.gain / bucket.size, bucket.shard, bucket.lot),
    ):
        incoming[bucket.target].append(bucket)
        new_loads[bucket.shard] -= bucket.size
        new_loads[bucket.target] += bucket.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            bucket = incoming[shard].pop()
            new_loads[shard] -= bucket.size
            new_loads[bucket.shard] += bucket.size
            pending_shards.append(bucket.shard)
    return [bucket for approved in incoming.values() for bucket in approved], new_loads
