"""Exact Jaccard similarity self-join of documents over word shingles, using PartEnum signatures.

Similar sets have a small symmetric difference. PartEnum (Arasu, Ganti and Kaushik, 2006) partitions the shingle
domain into groups of parts and hashes a set's content in every large subset of a group's parts. There are enough
groups that two similar sets in the same size band must match on at least one of these signatures.

1. Filter out sets with too many unique shingles to match any other set. Deduplicate identical sets into one node.
2. Apply a prefix filter: keep just enough of each set's rarest signatures that any similar set must share one.
3. Form a candidate group from the sets that share a signature, and verify each member against the group's leader.
4. If a group is still disconnected, verify members outside its largest component against all members, in tiles.

A large cluster of near-duplicates thus costs one comparison per member, without missing any edge that could merge
two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from twinshelf.kernels.sets import label_connected_components
from twinshelf.llm.batches import derive, build_id_prefilter
from twinshelf.llm.kernels import shingles
from twinshelf.llm.kernels.arrays import (
    as_lists,
    lengths_to_bounds,
    from_lists,
    row_sums,
    slice_batches,
)
from twinshelf.llm.kernels.hashing import mix64
from twinshelf.llm.rows import deduplicate_by_key, working_space
from twinshelf.operators.graphs import connected_components_by_min_node
from twinshelf.operators.tiles import compare_in_tiles
from twinshelf.sources.workspace import materialize, materialize_with_count

# Approximate capacity of a tile block: limited by shingle count, or by set count when the sets are small.
BLOCK_SHINGLES, BLOCK_SETS = 400_000, 1_000

# Use more groups than correctness requires, so that a set can skip its most frequent signatures.
_SURPLUS = 1.5
# The prefilter samples this multiple of (1 - threshold) of the shingle hash space.
_FIRST_COUNT = 1.3


@dataclass(frozen=True)
class PartEnum:
    """Similarity threshold and signature scheme: each signature omits ``spared`` of a group's ``parts`` parts."""

    threshold: Fraction = Fraction(4, 5)
    parts: int = 3
    spared: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.spared < self.parts:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a signature must cover a part"
            )

    def reached(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets with this overlap and size sum meet the threshold, using exact integer arithmetic."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size_sum - overlap
        )

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 33:
            upper_bounds.append(
                max(
                    int((upper_bounds[-1] + 1) / self.threshold),
                    ceil(1.1 * upper_bounds[-1]),
                )
            )
        return np.array(upper_bounds)

    def differences(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets with this size sum."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return size_sum * ratio.numerator // ratio.denominator


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    scheme: PartEnum = PartEnum(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its cluster.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams of
    ``words`` words, or its whole word sequence if that is shorter; shingles are compared by 64-bit hash. Clusters are
    the connected components of document pairs whose Jaccard similarity is at least the scheme's threshold.

    A null, empty or blank text has no shingles and matches nothing. Rows with a null id are dropped, and duplicate
    ids keep only the row with the smallest text. Other columns are ignored.
    """
    with working_space(docs.sparkSession) as persist:
        membership, sets, candidate_groups = _generate_candidates(docs, words, scheme)
        components = _find_components(sets, candidate_groups, scheme, block_sets)
        labelled = membership.join(components, "node", "left")
        return persist(
            labelled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, node) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    scheme: PartEnum = PartEnum(),
    block_sets: int = BLOCK_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from ``doc_id`` to ``node``.

    Similarity is defined as in :func:`cluster_near_duplicates`. A node is the minimum id of the documents with the
    same set. Each pair has nodes ``u`` < ``v`` and their ``jaccard`` similarity. The number of pairs is quadratic in
    the size of a near-duplicate cluster, so prefer clustering when clusters are large.
    """

    def verify_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_rows, right_rows, jaccard = _find_similar_pairs_in_tile(
            left, right, scheme
        )
        return pa.table(
            {
                "u": left["node"].take(left_rows),
                "v": right["node"].take(right_rows),
                "jaccard": jaccard,
            }
        )

    with working_space(docs.sparkSession) as persist:
        membership, sets, candidate_groups = _generate_candidates(docs, words, scheme)
        members = candidate_groups.join(sets, "node")
        n_blocks = F.ceil(F.sum(_block_weight(block_sets)))
        block_counts = members.groupBy("leader").agg(
            n_blocks.alias("left_blocks"), n_blocks.alias("right_blocks")
        )
        tile_input = members.join(materialize(block_counts), "leader")
        edges = compare_in_tiles(
            tile_input,
            tile_input,
            ["leader"],
            verify_tile,
            "u bigint, v bigint, jaccard double",
        )
        return persist(edges.filter("u < v").distinct()), persist(
            membership.select("doc_id", "node")
        )


def _generate_candidates(
    docs: DataFrame, words: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-node mapping, the shingle sets of the candidate nodes, and their candidate groups."""
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    ).toDF("node", "text")
    membership, candidates = _prefilter_documents(texts, words, scheme)
    sets = _build_candidate_shingle_sets(texts, candidates, words, scheme)
    return membership, sets, materialize(_build_candidate_groups(sets, scheme))


def _prefilter_documents(
    texts: DataFrame, words: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``size`` and ``node`` (the minimum id with an identical set), and the candidate nodes.

    Counting shingles in a fixed range of the hash space across all documents is enough to rule out most sets.
    """
    hash_cutoff = np.uint64(
        min(int(_FIRST_COUNT * (1 - scheme.threshold) * 2**64), 2**64 - 1)
    )

    def compute_sketches(batch: pa.Array) -> list:
        hashes, bounds = shingles.shingle_sets(batch, words)
        is_sampled = hashes.view(np.uint64) <= hash_cutoff
        digests = [
            row_sums(values, bounds)
            for values in (hashes, mix64(hashes).view(np.int64))
        ]
        return [
            np.diff(bounds),
            *digests,
            as_lists(hashes[is_sampled], lengths_to_bounds(is_sampled)[bounds]),
        ]

    with working_space(texts.sparkSession) as persist:
        schema = "size bigint, digest_1 bigint, digest_2 bigint, shingles array<bigint>"
        sketches = materialize(
            derive(texts, col("text"), compute_sketches, schema, ["node"])
        )
        dedup_keys = ["size", "digest_1", "digest_2"]
        min_ids = materialize(
            sketches.groupBy(*dedup_keys).agg(F.min("node").alias("first"))
        )
        membership = persist(
            sketches.join(min_ids, dedup_keys).selectExpr(
                "node AS doc_id", "size", "if(size > 0, first, node) AS node"
            )
        )
        nodes = min_ids.filter("size > 0").selectExpr("first AS node")
        return membership, persist(
            nodes.join(_filter_candidate_nodes(sketches, scheme), "node", "left_semi")
        )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, words: int, scheme: PartEnum
) -> DataFrame:
    """Return ``shingles``, ``size`` and ``shared`` for the candidates that still pass the filter on their full sets."""
    may_be_candidate = build_id_prefilter(candidates)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(
            (batch.filter(may_be_candidate(batch["hash"])) for batch in batches), "text"
        ):
            hashes, bounds = shingles.shingle_sets(chunk["text"], words)
            columns = {
                "node": chunk["node"],
                "size": np.diff(bounds),
                "shingles": as_lists(hashes, bounds),
            }
            yield pa.record_batch(columns)

    with working_space(texts.sparkSession) as persist:
        hashed = texts.withColumn("hash", xxhash64("node"))
        sets = hashed.mapInArrow(
            shingle_batches, "node bigint, size bigint, shingles array<bigint>"
        )
        sets = materialize(sets.join(candidates, "node", "left_semi"))
        return persist(
            sets.join(_filter_candidate_nodes(sets, scheme).drop("size"), "node")
        )


def _filter_candidate_nodes(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the nodes that could match another, with ``shared``: their size minus the shingles unique to them."""
    by_shingle = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    unique_counts = sets.select("node", "size").join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    shared_counts = unique_counts.selectExpr(
        "node", "size", "size - coalesce(count, 0) AS shared"
    )
    return shared_counts.filter(
        scheme.reached(col("shared"), col("size") + col("shared"))
    )


def _generate_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each set's signatures for its size band and the next, with the maximum ``differences`` for a match."""
    band_limits = scheme.band_tops()
    n_groups = np.ceil(
        _SURPLUS * (scheme.differences(2 * band_limits) + 1) / (scheme.spared + 1)
    ).astype(np.int64)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, "shingles"):
            hashes, bounds = from_lists(chunk["shingles"])
            sizes = np.diff(bounds)
            max_match_sizes = (
                sizes * scheme.threshold.denominator // scheme.threshold.numerator
            )
            for band_offset in (0, 1):
                bands = np.searchsorted(band_limits, sizes) + band_offset
                rows, groups, signatures = shingles.compute_signatures(
                    hashes, bounds, bands, n_groups[bands], scheme.parts, scheme.spared
                )
                max_differences = scheme.differences(
                    sizes + np.minimum(max_match_sizes, band_limits[bands])
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"].take(rows),
                        "band": bands[rows],
                        "differences": max_differences[rows],
                        "group": groups,
                        "signature": signatures,
                    }
                )

    schema = (
        "node bigint, band bigint, differences bigint, group bigint, signature bigint"
    )
    return sets.select("node", "shingles").mapInArrow(compute_batch_signatures, schema)


def _select_rarest_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Prefix-filter each set's signatures, rarest first, and return those that also occur in another set.

    The prefix is long enough that no similar set can mismatch all of it: mismatching any signature of a group takes
    one differing shingle, and mismatching all of them takes ``spared + 1``. All sets use the same signature order, so
    both prefixes of a similar pair include the rarest signature that the pair shares.
    """
    signatures = materialize(_generate_signatures(sets, scheme))
    shared_signatures = materialize(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    rarest_first = [col("count").asc_nulls_first(), "signature"]
    rank_in_group = row_number().over(
        Window.partitionBy("node", "band", "group").orderBy(*rarest_first)
    )
    signatures_per_group = comb(scheme.parts, scheme.spared)
    prior_rows = (
        Window.partitionBy("node", "band")
        .orderBy(*rarest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        signatures.join(shared_signatures, "signature", "left")
        .repartition("node")
        .withColumn("place", rank_in_group)
        .withColumn(
            "cost",
            expr(
                f"int(place = 1) + {scheme.spared} * int(place = {signatures_per_group})"
            ),
        )
        .withColumn("spent", coalesce(F.sum("cost").over(prior_rows), lit(0)))
        .filter("spent <= differences AND count IS NOT NULL")
        .select("signature", "node")
    )


def _build_candidate_groups(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return distinct (``leader``, ``node``) rows such that any two sets sharing a prefix signature share a leader.

    A signature's leader is the set with the lowest fraction of unique shingles, as it is most likely to match the rest.
    """
    unique_fractions = sets.selectExpr("node", "1 - shared / size AS own_share")
    postings = materialize(
        _select_rarest_signatures(sets, scheme).join(unique_fractions, "node")
    )
    leader = F.min(struct("own_share", "node")).node.alias("leader")
    leaders = (
        postings.groupBy("signature")
        .agg(leader, count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        postings.join(materialize(leaders), "signature")
        .select("leader", "node")
        .distinct()
    )


def _find_components(
    sets: DataFrame, groups: DataFrame, scheme: PartEnum, block_sets: int
) -> DataFrame:
    """Return each matched ``node`` with its connected ``component``, labelled by the component's minimum node."""
    leaders = sets.selectExpr(
        "node AS leader",
        "size AS leader_size",
        "shared AS leader_shared",
        "shingles AS led",
    )
    size_sum = col("size") + col("leader_size")
    pairs = (
        groups.filter("node != leader")
        .join(sets.drop("shingles"), "node")
        .join(leaders.drop("led"), "leader")
    )
    candidates = pairs.filter(
        scheme.reached(least("shared", "leader_shared"), size_sum)
    ).select("node", "leader")
    pairs_with_shingles = (
        materialize(candidates).join(sets, "node").join(leaders, "leader")
    )
    is_similar = scheme.reached(
        size(array_intersect("shingles", "led")).cast("bigint"), size_sum
    )
    edges = materialize(
        pairs_with_shingles.filter(is_similar).selectExpr("node AS u", "leader AS v")
    )
    components = materialize(connected_components_by_min_node(edges))

    members = groups.join(sets.drop("shingles"), "node").join(
        components, "node", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    remaining_edges, n_remaining = materialize_with_count(
        _find_remaining_edges(members, sets, scheme, block_sets)
    )
    return (
        connected_components_by_min_node(edges.union(remaining_edges))
        if n_remaining
        else components
    )


def _find_remaining_edges(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, block_sets: int
) -> DataFrame:
    """Return edges (``u``, ``v``) that merge components, by verifying sets outside each group's largest component."""
    components = members.groupBy("leader", "component").agg(
        count("*").alias("sets"), F.min("size").alias("size")
    )
    largest_component = F.max(struct("sets", "component")).component.alias("inside")
    groups = materialize(
        components.groupBy("leader").agg(
            largest_component, F.min("size").alias("smallest")
        )
    )
    eligible = members.join(groups, "leader").filter(
        scheme.reached(col("shared"), col("size") + col("smallest"))
    )
    eligible = materialize(
        eligible.selectExpr(
            "leader", "node", "component", "size", "component != inside AS outside"
        )
    )

    weight = _block_weight(block_sets)
    group_stats = eligible.groupBy("leader").agg(
        F.ceil(F.sum(when(col("outside"), weight))).alias("left_blocks"),
        F.ceil(F.sum(weight)).alias("right_blocks"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    unresolved_members = eligible.join(
        materialize(group_stats.filter("divided").drop("divided")), "leader"
    )
    tile_input = unresolved_members.join(sets.select("node", "shingles"), "node")

    def verify_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        left_rows, right_rows, _ = _find_similar_pairs_in_tile(left, right, scheme)
        labels, inverse = np.unique(
            np.concatenate([left["component"], right["component"]]), return_inverse=True
        )
        roots = labels[
            label_connected_components(
                inverse[left_rows], inverse[left.num_rows + right_rows], len(labels)
            )
        ]
        return pa.table({"u": labels[labels != roots], "v": roots[labels != roots]})

    return compare_in_tiles(
        tile_input.filter("outside"),
        tile_input,
        ["leader"],
        verify_tile,
        "u bigint, v bigint",
    ).distinct()


def _block_weight(block_sets: int) -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return col("size") / BLOCK_SHINGLES + 1 / block_sets


def _find_similar_pairs_in_tile(
    left: pa.Table, right: pa.Table, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices of a tile's similar pairs, and their exact Jaccard similarities."""
    tile = pa.concat_tables(
        [side.select(["node", "shingles"]) for side in (left, right)]
    )
    n_left = left.num_rows
    hashes, bounds = from_lists(tile["shingles"])
    overlap = shingles.count_shared_shingles(
        hashes, bounds, n_left, np.asarray(tile["node"])
    )
    size_sum = np.add.outer(np.diff(bounds)[:n_left], np.diff(bounds)[n_left:])
    is_similar = scheme.reached(overlap, size_sum)
    return (
        *np.nonzero(is_similar),
        overlap[is_similar] / (size_sum - overlap)[is_similar],
    )
