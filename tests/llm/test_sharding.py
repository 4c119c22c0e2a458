"""Test that shard assignments are balanced, complete and deterministic, with a low edge cut."""

from __future__ import annotations

import random
import zlib

import pandas as pd
import pytest

from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows
from twinshelf.llm import queries
from twinshelf.llm.sharding import assign_balanced_shards
from twinshelf.operators.frames import local_table


def shard(
    spark, sizes, edges, num_shards: int, num_partitions: int = 2, **kwargs
) -> pd.DataFrame:
    docs = (
        documents(spark, sizes, "doc_id bigint, bytes bigint")
        .drop("size")
        .withColumnRenamed("bytes", "size")
    )
    edges_df = local_table(spark, edges, "u bigint, v bigint")
    result = assign_balanced_shards(
        docs.repartition(num_partitions),
        edges_df.repartition(num_partitions),
        num_shards,
        **kwargs,
    )
    return pd.DataFrame(collect_rows(result), columns=result.columns)


def assert_balanced_and_contiguous(
    assignments: pd.DataFrame, num_shards: int, tolerance: float
) -> None:
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(num_shards))
    assert shard_sizes.tolist() == pytest.approx(
        [shard_sizes.mean()] * num_shards, rel=tolerance
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def edge_cut_ratio(assignments: pd.DataFrame, edges) -> float:
    shard_by_doc = dict(zip(assignments.doc_id, assignments.shard))
    return sum(shard_by_doc[u] != shard_by_doc[v] for u, v in edges) / len(edges)


def test_colocates_communities_when_every_document_has_edges(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1_200)
        for _ in range(4)
    ]
    assignments = shard(
        spark,
        [(node, rng.randint(1, 50)) for node in range(1_200)],
        edges,
        4,
        slack=0.03,
    )
    assert_balanced_and_contiguous(assignments, 4, tolerance=0.09)
    assert (
        assignments.groupby("shard")["size"].sum().max()
        <= 1.03 * assignments["size"].sum() / 4
    )
    # Random shard assignment would cut about two thirds of the edges.
    assert edge_cut_ratio(assignments, edges) < 0.1


def test_splits_only_components_larger_than_a_shard(spark):
    star_edges = [(node, 0) for node in range(1, 400)]
    pair_edges = [(node, node + 1) for node in range(400, 600, 2)]
    assignments = shard(
        spark,
        [(node, 10 + node % 7) for node in range(1_200)],
        [*star_edges, *pair_edges],
        8,
    )
    assert_balanced_and_contiguous(assignments, 8, tolerance=0.02)
    assert (
        edge_cut_ratio(assignments, pair_edges) == 0
        and edge_cut_ratio(assignments, star_edges) < 0.7
    )


def test_edge_case_input_is_sharded_independently_of_partitioning(spark):
    sizes = [(1, None), (2, -4), (3, 5), (3, 9), (None, 3), (-(2**63), 2), (7, 1)]
    edges = [(1, 2), (1, 2), (2, 2), (7, 99), (None, 3)]
    first, second = (
        shard(spark, sizes, edges, 2, num_partitions, max_passes=2)
        for num_partitions in (1, 3)
    )
    assert dict(zip(first.doc_id, first["size"])) == {
        1: 1,
        2: 1,
        3: 5,
        -(2**63): 2,
        7: 1,
    }
    assert_same_rows(first.to_dict("records"), second.to_dict("records"))


def test_handles_empty_input(spark):
    assert shard(spark, [], [], 8).empty


def test_document_shards_query_colocates_duplicate_texts(spark, tiny, tiny_texts):
    assignments = pd.DataFrame(
        collect_rows(queries.document_shards(spark, tiny))
    ).sort_values("doc_id")
    utf8_texts = [text.encode() for text in tiny_texts.values()]
    assert list(zip(assignments["size"], assignments.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in utf8_texts
    ]
    assert set(assignments.law) == {"bytes"} and assignments.grown_shard.isna().all()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert_balanced_and_contiguous(assignments, 8, tolerance=0.05)
