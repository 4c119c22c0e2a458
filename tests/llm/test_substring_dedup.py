"""Test suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tests.llm.corpus import deduplicate_by_id, documents, prose, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows, query_duckdb
from twinshelf.llm import queries, queries_sql, substring_dedup
from twinshelf.llm.kernels.suffixes import permuted_common_prefixes, suffix_array
from twinshelf.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(texts: dict, min_bytes: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\x01" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\x01+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "spans": spans,
                "kept": deduplicated,
            }
        )
    return results


def assert_valid_suffix_and_lcp_arrays(data: bytes) -> None:
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, [len(data), *suffixes])
    ]
    assert (
        permuted_common_prefixes(np.frombuffer(data, np.uint8), suffixes)[
            suffixes
        ].tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes))
def test_suffix_array_on_short_inputs(data):
    assert_valid_suffix_and_lcp_arrays(data)


@pytest.mark.parametrize(
    "text",
    [prose(random.Random(1), 2_000), "ab" * 700 + "a" * 700],
    ids=["prose", "periodic"],
)
def test_suffix_array_with_blockwise_induced_sorting(text):
    assert_valid_suffix_and_lcp_arrays(text.encode())


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(100, 20_000), (12, 4_000)])
def test_substring_dedup_matches_reference(
    spark, like_a_cluster, min_bytes, shard_bytes
):
    rng = random.Random(2)
    passage = prose(rng, 120)
    common_line = prose(rng, 12)
    texts = [passage * 3, *[passage] * 40, "a" * 3_000, prose(rng, 25_000) + passage]
    for size in range(90, 400):
        start = rng.randrange(200)
        texts.append(
            f"{prose(rng, rng.randrange(20))}{passage[start : start + size]}{common_line}{prose(rng, 15)}"
        )
    rows = with_edge_case_rows(texts)
    result_df = remove_repeated_passages(
        documents(spark, rows), min_bytes, shard_bytes=shard_bytes
    )
    assert_same_rows(
        collect_rows(result_df),
        reference_substring_dedup(deduplicate_by_id(rows), min_bytes),
    )


def test_common_line_is_sharded_without_skew_or_excessive_splitting(spark):
    rng = random.Random(3)
    common_line = prose(rng, 14)
    rows = [
        (n, f"{prose(rng, 12)} {common_line} {prose(rng, 12)}".encode(), 0)
        for n in range(2_000)
    ]
    segments_df = spark.createDataFrame(
        rows, "doc_id bigint, piece binary, start int"
    ).coalesce(2)
    pieces_df = substring_dedup._build_shardable_pieces(
        segments_df, 100, 33, shard_bytes=20_000
    )
    anchors_df = pieces_df.groupBy("anchor").agg(
        F.sum(length("piece")).alias("bytes"), count("*").alias("pieces")
    )
    max_anchor_bytes, total_pieces = anchors_df.agg(
        F.max("bytes"), F.sum("pieces")
    ).first()
    assert max_anchor_bytes <= 10_000 and total_pieces < 12 * len(rows)


def test_preserves_character_boundaries_and_passthrough_columns(spark):
    # In UTF-8, "é" and "ɩ" share their last byte, and "ü" and "ö" share their first byte.
    docs = documents(
        spark, [(1, "xé" + "0123456789" + "üx"), (2, "yɩ" + "0123456789" + "öy")]
    )
    actual = (
        remove_repeated_passages(docs, 10, whole_characters=True, keep=docs.columns)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in actual] == ["xé0123456789üx", "yy"]
    assert actual[1]["odd.name"] == {"odd.name": 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference_and_duckdb(spark, tiny, tiny_texts):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in reference_substring_dedup(tiny_texts, 100)
    ]
    actual = collect_rows(queries.repeated_passages(spark, tiny))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, query_duckdb(tiny, queries_sql.REPEATED_PASSAGES_SQL))
