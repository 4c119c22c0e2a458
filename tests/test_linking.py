"""Tests for candidate generation, clustering and one-to-one linking against brute-force references."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, query_duckdb
from twinshelf.linking import blocking, resolution, tfidf_search
from twinshelf.linking.overlap_search import (
    approximate_title_candidates,
    title_overlap_candidates,
)
from twinshelf.linking.tfidf_search import tfidf_neighbours
from twinshelf.operators.frames import local_table
from twinshelf.queries import linking_sql
from twinshelf.queries.inputs import word_vectors
from twinshelf.sources.tables import Tables


def catalog(spark, titles: list):
    rows = [(index, index, title) for index, title in enumerate(titles)]
    return local_table(spark, rows, "line_no int, id bigint, title string")


def load_retail_catalogs(spark, data_dir: str):
    return [entry.rows for entry in Tables(spark, data_dir).catalogs("retail")]


def make_overlapping_titles(rng: random.Random) -> list:
    """Generate titles of 1 to 70 words with varying overlap. A third of them are duplicates of one title."""
    titles = [None, "?", "w0", "w0 w1", *["w1 w2 w3 w4 w5"] * 80]
    for size in [*range(1, 12)] * 8 + [*range(12, 71)]:
        titles.append(
            " ".join(
                f"w{word_id}"
                for word_id in rng.sample(range(size + 1 + size // 3), size)
            )
        )
    return titles


@pytest.mark.parametrize("min_overlap", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_title_overlap_candidates_match_brute_force(spark, like_a_cluster, min_overlap):
    a = make_overlapping_titles(random.Random(1))
    b = make_overlapping_titles(random.Random(2))
    expected = [
        {
            "a_id": i,
            "b_id": j,
            "shared_words": len(x & y),
            "word_overlap": len(x & y) / len(x | y),
        }
        for (i, x), (j, y) in product(
            enumerate(map(brute_force.word_set, a)),
            enumerate(map(brute_force.word_set, b)),
        )
        if x & y and Fraction(len(x & y), len(x | y)) >= min_overlap
    ]
    candidates_df = title_overlap_candidates(
        catalog(spark, a), catalog(spark, b), min_overlap, rows_per_tile=7
    )
    assert_same_rows(collect_rows(candidates_df), expected)


def test_minhash_never_misses_heavily_duplicated_titles(spark):
    """With a single long band, MinHash LSH alone would find almost none of these pairs."""
    a, b = ([f"t{n} u{n} v{n} {word}" for n in range(40)] for word in ("left", "right"))
    a = catalog(spark, a + a[:10] * 3)
    b = catalog(spark, b + b[5:20] * 3)
    candidates_df = approximate_title_candidates(a, b, miss_rate=0.9999, band_length=16)
    assert (
        candidates_df.count()
        == candidates_df.distinct().count()
        == 5 * 4 + 5 * 16 + 10 * 4
    )


def test_tfidf_search_stops_early_for_records_with_five_close_neighbours(
    spark, monkeypatch
):
    """All titles are similar to each other, but each belongs to a group of ten near-duplicates."""
    prefix = " ".join(f"common{i}" for i in range(80))
    catalog_df = catalog(
        spark,
        [
            f"{prefix} family{n // 10} kind{n // 10} sort{n // 10} x{n % 10}"
            for n in range(600)
        ],
    )
    pair_counts = []
    original_keys_that_meet = tfidf_search.keys_that_meet

    def record_pair_count(*args):
        pair_counts.append((pairs_df := original_keys_that_meet(*args)).count())
        return pairs_df

    monkeypatch.setattr(tfidf_search, "keys_that_meet", record_pair_count)
    result_df = tfidf_neighbours(catalog_df, catalog_df)
    assert tuple(
        result_df.selectExpr("count(*)", "count_if(a_id div 10 = b_id div 10)").first()
    ) == (3_000, 3_000)
    assert sum(pair_counts) <= 600 * 600 / 5


def test_common_words_do_not_cause_join_explosion(spark):
    """All 400 million pairs share six of ten words. Only identical titles reach the similarity threshold."""
    unique_words = "concat_ws(' ', 'p' || id, 'q' || id, 'r' || id, 's' || id)"
    df = spark.range(20_000).selectExpr(
        "id", "id AS line_no", f"'aa bb cc dd ee ff ' || {unique_words} AS title"
    )
    candidates_df = title_overlap_candidates(df, df)
    assert tuple(
        candidates_df.selectExpr("count(*)", "count_if(a_id = b_id)").first()
    ) == (20_000, 20_000)


def test_tiling_does_not_change_results(spark, awkward, like_a_cluster):
    catalogs = load_retail_catalogs(spark, awkward)
    candidates_df = blocking.model_number_candidates(*catalogs, rows_per_tile=2)
    assert_same_rows(
        collect_rows(candidates_df),
        query_duckdb(awkward, linking_sql.MODEL_NUMBER_CANDIDATES),
    )
    neighbours_df = tfidf_neighbours(*catalogs, rows_per_tile=2)
    assert_same_rows(
        collect_rows(neighbours_df),
        query_duckdb(awkward, linking_sql.TFIDF_NEAREST_RECORDS),
    )


def make_skewed_links(rng: random.Random) -> list[tuple[int, int]]:
    """Generate a long chain, a star containing a third of the links, and some random links."""
    chain = [(node_id + offset, node_id) for node_id in range(300) for offset in (0, 1)]
    star = [(-1, node_id) for node_id in range(1_000, 1_500)]
    return [
        *chain,
        *star,
        *[(rng.randrange(400, 800), rng.randrange(600, 1_010)) for _ in range(400)],
    ]


@pytest.mark.parametrize("edges_per_task", [5, 10_000])
def test_clusters_match_reference_connected_components(spark, edges_per_task):
    links = make_skewed_links(random.Random(4))
    clusters_df = resolution.match_clusters(
        local_table(spark, links * 2, "a_id bigint, b_id bigint"), edges_per_task
    )
    assert_same_rows(collect_rows(clusters_df), brute_force.reference_clusters(links))


@pytest.mark.parametrize("edges_per_task", [250, 10_000])
def test_one_to_one_links_match_sequential_greedy_reference(
    spark, edges_per_task, monkeypatch
):
    original_walk = resolution._walk

    def walk_with_size_check(edges_df):
        assert (
            edges_df.groupBy("component")
            .count()
            .where(f"count > {edges_per_task}")
            .isEmpty()
        )
        return original_walk(edges_df)

    monkeypatch.setattr(resolution, "_walk", walk_with_size_check)
    rng = random.Random(6)
    candidates = [
        (a, b, 0.7 if 0 <= a <= 300 else rng.randrange(4, 10) / 10)
        for a, b in make_skewed_links(rng) * 2
    ]
    candidates_df = local_table(spark, candidates, "a_id bigint, b_id bigint, p double")
    actual = [
        tuple(row)
        for row in resolution.one_to_one_links(
            candidates_df, "p", 0.5, edges_per_task
        ).collect()
    ]
    assert sorted(actual) == sorted(brute_force.greedy_links(candidates, 0.5))
