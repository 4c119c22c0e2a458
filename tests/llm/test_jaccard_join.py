"""Test that the Jaccard join produces the same clusters as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    deduplicate_by_id,
    reference_components,
    documents,
    prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows, query_duckdb
from twinshelf.llm import jaccard_join, queries, queries_sql
from twinshelf.llm.batches import build_id_prefilter
from twinshelf.llm.jaccard_join import (
    PartEnum,
    cluster_near_duplicates,
    find_similar_pairs,
)


def reference_shingle_sets(texts: dict, shingle_size: int = 5) -> dict[int, frozenset]:
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets[doc_id] = frozenset(
            tuple(words[start : start + shingle_size]) for start in starts
        )
    return sets


def reference_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction = Fraction(4, 5)
) -> list[tuple[int, int]]:
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap and overlap >= threshold * len(sets[a] | sets[b])
    ]


def reference_duplicate_clusters(
    texts: dict, shingle_size: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[dict]:
    sets = reference_shingle_sets(texts, shingle_size)
    components = reference_components(sets, reference_similar_pairs(sets, threshold))
    return [
        {"doc_id": n, "n_shingles": len(shingles), "component_id": components[n]}
        for n, shingles in sets.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate duplicates, short pairs around the threshold, a transitive chain and variants of an omitted text."""
    original = prose(rng, 120)
    long_text = prose(rng, 30_000)
    texts = [
        original.replace("k", "K"),
        *[original] * 30,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "one two",
        "One\ttwo",
    ]
    for size in range(1, 45):
        words = prose(rng, size + 4 + size // 4 + size % 2).split()
        texts += [" ".join(words), " ".join(words[: size + 4])]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)]
    omitted_text = prose(rng, 100)
    return [
        *texts,
        *(apply_random_edits(rng, omitted_text, rng.randint(1, 3)) for _ in range(80)),
    ]


@pytest.mark.parametrize(
    ("words", "scheme"),
    [(5, PartEnum()), (2, PartEnum(Fraction(9, 10), parts=4, spared=2))],
)
def test_clusters_match_reference(spark, words, scheme):
    rows = with_edge_case_rows(make_near_duplicate_texts(random.Random(1)))
    actual = cluster_near_duplicates(
        documents(spark, rows), words, scheme, block_sets=20
    )
    assert_same_rows(
        collect_rows(actual),
        reference_duplicate_clusters(deduplicate_by_id(rows), words, scheme.threshold),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = with_edge_case_rows(make_near_duplicate_texts(random.Random(3)))
    sets = reference_shingle_sets(deduplicate_by_id(rows))
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    expected = [
        {"u": u, "v": v, "jaccard": len(sets[u] & sets[v]) / len(sets[u] | sets[v])}
        for u, v in reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}
        )
    ]
    pairs, membership = find_similar_pairs(documents(spark, rows), block_sets=20)
    assert_same_rows(collect_rows(pairs), expected)
    assert dict(membership.collect()) == {
        n: min_id_by_set.get(shingles, n) for n, shingles in sets.items()
    }


def test_id_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(3_000).selectExpr("xxhash64(id)").toArrow()[0]
    passed = build_id_prefilter(spark.range(1_000))(hashes)
    assert passed[:1_000].all() and passed[1_000:].mean() < 0.06


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(99, 100), Fraction(1)]
)
def test_similar_sizes_are_at_most_one_band_apart(threshold):
    upper_bounds = PartEnum(threshold).band_tops()
    sizes = np.arange(1, 50_000)
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    assert (
        np.searchsorted(upper_bounds, max_match_sizes)
        - np.searchsorted(upper_bounds, sizes)
    ).max() <= 1


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(2)
    tiled_row_counts = []
    compare_in_tiles = jaccard_join.compare_in_tiles

    def spy_compare_in_tiles(df, *args):
        tiled_row_counts.append(df.count())
        return compare_in_tiles(df, *args)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", spy_compare_in_tiles)
    original = prose(rng, 120)
    actual = cluster_near_duplicates(
        documents(
            spark, enumerate(apply_random_edits(rng, original, 1) for _ in range(1_500))
        )
    )
    assert {row.component_id for row in actual.collect()} == {
        0
    } and tiled_row_counts == [0]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_jaccard_query_matches_reference_and_duckdb(spark, tiny, tiny_texts):
    actual = collect_rows(queries.jaccard_classes(spark, tiny))
    assert_same_rows(actual, reference_duplicate_clusters(tiny_texts))
    assert_same_rows(actual, query_duckdb(tiny, queries_sql.JACCARD_CLASSES_SQL))
