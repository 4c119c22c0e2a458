"""Tests that TF-IDF search stays exact on large groups of similar titles without shuffling every pair."""

from __future__ import annotations

from tests.support import collect_with_max_shuffle_rows
from twinshelf.linking import tfidf_search


def test_tied_similarities_do_not_cause_quadratic_shuffle(spark, like_a_cluster):
    """Use synthetic titles where all distinct pairs have the same cosine, above the similarity threshold."""
    titles = spark.range(1_000).selectExpr(
        "id", "id AS line_no", "repeat('aa bb ', 300) || 'm' || id AS title"
    )
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: tfidf_search.tfidf_neighbours(titles, titles)
    )
    ranked = {(row["a_id"], row["rank_no"]): row["b_id"] for row in rows}
    neighbours = {
        a_id: [a_id, *[b_id for b_id in range(5) if b_id != a_id]][:5]
        for a_id in range(1_000)
    }
    assert ranked == {
        (a_id, rank): b_id
        for a_id in neighbours
        for rank, b_id in enumerate(neighbours[a_id], start=1)
    }
    assert max_shuffle_rows <= 1_000 * 30
