"""Tests that the word overlap search does not shuffle every word of every title."""

from __future__ import annotations

from tests.support import assert_same_rows, collect_with_max_shuffle_rows, collect_rows
from twinshelf.linking import overlap_search
from twinshelf.sources.workspace import materialize

NUM_SETS = 400


def test_broadcast_word_sort_limits_shuffle_and_matches_join_fallback(
    spark, like_a_cluster, monkeypatch
):
    # Synthetic word hashes: each set has 20 to 26 common hashes and one unique hash.
    words_expr = "array_append(sequence(1L, 20 + id % 7), -id) AS words"
    column_exprs = [
        "if(id % 2 = 0, 'a', 'b') AS side",
        "id AS key",
        words_expr,
        "0 AS size",
        "0L AS bits",
    ]
    sets_df = materialize(spark.range(NUM_SETS).selectExpr(*column_exprs))
    actual, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: overlap_search._sort_shared_words_by_rarity(sets_df)
    )
    assert len(actual) == NUM_SETS and max_shuffle_rows <= 4 * NUM_SETS
    monkeypatch.setattr(overlap_search, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        actual, collect_rows(overlap_search._sort_shared_words_by_rarity(sets_df))
    )
