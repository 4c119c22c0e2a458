"""Tests that TF-IDF avoids shuffling every term of every text, and skips the shuffle for a broadcast vocabulary."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, collect_with_max_shuffle_rows, collect_rows
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.operators import tfidf
from twinshelf.sources.workspace import materialize

TITLE_COLUMNS = ("a_title", "b_title")
NUM_PAIRS = 1_000


@pytest.fixture(scope="module")
def pairs(spark):
    """Generate synthetic title pairs with 30 words common to all titles and a rare model number."""
    common_words = " ".join(f"word{i}" for i in range(30))
    title_exprs = [
        f"'{common_words} m' || (id div 2) AS a_title",
        f"if(id = 7, NULL, '{common_words} m' || (id % 500)) AS b_title",
    ]
    return materialize(spark.range(NUM_PAIRS).selectExpr("id", *title_exprs))


@pytest.fixture(scope="module")
def terms(pairs):
    return materialize(tfidf.fit_vocabulary(pairs, TITLE_COLUMNS))


def test_broadcast_size_is_twelve_bytes_per_term(terms):
    assert Vocabulary(terms, 12 * terms.count()).works_in_place
    assert not Vocabulary(terms, 12 * terms.count() - 1).works_in_place


def test_large_vocabulary_shuffles_only_rare_terms(spark, pairs, terms, like_a_cluster):
    vocabulary = Vocabulary(terms, max_broadcast_bytes=1_000)
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: vocabulary.add_cosine(pairs, TITLE_COLUMNS, "cosine", "shared")
    )
    assert_same_rows(
        rows,
        collect_rows(
            Vocabulary(terms).add_cosine(pairs, TITLE_COLUMNS, "cosine", "shared")
        ),
    )
    assert not vocabulary.works_in_place and max_shuffle_rows <= 2 * NUM_PAIRS


def test_term_weights_does_not_shuffle_title_terms(spark, pairs, terms, like_a_cluster):
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: tfidf.term_weights(pairs, TITLE_COLUMNS, terms)
    )
    assert len(rows) == 500 * 61 and max_shuffle_rows <= 2 * NUM_PAIRS
    for broadcast_limit in (0, 1_000):
        assert_same_rows(
            collect_rows(
                tfidf.term_weights(pairs, TITLE_COLUMNS, terms, broadcast_limit)
            ),
            rows,
            tolerance=0,
        )
