"""Test that very long texts and very wide records are processed without truncation. Inputs are synthetic."""

from __future__ import annotations

import pytest

from twinshelf.linking.overlap_search import title_overlap_candidates
from twinshelf.linking.tfidf_search import tfidf_neighbours
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.operators import tfidf
from twinshelf.operators.frames import local_table
from twinshelf.sources.delivery import Layout, parse_catalogs
from twinshelf.sources.workspace import materialize

LONG = " ".join(f"w{i}" for i in range(30_000))


def test_huge_csv_records_are_parsed_or_rejected_without_raising(spark):
    texts = [
        '1,"' + 'a""\n' * 200_000 + '",2',
        "," * 50_000,
        '1,"' + "x" * 1_000_000,
        "1,a," + "9" * 100_000 + "x",
    ]
    rows = [(line_no, "tableA.csv", text) for line_no, text in enumerate(texts)]
    raw_df = local_table(spark, rows, "line_no int, file_name string, raw_text string")
    parsed = parse_catalogs(raw_df, Layout.of(["t"]))
    assert sorted((row.t, row.price) for row in parsed.accepted.collect()) == [
        ("a", None),
        ('a"\n' * 200_000, 2.0),
    ]
    assert {row.line_no: row.reason for row in parsed.rejected.collect()} == {
        1: "not 3 fields",
        2: "broken quoting",
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**8])
def test_cosine_similarity_includes_last_word_of_long_text(spark, max_broadcast_bytes):
    text = f"{LONG} end"
    pairs_df = local_table(
        spark, [(1, text, text), (2, text, "end")], "n int, a string, b string"
    )
    vocabulary = Vocabulary(
        materialize(tfidf.fit_vocabulary(pairs_df, ["a", "b"])), max_broadcast_bytes
    )
    identical_pair, last_word_pair = (
        vocabulary.add_cosine(pairs_df, ["a", "b"], "cosine", "shared")
        .orderBy("n")
        .collect()
    )
    assert (identical_pair.shared, identical_pair.cosine) == (60_001, pytest.approx(1))
    assert last_word_pair.shared == 1 and last_word_pair.cosine > 0


def test_search_does_not_truncate_long_titles(spark):
    rows = [(1, 1, LONG), (2, 2, f"{LONG} end"), (3, 3, "w1 w2")]
    catalog_df = local_table(spark, rows, "line_no int, id int, title string")
    long_title_pairs = [(1, 1), (1, 2), (2, 1), (2, 2)]
    overlaps = {
        (row.a_id, row.b_id): row.word_overlap
        for row in title_overlap_candidates(catalog_df, catalog_df).collect()
    }
    assert (
        sorted(overlaps) == [*long_title_pairs, (3, 3)]
        and overlaps[1, 2] == 30_000 / 30_001
    )
    assert sorted(
        (row.a_id, row.b_id)
        for row in tfidf_neighbours(catalog_df, catalog_df).collect()
    ) == [*long_title_pairs, (3, 3)]
