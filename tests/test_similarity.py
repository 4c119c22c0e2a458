"""Tests for title similarity above the broadcast limit, pretrained encoders, and the embedding cache."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, query_duckdb
from tests.tables import write_table
from tests.tiny_onnx import write_embedding_model
from twinshelf.models import encoders
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.operators import tfidf
from twinshelf.operators.cleaning import clean_pairs
from twinshelf.operators.frames import local_table
from twinshelf.queries import features, features_sql
from twinshelf.session import session_settings
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import materialize


def titles(spark, *values: str):
    return local_table(spark, [(value,) for value in values], "title_norm string")


def make_length_encoder(accumulator=None) -> encoders.SentenceEncoder:
    """Build an encoder that maps a title to (length, 1), counts titles in an accumulator, and fails on 'poison'."""

    def embed(texts: list[str]):
        assert "poison" not in texts
        if accumulator:
            accumulator.add(len(texts))
        return [[len(text), 1.0] for text in texts]

    return encoders.SentenceEncoder("custom:length", "first version", lambda: embed)


def test_idf_is_smoothed_and_rare_terms_are_dropped(spark):
    documents = local_table(spark, [("red hub",), ("red red",), (None,)], "text string")
    vocabulary = collect_rows(tfidf.fit_vocabulary(documents, ["text"]))
    assert vocabulary == [
        {"term": "red", "doc_count": 2, "idf": pytest.approx(1.2876821)}
    ]


def test_cosines_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward, like_a_cluster
):
    pairs = clean_pairs(Tables(spark, awkward).dataset("appliance"))
    text_columns = ("a_description_norm", "b_description_norm")
    terms = materialize(
        tfidf.fit_vocabulary(pairs.filter("split = 'train'"), text_columns)
    )
    vocabulary = Vocabulary(terms, max_broadcast_bytes=100)
    assert not vocabulary.works_in_place
    expected = query_duckdb(awkward, features_sql.DESCRIPTION_TFIDF_COSINE)
    scored = vocabulary.add_cosine(
        pairs, text_columns, "description_cos", "shared_terms"
    )
    assert_same_rows(collect_rows(scored.select(*expected[0])), expected)


def test_sentence_transformers_model_runs_on_executors(spark):
    spark.sparkContext.addPyFile(
        str(Path(__file__).with_name("stubs") / "sentence_transformers.py")
    )
    small, large = (
        encoders.load_encoder(spark, f"sentence-transformers:{size}") for size in (4, 9)
    )
    assert [row.vector for row in small.encode(titles(spark, "hub")).collect()] == [
        [0.6, 0.8]
    ]
    assert small.digest != large.digest


@pytest.mark.parametrize(
    "encoder_id",
    [None, "telepathy:x", "word-vectors:/no/such/table", "onnx:/no/such/model"],
)
def test_unavailable_encoder_warns_and_returns_none(spark, encoder_id):
    with pytest.warns(UserWarning, match="emb_cos is left out"):
        assert encoders.try_load_encoder(spark, encoder_id) is None


def test_onnx_encoder_does_not_truncate_titles_longer_than_window(spark, tmp_path):
    write_embedding_model(
        tmp_path, {"[UNK]": [9.0, 9.0], "red": [1.0, 0.0], "hub": [0.0, 1.0]}
    )
    encoder = encoders.onnx_encoder(spark, str(tmp_path), window=4)
    long_title = "red " * 8 + "hub " * 6
    encoded = encoder.encode(titles(spark, "hub", long_title, "").coalesce(1))
    vectors = {row.title_norm: row.vector for row in encoded.collect()}
    assert vectors == {
        "": [0.0, 0.0],
        "hub": [0.0, 1.0],
        long_title: pytest.approx([0.8, 0.6]),
    }


def test_session_config_selects_sentence_encoder(spark, awkward, tmp_path):
    write_embedding_model(tmp_path, {"[UNK]": [1.0, 2.0, 3.0], "red": [1.0, 0.0, 0.0]})
    expected = sorted(
        {
            row["text"]
            for row in query_duckdb(awkward, features_sql.select_titles("retail_pairs"))
        }
    )
    with session_settings(spark, {features.ENCODER_SETTING: f"onnx:{tmp_path}"}):
        onnx_rows = collect_rows(features.transformer_title_vectors(spark, awkward))
    with pytest.warns(UserWarning, match="word vectors are summed"):
        default_rows = collect_rows(features.transformer_title_vectors(spark, awkward))
    for rows, encoder_type, dimensions in (
        (onnx_rows, "onnx", 3),
        (default_rows, "word-vectors", 64),
    ):
        assert sorted(row["title_norm"] for row in rows) == expected
        assert {(row["encoder"], len(row["vector"])) for row in rows} == {
            (encoder_type, dimensions)
        }
        assert {round(float(np.linalg.norm(row["vector"])), 9) for row in rows} == {
            0.0,
            1.0,
        }
