"""Tests that the pair encoder's gradient is correct and that fine-tuning beats word overlap on held-out pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import collect_rows, query_duckdb
from twinshelf.kernels.pair_network import PairNetwork
from twinshelf.models.pair_encoder import PairEncoder, align_titles, with_frozen_vectors
from twinshelf.operators.cleaning import normalize_pairs
from twinshelf.operators.frames import local_table
from twinshelf.queries import features_sql, modelling

LABELLED_TITLES_SCHEMA = "label int, a_title string, b_title string"


def test_distributed_gradient_matches_finite_differences(spark):
    rows = [
        (1, "red hub k1", "blue hub k1"),
        (0, "red red lamp", "hub k2 new"),
        (0, None, "hub"),
        (1, None, None),
    ]
    pairs_df = local_table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "pair_id int, " + LABELLED_TITLES_SCHEMA,
    )
    aligned_df = align_titles(normalize_pairs(pairs_df), ["pair_id", "label"])
    frozen_df = local_table(
        spark, [("new", [0.5, -1.0, 2.0])], "word string, vec array<float>"
    )
    vocabulary = pd.Index(["red", "blue", "hub", "lamp"])
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(
        size=(2, len(vocabulary) + PairNetwork.UNKNOWN_ROWS + PairNetwork.HEAD_ROWS, 3)
    )

    def compute_loss(step: float) -> float:
        scored_df = PairEncoder(
            vocabulary, weights + step * direction, frozen_df
        ).score(aligned_df)
        return scored_df.selectExpr(
            "-sum(ln(if(label = 1, probability, 1 - probability)))"
        ).first()[0]

    encoder = PairEncoder(vocabulary, weights, frozen_df)
    input_df = with_frozen_vectors(aligned_df, frozen_df)
    gradient = encoder.gradient(input_df.repartition(3))
    assert (gradient * direction).sum() == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )
    assert not encoder.gradient(input_df.where("label = 2")).any()


def test_untrained_words_use_pretrained_vectors(spark):
    """Only "hub" is broadcast. Every other word appears once, and the sign of its vector encodes the label."""
    titles_df = spark.range(400).selectExpr(
        "id AS pair_id", "int(id % 2) AS label", "'hub w' || id AS a_title"
    )
    aligned_df = align_titles(
        normalize_pairs(titles_df.selectExpr("*", "'hub' AS b_title")),
        ["pair_id", "label"],
    )
    vectors_df = spark.range(-1, 50_000).selectExpr(
        "if(id < 0, 'hub', 'w' || id) AS word",
        "array(float(id % 2 * 2 - 1), 1F) AS vec",
    )
    encoder = PairEncoder.fine_tune(
        aligned_df.where("pair_id < 300"), vectors_df, 3, 1, max_broadcast_words=1
    )
    assert list(encoder.known) == ["hub"]
    scored = pd.DataFrame(
        collect_rows(encoder.score(aligned_df.where("pair_id >= 300")))
    )
    assert (
        brute_force.roc_auc(scored.label.to_numpy(), scored.probability.to_numpy()) == 1
    )


def test_trained_vectors_do_not_depend_on_broadcast_limit(spark):
    titles_df = spark.range(60).selectExpr(
        "id AS pair_id",
        "int(id % 3 = 0) AS label",
        "concat('w0 w', id % 7, ' w', id) AS a_title",
        "concat('w0 other w', id % 5) AS b_title",
    )
    aligned_df = align_titles(normalize_pairs(titles_df), ["pair_id", "label"])
    vectors_df = spark.range(70).selectExpr(
        "'w' || id AS word", "array(float(sin(id)), float(cos(id))) AS vec"
    )
    broadcast_encoder, join_encoder = (
        PairEncoder.fine_tune(aligned_df, vectors_df, 2, 2, 0.04, limit)
        for limit in (70, 1)
    )

    pretrained = dict(vectors_df.collect())
    actual = dict(join_encoder.frozen.collect())
    expected = pretrained | dict(
        zip(broadcast_encoder.known, broadcast_encoder.weights.tolist())
    )
    assert actual == {
        word: pytest.approx(vec, abs=1e-9)
        for word, vec in expected.items()
        if word != "w0"
    }
    assert actual["w3"] != pytest.approx(pretrained["w3"], abs=1e-3)
    assert join_encoder.weights[1:] == pytest.approx(
        broadcast_encoder.weights[len(broadcast_encoder.known) :], abs=1e-9
    )


def test_fine_tuning_outperforms_word_overlap_baseline(spark, small):
    pairs = pd.DataFrame(query_duckdb(small, features_sql.PAIR_FEATURES)).query(
        "dataset == 'retail' and split != 'train'"
    )
    scored = pd.DataFrame(collect_rows(modelling.fine_tune_pair_encoder(spark, small)))
    assert sorted(scored.pair_id) == sorted(pairs.pair_id)
    test = scored.merge(pairs).query("split == 'test'")
    labels = test.label.to_numpy()
    baseline = brute_force.average_precision(labels, test.word_overlap.to_numpy())
    assert (
        brute_force.average_precision(labels, test.probability.to_numpy())
        >= baseline + 0.1
    )
