"""Tests that queries materialize and join titles only for the splits they need."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, collect_rows
from twinshelf.datasets import TEST, TRAIN, VALID, filter_by_split
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.queries import analysis, evaluation, inputs, modelling


@pytest.fixture
def splits(spark, monkeypatch) -> dict[str, set[str]]:
    """Record the splits in the latest TF-IDF input (``compared``) and in its underlying files (``stored``)."""
    recorded_splits = {}
    add_cosine = Vocabulary.add_cosine

    def add_cosine_spy(vocabulary, pairs, *args):
        for name, df in {
            "compared": pairs,
            "stored": spark.read.parquet(*pairs.inputFiles()),
        }.items():
            recorded_splits[name] = {row.split for row in df.select("split").collect()}
        return add_cosine(vocabulary, pairs, *args)

    monkeypatch.setattr(Vocabulary, "add_cosine", add_cosine_spy)
    return recorded_splits


def test_single_split_feature_matrix_matches_filtered_full_matrix(spark, awkward):
    train_rows = collect_rows(inputs.retail_feature_matrix(spark, awkward, TRAIN))
    assert train_rows
    assert_same_rows(
        train_rows,
        collect_rows(
            filter_by_split(inputs.retail_feature_matrix(spark, awkward), TRAIN)
        ),
        tolerance=0,
    )


def test_coefficients_use_only_training_titles(spark, awkward, splits):
    modelling.logistic_coefficients(spark, awkward)
    assert splits == {"compared": {TRAIN}, "stored": {TRAIN}}


def test_correlations_use_only_training_titles(spark, awkward, splits):
    analysis.model_feature_correlations(spark, awkward)
    assert splits == {"compared": {TRAIN}, "stored": {TRAIN}}


def test_baselines_compare_only_held_out_titles(spark, awkward, splits):
    evaluation.similarity_baseline_comparison(spark, awkward)
    assert splits["compared"] == {VALID, TEST}


def test_threshold_by_metric_compares_only_held_out_titles(spark, awkward, splits):
    evaluation.threshold_by_metric(spark, awkward)
    assert splits["compared"] == {VALID, TEST}


@pytest.mark.parametrize(
    ("query", "split"),
    [
        ("precision_recall_points", TEST),
        ("roc_points", TEST),
        ("best_f1_threshold", VALID),
    ],
)
def test_scoring_materializes_only_scored_and_training_splits(
    spark, awkward, splits, query, split
):
    getattr(evaluation, query)(spark, awkward)
    assert splits == {"compared": {split}, "stored": {TRAIN, split}}
