"""Tests for the tree ensemble queries at their default sizes of 400 and 500 trees."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import brute_force
from tests.support import query_duckdb
from twinshelf.queries import features_sql


@pytest.fixture(scope="module")
def results(tree_run) -> dict[str, pd.DataFrame]:
    return {
        name: pd.DataFrame(rows) for name, rows in tree_run.get(timeout=1_800).items()
    }


@pytest.fixture(scope="module")
def to_beat(small) -> dict[str, float]:
    """Return the average precision of the word overlap baseline for each split, plus a margin."""
    matrix = pd.DataFrame(query_duckdb(small, features_sql.MODEL_FEATURE_MATRIX))
    return {
        split: precision(split_df, "word_overlap") + 0.1
        for split, split_df in matrix.groupby("split")
    }


def precision(df: pd.DataFrame, score_column: str = "probability") -> float:
    return brute_force.average_precision(
        df.label.to_numpy(), df[score_column].to_numpy()
    )


@pytest.mark.parametrize("name", ["forest_match_scores", "boosted_match_scores"])
def test_tree_scores(results, to_beat, name):
    valid, test = (
        results[name].query(f"split == '{split}'") for split in ("valid", "test")
    )
    assert (
        precision(test) >= to_beat["test"]
        and results[name].probability.between(0, 1).all()
    )
    assert set(test.threshold) == {
        brute_force.best_threshold(valid.label.to_numpy(), valid.probability.to_numpy())
    }


def test_model_selection_and_reloading(results, to_beat):
    comparison = results["train_and_select_model"]
    rescored = results["reload_bundle_and_rescore"]
    assert (comparison.pr_auc >= to_beat["test"]).all()
    best = comparison[comparison.is_best].iloc[0]
    assert set(zip(rescored.model, rescored.threshold, rescored.stored_f1)) == {
        (best.model, best.threshold, best.f1)
    }
    assert brute_force.f1(
        rescored.label.to_numpy(), rescored.predicted.to_numpy()
    ) == pytest.approx(best.f1)


def test_feature_importance(results):
    top_feature = (
        results["boosted_feature_importance"].query("rank_no == 1").feature.item()
    )
    assert top_feature in ("word_overlap", "tfidf_cos", "emb_cos", "modelno_match")


def test_training_run_stores_feature_importances_for_all_models(results):
    stored_df = results["training_run_importances"].sort_values(["model", "feature_no"])
    best_model = results["train_and_select_model"].query("is_best").model.item()
    assert len(stored_df) == 30 and stored_df.is_best.equals(
        stored_df.model == best_model
    )
    assert (
        stored_df.rank_no.tolist()
        == stored_df.groupby("model").importance.rank("first", ascending=False).tolist()
    )
    by_model = stored_df.groupby("model").importance.agg(list)
    assert (
        by_model.boosted
        == results["boosted_feature_importance"]
        .sort_values("feature_no")
        .importance.tolist()
    )
    coefficients = results["logistic_coefficients"].coefficient[:10].abs().tolist()
    assert by_model.logistic == pytest.approx(coefficients) and sum(
        by_model.forest
    ) == pytest.approx(1)


def test_feature_ablation(results):
    ablation = results["feature_ablation"].set_index("feature_set")
    assert ablation.pr_auc.idxmin() == "structural" and (ablation.roc_auc > 0.7).all()


def test_hyperparameter_tuning(results, to_beat):
    assert (
        results["tune_boosted_model"].query("is_best").valid_pr_auc.item()
        >= to_beat["valid"]
    )
