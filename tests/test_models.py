"""Tests for training, model bundles and scoring.

The logistic model is checked against its exact optimum, and tree models on held-out accuracy.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, query_duckdb
from twinshelf.datasets import filter_by_split
from twinshelf.models.classifiers import (
    GradientBoostingLearner,
    TruncatedBoostedClassifier,
    RandomForestLearner,
    LogisticLearner,
)
from twinshelf.models.featurizer import MODEL_FEATURES
from twinshelf.operators.features import STRUCTURAL_FEATURES
from twinshelf.operators.frames import local_table
from twinshelf.plans import training
from twinshelf.queries import features_sql, inputs, inputs_sql, modelling, streams
from twinshelf.session import session_settings
from twinshelf.sources.store import Store

FEATURES = list(MODEL_FEATURES)
STRUCTURAL = list(STRUCTURAL_FEATURES)
# Default-size ensembles take minutes, almost all of it scheduling overhead; these smaller ones run the same code.
SMALL_FOREST = RandomForestLearner(trees=25, trees_per_part=10)
SMALL_BOOSTED = GradientBoostingLearner(rounds=12)


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(rows if isinstance(rows, list) else collect_rows(rows))


def fit_reference_model(train: pd.DataFrame, features: list[str]):
    coefficients, score = brute_force.fit_reference_logistic(
        train[features].to_numpy(float), train.label.to_numpy()
    )
    return coefficients, lambda pdf: score(pdf[features].to_numpy(float))


def fit_reference_structural_model(train: pd.DataFrame):
    def impute(pdf: pd.DataFrame) -> pd.DataFrame:
        clipped = pdf.assign(
            price_ratio=pdf.price_ratio.clip(0, train.price_ratio.quantile(0.99))
        )
        return clipped.fillna(train[["price_diff", "price_ratio"]].median()).fillna(0)

    _, score = fit_reference_model(impute(train), STRUCTURAL)
    return lambda pdf: score(impute(pdf))


@pytest.fixture(scope="module")
def expected(small) -> pd.DataFrame:
    return to_pandas(query_duckdb(small, features_sql.MODEL_FEATURE_MATRIX)).set_index(
        "pair_id"
    )


@pytest.fixture(scope="module")
def overlap_precision(expected) -> float:
    test = expected.query("split == 'test'")
    return brute_force.average_precision(
        test.label.to_numpy(), test.word_overlap.to_numpy()
    )


@pytest.fixture(scope="module")
def matrix(spark, small):
    return inputs.materialize_feature_matrix(spark, small)


def test_logistic_coefficients_match_exact_optimum(spark, small, expected):
    train = expected.query("split == 'train'")
    terms = to_pandas(modelling.logistic_coefficients(spark, small))
    assert terms.term.tolist() == [*FEATURES, "intercept"]
    assert terms.coefficient.tolist() == pytest.approx(
        fit_reference_model(train, FEATURES)[0], abs=1e-3
    )
    assert terms.train_scale[:-1].tolist() == pytest.approx(
        train[FEATURES].std(ddof=0).tolist()
    )


def test_logistic_predictions_use_best_validation_threshold(spark, small, expected):
    scored = to_pandas(modelling.logistic_match_scores(spark, small))
    _, score = fit_reference_model(expected.query("split == 'train'"), FEATURES)
    assert sorted(scored.pair_id) == sorted(expected.query("split != 'train'").index)
    assert scored.probability.tolist() == pytest.approx(
        score(expected.loc[scored.pair_id]), abs=1e-3
    )
    valid = scored.query("split == 'valid'")
    assert set(scored.threshold) == {
        brute_force.best_threshold(valid.label.to_numpy(), valid.probability.to_numpy())
    }
    assert (scored.predicted == (scored.probability >= scored.threshold)).all()


def test_bundle_without_encoder_omits_embedding_feature(spark, small, expected):
    with pytest.warns(UserWarning, match="no title encoder"):
        scored = to_pandas(modelling.train_without_encoder(spark, small))
    _, score = fit_reference_model(
        expected.query("split == 'train'"),
        [name for name in FEATURES if name != "emb_cos"],
    )
    assert set(scored.n_features) == {9} and sorted(scored.pair_id) == sorted(
        expected.query("split == 'test'").index
    )
    assert scored.probability.tolist() == pytest.approx(
        score(expected.loc[scored.pair_id]), abs=1e-3
    )


def test_held_out_pairs_do_not_leak_into_training(spark, matrix):
    flipped_cols = {
        name: expr(f"if(split = 'train', {name}, 1 - {name})")
        for name in ("label", "emb_cos")
    }
    perturbed_df = matrix.withColumns(flipped_cols)
    model_specs = {
        "logistic": (LogisticLearner(), FEATURES),
        "forest": (RandomForestLearner(trees=2, max_depth=3), FEATURES),
    }
    fits = [
        training.fit_all(filter_by_split(df, "train"), model_specs)
        for df in (matrix, perturbed_df.repartition(3))
    ]
    assert_same_rows(
        *[
            collect_rows(training.score_held_out(matrix, classifiers))
            for classifiers in fits
        ],
        tolerance=0,
    )


def test_random_forest_does_not_depend_on_core_count(spark, monkeypatch):
    column_exprs = [
        "id AS pair_id",
        "sin(id) AS x",
        "cos(7 * id) AS y",
        "int(x + y + sin(id * id) > 1) AS label",
    ]
    train_df = spark.range(60_000).selectExpr(*column_exprs)
    results = []
    for num_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_cores)}):
            forest = RandomForestLearner(trees=3, max_depth=4).fit(
                train_df.repartition(num_cores), ["x", "y"]
            )
        results.append(collect_rows(forest.score(train_df.where("pair_id < 500"))))
    assert_same_rows(*results, tolerance=0)


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(), GradientBoostingLearner()],
    ids=lambda learner: learner.kind,
)
def test_tree_training_partitions_scale_with_sqrt_of_row_count(spark, learner):
    for num_rows, num_partitions in ((50_000, 2), (100_000, 2), (900_000, 6)):
        train_df = spark.range(num_rows).selectExpr(
            "id AS pair_id", "int(id % 10 = 0) AS label", "0D AS x"
        )
        examples_df, _ = learner.examples(train_df, ["x"], "balanced_weight")
        assert (examples_df.count(), examples_df.rdd.getNumPartitions()) == (
            num_rows,
            num_partitions,
        )


def test_max_train_rows_downsamples_with_balanced_class_weights(spark):
    train_df = spark.range(20_000).selectExpr(
        "id AS pair_id", "int(id % 10 = 0) AS label", "0D AS x"
    )
    for learner, num_rows in (
        (RandomForestLearner(), 20_000),
        (RandomForestLearner(max_train_rows=2_000), 2_000),
    ):
        examples_df, total_weight = learner.examples(train_df, ["x"], "balanced_weight")
        assert examples_df.count() == pytest.approx(num_rows, rel=0.05)
        assert to_pandas(examples_df).groupby(
            "label"
        ).weight.sum().tolist() == pytest.approx([total_weight / 2] * 2)


def test_truncated_boosted_model_matches_fit_with_fewer_rounds(matrix):
    model_specs = {
        f"after_{rounds}": (GradientBoostingLearner(rounds=rounds), FEATURES)
        for rounds in (3, 6)
    }
    models = training.fit_all(filter_by_split(matrix, "train"), model_specs)
    scored = to_pandas(
        training.score_held_out(
            matrix,
            models | {"first_3": TruncatedBoostedClassifier(models["after_6"], 3)},
        )
    )
    assert scored.first_3.tolist() == pytest.approx(scored.after_3.tolist(), abs=1e-12)


@pytest.mark.parametrize(
    "learner",
    [
        LogisticLearner(),
        RandomForestLearner(trees=2),
        GradientBoostingLearner(rounds=2),
    ],
    ids=lambda learner: learner.kind,
)
def test_fit_handles_single_class_and_constant_feature(spark, learner):
    train_df = local_table(
        spark,
        [(n, 0, float(n), 0.1) for n in range(9)],
        "pair_id int, label int, x double, c double",
    )
    assert all(
        0 <= row.probability < 0.5
        for row in learner.fit(train_df, ["x", "c"]).score(train_df).collect()
    )
    for invalid_df in (train_df.limit(0), train_df.withColumn("label", lit(2))):
        with pytest.raises(ValueError, match="labelled 0 or 1"):
            learner.fit(invalid_df, ["x", "c"])


def test_out_of_fold_scores_match_reference_model(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(modelling, "scratch_path", lambda *_: str(tmp_path))
    scored = to_pandas(modelling.cross_validated_scores(spark, small))
    fold_metrics = to_pandas(
        Store(spark, str(tmp_path)).latest().table("fold_metrics")
    ).set_index("fold")
    train = to_pandas(
        filter_by_split(inputs.retail_pairs(spark, small), "train").select(
            "pair_id", "a_id", "b_id", *STRUCTURAL
        )
    )
    merged = train.merge(scored, on="pair_id")
    assert len(merged) == len(train) == len(scored)
    assert merged.groupby(["a_id", "b_id"]).fold.nunique().max() == 1
    for fold in range(1, 6):
        held_out = merged[merged.fold == fold]
        assert 0.15 <= len(held_out) / len(merged) <= 0.25
        score = fit_reference_structural_model(merged[merged.fold != fold])
        assert held_out.probability.tolist() == pytest.approx(score(held_out), abs=1e-3)
        labels_and_scores = held_out.label.to_numpy(), held_out.probability.to_numpy()
        assert fold_metrics.roc_auc[fold] == pytest.approx(
            brute_force.roc_auc(*labels_and_scores)
        )
        assert fold_metrics.pr_auc[fold] == pytest.approx(
            brute_force.average_precision(*labels_and_scores)
        )


def test_transfer_trains_only_on_source_dataset(spark, small):
    results = collect_rows(modelling.cross_dataset_transfer(spark, small))
    pairs = to_pandas(inputs.all_pair_features(spark, small))
    assert len(results) == 9
    for row in results:
        score = fit_reference_structural_model(
            pairs.query(f"dataset == '{row['trained_on']}' and split == 'train'")
        )
        test = pairs.query(f"dataset == '{row['tested_on']}' and split == 'test'")
        labels = test.label.to_numpy()
        scores = score(test)
        aucs = [
            brute_force.roc_auc(labels, scores),
            brute_force.average_precision(labels, scores),
        ]
        assert [row["test_pairs"], row["roc_auc"], row["pr_auc"]] == pytest.approx(
            [len(test), *aucs], abs=2e-3
        )


def test_transfer_metrics_are_null_without_training_pairs(spark, barren):
    results = (
        modelling.cross_dataset_transfer(spark, barren)
        .where("tested_on = 'appliance'")
        .collect()
    )
    actual = {row.trained_on: (row.test_pairs, row.pr_auc) for row in results}
    assert actual == {"retail": (1, 1.0), "software": (1, None), "appliance": (1, None)}


def test_requests_are_scored_once_without_training_serving_skew(spark, awkward):
    scored = to_pandas(modelling.score_new_pairs(spark, awkward)).set_index(
        "request_id"
    )
    requests = query_duckdb(awkward, "SELECT DISTINCT request_id FROM pair_requests")
    assert sorted(scored.index) == sorted(row["request_id"] for row in requests)

    pairs = to_pandas(
        query_duckdb(awkward, features_sql.MODEL_FEATURE_MATRIX)
    ).set_index("pair_id")
    known_pairs_sql = "SELECT pair_id FROM retail_pairs p JOIN pair_requests r ON pair_id = request_id AND p.b_title = r.b_title"
    known_pairs = pairs.loc[
        pairs.index.intersection(
            [row["pair_id"] for row in query_duckdb(awkward, known_pairs_sql)]
        )
    ]
    assert len(known_pairs) > 50
    for name in ("word_overlap", "tfidf_cos", "emb_cos", "price_ratio"):
        assert scored.loc[known_pairs.index, name].tolist() == pytest.approx(
            known_pairs[name].tolist()
        )
    _, score = fit_reference_model(pairs.query("split == 'train'"), FEATURES)
    assert scored.loc[known_pairs.index, "probability"].tolist() == pytest.approx(
        score(known_pairs), abs=1e-3
    )

    prediction_cols = ["probability", "threshold", "predicted"]
    streamed = to_pandas(streams.stream_match_scoring(spark, awkward)).set_index(
        "request_id"
    )
    assert (
        streamed[prediction_cols]
        .sort_index()
        .equals(scored[prediction_cols].sort_index())
    )


def test_errors_are_counted_by_segment_and_stored_for_review(
    spark, awkward, tmp_path, monkeypatch
):
    predictions = to_pandas(modelling.logistic_match_scores(spark, awkward)).query(
        "split == 'test'"
    )
    monkeypatch.setattr(modelling, "scratch_path", lambda *_: str(tmp_path))
    report = to_pandas(modelling.match_errors_by_segment(spark, awkward)).set_index(
        ["field_name", "segment"]
    )
    assert report.groupby("field_name").pairs.sum().tolist() == [len(predictions)] * 4

    same_brand_sql = " = ".join(inputs_sql.norm(f"{side}_brand") for side in "ab")
    price_sum_sql = " + ".join(inputs_sql.number(f"{side}_price") for side in "ab")
    segments_sql = f"""SELECT pair_id, if({price_sum_sql} IS NULL, 'missing', 'present') AS price,
        CASE {same_brand_sql} WHEN true THEN 'equal' WHEN false THEN 'different' ELSE 'missing' END AS brand FROM retail_pairs"""
    for field in ("brand", "price"):
        for segment, rows in predictions.merge(
            to_pandas(query_duckdb(awkward, segments_sql))
        ).groupby(field):
            labels = rows.label.to_numpy()
            predicted = rows.predicted.to_numpy()
            expected = [
                len(rows),
                rows.probability.mean(),
                labels @ predicted,
                brute_force.f1(labels, predicted),
            ]
            actual = report.loc[
                (field, segment), ["pairs", "mean_probability", "tp", "f1"]
            ]
            assert actual.tolist() == pytest.approx(expected)
    misclassified = to_pandas(
        Store(spark, str(tmp_path)).latest().table("misjudged_pairs")
    )
    assert sorted(misclassified.pair_id) == sorted(
        predictions.query("label != predicted").pair_id
    )
