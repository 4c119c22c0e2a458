"""Tests for metrics, thresholds, bootstrap intervals and PCA against NumPy references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, query_duckdb
from twinshelf.operators import bootstrap, metrics, thresholds
from twinshelf.operators.features import PAIR_FEATURES
from twinshelf.operators.frames import local_table
from twinshelf.operators.sampling import SEED, sample_rows, random_sort_key
from twinshelf.queries import analysis, evaluation, evaluation_sql, features_sql


def test_average_precision_is_not_interpolated(spark):
    scored_df = local_table(
        spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.2, 0)], "p double, label int"
    )
    aucs = metrics.auc_metrics(metrics.score_counts(scored_df, [], "p"), []).first()
    assert (aucs.roc_auc, aucs.pr_auc) == pytest.approx((0.75, 5 / 6))


def test_thresholds_and_metrics_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(5)
    labels = (rng.random(4_000) < 0.15).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(2 * labels - 1)))
    scores = {
        "fine": base_scores,
        "hot": np.where(rng.random(4_000) < 1 / 3, 0.6, base_scores),
        "narrow": 0.5 + base_scores / 100,
        "constant": np.full(4_000, 0.12346),
    }
    valid_mask = np.arange(4_000) % 2 == 0
    df = spark.createDataFrame(
        pd.DataFrame(
            {"split": np.where(valid_mask, "valid", "test"), "label": labels, **scores}
        )
    )
    results = thresholds.evaluate(df, list(scores), "name").collect()
    assert len(results) == len(scores)
    for row in results:
        y = labels[~valid_mask]
        p = scores[row.name][~valid_mask]
        assert row.threshold == brute_force.best_threshold(
            labels[valid_mask], scores[row.name][valid_mask]
        )
        assert row.tp + row.fp + row.fn + row.tn == row.pairs == len(y)
        assert row.f1 == pytest.approx(brute_force.f1(y, p >= row.threshold))
        assert row.roc_auc == pytest.approx(brute_force.roc_auc(y, p))
        assert row.pr_auc == pytest.approx(brute_force.average_precision(y, p))


def test_threshold_defaults_to_half_without_validation_pairs(spark):
    scored_df = local_table(
        spark, [("test", 1, 0.9)], "split string, label int, p double"
    )
    assert thresholds.find_best_threshold(scored_df, "p") == 0.5
    result = thresholds.evaluate(scored_df, ["p"], "name").first()
    assert (result.threshold, result.tp, result.roc_auc, result.pr_auc) == (
        0.5,
        1,
        None,
        1.0,
    )


def test_bootstrap_intervals_match_row_level_resampling(spark, small):
    intervals = collect_rows(evaluation.bootstrap_metric_intervals(spark, small))
    assert len(intervals) == 15 and all(
        0 <= row["ci_low"] <= row["ci_high"] <= 1 for row in intervals
    )

    test = pd.DataFrame(query_duckdb(small, evaluation_sql.TEST_OVERLAPS)).query(
        "dataset == 'retail'"
    )
    labels = test.label.to_numpy()
    scores = test.score.to_numpy()
    metric_fns = {
        "precision": lambda y, p: y[p >= 0.5].mean(),
        "recall": lambda y, p: (p[y == 1] >= 0.5).mean(),
        "f1": lambda y, p: brute_force.f1(y, p >= 0.5),
        "roc_auc": brute_force.roc_auc,
        "pr_auc": brute_force.average_precision,
    }
    resamples = np.random.default_rng(0).integers(0, len(test), (2_000, len(test)))
    for row in intervals:
        if row["dataset"] == "retail":
            metric_fn = metric_fns[row["metric"]]
            low, high = np.quantile(
                [metric_fn(labels[idx], scores[idx]) for idx in resamples],
                [0.025, 0.975],
            )
            assert row["estimate"] == pytest.approx(metric_fn(labels, scores))
            assert (row["ci_low"], row["ci_high"]) == pytest.approx(
                (low, high), abs=0.15 * (high - low)
            )


def test_multi_block_resamples_match_brute_force_on_same_draws(
    spark, monkeypatch, like_a_cluster
):
    num_resamples = 20
    scores_per_block = 70
    rng = np.random.default_rng(2)
    monkeypatch.setattr(bootstrap, "DRAWS_PER_BLOCK", num_resamples * scores_per_block)
    labels = (rng.random(900) < 0.3).astype(int)
    scores = (0.3 * labels + 0.7 * rng.random(900)).round(3)
    pairs_df = spark.createDataFrame(
        pd.DataFrame({"model": "only", "label": labels, "score": scores})
    )
    counts_df = metrics.score_counts(pairs_df, ["model"], "score")
    actual = (
        bootstrap.resampled_metrics(counts_df, ["model"], 0.5, num_resamples)
        .orderBy("resample")
        .collect()
    )

    sorted_counts = counts_df.orderBy("score", ascending=False).toArrow()
    resampled_blocks = []
    blocks_df = spark.range(-(-len(sorted_counts) // scores_per_block)).selectExpr(
        "'only' AS model", "id AS block"
    )
    for block_id, seed in blocks_df.select(
        "block", random_sort_key(["model", "block"], SEED)
    ).collect():
        block = sorted_counts.slice(block_id * scores_per_block, scores_per_block)
        resampled_blocks.append(
            bootstrap._resample_block(
                block.append_column("seed", [[seed] * len(block)]), num_resamples
            )
        )

    assert len(resampled_blocks) > 5 and actual[0].roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores)
    )
    for row, counts in zip(
        actual, np.concatenate(resampled_blocks, axis=2).swapaxes(0, 1), strict=True
    ):
        y = np.repeat([1, 0], counts.sum(axis=1))
        p = np.tile(np.asarray(sorted_counts["score"]), 2).repeat(counts.ravel())
        expected = (
            brute_force.f1(y, p >= 0.5),
            brute_force.roc_auc(y, p),
            brute_force.average_precision(y, p),
        )
        assert (row.f1, row.roc_auc, row.pr_auc) == pytest.approx(expected)


def test_bootstrap_estimates_match_plain_metrics_with_null_scores(spark):
    rows = [
        ("some", 1, 0.9),
        ("some", 0, 0.6),
        ("some", 1, None),
        ("none", 1, None),
        ("none", 0, None),
    ]
    pairs_df = local_table(spark, rows, "model string, label int, score double")
    counts_df = metrics.score_counts(pairs_df, ["model"], "score")
    expected_df = metrics.all_metrics(
        counts_df.selectExpr("*", "0.5D AS threshold"), ["model"]
    )
    estimates_df = (
        bootstrap.resampled_metrics(counts_df, ["model"], 0.5, 3)
        .where("resample = 0")
        .drop("resample")
    )
    assert_same_rows(
        collect_rows(estimates_df),
        collect_rows(expected_df.select(estimates_df.columns)),
    )


def test_bootstrap_intervals_do_not_depend_on_partitioning(spark, awkward, request):
    baseline = collect_rows(evaluation.bootstrap_metric_intervals(spark, awkward))
    request.getfixturevalue("like_a_cluster")
    assert_same_rows(
        collect_rows(evaluation.bootstrap_metric_intervals(spark, awkward)), baseline
    )


def test_undefined_metrics_have_null_intervals(spark, barren):
    intervals = evaluation.bootstrap_metric_intervals(spark, barren).collect()
    actual = {
        (row.dataset, row.metric): (row.estimate, row.ci_low, row.ci_high)
        for row in intervals
    }
    assert len(actual) == 15
    assert (
        actual["appliance", "roc_auc"]
        == actual["software", "pr_auc"]
        == (None, None, None)
    )
    assert (actual["appliance", "pr_auc"], actual["software", "f1"]) == (
        (1.0, 1.0, 1.0),
        (0.0, 0.0, 0.0),
    )


def test_pca_matches_numpy_svd(spark, awkward):
    variance, loadings, sample = (
        pd.DataFrame(collect_rows(query(spark, awkward)))
        for query in (
            analysis.pca_explained_variance,
            analysis.pca_loadings,
            analysis.pca_projection_sample,
        )
    )
    pairs = (
        pd.DataFrame(query_duckdb(awkward, features_sql.PAIR_FEATURES))
        .query("split == 'train'")
        .sort_values("pair_id")
    )
    for name, train in pairs.groupby("dataset"):
        features = train[list(PAIR_FEATURES)].astype(float).dropna(axis=1, how="all")
        imputed = features.fillna(features.median()).to_numpy()
        scaled = brute_force.fit_standardizer(imputed)(imputed)
        _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
        ratios = singular_values**2 / (singular_values**2).sum()

        actual = variance[variance.dataset == name].sort_values("component_no")
        assert actual.variance_ratio.tolist() == pytest.approx(ratios)
        assert set(actual.components_for_90) == {1 + (ratios.cumsum() < 0.9).sum()}
        for component_no in (1, 2):
            component = components[component_no - 1] * np.sign(
                max(components[component_no - 1], key=abs)
            )
            actual = loadings[
                (loadings.dataset == name) & (loadings.component_no == component_no)
            ].sort_values("rank_no")
            assert dict(zip(actual.feature, actual.loading)) == pytest.approx(
                dict(zip(features.columns, component))
            )
            assert actual.loading.abs().is_monotonic_decreasing
            projected = sample[sample.dataset == name].sort_values("pair_id")[
                f"pc{component_no}"
            ]
            assert projected.tolist() == pytest.approx(scaled @ component)


def test_pca_returns_no_components_for_zero_variance_data(spark, barren):
    assert (
        analysis.pca_explained_variance(spark, barren).count()
        == analysis.pca_loadings(spark, barren).count()
        == 0
    )
    assert {
        (row.pc1, row.pc2)
        for row in analysis.pca_projection_sample(spark, barren).collect()
    } == {(0.0, 0.0)}


def test_sample_is_uniform_and_independent_of_row_order(spark):
    ids_df = spark.range(30_000)
    samples = [
        {row.id for row in sample_rows(df, ["id"], 3_000).collect()}
        for df in (ids_df, ids_df.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 3_000
    assert np.mean([row_id < 15_000 for row_id in samples[0]]) == pytest.approx(
        0.5, abs=0.04
    )
