"""Test that the binned random forest finds optimal splits, local or distributed, without a stage per tree level."""

from __future__ import annotations

import cProfile
import pstats
from functools import partial

import numpy as np
import pytest

from tests.binned_rows import (
    FEATURES,
    make_noisy_pairs,
    save_and_reload,
    scores,
    count_completed_stages,
)
from twinshelf.kernels.forest import ForestBuilder
from twinshelf.kernels.trees import NODE_DTYPE, to_bins
from twinshelf.models.classifiers import RandomForestLearner


def impurity(weights: np.ndarray, labels: np.ndarray) -> float:
    return (weights @ labels) * (weights @ (1 - labels)) / weights.sum()


@pytest.mark.parametrize(
    ("rows_per_subtree", "max_depth"), [(5_000, 30), (600, 30), (100, 3)]
)
def test_every_node_is_optimal_for_its_bootstrap_sample(
    spark, rows_per_subtree, max_depth
):
    train_df = make_noisy_pairs(spark, 3_000)
    learner = RandomForestLearner(
        trees=2,
        max_depth=max_depth,
        rows_per_subtree=rows_per_subtree,
        max_unbinned_rows=0,
    )
    forest = learner.fit(train_df, ["x", "y"])
    train_table = train_df.toArrow()
    bins = to_bins([train_table["x"], train_table["y"]], forest.model.edges)
    labels = np.asarray(train_table["label"])
    class_weights = len(labels) / 2 / np.bincount(labels)
    votes = np.zeros(len(labels))
    for tree in forest.model.trees.collect():
        sample_counts = ForestBuilder(
            2, class_weights, max_depth, 2, 0, learner.seed
        )._draws(tree.tree_no, (0, 0), len(labels))
        weights, queue = sample_counts * class_weights[labels], [
            (0, 0, np.arange(len(labels)))
        ]
        assert [sample_counts.mean(), sample_counts.var()] == pytest.approx(
            [1, 1], abs=0.1
        )
        for node, depth, indices in queue:
            left, feature, threshold, value = np.frombuffer(tree.nodes, NODE_DTYPE)[
                node
            ].tolist()
            candidates = [
                (feature_idx, bin_idx)
                for feature_idx in (0, 1)
                for bin_idx in set(bins[feature_idx, indices].tolist())
                if depth < max_depth
            ]
            splits = {
                (feature_idx, bin_idx): (
                    indices[bins[feature_idx, indices] <= bin_idx],
                    indices[bins[feature_idx, indices] > bin_idx],
                )
                for feature_idx, bin_idx in candidates
            }
            split_impurities = {
                split: sum(
                    impurity(weights[child], labels[child]) for child in children
                )
                for split, children in splits.items()
                if min(sample_counts[child].sum() for child in children) >= 2
            }
            node_impurity = impurity(weights[indices], labels[indices])
            assert (
                split_impurities[feature, threshold] if left else node_impurity
            ) == pytest.approx(min([node_impurity, *split_impurities.values()]))
            if left:
                queue += [
                    (left + offset, depth + 1, child)
                    for offset, child in enumerate(splits[feature, threshold])
                ]
            else:
                assert value == pytest.approx(
                    np.average(labels[indices], weights=weights[indices])
                )
                votes[indices] += value
    assert scores(forest, train_df) == pytest.approx(votes / 2, abs=1e-6)


def test_stage_count_is_independent_of_depth_on_large_training_set(spark):
    fit_fns = [
        partial(
            RandomForestLearner(trees=1, max_depth=depth).fit,
            make_noisy_pairs(spark, 100_001),
            FEATURES,
        )
        for depth in (2, 30)
    ]
    assert count_completed_stages(
        spark, "deep forest", fit_fns[1]
    ) == count_completed_stages(spark, "shallow forest", fit_fns[0])


@pytest.fixture(scope="module")
def forest(spark):
    learner = RandomForestLearner(
        trees=5,
        trees_per_part=3,
        rows_per_task=400,
        rows_per_subtree=2_000,
        max_unbinned_rows=0,
    )
    return learner.fit(make_noisy_pairs(spark, 3_000), FEATURES)


def test_reloaded_forest_scoring_ignores_partitioning_and_preserves_duplicates(
    spark, forest, tmp_path
):
    df = make_noisy_pairs(spark, 500)
    reloaded = save_and_reload(spark, forest, str(tmp_path))
    assert sorted(row.tree_no for row in reloaded.model.trees.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert (
        scores(reloaded, df.union(df).repartition(3)).tolist()
        == scores(forest, df).repeat(2).tolist()
    )
    assert reloaded.score(df.limit(0)).collect() == []


def test_importances_sum_to_one_and_are_zero_for_constant_feature(spark, forest):
    importances = {
        row.feature: row.importance for row in forest.importances(spark).collect()
    }
    assert (
        importances["x"] + importances["y"] == pytest.approx(1)
        and importances["constant"] == 0
    )
    assert importances["x"] == pytest.approx(importances["y"], abs=0.2)


def test_grows_subtree_without_sorting_rows():
    # Synthetic bins: each row is sampled once and is labelled a match if its first feature's bin is above 99.
    bins = np.random.default_rng(0).integers(256, size=(2, 5_000), dtype=np.uint8)
    encoded_rows = np.vstack([bins, np.where(bins[0] > 99, 17, 1).astype(np.uint8)])
    with cProfile.Profile() as profile:
        _, (_, nodes, _) = ForestBuilder(2, np.ones(2), 30, 2, 5_000, 42).grow(
            ((0, 0, 0), [encoded_rows])
        )
    assert nodes[["left", "feature", "cut"]][0].tolist() == (1, 0, 99) and nodes[
        "value"
    ][1:].tolist() == [0, 1]
    assert not [
        name
        for name in pstats.Stats(profile).get_stats_profile().func_profiles
        if "'sort'" in name
    ]
