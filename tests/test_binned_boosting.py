"""Test that histogram-based gradient boosting reproduces Spark ML's model in fewer stages."""

from __future__ import annotations

import os
import socket
from contextlib import suppress
from dataclasses import replace
from functools import partial

import pytest

from tests.binned_rows import (
    FEATURES,
    make_noisy_pairs,
    save_and_reload,
    scores,
    count_completed_stages,
)
from tests.support import assert_same_rows, collect_rows
from twinshelf.models import boosting
from twinshelf.models.classifiers import (
    GradientBoostingLearner,
    TruncatedBoostedClassifier,
)
from twinshelf.plans.training import fit_all


def test_matches_spark_ml_without_subsampling(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    train_df = make_noisy_pairs(spark, 3_000)
    learner = GradientBoostingLearner(
        rounds=5, max_depth=3, row_share=1.0, feature_share=1.0
    )
    expected = learner.fit(train_df, FEATURES)
    actual = replace(learner, max_unbinned_rows=0).fit(train_df, FEATURES)
    assert scores(actual, train_df) == pytest.approx(
        scores(expected, train_df), abs=1e-5
    )
    assert_same_rows(
        collect_rows(actual.importances(spark)),
        collect_rows(expected.importances(spark)),
        tolerance=1e-5,
    )


def test_large_training_set_uses_one_stage_per_tree_level(spark):
    fit_fns = [
        partial(
            GradientBoostingLearner(rounds=rounds, max_depth=2).fit,
            make_noisy_pairs(spark, 100_001),
            FEATURES,
        )
        for rounds in (1, 2)
    ]
    assert (
        count_completed_stages(spark, "two trees", fit_fns[1])
        - count_completed_stages(spark, "one tree", fit_fns[0])
        == 2
    )


def test_truncated_saved_model_matches_shorter_fit_regardless_of_partitioning(
    spark, monkeypatch, tmp_path
):
    train_df = make_noisy_pairs(spark, 3_000)
    learner = GradientBoostingLearner(
        rounds=2, max_depth=2, rows_per_task=400, max_unbinned_rows=0
    )
    two_tree_scores = scores(learner.fit(train_df, FEATURES), train_df)
    monkeypatch.setattr(boosting, "_ROWS_WORTH_A_TASK", 1_000)
    three_tree_model = save_and_reload(
        spark,
        replace(learner, rounds=3).fit(train_df.repartition(3), FEATURES),
        str(tmp_path),
    )
    assert (
        scores(TruncatedBoostedClassifier(three_tree_model, 2), train_df).tolist()
        == two_tree_scores.tolist()
        != scores(three_tree_model, train_df).tolist()
    )


def test_fit_all_shares_stages_and_matches_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    train_df = make_noisy_pairs(spark, 3_000)
    deep_learner = GradientBoostingLearner(rounds=3, max_depth=3, max_unbinned_rows=0)
    batched_models = {}
    specs = {
        "shallow": (
            replace(deep_learner, max_depth=2, row_share=0.5),
            ["constant", "y"],
        ),
        "deep": (deep_learner, FEATURES),
    }
    fewer_round_specs = {
        name: (replace(base_learner, rounds=base_learner.max_depth - 1), features)
        for name, (base_learner, features) in specs.items()
    }
    n_stages = count_completed_stages(
        spark, "longer fits", lambda: batched_models.update(fit_all(train_df, specs))
    )
    assert (
        n_stages
        - count_completed_stages(
            spark, "shorter fits", partial(fit_all, train_df, fewer_round_specs)
        )
        == deep_learner.max_depth
    )
    for name, (learner, features) in specs.items():
        standalone_model = learner.fit(train_df, features)
        assert (
            scores(batched_models[name], train_df).tolist()
            == scores(standalone_model, train_df).tolist()
        )
        assert batched_models[name].gains == standalone_model.gains


@pytest.mark.skipif(
    not hasattr(socket, "TCP_QUICKACK"),
    reason="only Linux can be asked to acknowledge at once",
)
def test_single_fit_computes_histograms_with_tcp_nodelay(spark, monkeypatch):
    original_histograms = boosting.residual_histograms

    def compute_histograms_with_nodelay_check(*args):
        nodelay_flags = []
        for fd in map(int, os.listdir("/proc/self/fd")):
            with suppress(OSError):
                if os.readlink(f"/proc/self/fd/{fd}").startswith("socket:"):
                    with socket.socket(fileno=os.dup(fd)) as connection:
                        nodelay_flags.append(
                            connection.getsockopt(
                                socket.IPPROTO_TCP, socket.TCP_NODELAY
                            )
                        )
        if not nodelay_flags or not all(nodelay_flags):
            raise RuntimeError("the worker's connection holds short messages back")
        return original_histograms(*args)

    monkeypatch.setattr(
        boosting, "residual_histograms", compute_histograms_with_nodelay_check
    )
    classifier = GradientBoostingLearner(
        rounds=2, max_depth=2, max_unbinned_rows=0
    ).fit(make_noisy_pairs(spark, 500), FEATURES)
    assert len(classifier.model.trees) == 2
