"""Run the tree ensemble queries at their default sizes of 400 and 500 trees in a separate Spark application."""

from __future__ import annotations

from functools import partial
from threading import Lock

from tests.support import collect_rows
from twinshelf.models.classifiers import GradientBoostingLearner, RandomForestLearner
from twinshelf.queries import modelling
from twinshelf.session import build_session, run_concurrently

# Within each chain, later queries depend on the output stored by the first.
CHAINS = [
    ["train_and_select_model", "reload_bundle_and_rescore", "training_run_importances"],
    ["boosted_match_scores", "boosted_feature_importance"],
    ["feature_ablation"],
    ["tune_boosted_model"],
    ["forest_match_scores", "logistic_coefficients"],
]


def run_all(folder: str, scratch: str) -> dict[str, list[dict]]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": scratch,
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    for learner_cls in (RandomForestLearner, GradientBoostingLearner):
        learner_cls.fit = _shared(learner_cls.fit)

    def run_chain(chain: list[str]) -> dict[str, list[dict]]:
        return {
            name: collect_rows(getattr(modelling, name)(spark, folder))
            for name in chain
        }

    results = run_concurrently(spark, [partial(run_chain, chain) for chain in CHAINS])
    spark.stop()
    return {
        name: rows for chain_result in results for name, rows in chain_result.items()
    }


def _shared(fit):
    """Memoize ``fit`` by learner settings and features. This is safe because all queries train on the same pairs."""
    model_cache, locks = {}, {}

    def fit_once(learner, train, features):
        with locks.setdefault(key := (learner, *features), Lock()):
            if key not in model_cache:
                model_cache[key] = fit(learner, train, features)
        return model_cache[key]

    return fit_once
