"""Training jobs. Models are fitted on the train split and tuned on validation; test is used only for reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame

from twinshelf.datasets import TEST, TRAIN, VALID, filter_by_split
from twinshelf.models.bundle import Bundle
from twinshelf.models.classifiers import (
    LEARNERS,
    Classifier,
    Learner,
    LogisticClassifier,
    fit_classifiers,
)
from twinshelf.models.encoders import TitleEncoder
from twinshelf.models.featurizer import LABELLED_PAIR_COLUMNS, Featurizer
from twinshelf.models.vector_cache import VectorCache
from twinshelf.operators import metrics, thresholds
from twinshelf.operators.frames import local_table, union_with_source
from twinshelf.session import run_concurrently
from twinshelf.sources.snapshot import Snapshot
from twinshelf.sources.store import StagedVersion, Store
from twinshelf.sources.workspace import materialize


class Scorer(Protocol):
    def score(self, df: DataFrame, output_col: str, /) -> DataFrame:
        """Add each row's match probability as the column ``output_col``."""


@dataclass(frozen=True)
class ModelComparison:
    """Evaluation results for classifiers compared on the same held-out pairs.

    ``scored`` holds the validation and test pairs, with a probability column named after each classifier.
    ``results`` holds each classifier's threshold and test metrics.
    """

    classifiers: dict[str, Classifier]
    scored: DataFrame
    results: DataFrame
    metrics: dict[str, dict[str, Any]]

    @classmethod
    def run(
        cls,
        matrix: DataFrame,
        entries: Mapping[str, tuple[Learner, Sequence[str]]],
        key_col: str,
        metric: str = "f1",
    ) -> ModelComparison:
        """Fit and evaluate each model on a materialized feature matrix. ``key_col`` names the results' key column."""
        spark = matrix.sparkSession
        classifiers = fit_all(filter_by_split(matrix, TRAIN), entries)
        scored = score_held_out(matrix, classifiers)
        evaluated = thresholds.evaluate(scored, list(entries), key_col, metric)
        evaluated = evaluated.withColumnsRenamed(
            {"pairs": "test_pairs", "matches": "test_matches"}
        )
        values_by_model = {
            name: values for name, *values in evaluated.take(len(entries))
        }
        rows = [
            (name, len(classifiers[name].features), *values_by_model[name])
            for name in entries
        ]
        schema = evaluated.selectExpr(
            key_col, "0 AS n_features", f"* EXCEPT ({key_col})"
        ).schema
        metrics_by_model = {
            row[0]: dict(zip(schema.names[1:], row[1:])) for row in rows
        }
        return cls(
            classifiers, scored, local_table(spark, rows, schema), metrics_by_model
        )

    @property
    def winner(self) -> str:
        """The name of the model with the highest test F1. Ties go to the first model listed."""
        return max(self.metrics, key=lambda name: self.metrics[name]["f1"])

    def decisions(self, model_name: str) -> DataFrame:
        """Return one model's ``probability`` and prediction for each validation and test pair."""
        scored = self.scored.selectExpr(
            *LABELLED_PAIR_COLUMNS, f"{model_name} AS probability"
        )
        return thresholds.apply_threshold(scored, self.metrics[model_name]["threshold"])


def fit_all(
    train: DataFrame, entries: Mapping[str, tuple[Learner, Sequence[str]]]
) -> dict[str, Classifier]:
    return dict(zip(entries, fit_classifiers(train, list(entries.values()))))


def score_held_out(matrix: DataFrame, classifiers: Mapping[str, Scorer]) -> DataFrame:
    """Score a materialized matrix's validation and test pairs, naming a probability column after each classifier.

    The result is materialized for reuse unless all classifiers are logistic, as those scores are cheap to recompute.
    """
    held_out = filter_by_split(matrix, VALID, TEST)
    for name, classifier in classifiers.items():
        held_out = classifier.score(held_out, name)
    scored = held_out.select(*LABELLED_PAIR_COLUMNS, *classifiers)
    return (
        scored
        if all(isinstance(clf, LogisticClassifier) for clf in classifiers.values())
        else materialize(scored)
    )


def predict_held_out(matrix: DataFrame, classifier: Scorer) -> DataFrame:
    """Return each validation and test pair's ``probability`` and prediction at the threshold tuned on validation."""
    scored = score_held_out(matrix, {"probability": classifier})
    return thresholds.apply_threshold(
        scored, thresholds.find_best_threshold(scored, "probability")
    )


def train_bundle(
    pairs: DataFrame,
    dataset: str,
    learner: Learner,
    encoder: TitleEncoder | None,
    output: str,
    metric: str = "f1",
) -> ModelComparison:
    """Fit one learner on pairs with structural features and publish it as a bundle."""
    featurizer, comparison = _train(pairs, [learner], encoder, metric)
    with Store(pairs.sparkSession, output).publish() as staged:
        _write_best_model(staged, featurizer, comparison, dataset)
    return comparison


def train_and_select(
    snapshot: Snapshot,
    dataset: str,
    encoder: TitleEncoder | None,
    output: str,
    learners: Sequence[Learner] = tuple(LEARNERS.values()),
    vector_cache: str | None = None,
    metric: str = "f1",
) -> DataFrame:
    """Fit all learners on one dataset in a snapshot, publish the best model as a bundle, and return the comparison.

    Thresholds are tuned for ``metric``, one of ``thresholds.METRICS``. The output also includes each model's curves,
    metrics and feature ``importances``, plus the best model's confusion matrix and classification report.
    Title embeddings are cached in ``vector_cache`` (under ``output`` by default), so later runs encode only new titles.
    """
    spark = snapshot.version.spark
    cached_encoder = (
        VectorCache(spark, vector_cache or f"{output}/title_vectors", encoder)
        if encoder
        else None
    )
    featurizer, comparison = _train(
        snapshot.pairs(dataset), learners, cached_encoder, metric
    )
    is_best_expr = f"model = '{comparison.winner}' AS is_best"
    results = comparison.results.selectExpr("*", is_best_expr)

    test = filter_by_split(comparison.scored, TEST).unpivot(
        "label", list(comparison.classifiers), "model", "probability"
    )
    curves = metrics.add_cumulative_counts(
        metrics.score_counts(test, ["model"], "probability"), ["model"]
    )
    importances = union_with_source(
        {name: clf.importances(spark) for name, clf in comparison.classifiers.items()},
        "model",
    )
    tables = {
        "comparison": results,
        "importances": importances.selectExpr("*", is_best_expr),
        "roc_points": metrics.roc_points(curves, ["model"]),
        "precision_recall_points": metrics.precision_recall_points(curves, ["model"]),
        "confusion_counts": metrics.confusion_matrix(
            results.filter("is_best"), ["model"]
        ),
        "per_class_report": metrics.classification_report(
            results.filter("is_best"), ["model"]
        ),
    }
    with Store(spark, output).publish() as staged:
        run_concurrently(
            spark,
            [partial(staged.write_table, name, df) for name, df in tables.items()],
        )
        _write_best_model(staged, featurizer, comparison, dataset)
    return results


def _train(
    pairs: DataFrame,
    learners: Sequence[Learner],
    encoder: TitleEncoder | None,
    metric: str,
) -> tuple[Featurizer, ModelComparison]:
    featurizer, matrix = Featurizer.fit_transform(pairs, encoder)
    entries = {learner.kind: (learner, featurizer.features) for learner in learners}
    return featurizer, ModelComparison.run(
        materialize(matrix), entries, "model", metric
    )


def _write_best_model(
    staged: StagedVersion,
    featurizer: Featurizer,
    comparison: ModelComparison,
    dataset: str,
) -> None:
    best_metrics = comparison.metrics[comparison.winner]
    Bundle(
        featurizer,
        comparison.classifiers[comparison.winner],
        best_metrics["threshold"],
        dataset,
        best_metrics,
    ).write(staged)
    summary = {
        "per_model": comparison.metrics,
        "best_model": comparison.winner,
        "n_features": len(featurizer.features),
    }
    staged.write_document("metrics", summary)
