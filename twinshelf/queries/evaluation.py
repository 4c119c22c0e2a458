"""Evaluation of simple title similarity scores as baselines for the match classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinshelf.datasets import TEST, VALID, filter_by_split
from twinshelf.functions.values import round_half_even
from twinshelf.operators import bootstrap, metrics, thresholds
from twinshelf.operators.features import title_overlap
from twinshelf.operators.frames import (
    local_table,
    alias_columns,
    union_with_source,
    union_all,
)
from twinshelf.queries.features import tfidf_pair_cosine
from twinshelf.queries.inputs import retail_feature_matrix
from twinshelf.sources.tables import TEXT_FIELDS, Tables
from twinshelf.sources.workspace import materialize

_SIMILARITIES = ("word_overlap", "tfidf_cos", "emb_cos")
_CURVE_DECIMALS = 6


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every candidate TF-IDF cosine threshold on the retail validation pairs."""
    score = round_half_even("tfidf_cos", thresholds.CANDIDATE_DECIMALS)
    counts = metrics.score_counts(
        tfidf_pair_cosine(spark, folder, VALID), ["split"], score
    )
    return thresholds.sweep_thresholds(counts, "split").drop("split")


def threshold_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the TF-IDF cosine threshold for each metric on the retail validation pairs and evaluate it on test."""
    score = round_half_even("tfidf_cos", thresholds.CANDIDATE_DECIMALS)
    scored = tfidf_pair_cosine(spark, folder, VALID, TEST).select(
        "split", "label", score.alias("cosine")
    )
    return thresholds.compare_metrics(materialize(scored), "cosine")


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve for TF-IDF cosine similarity on the retail test pairs."""
    return metrics.roc_points(_test_curve(spark, folder), [])


def precision_recall_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full precision-recall curve for TF-IDF cosine similarity on the retail test pairs."""
    return metrics.precision_recall_points(_test_curve(spark, folder), [])


def similarity_baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each title similarity's threshold on validation, evaluate it on test, and flag the best by F1."""
    rounded = {
        name: round_half_even(name, thresholds.CANDIDATE_DECIMALS)
        for name in _SIMILARITIES
    }
    scored = retail_feature_matrix(spark, folder, VALID, TEST).select(
        "split", "label", *alias_columns(**rounded)
    )
    results = thresholds.evaluate(materialize(scored), _SIMILARITIES, "score_name")
    return metrics.mark_best(
        results.drop("pairs", "matches"), "score_name", "f1", _SIMILARITIES
    )


def ranking_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC and average precision for word overlap, per dataset and split."""
    keys = ["dataset", "split"]
    return metrics.auc_metrics(
        metrics.score_counts(_word_overlap_scores(spark, folder), keys, "score"), keys
    )


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix on the test pairs at a word overlap threshold of 0.5."""
    return metrics.confusion_matrix(_test_outcomes(spark, folder), ["dataset"])


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-class test precision, recall and F1, plus accuracy and averages, at a word overlap threshold of 0.5."""
    return metrics.classification_report(_test_outcomes(spark, folder), ["dataset"])


def bootstrap_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate 95% confidence intervals for the word overlap test metrics from 1,000 bootstrap resamples."""
    return bootstrap.metric_intervals(
        _test_score_counts(spark, folder), ["dataset"], thresholds.DEFAULT_THRESHOLD
    )


def _word_overlap_scores(spark: SparkSession, folder: str) -> DataFrame:
    pairs = Tables(spark, folder).pairs(spread=True)
    scored = {
        name: df.select("split", "label", title_overlap(df).alias("score"))
        for name, df in pairs.items()
    }
    return union_with_source(scored)


def _test_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count test pairs by score. Unlabelled placeholder rows keep every dataset present without affecting counts."""
    placeholders = local_table(
        spark, [(name, 0.0) for name in TEXT_FIELDS], "dataset string, score double"
    )
    return metrics.score_counts(
        union_all(
            [filter_by_split(_word_overlap_scores(spark, folder), TEST), placeholders]
        ),
        ["dataset"],
        "score",
    )


def _test_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    counts = _test_score_counts(spark, folder).withColumn(
        "threshold", lit(thresholds.DEFAULT_THRESHOLD)
    )
    return metrics.outcome_counts(counts, ["dataset"])


def _test_curve(spark: SparkSession, folder: str) -> DataFrame:
    score = round_half_even("tfidf_cos", _CURVE_DECIMALS)
    return metrics.add_cumulative_counts(
        metrics.score_counts(tfidf_pair_cosine(spark, folder, TEST), [], score), []
    )
