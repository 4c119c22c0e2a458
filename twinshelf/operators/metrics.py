"""Exact binary classification metrics for match scores, computed for any number of groups at once.

All metrics derive from :func:`score_counts`, which aggregates tied scores into one row to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, lit

from twinshelf.functions.values import as_column
from twinshelf.operators.joins import materialize_statistics
from twinshelf.operators.ordering import add_running_totals

OUTCOMES = ("tp", "fp", "fn", "tn")
DECISION_METRICS = ("precision", "recall", "f1")
RANKING_METRICS = ("roc_auc", "pr_auc")


def score_counts(
    scored: DataFrame, keys: Sequence[str], score_col: Column | str
) -> DataFrame:
    """Count ``matches`` (label 1) and ``non_matches`` (other labels) per key and distinct ``score``."""
    return scored.groupBy(*keys, as_column(score_col).alias("score")).agg(
        expr("count_if(label = 1) AS matches"),
        expr("count_if(label != 1) AS non_matches"),
    )


def add_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add running and total ``scores``, ``matches`` and ``non_matches`` to score counts, by descending score."""
    count_cols = ["scores", "matches", "non_matches"]
    return add_running_totals(
        counts.withColumn("scores", lit(1)), keys, [desc("score")], count_cols
    )


def auc_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` (ties count as 0.5) and ``pr_auc`` (step-wise average precision); null if undefined."""
    return (
        add_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*_size_aggregates(), *_auc_aggregates())
    )


def outcome_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count TP, FP, FN and TN per key, predicting a match when ``score`` is at least the ``threshold`` column."""
    return counts.groupBy(*keys).agg(*_outcome_aggregates())


def all_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals, confusion counts, precision, recall, F1 and AUCs from score counts with a ``threshold``."""
    aggregated = (
        add_cumulative_counts(counts, keys)
        .groupBy(*keys, "threshold")
        .agg(*_size_aggregates(), *_outcome_aggregates(), *_auc_aggregates())
    )
    return aggregated.selectExpr(
        *keys,
        "pairs",
        "matches",
        "threshold",
        *OUTCOMES,
        *decision_metrics(),
        *RANKING_METRICS,
    )


def decision_metrics() -> list[str]:
    """Return SQL expressions for the match class's precision, recall and F1 from ``tp``, ``fp`` and ``fn``."""
    return [
        f"{formula} AS {name}"
        for name, formula in _class_metrics("tp", "fp", "fn").items()
    ]


def confusion_matrix(confusion_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per key, with columns ``label``, ``predicted`` and ``pairs``."""
    return confusion_counts.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, predicted, pairs)",
    )


def classification_report(
    confusion_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    no_match_metrics = _class_metrics("tn", "fn", "fp").values()
    match_metrics = _class_metrics("tp", "fp", "fn").values()
    total = "tp + fp + fn + tn"
    entries = {
        "no_match": [*no_match_metrics, "tn + fp"],
        "match": [*match_metrics, "tp + fn"],
        "accuracy": ["NULL", "NULL", _share("tp + tn", total), total],
        "macro": [
            *[f"({x} + {y}) / 2" for x, y in zip(no_match_metrics, match_metrics)],
            total,
        ],
        "weighted": [
            *[
                _share(f"{x} * (tn + fp) + {y} * (tp + fn)", total)
                for x, y in zip(no_match_metrics, match_metrics)
            ],
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return confusion_counts.selectExpr(
        *keys,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def roc_points(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all ROC curve points from :func:`add_cumulative_counts` output. Point 0 predicts no matches."""
    return _curve_points(cumulative_counts, keys).selectExpr(
        *keys,
        "point_no",
        "score",
        "tp",
        "fp",
        "try_divide(fp, total_non_matches) AS fpr",
        "try_divide(tp, total_matches) AS tpr",
    )


def precision_recall_points(
    cumulative_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute all precision-recall curve points and the random baseline from :func:`add_cumulative_counts` output."""
    return _curve_points(cumulative_counts, keys).selectExpr(
        *keys,
        "point_no",
        "score",
        "tp + fp AS selected",
        "if(point_no = 0, 1, tp / (tp + fp)) AS precision",
        "if(point_no = 0, 0, try_divide(tp, total_matches)) AS recall",
        "try_divide(total_matches, total_matches + total_non_matches) AS baseline",
    )


def mark_best(
    comparison: DataFrame, name_col: str, metric_col: str, candidates: Sequence[str]
) -> DataFrame:
    """Given one row per candidate, flag the highest metric with ``is_best``, breaking ties by ``candidates`` order."""
    results = materialize_statistics(comparison)
    best = results.orderBy(
        desc(metric_col), array_position(lit(list(candidates)), col(name_col))
    ).first()
    return results.withColumn("is_best", col(name_col) == best[name_col])


def _curve_points(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_cols = ("total_matches", "total_non_matches")
    points = cumulative_counts.selectExpr(
        *keys,
        *total_cols,
        "running_scores AS point_no",
        "running_matches AS tp",
        "running_non_matches AS fp",
        "score",
    )
    start_points = (
        cumulative_counts.groupBy(*keys)
        .agg(*map(F.max, total_cols))
        .selectExpr("*", "0L", "0L", "0L", "NULL")
    )
    return points.union(start_points)


def _size_aggregates() -> list[Column]:
    return [
        expr("sum(matches + non_matches) AS pairs"),
        expr("sum(matches) AS matches"),
    ]


def _outcome_aggregates() -> list[Column]:
    return [
        expr("sum(if(score >= threshold, matches, 0)) AS tp"),
        expr("sum(if(score >= threshold, non_matches, 0)) AS fp"),
        expr("sum(if(score >= threshold, 0, matches)) AS fn"),
        expr("sum(if(score >= threshold, 0, non_matches)) AS tn"),
    ]


def _auc_aggregates() -> list[Column]:
    non_null_filter = "FILTER (WHERE score IS NOT NULL)"
    mann_whitney_u = (
        f"sum(non_matches * (running_matches - matches / 2)) {non_null_filter}"
    )
    precision_sum = f"sum(matches * try_divide(running_matches, running_matches + running_non_matches)) {non_null_filter}"
    return [
        expr(
            f"try_divide({mann_whitney_u}, double(sum(matches)) * sum(non_matches)) AS roc_auc"
        ),
        expr(f"try_divide({precision_sum}, sum(matches)) AS pr_auc"),
    ]


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, str]:
    return {
        "precision": _share(tp_col, f"{tp_col} + {fp_col}"),
        "recall": _share(tp_col, f"{tp_col} + {fn_col}"),
        "f1": _share(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
