"""Decision threshold tuning on validation pairs and evaluation on test pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from twinshelf.datasets import TEST, VALID, filter_by_split
from twinshelf.functions.values import round_half_even
from twinshelf.operators import metrics
from twinshelf.operators.frames import fill_missing_keys
from twinshelf.operators.joins import broadcast_if_small, materialize_statistics
from twinshelf.operators.ordering import add_running_totals, top_per_key
from twinshelf.operators.quantiles import quantile_grid

DEFAULT_THRESHOLD = 0.5
MAX_CANDIDATES = 500
CANDIDATE_DECIMALS = 4

# Supported tuning metrics as (tp, fp, fn) weights. Each metric is tp / (tp + fp + fn) over the weighted counts.
METRICS = {
    "precision": (1, 1, 0),
    "recall": (1, 0, 1),
    "f1": (2, 1, 1),
    "f0.5": (5, 4, 1),
    "f2": (5, 1, 4),
}


def metric_value(metric: str) -> Column:
    """Compute one of ``METRICS`` from the ``tp``, ``fp`` and ``fn`` columns, or 0 if the denominator is zero."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {list(METRICS)}")
    tp, fp, fn = (
        weight * col(name) for weight, name in zip(METRICS[metric], ("tp", "fp", "fn"))
    )
    return coalesce(try_divide(tp, tp + fp + fn), lit(0.0))


def sweep_thresholds(counts: DataFrame, key: str, metric: str = "f1") -> DataFrame:
    """Evaluate every candidate threshold on each key's score counts. ``is_best`` marks the lowest optimal threshold.

    Candidates are the distinct rounded scores, or evenly spaced quantiles if there are too many. Each score is
    bucketed by the highest candidate at or below it, so all candidates are evaluated in one pass.
    """
    values = counts.selectExpr(
        key,
        "score AS value",
        "matches",
        "non_matches",
        "matches + non_matches AS copies",
    )
    ranked = add_running_totals(values, [key], ["value"], ["copies"])
    candidates = materialize_statistics(_candidate_thresholds(ranked, key))
    bucketed_scores = ranked.join(broadcast_if_small(candidates), key).select(
        key,
        _count_at_most("candidates", "value").alias("candidate_no"),
        "matches",
        "non_matches",
    )
    indexed_candidates = candidates.select(key, posexplode("candidates")).selectExpr(
        key,
        "pos + 1 AS candidate_no",
        "col AS threshold",
        "0L AS matches",
        "0L AS non_matches",
    )
    key_window = Window.partitionBy(key)
    descending_window = key_window.orderBy(desc("candidate_no"))
    tp = F.sum("matches").over(descending_window)
    fp = F.sum("non_matches").over(descending_window)
    return (
        indexed_candidates.unionByName(bucketed_scores, allowMissingColumns=True)
        .groupBy(key, "candidate_no")
        .agg(
            F.max("threshold").alias("threshold"),
            *[F.sum(name).alias(name) for name in ("matches", "non_matches")],
        )
        .withColumns({"tp": tp, "fp": fp, "fn": F.sum("matches").over(key_window) - tp})
        .filter("candidate_no > 0")
        .drop("matches", "non_matches")
        .withColumn(metric, metric_value(metric))
        .withColumn(
            "is_best",
            row_number().over(
                key_window.orderBy(metric_value(metric).desc(), "candidate_no")
            )
            == 1,
        )
    )


def find_best_threshold(scored: DataFrame, score_col: str) -> float:
    """Return the threshold that maximizes F1 on the validation split, or the default if that split is empty."""
    sweep = sweep_thresholds(
        _counts_by_name(filter_by_split(scored, VALID), [score_col], "name"), "name"
    )
    best = sweep.filter("is_best").first()
    return best.threshold if best else DEFAULT_THRESHOLD


def evaluate(
    scored: DataFrame, score_cols: Sequence[str], name_col: str, metric: str = "f1"
) -> DataFrame:
    """Tune a threshold for each score column on the validation split and evaluate it on the test split.

    Returns one row per score column, identified by ``name_col``, with the columns of ``metrics.all_metrics``.
    """
    valid, test = (
        _counts_by_name(filter_by_split(scored, split), score_cols, name_col)
        for split in (VALID, TEST)
    )
    best = (
        sweep_thresholds(valid, name_col, metric)
        .filter("is_best")
        .select(name_col, "threshold")
    )
    tuned = materialize_statistics(
        fill_missing_keys(best, [name_col], score_cols, []).fillna(DEFAULT_THRESHOLD)
    )
    test_metrics = metrics.all_metrics(
        test.join(broadcast_if_small(tuned), name_col), [name_col]
    )
    zero_fill_cols = ["pairs", "matches", *metrics.OUTCOMES, *metrics.DECISION_METRICS]
    return (
        tuned.join(test_metrics, [name_col, "threshold"], "left")
        .select(*test_metrics.columns)
        .fillna(0, zero_fill_cols)
    )


def compare_metrics(scored: DataFrame, score_col: str) -> DataFrame:
    """Return the best validation ``threshold`` and value for each ``metric``, with the results on the test split."""
    valid, test = (
        _counts_by_name(filter_by_split(scored, split), [score_col], "name")
        for split in (VALID, TEST)
    )
    metric_names = explode(lit(list(METRICS)))
    value = coalesce(
        *[when(col("metric") == metric, metric_value(metric)) for metric in METRICS]
    )
    sweep_by_metric = (
        sweep_thresholds(valid, "name")
        .withColumn("metric", metric_names)
        .groupBy("metric")
    )
    best_threshold = min_by("threshold", struct(-value, "candidate_no"))
    best = sweep_by_metric.agg(
        best_threshold.alias("threshold"), F.max(value).alias("valid_value")
    )
    tuned = materialize_statistics(
        fill_missing_keys(best, ["metric"], METRICS, []).fillna(
            DEFAULT_THRESHOLD, ["threshold"]
        )
    )
    test_with_thresholds = test.withColumn("metric", metric_names).join(
        broadcast_if_small(tuned), "metric"
    )
    outcomes = tuned.join(
        metrics.outcome_counts(test_with_thresholds, ["metric"]), "metric", "left"
    )
    return outcomes.fillna(0, list(metrics.OUTCOMES)).withColumn("test_value", value)


def apply_threshold(
    scored: DataFrame, threshold: float, score_col: str = "probability"
) -> DataFrame:
    """Add ``threshold`` and ``predicted`` columns. The prediction is 1 if score >= threshold, otherwise 0."""
    return scored.withColumns(
        {
            "threshold": lit(threshold),
            "predicted": (col(score_col) >= threshold).cast("int"),
        }
    )


def _counts_by_name(
    scored: DataFrame, score_cols: Sequence[str], name_col: str
) -> DataFrame:
    return metrics.score_counts(
        scored.unpivot("label", list(score_cols), name_col, "score"),
        [name_col],
        "score",
    )


def _candidate_thresholds(ranked: DataFrame, key: str) -> DataFrame:
    rounded = ranked.select(
        key, round_half_even("value", CANDIDATE_DECIMALS).alias("rounded")
    ).distinct()
    capped_scores = top_per_key(
        rounded, [key], ["rounded"], MAX_CANDIDATES + 1, "place"
    )
    combined = capped_scores.unionByName(
        quantile_grid(ranked, [key], MAX_CANDIDATES - 1), allowMissingColumns=True
    )
    candidates_expr = f"if(count(rounded) <= {MAX_CANDIDATES}, collect_list(rounded), collect_list(quantile))"
    return combined.groupBy(key).agg(
        expr(f"sort_array({candidates_expr}) AS candidates")
    )


def _count_at_most(array_col: str, value_col: str) -> Column:
    """Count the candidates in a sorted array that are less than or equal to the value, using binary search."""
    strides = lit([2**bit for bit in reversed(range(MAX_CANDIDATES.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            try_element_at(array_col, count + stride) <= col(value_col), count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
