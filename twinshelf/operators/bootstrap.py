"""Poisson bootstrap confidence intervals for the test metrics.

In a resample, each row appears a Poisson(1) number of times. Rows with the same score and label are interchangeable,
so one Poisson draw covers all of them. Distinct scores are partitioned into blocks in descending order, each with its
own seed. Draws are never stored or shuffled. Instead, each block generates them twice: once to compute the totals that
offset lower-scoring blocks, and once to compute its partial sums for every metric.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from twinshelf.operators import metrics
from twinshelf.operators.joins import repartition_by_keys
from twinshelf.operators.sampling import SEED, random_sort_key

METRICS = (*metrics.DECISION_METRICS, *metrics.RANKING_METRICS)

# Number of draws (scores times resamples) a task holds in memory at once.
DRAWS_PER_BLOCK = 2_000_000

_CLASSES = ("matches", "non_matches")


def metric_intervals(
    counts: DataFrame,
    keys: Sequence[str],
    threshold: float,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the point ``estimate`` and percentile confidence interval for each key and ``metric``."""
    tail = (1 - confidence) / 2
    return (
        resampled_metrics(counts, keys, threshold, n_resamples)
        .unpivot([*keys, "resample"], list(METRICS), "metric", "value")
        .groupBy(*keys, "metric")
        .agg(
            expr("max(value) FILTER (WHERE resample = 0) AS estimate"),
            # Exact percentiles are safe here: each group has one value per resample, regardless of data size.
            expr(f"percentile(value, {tail}) FILTER (WHERE resample > 0) AS ci_low"),
            expr(
                f"percentile(value, {1 - tail}) FILTER (WHERE resample > 0) AS ci_high"
            ),
        )
    )


def resampled_metrics(
    counts: DataFrame,
    keys: Sequence[str],
    threshold: float,
    n_resamples: int,
    seed: int = SEED,
) -> DataFrame:
    """Compute metrics from score counts for each key and ``resample``. Resample 0 uses the observed counts."""
    block_keys = [*keys, "block"]
    scores = metrics.add_cumulative_counts(counts, keys).select(
        *keys,
        *_CLASSES,
        expr(
            f"(running_scores - 1) DIV {max(DRAWS_PER_BLOCK // n_resamples, 1)} AS block"
        ),
        expr("running_scores AS place"),
        expr("score IS NOT NULL AS scored"),
        coalesce(col("score") >= threshold, lit(False)).alias("predicted"),
    )
    scores = repartition_by_keys(
        scores.withColumn("seed", random_sort_key(block_keys, seed)), block_keys
    )

    def build_resample_table(
        block: pa.Table, **sums: np.ndarray | pa.Array
    ) -> pa.Table:
        key_columns = {
            name: pa.repeat(block[name][0], n_resamples + 1) for name in block_keys
        }
        return pa.table({**key_columns, "resample": np.arange(n_resamples + 1), **sums})

    def compute_class_totals(block: pa.Table) -> pa.Table:
        matches, non_matches = _resample_block(block.sort_by("place"), n_resamples).sum(
            axis=2
        )
        return build_resample_table(block, matches=matches, non_matches=non_matches)

    def compute_partial_sums(block: pa.Table, offsets: pa.Table) -> pa.Table:
        return build_resample_table(
            block, **_block_sums(block.sort_by("place"), offsets.sort_by("resample"))
        )

    schema = f"{scores.select(block_keys).schema.toNullable().toDDL()}, resample bigint, matches bigint, non_matches bigint"
    block_window = Window.partitionBy(*keys, "resample").orderBy("block")
    offset_columns = [
        (F.sum(name).over(block_window) - col(name)).alias(name) for name in _CLASSES
    ]
    block_offsets = (
        scores.groupBy(*block_keys)
        .applyInArrow(compute_class_totals, schema)
        .select(*block_keys, "resample", *offset_columns)
    )

    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    cogrouped = (
        scores.toDF(*scores.columns)
        .groupBy(*block_keys)
        .cogroup(block_offsets.groupBy(*block_keys))
    )
    partial_sums = cogrouped.applyInArrow(
        compute_partial_sums,
        f"{schema}, tp bigint, fp bigint, outranked double, precisions double",
    )
    sums = [
        F.sum(name).alias(name)
        for name in partial_sums.columns
        if name not in (*block_keys, "resample")
    ]
    return (
        partial_sums.groupBy(*keys, "resample")
        .agg(*sums)
        .withColumn("fn", expr("matches - tp"))
        .selectExpr(
            *keys,
            "resample",
            *metrics.decision_metrics(),
            "try_divide(outranked, double(matches) * non_matches) AS roc_auc",
            "try_divide(precisions, matches) AS pr_auc",
        )
    )


def _resample_block(block: pa.Table, n_resamples: int) -> np.ndarray:
    """Return a sorted block's counts indexed by class, resample and score. Deterministic for a given block."""
    observed = np.stack([block[name] for name in _CLASSES])[:, None, :]
    rng = np.random.default_rng(block["seed"][0].as_py() % 2**64)
    return np.concatenate(
        [observed, rng.poisson(observed, (len(_CLASSES), n_resamples, len(block)))],
        axis=1,
    )


def _block_sums(block: pa.Table, offsets: pa.Table) -> dict[str, np.ndarray | pa.Array]:
    """Compute a block's partial metric sums. ``offsets`` holds each resample's counts in higher-scoring blocks."""
    matches, non_matches = _resample_block(block, len(offsets) - 1)
    predicted = np.asarray(block["predicted"])
    scored = np.asarray(block["scored"])
    cumulative_matches = np.asarray(offsets["matches"])[:, None] + matches.cumsum(
        axis=1
    )
    cumulative_total = (
        cumulative_matches
        + np.asarray(offsets["non_matches"])[:, None]
        + non_matches.cumsum(axis=1)
    )

    def sum_auc_terms(terms: np.ndarray) -> np.ndarray | pa.Array:
        return (
            terms.sum(axis=1, where=scored)
            if scored.any()
            else pa.nulls(len(terms), pa.float64())
        )

    return {
        "matches": matches.sum(axis=1),
        "non_matches": non_matches.sum(axis=1),
        "tp": matches.sum(axis=1, where=predicted),
        "fp": non_matches.sum(axis=1, where=predicted),
        "outranked": sum_auc_terms(non_matches * (cumulative_matches - matches / 2)),
        "precisions": sum_auc_terms(
            matches * (cumulative_matches / np.maximum(cumulative_total, 1))
        ),
    }
