"""Per-group distributions of a numeric column: summary statistics, histograms, box plots and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    kurtosis,
    least,
    skewness,
    stddev_samp,
    when,
)

from twinshelf.operators.frames import alias_columns
from twinshelf.operators.joins import broadcast_if_small, materialize_statistics
from twinshelf.operators.quantiles import QUARTILES, percentiles, rank_values

FENCE_IQR_MULTIPLIER = 1.5
# Values within this tolerance of an IQR fence or bin edge are treated as equal to it.
TOLERANCE = 1e-9


def describe(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max, exact quartiles and population skewness and kurtosis per key."""
    has_variance = F.min(value_col) < F.max(value_col)
    summary = df.groupBy(*keys).agg(
        *alias_columns(
            n_values=count(value_col),
            n_missing=count_if(isnull(value_col)),
            mean=avg(value_col),
            std=stddev_samp(value_col),
            min=F.min(value_col),
            max=F.max(value_col),
            skewness=when(has_variance, skewness(value_col)),
            excess_kurtosis=when(has_variance, kurtosis(value_col)),
        )
    )
    return summary.join(
        percentiles(rank_values(df, keys, value_col), keys, QUARTILES),
        list(keys),
        "left",
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int, count_col: str
) -> DataFrame:
    """Count values in equal-width bins between each key's minimum and maximum, including empty bins.

    A value on an inner edge belongs to the upper bin. A key with a single distinct value gets a range of width 1.
    """
    non_null = df.select(*keys, col(value_col).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = materialize_statistics(
        non_null.groupBy(*keys).agg(
            expr(f"min(value) - {margin} AS low"),
            expr(f"max(value) + {margin} AS high"),
        )
    )
    bin_no = expr(
        f"least(int(try_divide({bins} * (value - low), high - low) + {TOLERANCE}), {bins - 1}) AS bin_no"
    )
    counts = (
        non_null.join(broadcast_if_small(ranges), list(keys))
        .groupBy(*keys, bin_no)
        .agg(count("*").alias(count_col))
    )
    edges = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
    )
    return (
        edges.unionByName(counts, allowMissingColumns=True)
        .groupBy(*keys, "bin_no")
        .agg(*[F.max(name).alias(name) for name in ("bin_low", "bin_high", count_col)])
        .fillna(0, [count_col])
    )


def box_plot_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute quartiles, IQR fences, whiskers and the outlier count for each key with non-null values."""
    ranked = rank_values(df, keys, value_col)
    inlier_value = when(_outlier_direction("value").isNull(), col("value"))
    return (
        ranked.join(_compute_iqr_fences(ranked, keys), list(keys))
        .groupBy(*keys, *QUARTILES, "low_fence", "high_fence")
        .agg(
            *alias_columns(
                n_values=F.sum("copies"),
                whisker_low=least(F.min(inlier_value), "q1"),
                whisker_high=greatest(F.max(inlier_value), "q3"),
                outliers=F.sum(when(inlier_value.isNull(), col("copies")).otherwise(0)),
            )
        )
    )


def outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return rows outside their key's IQR fences, with the ``direction`` ('low' or 'high') and ``fence`` crossed."""
    return (
        df.join(_compute_iqr_fences(rank_values(df, keys, value_col), keys), list(keys))
        .withColumn("direction", _outlier_direction(value_col))
        .filter("direction IS NOT NULL")
        .selectExpr(
            *df.columns,
            "direction",
            "if(direction = 'low', low_fence, high_fence) AS fence",
        )
    )


def _compute_iqr_fences(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    margin = f"{FENCE_IQR_MULTIPLIER}D * (q3 - q1)"
    quartiles = percentiles(ranked, keys, QUARTILES)
    return broadcast_if_small(
        quartiles.selectExpr(
            "*", f"q1 - {margin} AS low_fence", f"q3 + {margin} AS high_fence"
        )
    )


def _outlier_direction(value_col: str) -> Column:
    return expr(
        f"CASE WHEN {value_col} < low_fence - {TOLERANCE} THEN 'low' "
        f"WHEN {value_col} > high_fence + {TOLERANCE} THEN 'high' END"
    )
