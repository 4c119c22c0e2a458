"""Exact, linearly interpolated quantiles: quantile p is at position p * (n - 1) of the sorted values.

Spark's ``percentile`` collects all distinct values of a group in a single task. These functions rank the distinct
values across the cluster and use integer arithmetic to select the one or two values that bracket each position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
)

from twinshelf.operators.ordering import add_running_totals

QUARTILES = {"q1": 25, "median": 50, "q3": 75}


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the distinct non-null values per key with ``copies``, ``running_copies`` and ``total_copies`` counts."""
    counts = df.groupBy(*keys, col(value_col).cast("double").alias("value")).agg(
        count(value_col).alias("copies")
    )
    return add_running_totals(counts.filter("copies > 0"), keys, ["value"], ["copies"])


def quantile_grid(ranked: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """Compute the ``quantile`` at ``step / steps`` for ``step`` 0 to ``steps`` from :func:`rank_values` output."""
    # A value contributes to every quantile whose position is less than 1 away from one of its occurrences.
    step_ranges = ranked.selectExpr(
        "*",
        f"if(running_copies = copies, 0, (running_copies - copies - 1) * {steps} div (total_copies - 1) + 1) AS first",
        f"if(running_copies = total_copies, {steps}, (running_copies * {steps} - 1) div (total_copies - 1)) AS last",
    )
    fraction = f"(step * (max(total_copies) - 1) % {steps} / {steps})"
    return (
        step_ranges.filter("first <= last")
        .withColumn("step", explode(sequence("first", "last")))
        .groupBy(*keys, "step")
        .agg(expr(f"min(value) + (max(value) - min(value)) * {fraction} AS quantile"))
    )


def percentiles(
    ranked: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with a column for each requested percentile, such as ``{"median": 50}``."""
    aggs = [
        expr(f"max(quantile) FILTER (WHERE step = {percent}) AS {name}")
        for name, percent in percents.items()
    ]
    return quantile_grid(ranked, keys, 100).groupBy(*keys).agg(*aggs)


def column_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`percentiles` for several columns in one pass: a row per key and ``column`` with non-null data."""
    unpivoted = df.unpivot(list(keys), list(columns), "column", "value")
    return percentiles(
        rank_values(unpivoted, [*keys, "column"], "value"), [*keys, "column"], percents
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles in one pass, to within ``rank_error * n_values`` ranks: a row per key and ``pct``."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return (
        df.groupBy(*keys)
        .agg(
            count(value_col).alias("n_values"),
            lit(list(percents)).alias("pct"),
            estimates.alias("estimate"),
        )
        .select(*keys, "n_values", inline(arrays_zip("pct", "estimate")))
    )
