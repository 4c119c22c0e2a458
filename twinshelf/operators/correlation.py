"""Pearson correlations. The correlation is null if either variable is constant."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from twinshelf.operators.frames import local_table
from twinshelf.operators.scaling import Scaler


def label_correlations(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each feature's correlation with ``label``, ignoring null feature values, and rank in ascending order."""
    pearson = (
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("correlation", 9).asc_nulls_last(), "feature"
    )
    return (
        df.unpivot([*keys, "label"], list(features), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy(*keys, "feature")
        .agg(
            expr("count(*) AS n_pairs"),
            expr(
                f"if(min(value) < max(value) AND min(label) < max(label), {pearson}, NULL) AS correlation"
            ),
        )
        .withColumn("rank_no", row_number().over(rank_window))
    )


def mean_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the mean product of each pair of columns. For standardized columns this is the correlation matrix."""
    sums = [
        expr(f"sum(`{a}` * `{b}`)")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    count, *totals = df.agg(F.count("*"), *sums).first()
    upper = np.zeros((len(columns), len(columns)))
    if count:
        upper[np.triu_indices(len(columns))] = np.array(totals) / count
    return upper + np.triu(upper, 1).T


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each pair of columns, which must not contain nulls. Scans the input twice."""
    matrix = mean_products(Scaler.fit(df, columns).transform(df), columns)

    def get_correlation(i: int, j: int) -> float | None:
        return (
            float(np.clip(matrix[i, j], -1, 1))
            if matrix[i, i] and matrix[j, j]
            else None
        )

    rows = [
        (columns[i], columns[j], get_correlation(i, j))
        for i, j in combinations(range(len(columns)), 2)
    ]
    return local_table(
        df.sparkSession,
        rows,
        "variable_1 string, variable_2 string, correlation double",
    )
