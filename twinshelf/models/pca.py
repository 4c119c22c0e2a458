"""Principal component analysis of pair features, to assess feature redundancy and class separation.

Spark aggregates the rows into a correlation matrix, whose size depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from twinshelf.functions.similarity import weighted_sum
from twinshelf.operators.correlation import mean_products
from twinshelf.operators.frames import local_table
from twinshelf.operators.quantiles import column_percentiles
from twinshelf.operators.scaling import Scaler

_NEGLIGIBLE_RATIO = 1e-12
_LOADING_DECIMALS = 9


@dataclass(frozen=True)
class PrincipalComponents:
    """Fitted PCA. Row i of ``directions`` is component i + 1 by descending variance; its largest loading is positive."""

    medians: dict[str, float]
    scaler: Scaler
    variances: np.ndarray
    directions: np.ndarray

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
        """Impute nulls with medians, standardize and fit the components. All-null features are excluded."""
        observed_medians = dict(
            column_percentiles(df, [], features, {"median": 50}).take(len(features))
        )
        medians = {
            name: observed_medians[name]
            for name in features
            if name in observed_medians
        }
        valid_features = list(medians)
        imputed = _fill_with_medians(df, medians)
        scaler = Scaler.fit(imputed, valid_features)
        variances, eigenvectors = np.linalg.eigh(
            mean_products(scaler.transform(imputed), valid_features)
        )
        directions = eigenvectors.T[::-1].copy()
        for direction in directions:
            direction *= np.sign(
                direction[_argsort_by_loading(direction, valid_features)[0]]
            )
        directions[np.abs(directions) < 10.0**-_LOADING_DECIMALS] = 0.0
        return cls(medians, scaler, variances[::-1].clip(min=0), directions)

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return explained variance ratios and the number of components needed for 90%. Empty if variance is zero."""
        rows = []
        if self.variances.any():
            ratios = self.variances / self.variances.sum()
            ratios[ratios < _NEGLIGIBLE_RATIO] = 0.0
            cumulative = np.cumsum(ratios).clip(max=1.0)
            components_for_90 = int(np.argmax(cumulative >= 0.9)) + 1
            rows = [
                (index + 1, ratios[index], cumulative[index], components_for_90)
                for index in range(len(ratios))
            ]
        schema = "component_no int, variance_ratio double, cumulative_ratio double, components_for_90 int"
        return local_table(spark, rows, schema)

    def loadings(self, spark: SparkSession, n_components: int = 2) -> DataFrame:
        """Return the feature loadings of the first ``n_components`` components, ranked by absolute value."""
        rows = [
            (component_no, self.features[index], direction[index], rank)
            for component_no, direction in enumerate(
                self.directions[:n_components], start=1
            )
            for rank, index in enumerate(
                _argsort_by_loading(direction, self.features), start=1
            )
            if self.variances.any()
        ]
        return local_table(
            spark, rows, "component_no int, feature string, loading double, rank_no int"
        )

    def project(self, df: DataFrame, n_components: int = 2) -> DataFrame:
        """Add component scores ``pc1``, ``pc2`` and so on. Feature columns are returned imputed and standardized."""
        scores = {
            f"pc{component_no}": lit(0.0) for component_no in range(1, n_components + 1)
        }
        for name, direction in zip(scores, self.directions):
            scores[name] = weighted_sum(dict(zip(self.features, direction)))
        return self.scaler.transform(_fill_with_medians(df, self.medians)).withColumns(
            scores
        )


def _fill_with_medians(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, lit(median)) for name, median in medians.items()}
    )


def _argsort_by_loading(direction: np.ndarray, features: Sequence[str]) -> list[int]:
    magnitudes = np.abs(direction).round(_LOADING_DECIMALS)
    return sorted(
        range(len(features)), key=lambda index: (-magnitudes[index], features[index])
    )
