"""Z-score standardization using the mean and population standard deviation. Constant columns are only centred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from twinshelf.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Scaler:
    """Per-column means and scales, fitted on one DataFrame and reusable on others."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        means, scales = df.agg(
            array(*map(_mean, columns)), array(*map(_scale, columns))
        ).first()
        return cls(dict(zip(columns, means)), dict(zip(columns, scales)))

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the fitted columns with their standardized values, or add new columns if ``suffix`` is given."""
        return df.withColumns(
            {
                name
                + suffix: expr(
                    f"(`{name}` - double('{mean!r}')) / double('{self.scales[name]!r}')"
                )
                for name, mean in self.means.items()
            }
        )


def standardize_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the z-score of ``value_col`` within each key group as ``output_col``."""
    stats = df.groupBy(*keys).agg(
        _mean(value_col).alias("_mean"), _scale(value_col).alias("_scale")
    )
    joined = df.join(broadcast_if_small(stats), list(keys))
    return joined.select(
        *df.columns, ((col(value_col) - col("_mean")) / col("_scale")).alias(output_col)
    )


# Detect constant columns by comparing min and max, because rounding error can give them a tiny standard deviation.
def _mean(column: str) -> Column:
    return expr(
        f"if(min(`{column}`) < max(`{column}`), avg(`{column}`), coalesce(min(`{column}`), 0D))"
    )


def _scale(column: str) -> Column:
    stddev = f"stddev_pop(`{column}`)"
    return expr(f"if(min(`{column}`) < max(`{column}`) AND {stddev} > 0, {stddev}, 1D)")
