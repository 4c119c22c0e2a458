"""Median imputation and price ratio clipping for the structural features, fitted on training pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from twinshelf.operators.joins import broadcast_if_small
from twinshelf.operators.quantiles import column_percentiles

RATIO_CAP_PERCENTILE = 99

MEDIAN_FEATURES = ("price_diff", "price_ratio", "len_title_diff")
_OPTIONAL_FLAGS = ("brand_match", "category_match", "modelno_match")


@dataclass(frozen=True)
class Imputation:
    """Imputation parameters for one dataset. A parameter is None if its feature had no non-null training values."""

    ratio_cap: float | None
    median_price_diff: float | None
    median_price_ratio: float | None
    median_len_title_diff: float | None

    @classmethod
    def fit(cls, train: DataFrame) -> Imputation:
        return cls(**fit_imputation_parameters(train, []).first().asDict())

    def transform(self, pairs: DataFrame) -> DataFrame:
        return _impute(
            pairs,
            {name: lit(value).cast("double") for name, value in vars(self).items()},
        )


def fit_imputation_parameters(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of :class:`Imputation` fields per key. Medians are computed before clipping."""
    percentiles = column_percentiles(
        train, keys, MEDIAN_FEATURES, {"median": 50, "cap": RATIO_CAP_PERCENTILE}
    )
    return percentiles.groupBy(*keys).agg(
        expr("max(cap) FILTER (WHERE column = 'price_ratio') AS ratio_cap"),
        *[
            expr(f"max(median) FILTER (WHERE column = '{name}') AS median_{name}")
            for name in MEDIAN_FEATURES
        ],
    )


def impute_by_key(
    pairs: DataFrame, parameters: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Impute each pair using the parameters for its key from :func:`fit_imputation_parameters`."""
    joined = pairs.join(broadcast_if_small(parameters), list(keys), "left")
    return _impute(
        joined, {field.name: col(field.name) for field in fields(Imputation)}
    ).select(*pairs.columns)


def _impute(pairs: DataFrame, parameters: dict[str, Column]) -> DataFrame:
    zero = lit(0)
    clipped = when(
        isnotnull("price_ratio"),
        least(greatest("price_ratio", zero), parameters["ratio_cap"]),
    )
    return pairs.withColumns(
        {
            "price_ratio": coalesce(clipped, parameters["median_price_ratio"], zero),
            "price_diff": coalesce("price_diff", parameters["median_price_diff"], zero),
            **{flag: coalesce(flag, zero) for flag in _OPTIONAL_FLAGS},
        }
    )
