"""Stateless features computed from a pair's own fields. Streaming DataFrames are also supported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from twinshelf.datasets import Dataset, pair_text_fields, find_role_field, title_columns
from twinshelf.functions import similarity
from twinshelf.functions.text import normalize
from twinshelf.functions.values import parse_number
from twinshelf.operators.cleaning import clean_pairs
from twinshelf.operators.frames import union_with_source

PAIR_FEATURES = (
    "word_overlap",
    "len_title_diff",
    "brand_match",
    "category_match",
    "price_diff",
    "price_ratio",
    "has_both_prices",
)
STRUCTURAL_FEATURES = (*PAIR_FEATURES, "modelno_match")

_COMPARED_ROLES = ("brand", "category", "modelno")


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add the structural features to normalized pairs. A match flag is null if the dataset lacks its field."""
    title_cols = title_columns(pairs, "_norm")
    a_price = col("_a_price")
    b_price = col("_b_price")
    features = {
        "word_overlap": similarity.word_overlap(*title_cols),
        "len_title_diff": similarity.length_difference(*title_cols),
        "price_diff": similarity.price_difference(a_price, b_price),
        "price_ratio": similarity.price_ratio(a_price, b_price),
        "has_both_prices": expr("int(_a_price IS NOT NULL AND _b_price IS NOT NULL)"),
    }
    for role in _COMPARED_ROLES:
        field = find_role_field(pair_text_fields(pairs), role)
        features[f"{role}_match"] = (
            similarity.exact_match(f"a_{field}_norm", f"b_{field}_norm")
            if field
            else expr("int(NULL)")
        )
    parsed_prices = {
        f"_{name}": (
            parse_number(name) if name in pairs.columns else expr("double(NULL)")
        )
        for name in ("a_price", "b_price")
    }
    return (
        pairs.withColumns(parsed_prices)
        .withColumns({name: features[name] for name in STRUCTURAL_FEATURES})
        .drop(*parsed_prices)
    )


def featurize_pairs(dataset: Dataset) -> DataFrame:
    """Clean a dataset's pairs and add their structural features."""
    return add_pair_features(clean_pairs(dataset))


def build_feature_table(datasets: Sequence[Dataset]) -> DataFrame:
    """Union the structural features of each dataset's cleaned pairs, excluding the text fields."""
    columns = ("pair_id", "split", "label", *STRUCTURAL_FEATURES)
    return union_with_source(
        {
            dataset.name: featurize_pairs(dataset).select(*columns)
            for dataset in datasets
        }
    )


def title_overlap(pairs: DataFrame) -> Column:
    """Normalize the two titles of a raw pair table and return their word overlap."""
    return similarity.word_overlap(*map(normalize, title_columns(pairs)))
