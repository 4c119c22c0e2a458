"""Queries that clean, encode and standardize catalogs and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import categories, cleaning, distributions
from twinshelf.operators.frames import union_all
from twinshelf.sources.tables import TEXT_FIELDS, Tables

_RETAIL_FIELDS = TEXT_FIELDS["retail"]


def clean_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the retail catalogs by id, trim and normalize text, and null out extreme prices."""
    cleaned = cleaning.clean_catalogs(Tables(spark, folder).catalogs("retail"))
    records = union_all(catalog.labelled() for catalog in cleaned)
    return records.select(
        "side",
        "id",
        *_RETAIL_FIELDS,
        *[f"{name}_norm" for name in _RETAIL_FIELDS],
        "price",
    )


def normalize_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the text values of every catalog for comparison."""
    return cleaning.normalized_values(Tables(spark, folder).catalogs())


def clean_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail pairs with orphans removed and text normalized."""
    pairs = cleaning.clean_pairs(Tables(spark, folder).dataset("retail", spread=True))
    normalized_cols = [name for name in pairs.columns if name.endswith("_norm")]
    return pairs.select(
        "pair_id",
        "split",
        "label",
        "a_id",
        "b_id",
        *normalized_cols,
        "a_price",
        "b_price",
    )


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each table and split before and after cleaning."""
    return cleaning.cleaning_report(Tables(spark, folder).datasets())


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode category, brand and model number using codes shared by both retail catalogs."""
    encoded = categories.encode_categories(
        cleaning.normalize_catalogs(Tables(spark, folder).catalogs("retail"))
    )
    records = union_all(catalog.labelled() for catalog in encoded)
    return records.select("side", "id", "category_enc", "brand_enc", "modelno_enc")


def category_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct values of each categorical field shared by a dataset's two catalogs."""
    return categories.vocabulary_overlap(
        cleaning.normalize_catalogs(
            Tables(spark, folder).catalogs("retail", "software")
        )
    )


def category_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a mapping from side b's retail categories to side a's using the training matches."""
    matches = (
        Tables(spark, folder)
        .read("retail_pairs")
        .filter("split = 'train' AND label = 1")
    )
    return categories.category_mapping(matches)


def price_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores of the cleaned prices, pooled across both catalogs of each dataset."""
    return cleaning.price_zscores(Tables(spark, folder).catalogs()).drop("table_name")


def price_zscore_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 30-bin histogram of each catalog's price z-scores."""
    zscores = cleaning.price_zscores(Tables(spark, folder).catalogs())
    return distributions.histogram(zscores, ["table_name"], "z", 30, "prices")
