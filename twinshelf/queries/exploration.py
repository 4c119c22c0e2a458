"""Data profiling queries for the raw datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import profiling
from twinshelf.plans import reports
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import scratch_path


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all profiles as one report and return each catalog's columns with counts and first values."""
    return reports.profile_report(
        Tables(spark, folder).datasets(), scratch_path(spark, "profile")
    ).table("schema")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of matches and non-matches in each dataset."""
    return profiling.label_distribution(Tables(spark, folder).pairs())


def match_ratio_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the match ratio per split to show whether the splits are stratified."""
    return profiling.match_ratios(Tables(spark, folder).pairs())


def example_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three matches and non-matches among each dataset's training pairs."""
    return profiling.example_pairs(Tables(spark, folder).pairs())


def same_brand_non_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-matching training pairs that share a brand, a likely source of false positives."""
    return profiling.same_brand_non_matches(
        Tables(spark, folder).pairs("retail", "software")
    )


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage and descriptive statistics for each catalog's prices."""
    return profiling.price_statistics(Tables(spark, folder).catalogs())


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 40-bin histogram of each catalog's prices between 0 and 10,000."""
    return profiling.price_histogram(Tables(spark, folder).catalogs())


def approximate_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of each catalog's prices."""
    return profiling.approximate_price_quantiles(Tables(spark, folder).catalogs())


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardinality and most frequent value of each categorical field."""
    return profiling.categorical_profile(
        Tables(spark, folder).catalogs("retail", "software")
    )


def text_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage, distinct count, length statistics and two examples for each text field."""
    return profiling.text_field_profile(Tables(spark, folder).catalogs())


def approximate_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each text field's distinct count per catalog and for the two catalogs' union and intersection."""
    return profiling.approximate_cardinalities(Tables(spark, folder).catalogs())


def title_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 30-bin histogram of each catalog's title lengths."""
    return profiling.title_length_histogram(Tables(spark, folder).catalogs())


def title_length_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) for each catalog's title lengths."""
    return profiling.title_length_box_summary(Tables(spark, folder).catalogs())
