"""Data quality checks on the raw datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import quality
from twinshelf.plans import reports
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import scratch_path


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the number of findings per table and check."""
    return reports.quality_audit(
        Tables(spark, folder).datasets(), scratch_path(spark, "audit")
    )


def inspect_csv_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write all profiles of the five raw CSV files and return the number of findings per file and check."""
    records = Tables(spark, folder).read("delivery_lines")
    return reports.inspect_delivery(records, scratch_path(spark, "inspection")).table(
        "findings"
    )


def missing_by_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per catalog and field."""
    return quality.missing_by_catalog(Tables(spark, folder).catalogs())


def missing_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each dataset's fields by their missing value count across both catalogs."""
    return quality.missing_by_dataset(Tables(spark, folder).catalogs())


def empty_string_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count empty strings in each catalog field that contains any."""
    return quality.empty_string_counts(Tables(spark, folder).catalogs())


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate ids and exact duplicate records in each catalog."""
    return quality.duplicate_records(Tables(spark, folder).catalogs())


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate pairs within each split."""
    return quality.duplicate_pairs(Tables(spark, folder).pairs())


def conflicting_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate pairs that have conflicting labels or leak across splits."""
    return quality.conflicting_pairs(Tables(spark, folder).pairs())


def price_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IQR fences, whiskers and outlier count for each catalog's prices."""
    return quality.price_outlier_summary(Tables(spark, folder).catalogs())


def price_outlier_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose price lies outside their catalog's IQR fences."""
    return quality.price_outlier_records(Tables(spark, folder).catalogs())


def orphan_pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs in each split that reference existing or missing catalog ids."""
    return quality.orphan_report(Tables(spark, folder).datasets())
