"""Queries for ingesting CSV deliveries and preparing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import quality
from twinshelf.operators.features import PAIR_FEATURES
from twinshelf.plans import preparation
from twinshelf.sources.csv_files import assemble_records
from twinshelf.sources.delivery import (
    DEFAULT_LAYOUT,
    is_well_formed,
    parse_catalogs,
    parse_pair_texts,
    parse_pairs,
)
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import scratch_path


def load_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed records from the delivery's two catalog files, parsing prices as numbers."""
    return preparation.load_catalogs(
        _read_delivery_records(spark, folder), scratch_path(spark, "catalogs")
    )


def load_pair_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the well-formed records from the delivery's three pair files, parsing labels as integers."""
    return preparation.load_pairs(
        _read_delivery_records(spark, folder), scratch_path(spark, "pairs")
    )


def rejected_delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected records from all five files with their rejection reasons, for reporting to the seller."""
    records = _read_delivery_records(spark, folder)
    return parse_catalogs(records, DEFAULT_LAYOUT).rejected.union(
        parse_pairs(records, DEFAULT_LAYOUT).rejected
    )


def upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble uploaded lines into CSV records keyed by starting line, and flag whether their quoting is valid."""
    records = assemble_records(Tables(spark, folder).read("upload_lines"))
    return records.withColumn("well_formed", is_well_formed(records.raw_text))


def label_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw labels in the pair files, flagging a warning unless there are exactly two distinct integers."""
    return quality.label_domain(
        parse_pair_texts(_read_delivery_records(spark, folder), DEFAULT_LAYOUT).accepted
    )


def prepare_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot from the delivery and read back its pair features."""
    snapshot = preparation.prepare_delivery(
        _read_delivery_records(spark, folder),
        scratch_path(spark, "snapshot"),
        "delivery",
    )
    return snapshot.pairs("delivery").select(
        "line_no", "split", "label", "a_id", "b_id", *PAIR_FEATURES
    )


def prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot of all datasets and return its summary."""
    datasets = Tables(spark, folder).datasets(spread=True)
    return preparation.prepare_datasets(
        datasets, scratch_path(spark, "snapshot")
    ).summary()


def _read_delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("delivery_lines")
