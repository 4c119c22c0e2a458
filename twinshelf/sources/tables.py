"""Datasets stored as Parquet tables named ``<dataset>_a``, ``<dataset>_b`` and ``<dataset>_pairs``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twinshelf.datasets import SIDES, Catalog, Dataset
from twinshelf.sources import files

# Text fields of the built-in datasets. For other datasets, the schema is inferred from the Parquet files.
TEXT_FIELDS = {
    "retail": ("title", "category", "brand", "modelno"),
    "software": ("title", "manufacturer"),
    "appliance": ("name", "description"),
}

# Minimum amount of compressed text for which processing time outweighs task launch overhead.
_MIN_BYTES_PER_TASK = 256 * 1024
# Spark's minimum input split size. With this much data per core, the scan is already fully parallel.
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024


def _catalog_schema(fields: Sequence[str]) -> str:
    return "line_no bigint, id bigint, " + ", ".join(
        f"{field} string" for field in (*fields, "price")
    )


def _pair_schema(prefix_ddl: str, fields: Sequence[str]) -> str:
    side_fields_ddl = ", ".join(
        f"{side}_{field} string" for field in (*fields, "price") for side in SIDES
    )
    return f"{prefix_ddl}, a_id bigint, b_id bigint, {side_fields_ddl}"


SCHEMAS = {
    **{
        f"{name}_{side}": _catalog_schema(fields)
        for name, fields in TEXT_FIELDS.items()
        for side in SIDES
    },
    **{
        f"{name}_pairs": _pair_schema("pair_id bigint, split string, label int", fields)
        for name, fields in TEXT_FIELDS.items()
    },
    "pair_requests": _pair_schema(
        "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz",
        TEXT_FIELDS["retail"],
    ),
    "delivery_lines": "line_no bigint, file_name string, raw_text string",
    "upload_lines": "line_no bigint, file_name string, line_text string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a directory. Methods that take dataset names default to the built-in datasets."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table.

        Set ``spread`` before expensive per-row work: a table too small to produce enough input splits is then
        repartitioned across the cores. Large tables are never repartitioned.
        """
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(self.path(table))
        if not spread:
            return df
        size_bytes = files.size_in_bytes(self.spark, self.path(table))
        num_partitions = min(
            size_bytes // _MIN_BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            df.repartition(num_partitions, df.columns[0])
            if num_partitions > 2 * size_bytes / _BYTES_PER_SCAN_TASK + 1
            else df
        )

    def catalogs(self, *names: str) -> list[Catalog]:
        return [
            Catalog(name, side, self.read(f"{name}_{side}"))
            for name in names or TEXT_FIELDS
            for side in SIDES
        ]

    def pairs(self, *names: str, spread: bool = False) -> dict[str, DataFrame]:
        return {
            name: self.read(f"{name}_pairs", spread) for name in names or TEXT_FIELDS
        }

    def dataset(self, name: str, spread: bool = False) -> Dataset:
        return Dataset(
            name,
            self.read(f"{name}_a"),
            self.read(f"{name}_b"),
            self.read(f"{name}_pairs", spread),
        )

    def datasets(self, *names: str, spread: bool = False) -> list[Dataset]:
        return [self.dataset(name, spread) for name in names or TEXT_FIELDS]
