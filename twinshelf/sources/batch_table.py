"""Incremental tables with idempotent writes of numbered batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from twinshelf.operators.frames import local_table
from twinshelf.operators.ordering import first_per_key
from twinshelf.sources import files, hashed
from twinshelf.sources.store import StagedVersion, Store

_BATCH = "_batch"


class Part(NamedTuple):
    """A Parquet directory in the store. ``tier`` is the number of times its rows have been compacted."""

    path: str
    tier: int
    size: int


@dataclass(frozen=True)
class BatchTable:
    """A table that commits each batch as a store version. The latest version lists the active parts.

    Without ``keys``, batches are appended. With ``keys``, they are upserted: each key keeps the row from its latest
    batch. Tiered compaction merges ``fan_in`` parts of one tier into one part of the next, so read and write
    amplification grow only logarithmically with the number of batches. In append mode, parts of at least
    ``settled_bytes`` are never rewritten. Set ``indexed_by`` to enable lookups on that column.
    """

    store: Store
    schema: StructType
    keys: Sequence[str] = ()
    fan_in: int = 10
    settled_bytes: int = 256 * 1024 * 1024
    indexed_by: str | None = None

    def parts(self) -> list[Part]:
        version = self.store.find_latest()
        return [Part(*part) for part in version.document("parts")] if version else []

    def read(self) -> DataFrame:
        return self._resolve(self._scan(self.parts())).select(*self.schema.names)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose ``indexed_by`` value is in ``keys_df``, using data skipping to limit the scan."""
        matched_df = hashed.look_up(
            self._scan(self.parts()), keys_df.select(self.indexed_by)
        )
        return self._resolve(matched_df).select(*self.schema.names)

    def narrow(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter to a superset of :meth:`look_up`, avoiding an extra shuffle when the caller joins the result."""
        candidates_df = hashed.narrow(
            self._scan(self.parts()), keys_df.select(self.indexed_by)
        )
        return self._resolve(candidates_df).select(*self.schema.names)

    def add(self, batch_number: int, df: DataFrame) -> None:
        """Commit a batch, numbered from 1. Already committed numbers are skipped, so replays are idempotent."""
        if batch_number <= self.store.last_number():
            return
        batch_df = df.select(
            *self.schema.names, lit(batch_number).cast("bigint").alias(_BATCH)
        )
        if self.indexed_by:
            batch_df = batch_df.withColumn(
                hashed.HASH_COLUMN, xxhash64(self.indexed_by)
            ).sortWithinPartitions(hashed.HASH_COLUMN)
        parts = self.parts()
        with self.store.publish(batch_number) as staged:
            parts.append(self._write(staged, batch_df, 0))
            while (
                len(
                    to_compact := [
                        part for part in parts if self._can_merge(part, parts[-1].tier)
                    ]
                )
                >= self.fan_in
            ):
                merged_df = self._resolve(self._scan(to_compact))
                merged_df = (
                    hashed.sort_by_key_hash(merged_df, self.indexed_by)
                    if self.indexed_by
                    else merged_df.hint("rebalance")
                )
                parts = [
                    *(part for part in parts if part not in to_compact),
                    self._write(staged, merged_df, to_compact[0].tier + 1),
                ]
            staged.write_document("parts", parts)

    def _can_merge(self, part: Part, tier: int) -> bool:
        return part.tier == tier and (bool(self.keys) or part.size < self.settled_bytes)

    def _write(self, staged: StagedVersion, df: DataFrame, tier: int) -> Part:
        name = f"tier_{tier}"
        staged.write_table(name, df)
        size_bytes = files.size_in_bytes(staged.spark, f"{staged.path}/{name}")
        return Part(f"{staged.path.rpartition('/')[2]}/{name}", tier, size_bytes)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        metadata_columns = [_BATCH, hashed.HASH_COLUMN] if self.indexed_by else [_BATCH]
        schema = StructType(
            [
                *self.schema.fields,
                *[StructField(name, LongType()) for name in metadata_columns],
            ]
        )
        spark = self.store.spark
        paths = [f"{self.store.folder}/{part.path}" for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else local_table(spark, [], schema)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, -col(_BATCH)) if self.keys else df
