"""Versioned output directories with atomic commits.

Each run writes a new numbered subdirectory and commits it by writing the manifest last. Readers only see versions
with a manifest, so an interrupted run has no effect and a completed run atomically supersedes the previous one. Data
is never renamed, overwritten or deleted, which makes this safe for object stores and concurrent readers.

Each run also writes a marker to an index tree with two digits of the version number per directory level, so finding
the latest version takes only a few small listings regardless of how many versions exist.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinshelf.sources import files

MANIFEST = "_manifest"

_INDEX, _INDEX_LEVELS = "_index", 4


@dataclass(frozen=True)
class Version:
    """The tables and JSON documents of a committed version."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        return int(self.path.rpartition("/v")[2].partition("-")[0])

    @cached_property
    def schemas(self) -> dict[str, StructType]:
        return {
            name: StructType.fromJson(schema)
            for name, schema in self.document(MANIFEST).items()
        }

    def table(self, name: str) -> DataFrame:
        return _read(self.spark, f"{self.path}/{name}", self.schemas[name])

    def document(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, f"{self.path}/{name}.json"))


@dataclass(frozen=True)
class StagedVersion:
    """An uncommitted version that is not yet visible to readers."""

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, StructType] = field(default_factory=dict)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema
        return _read(self.spark, f"{self.path}/{name}", df.schema)

    def write_document(self, name: str, content: Any) -> None:
        files.write_text(
            self.spark, f"{self.path}/{name}.json", json.dumps(content, indent=2)
        )


@dataclass(frozen=True)
class Store:
    """A versioned directory that supports a single writer and any number of concurrent readers."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first. This requires a full directory listing."""
        manifests = files.glob(self.spark, f"{self.folder}/v[0-9]*-*/{MANIFEST}.json")
        return [
            Version(self.spark, manifest.rpartition("/")[0]) for manifest in manifests
        ]

    def find_latest(self) -> Version | None:
        for marker in self._markers(f"{self.folder}/{_INDEX}", _INDEX_LEVELS):
            path = f"{self.folder}/{marker.rpartition('/')[2]}"
            if files.glob(self.spark, f"{path}/{MANIFEST}.json"):
                return Version(self.spark, path)
        return next(reversed(self.versions()), None)

    def latest(self) -> Version:
        if (version := self.find_latest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version

    def last_number(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return version.number if (version := self.find_latest()) else 0

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[StagedVersion]:
        """Stage a new version and commit it only if the ``with`` block exits without an exception."""
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        digits = f"{version_number:010d}"
        version_dir = f"v{digits}-{uuid.uuid4().hex[:8]}"
        staged = StagedVersion(
            self.spark, f"{self.folder}/{version_dir}", version_number
        )
        yield staged
        index_prefix = "/".join(
            digits[2 * level : 2 * level + 2] for level in range(_INDEX_LEVELS)
        )
        files.write_text(
            self.spark, f"{self.folder}/{_INDEX}/{index_prefix}/{version_dir}", ""
        )
        staged.write_document(
            MANIFEST,
            {name: schema.jsonValue() for name, schema in staged.schemas.items()},
        )

    def _markers(self, index_path: str, depth: int) -> Iterator[str]:
        """Lazily list the marker paths under ``index_path``, newest first."""
        for child in reversed(files.glob(self.spark, f"{index_path}/*")):
            yield from self._markers(child, depth - 1) if depth else [child]


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
