"""File utilities built on the Hadoop FileSystem API, for any file system Spark is configured to use."""

from __future__ import annotations

import hashlib
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the paths' locations, sizes and modification times."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        status = fs.getFileStatus(hadoop_path)
        metadata = (
            status.getPath().toString(),
            size_in_bytes(spark, path),
            status.getModificationTime(),
        )
        digest.update(repr(metadata).encode())
    return digest.hexdigest()[:16]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex[:8]}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
