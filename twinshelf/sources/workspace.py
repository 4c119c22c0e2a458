"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from twinshelf.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def application_folder(spark: SparkSession) -> str:
    """This application's own part of the folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without the setting; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(SHARED_FOLDER_SETTING, None)
                or _temporary_folder(sc.master)
            )
    return sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="twinshelf-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's checkpoint directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in the ``with`` block when it exits, rather than at application shutdown.

    Yields a function for materializing results that must outlive the block.
    """
    created_paths: list[str] = []
    outer_context = copy_context()
    token = _scoped_paths.set(created_paths)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning."""
    application_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics and supports column pruning. It is
    deleted when the application or the enclosing :func:`scratch_scope` exits.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "table")
    # No other consumer reads this directory, so skip the _SUCCESS marker to save a round trip to storage.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
