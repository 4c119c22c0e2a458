"""Bin training rows into blocks with one byte per feature value, for training trees on large datasets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from twinshelf.kernels.trees import iter_row_blocks, to_bins

# As in Spark ML, bin edges are computed from a sample of about this many rows. All rows are then binned.
_BIN_EDGE_SAMPLE_ROWS = 65_536


@dataclass(frozen=True)
class BinnedRows:
    """Training data as (key, bins, labels) ``blocks``. A value's bin is the count of its feature's ``edges`` below it."""

    blocks: RDD
    rows: int
    edges: list[list[float]]
    class_weights: np.ndarray


@contextmanager
def binned(
    examples: DataFrame, features: Sequence[str], max_bins: int, seed: int
) -> Iterator[BinnedRows]:
    """Bin checkpointed rows that have a ``label`` and class ``weight``, and cache them until the context exits."""
    class_counts = examples.groupBy("label", "weight").count().take(2)
    weights = np.ones(2)
    n_rows = sum(row["count"] for row in class_counts)
    for row in class_counts:
        weights[int(row.label)] = row.weight
    features_df = examples.select(*as_doubles(features), "label")
    sample = features_df.sample(
        min(_BIN_EDGE_SAMPLE_ROWS / n_rows, 1.0), seed
    ).toArrow()
    edges = [
        _compute_bin_edges(np.asarray(sample[name]), max_bins) for name in features
    ]

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_row_blocks(batches)):
            bins = to_bins(block.columns, edges)
            labels = np.asarray(block["label"]).astype(np.uint8)
            key = [TaskContext.get().partitionId(), block_index]
            yield pa.record_batch(
                {"key": [key], "bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def decode_block(row: Row) -> tuple:
        return (
            row.key,
            np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1),
            np.frombuffer(row.labels, np.uint8),
        )

    blocks = features_df.mapInArrow(
        encode_blocks, "key array<bigint>, bins binary, labels binary"
    ).rdd.map(decode_block)
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield BinnedRows(blocks, n_rows, edges, weights)
    finally:
        blocks.unpersist()


def as_doubles(features: Sequence[str]) -> list[Column]:
    return [col(name).cast("double") for name in features]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values, using quantile binning if the values exceed ``max_bins``."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * counts.sum() / max_bins
        )
        # A value that spans multiple quantiles gets its own bin.
        split_indices = np.intersect1d(
            split_indices,
            np.append(quantiles, quantiles[1:][np.diff(quantiles) == 0] - 1),
        )
    return (distinct[split_indices] / 2 + distinct[split_indices + 1] / 2).tolist()
