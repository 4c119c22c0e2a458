"""Deduplication, top-k selection and running totals for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    xxhash64,
)

from twinshelf.operators.joins import broadcast_if_small
from twinshelf.sources.workspace import checkpoint


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``, which must be unique within the key.

    Each map task shuffles at most one row per key, and columns unused downstream are pruned.
    """
    first_values = [
        min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``k`` rows per key in each
    map task. For larger ``k``, a first pass over salted keys does the same pruning.
    """
    conf = df.sparkSession.conf

    def select_top_k(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = select_top_k(df, [*keys, salt])
    return select_top_k(df, keys)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-key ``running_<column>`` (inclusive cumulative sum) and ``total_<column>`` for each value column.

    A plain window would sort all of a key's rows in one task. Instead, rows are range-partitioned, and each running
    total is the sum of the preceding partitions plus a window sum within the current one. Single-partition input
    is not repartitioned. Keys must be non-null, and ``order_by`` must be unique within each key.
    """
    checkpointed = checkpoint(df.withColumn("_range", lit(0)))
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    if checkpointed.rdd.getNumPartitions() <= 1:
        total_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return checkpointed.coalesce(1).select(
            *df.columns,
            *[
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )

    partitioned = checkpoint(
        checkpointed.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *keys,
            "_range",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(key_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    return partitioned.join(broadcast_if_small(offsets), [*keys, "_range"]).select(
        *df.columns,
        *[
            (col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ],
        *[f"total_{name}" for name in value_cols],
    )
