"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, min_by, shiftright, struct

from twinshelf.operators.joins import broadcast_if_small
from twinshelf.operators.ordering import add_running_totals
from twinshelf.operators.sampling import SEED, random_sort_key
from twinshelf.session import session_settings
from twinshelf.sources.workspace import materialize_with_count, scratch_scope

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures a limit.

    Spark's default allows batches of up to 64 MB, and the JVM and the Python worker each hold several copies.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up shuffle files after each query and deletes intermediate tables on exit.

    Yields a function that materializes a result so that it remains available outside the scope.
    """
    limit_arrow_batch_size(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with scratch_scope(spark) as persist_result:
            yield persist_result


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``order_col`` per key (nulls first).

    Only the keys and the rows with duplicate keys are shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        keyed_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not n_duplicate_keys:
        return keyed_df
    columns = [quoted_col(name) for name in df.columns]
    first_row = min_by(
        struct(*columns), struct(order_col, struct(*columns).cast("string"))
    )
    deduped_df = (
        keyed_df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(first_row.alias("first"))
        .select("first.*")
    )
    return (
        keyed_df.join(duplicate_keys, key, "left_anti")
        .select(*columns)
        .union(deduped_df)
    )


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``position``: each row's zero-based index in its source Parquet table, in write order.

    Spark reads files in arbitrary order, so downstream steps need this column to recover a sorted table's order. The
    position is null for rows that are not read directly from Parquet files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.withColumns(
            {"_file": metadata.file_path, "position": metadata.row_index}
        )
    except AnalysisException:
        return df.withColumn("position", lit(None).cast("bigint"))
    row_counts = (
        indexed_df.groupBy("_file")
        .agg((F.max("position") + 1).alias("rows"))
        .withColumn("table", lit(0))
    )
    # Sort by length first: file names contain the partition number, which outgrows its zero padding at 100,000.
    totals = add_running_totals(
        row_counts, ["table"], [length("_file"), "_file"], ["rows"]
    )
    offsets = broadcast_if_small(
        totals.selectExpr("_file", "running_rows - rows AS _start")
    )
    return (
        indexed_df.join(offsets, "_file")
        .withColumn("position", expr("_start + position"))
        .drop("_file", "_start")
    )


def with_shuffled_offsets(
    df: DataFrame, group_col: str, key: str, amount: Column, seed: int = SEED
) -> DataFrame:
    """Add ``offset``: the exclusive running sum of ``amount`` within each group, in seeded random order.

    To scale to any group size, each group is range-partitioned by key hash. The offset is the total of the preceding
    ranges plus a window sum within the row's range, and is independent of the number of ranges. Keys must be unique
    and groups non-null.
    """
    sort_key = random_sort_key([key], seed)
    bucketed_df = df.withColumn(
        "_range", shiftright(sort_key, 62 - get_shuffle_partitions(df).bit_length())
    )
    totals = bucketed_df.groupBy(group_col, "_range").agg(F.sum(amount).alias("_total"))
    range_offset = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("_total")
    local_offset = (
        F.sum(amount).over(
            Window.partitionBy(group_col, "_range").orderBy(sort_key, key)
        )
        - amount
    )
    joined_df = bucketed_df.join(
        totals.select(group_col, "_range", range_offset.alias("_earlier")),
        [group_col, "_range"],
    )
    return joined_df.select(
        *df.columns, (col("_earlier") + local_offset).alias("offset")
    )
