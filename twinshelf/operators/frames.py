"""Helpers for creating, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.functions.values import as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "dataset"
) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column by its keyword, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows. It is embedded in the query plan, so reads need no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_keys(
    report: DataFrame,
    keys: Sequence[str],
    expected_keys: Iterable,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one report row per expected key, adding rows for keys that had no input.

    The report must contain only expected keys, so its size is bounded by the caller's list rather than the data.
    Added rows have 0 in ``zero_fill_cols`` and null elsewhere. For composite keys, ``expected_keys`` holds tuples.
    """
    rows = [(value,) for value in expected_keys] if len(keys) == 1 else expected_keys
    keys_df = local_table(
        report.sparkSession, rows, StructType([report.schema[key] for key in keys])
    )
    return keys_df.join(broadcast(report), list(keys), "left").fillna(
        0, list(zero_fill_cols)
    )
