"""Blockwise comparison of left and right rows within a group, distributing groups of any size across many tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.operators.frames import alias_columns
from twinshelf.operators.joins import repartition_by_keys


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every combination of a left block and a right block within each group.

    Both inputs must have the ``group`` columns, a ``node`` id, and the group's block counts, ``left_blocks`` and
    ``right_blocks``. Each left-right row pair in a group is compared exactly once. Blocks passed to ``compare`` are
    non-empty and sorted by ``node``, so task retries produce the same result.
    """
    tile_keys = [*group, "left_block", "right_block"]
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def partition_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        block_ids = {
            block_col: pmod(xxhash64(lit(block_col), "node"), col(f"{block_col}s")),
            other_block_col: explode(
                sequence(lit(0), col(f"{other_block_col}s").cast("bigint") - 1)
            ),
        }
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        columns = {
            name: col(name)
            for name in df.columns
            if name not in ("left_blocks", "right_blocks")
        } | block_ids
        return repartition_by_keys(df.select(*alias_columns(**columns)), tile_keys)

    def compare_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not left_rows.num_rows or not right_rows.num_rows:
            return empty_result
        return compare(left_rows.sort_by("node"), right_rows.sort_by("node")).cast(
            empty_result.schema
        )

    sides = partition_by_tile(left, "left_block", "right_block"), partition_by_tile(
        right, "right_block", "left_block"
    )
    return (
        sides[0]
        .groupBy(*tile_keys)
        .cogroup(sides[1].groupBy(*tile_keys))
        .applyInArrow(compare_tile, schema)
    )
