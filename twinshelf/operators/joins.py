"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from twinshelf.operators.frames import local_table
from twinshelf.operators.sampling import SEED
from twinshelf.sources import files
from twinshelf.sources.workspace import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TILE = 2_000

_SAMPLED_ROWS_PER_TILE = 40


def materialize_statistics(
    statistics: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize per-group statistics as a local relation, or to storage if they exceed ``max_rows``."""
    head = statistics.take(max_rows + 1)
    if len(head) > max_rows:
        return materialize(statistics)
    return local_table(statistics.sparkSession, head, statistics.schema)


def broadcast_if_small(
    statistics: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like :func:`materialize_statistics`, but broadcast a small result to avoid shuffling the other join side."""
    materialized = (
        statistics
        if statistics.isLocal()
        else materialize_statistics(statistics, max_rows)
    )
    return broadcast(materialized) if materialized.isLocal() else materialized


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the files that the rows come from are within ``spark.sql.autoBroadcastJoinThreshold`` together."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(amount) * 1024 ** " kmgtp".index(unit or " ")
    paths = df.inputFiles()
    cumulative_sizes = accumulate(
        files.size_in_bytes(df.sparkSession, unquote(path)) for path in paths
    )
    return (
        all(size <= threshold_bytes for size in cumulative_sizes)
        if paths
        else df.isLocal() and threshold_bytes >= 0
    )


def with_lookup_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a materialized lookup table if it is small, otherwise a sort-merge join.

    Use this when joining to exploded rows: Spark underestimates their size and might otherwise broadcast them.
    """
    return lookup_df.hint(
        "broadcast" if is_below_broadcast_threshold(lookup_df) else "merge"
    )


def distinct_keys(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Return the distinct values of ``key_col`` as ``output_col``, for the lookup side of a skewed join.

    Adaptive query execution splits a hot key only when both join inputs come directly from a shuffle. Returning an
    aggregate of the key instead of the key itself prevents the join from reusing the aggregation's shuffle.
    """
    return (
        df.groupBy(col(key_col).alias("_key"))
        .agg(F.min(key_col).alias(output_col))
        .select(output_col)
    )


def assign_join_tiles(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    id_cols: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and replicate both join sides, splitting each key into tiles of about ``rows_per_tile`` rows per side.

    Each pair of left and right rows with the same key shares exactly one tile, so a hot key is spread across tasks
    without losing matches. This holds for any tile count, so it can be estimated from a sample. ``id_cols`` names
    a unique row ID column for each side. Returns both salted sides and the columns that identify a tile.
    """
    samples_per_tile = min(_SAMPLED_ROWS_PER_TILE, rows_per_tile)
    tagged_keys = left.select(join_key, lit(True).alias("_is_left")).union(
        right.select(join_key, lit(False))
    )
    hot_keys = broadcast_if_small(
        tagged_keys.sample(samples_per_tile / rows_per_tile, SEED)
        .groupBy(join_key)
        .agg(
            expr(f"ceil(count_if(_is_left) / {samples_per_tile}) AS _rows"),
            expr(f"ceil(count_if(NOT _is_left) / {samples_per_tile}) AS _columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return df.join(hot_keys, join_key, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64(`{id_col}`), greatest({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, greatest({replica_col}s, 1) - 1)) AS {replica_col}",
        )

    tile_keys = [join_key, "_row", "_column"]
    return (
        salt_and_replicate(left, id_cols[0], "_row", "_column"),
        salt_and_replicate(right, id_cols[1], "_column", "_row"),
        tile_keys,
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the full shuffle partition count, for stages that are expensive relative to their input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    id_cols: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a salted many-to-many inner join, limiting each task to roughly ``rows_per_tile`` squared rows per key.

    Adaptive query execution detects skew by input size, so it would miss a key with small input but large output.
    """
    left, right, tile_keys = assign_join_tiles(
        left, right, join_key, id_cols, rows_per_tile
    )
    return (
        repartition_by_keys(left, tile_keys)
        .join(repartition_by_keys(right, tile_keys).hint("merge"), tile_keys)
        .drop(*tile_keys[1:])
    )
