"""Tables sorted by key hash, so that point lookups read only a few Parquet pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

HASH_COLUMN = "_hash"

# Above this many keys, pushing down an IN filter is no longer worthwhile.
MAX_LISTED_KEYS = 5_000

# Word index and bit mask of a hash in a bitmap of 2 ** 20 64-bit words.
_WORD_INDEX_EXPR = f"shiftrightunsigned({HASH_COLUMN}, 44)"
_BIT_MASK_EXPR = f"shiftleft(1L, int({HASH_COLUMN} & 63))"


def sort_by_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add a key hash column and sort globally by it in preparation for writing."""
    return df.withColumn(HASH_COLUMN, xxhash64(key)).orderBy(HASH_COLUMN)


def look_up(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a stored, hash-sorted table whose key is in the single-column ``keys_df``."""
    return (
        narrow(table_df, keys_df)
        .join(_cast_keys_to_table_type(table_df, keys_df), keys_df.columns, "left_semi")
        .drop(HASH_COLUMN)
    )


def narrow(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter the table without shuffling it, returning the rows of :func:`look_up` plus possible false positives.

    For small key sets, the hashes are pushed down as an IN filter, so Parquet statistics can skip most row groups
    and pages. Larger key sets are encoded in a bounded-size bitmap that is broadcast to the scan.
    """
    hashes_df = _cast_keys_to_table_type(table_df, keys_df).select(
        xxhash64(*keys_df.columns).alias(HASH_COLUMN)
    )
    hash_values = [row[0] for row in hashes_df.distinct().take(MAX_LISTED_KEYS + 1)]
    if len(hash_values) <= MAX_LISTED_KEYS:
        return table_df.filter(
            f"{HASH_COLUMN} IN ({', '.join(f'{value}L' for value in hash_values) or 'NULL'})"
        )
    bitmap_df = hashes_df.groupBy(expr(_WORD_INDEX_EXPR).alias("_word")).agg(
        expr(f"bit_or({_BIT_MASK_EXPR}) AS _bits")
    )
    return table_df.join(
        broadcast(bitmap_df),
        expr(f"{_WORD_INDEX_EXPR} = _word AND ({_BIT_MASK_EXPR} & _bits) != 0"),
        "left_semi",
    )


def _cast_keys_to_table_type(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    (key,) = keys_df.columns
    return keys_df.select(col(key).try_cast(table_df.schema[key].dataType).alias(key))
