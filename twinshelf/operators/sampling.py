"""Deterministic sampling based on id hashes, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def random_sort_key(id_cols: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a pseudorandom sort key that depends only on the ids and the seed."""
    return xxhash64(lit(seed), *id_cols)


def deterministic_uniform(*id_cols: Column | str, seed: int = SEED) -> Column:
    """Return a uniform pseudorandom number in [0, 1) that depends only on the ids and the seed."""
    return shiftrightunsigned(random_sort_key(id_cols, seed), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame, id_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows uniformly without replacement. Each task retains at most ``size`` rows."""
    return df.orderBy(random_sort_key(id_cols, seed), *id_cols).limit(size)


def assign_fold(id_cols: Sequence[str], n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold number from 1 to ``n_folds``. Rows with the same ids get the same fold."""
    return (pmod(random_sort_key(id_cols, seed), n_folds) + 1).cast("int")
