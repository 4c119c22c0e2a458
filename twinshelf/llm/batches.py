"""Compute columns from texts or token ids in size-limited slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.types import StructType

from twinshelf.llm.kernels.arrays import SLICE_BYTES, slice_batches
from twinshelf.llm.rows import limit_arrow_batch_size, quoted_col
from twinshelf.operators.joins import MAX_BROADCAST_BYTES

_BITS_PER_ID = 32


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def derive(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str | StructType,
    keep: Sequence[str] = (),
    max_slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of ``source`` and return the ``keep`` columns followed by those in ``schema``.

    A computed column replaces a ``keep`` column of the same name. Does not trigger a shuffle.
    """
    limit_arrow_batch_size(df.sparkSession)
    computed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    output_cols = [*passthrough_cols, *computed_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source", max_slice_bytes):
            yield pa.record_batch(
                [*batch.columns[1:], *compute(batch["source"])], output_cols
            )

    inputs = df.select(
        source.alias("source"),
        *[
            quoted_col(name).alias(f"kept_{n}")
            for n, name in enumerate(passthrough_cols)
        ],
    )
    return inputs.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *computed_schema]),
    )


def build_id_prefilter(ids: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Build a Bloom filter for executors to test ``xxhash64`` values against a materialized id column.

    It has no false negatives and few false positives, so it prunes most rows before an exact join. The bitmap is
    capped at the broadcast limit, beyond which the false positive rate increases.
    """
    n_words = min(ids.count() * _BITS_PER_ID // 64 + 1, MAX_BROADCAST_BYTES // 8)
    bits = ids.select(pmod(xxhash64("*"), 64 * n_words).alias("bit"))
    words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[np.asarray(words[0])] = words[1]
    broadcast_bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: pa.Array) -> np.ndarray:
        word, bit = np.divmod(np.asarray(hashes) % (64 * n_words), 64)
        return broadcast_bitmap.value[word] >> bit & 1 == 1

    return might_contain
