"""Store token ids in Re-Pair-compressed shards that support random access to any token range.

The token ids of all documents form a single stream. A published version has two Parquet tables, both keyed by ``part``
and ``number``. Each ``shards`` row stores consecutive whole documents: their ``doc_ids``, their ``token_counts`` and a
``grammar`` encoding their token ids. Each ``index`` row stores a shard's ``start`` and ``stop`` offsets in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.llm.batches import sanitized_text
from twinshelf.llm.bpe import ENCODED_AT_ONCE, ByteBpe
from twinshelf.llm.kernels import grammar
from twinshelf.llm.kernels.arrays import as_binaries, lengths_to_bounds, slice_batches
from twinshelf.llm.rows import working_space
from twinshelf.operators.joins import broadcast_if_small
from twinshelf.operators.ordering import add_running_totals
from twinshelf.sources.store import Store, Version

_SHARD_KEY = ["part", "number"]
_SHARD_SCHEMA = "part int, number int, n_tokens bigint, doc_ids array<bigint>, token_counts array<bigint>, grammar binary"


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a published token stream. Results store ``ids`` as binary-packed little-endian uint32 values."""

    version: Version

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        return cls(Store(spark, path).latest())

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``, including the end token."""

        def decompress_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches):
                counts = np.asarray(shard["token_counts"].values)
                bounds = lengths_to_bounds(counts)
                ids = grammar.expand(
                    grammar.from_bytes(shard["grammar"].as_py()), 0, bounds[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values,
                        "start": shard["start"].as_py() + bounds[:-1],
                        "n_tokens": counts,
                        "ids": as_binaries(ids, 4 * bounds),
                    }
                )

        shards = self._shards(self.version.table("index"))
        return shards.mapInArrow(
            decompress_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ``ids`` in ``[start, stop)`` as one row per overlapping shard, each with its ``start`` offset.

        Only the overlapping shards are decoded, and only the grammar rules needed for the range are expanded.
        """

        def decompress_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches):
                offset = shard["start"].as_py()
                read_start = max(start, offset)
                read_stop = min(stop, shard["stop"].as_py())
                ids = grammar.expand(
                    grammar.from_bytes(shard["grammar"].as_py()),
                    read_start - offset,
                    read_stop - offset,
                )
                yield pa.record_batch({"start": [read_start], "ids": [ids.tobytes()]})

        overlapping = self.version.table("index").where(
            greatest("start", lit(start)) < least("stop", lit(stop))
        )
        first_part, last_part = overlapping.agg(F.min("part"), F.max("part")).first()
        shards = self._shards(overlapping).where(
            col("part").between(first_part, last_part)
        )
        return shards.select("start", "stop", "grammar").mapInArrow(
            decompress_range, "start bigint, ids binary"
        )

    def _shards(self, index: DataFrame) -> DataFrame:
        return self.version.table("shards").join(broadcast_if_small(index), _SHARD_KEY)


def write_token_files(
    docs: DataFrame,
    vocabulary: ByteBpe,
    path: str,
    end_id: int,
    shard_bytes: int = ENCODED_AT_ONCE,
    min_pair_count: int = 6,
) -> TokenFiles:
    """Tokenize each document in full, append ``end_id``, and publish the token ids in ascending ``doc_id`` order.

    A shard holds up to ``shard_bytes`` of text, or a single oversized document. Symbol pairs that occur fewer than
    ``min_pair_count`` times in a shard get no grammar rule, because a rule takes as much storage as three symbols.

    Null or empty text produces only ``end_id``, and an empty table produces an empty stream. Every row is written:
    null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored.
    """
    schema = StructType.fromDDL(_SHARD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_number, shard in enumerate(
            slice_batches(batches, "text", shard_bytes)
        ):
            ids, bounds = vocabulary.encode(shard["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            row = {
                "part": TaskContext.get().partitionId(),
                "number": shard_number,
                "n_tokens": len(ids),
                "doc_ids": shard["doc_id"].to_pylist(),
                "token_counts": np.diff(bounds) + 1,
                "grammar": grammar.to_bytes(grammar.compress(ids, min_pair_count)),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitized_text().alias("text"),
        xxhash64("text").alias("tie"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    store = Store(docs.sparkSession, path)
    with working_space(store.spark), store.publish() as draft:
        sizes = draft.write_table(
            "shards", sorted_texts.mapInArrow(encode_shards, schema)
        ).select(*_SHARD_KEY, "n_tokens")
        totals = add_running_totals(
            sizes.withColumn("stream", lit(0)), ["stream"], _SHARD_KEY, ["n_tokens"]
        )
        index = totals.selectExpr(
            *_SHARD_KEY,
            "running_n_tokens - n_tokens AS start",
            "running_n_tokens AS stop",
        )
        draft.write_table("index", index)
    return TokenFiles(store.latest())


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
