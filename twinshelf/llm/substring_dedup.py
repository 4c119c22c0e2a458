"""Exact substring deduplication: remove long passages that occur earlier in the corpus, using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one document. It is a *first occurrence* if no identical window starts
earlier; the ``fresh`` column holds ranges of these. A window's *anchor* (minimizer) is the minimum hash of its shorter
substrings. Identical windows have the same anchor, so sharding by anchor never misses a match. Consecutive windows
usually share an anchor and are shuffled together as one *piece* of text.

1. Windows whose anchor is unique in the corpus are first occurrences, so their text is not sent to a shard.
2. Identical pieces are deduplicated to the earliest, so a heavily repeated passage does not become a hot key.
3. Pieces of a hot anchor (too large for one shard) are split again using anchors that exclude their frequent
   substrings, falling back to individual windows if the skew remains.
4. Each shard's suffix array and longest common prefixes group identical windows, and the earliest is kept.

Every step emits first occurrences rather than duplicates, so duplicates never have to be enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from twinshelf.llm.batches import derive
from twinshelf.llm.kernels.anchors import anchored_runs, substring_hashes
from twinshelf.llm.kernels.arrays import (
    as_binaries,
    as_lists,
    lengths_to_bounds,
    from_texts,
    concat_ranges,
    runs,
    slice_batches,
)
from twinshelf.llm.kernels.suffixes import first_occurrences
from twinshelf.llm.rows import deduplicate_by_key, quoted_col, working_space
from twinshelf.operators.frames import union_all
from twinshelf.operators.joins import with_lookup_join_hint, repartition_by_keys
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.sources.workspace import materialize, materialize_with_count

SHARD_BYTES = 512 * 1024
# Maximum number of frequent substrings to broadcast, each as an 8-byte hash.
MAX_AVOIDED = 1_000_000

_SAMPLES_PER_HOT_ANCHOR = 16
_PIECE_SCHEMA = (
    "anchor bigint, piece binary, periodic boolean, doc_id bigint, start int"
)
_RESULT_COLUMNS = ("n_bytes", "spans", "kept")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never cross documents, and are
    matched against the original input. Returns the ``keep`` columns, the text length ``n_bytes``, the maximal removed
    ``spans`` (``start``, ``stop``) and the ``kept`` bytes. With ``whole_characters``, a partially covered character is
    removed entirely, so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null id are dropped,
    and duplicate ids keep the text that sorts first. Result columns replace ``keep`` columns of the same name.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    texts = deduplicate_by_key(docs, "doc_id", "text").select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
        *[
            quoted_col(name).alias(f"kept_{n}")
            for n, name in enumerate(passthrough_cols)
        ],
    )
    anchor_size = max(1, min_bytes // 3)

    with working_space(docs.sparkSession) as persist_result:
        unique_ranges = materialize(
            _merge_ranges_by_document(
                _windows_with_unique_anchors(texts, min_bytes, anchor_size)
            )
        )
        pieces = _build_shardable_pieces(
            _extract_candidate_segments(texts, unique_ranges, min_bytes),
            min_bytes,
            anchor_size,
            shard_bytes,
        )
        first_windows = _find_first_windows(pieces, min_bytes, shard_bytes)
        first_ranges = persist_result(
            _merge_ranges_by_document(
                unique_ranges.select("doc_id", inline("fresh")).union(first_windows)
            )
        )

    annotated = texts.join(first_ranges, "doc_id", "left").withColumn(
        "n_bytes", length("text")
    )
    annotated = annotated.withColumn(
        "stays", _uncovered_byte_ranges(min_bytes, whole_characters)
    )
    retained_segments = transform(
        "stays", lambda span: _slice_text_bytes(span.start, span.stop).cast("string")
    )
    return annotated.select(
        *[f"kept_{n}" for n in range(len(passthrough_cols))],
        col("n_bytes").cast("bigint"),
        _complement_ranges(col("stays"), col("n_bytes")),
        array_join(retained_segments, "").cast("binary"),
    ).toDF(*passthrough_cols, *_RESULT_COLUMNS)


def _windows_with_unique_anchors(
    texts: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for anchor_runs in anchored_runs(
                *from_texts(batch["text"]), window_size, anchor_size
            ):
                yield pa.record_batch(
                    {
                        "anchor": anchor_runs.anchor,
                        "occurrences": anchor_runs.occurrences,
                        "doc_id": batch["doc_id"].take(anchor_runs.row),
                        "start": anchor_runs.start,
                        "windows": anchor_runs.stop - anchor_runs.start,
                    }
                )

    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            find_anchors,
            "anchor bigint, occurrences bigint, doc_id bigint, start int, windows int",
        )
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            *[F.min(name).alias(name) for name in ("doc_id", "start", "windows")],
        )
        .filter("total = 1")
        .selectExpr("doc_id", "start", "start + windows AS stop")
    )


def _extract_candidate_segments(
    texts: DataFrame, unique_ranges: DataFrame, window_size: int
) -> DataFrame:
    """Extract the text segments covering the windows that may still be duplicates."""
    candidate_ranges = _complement_ranges(
        coalesce("fresh", array()), length("text") - (window_size - 1)
    )
    candidates = texts.join(unique_ranges, "doc_id", "left").select(
        "doc_id", "text", candidate_ranges.alias("contested")
    )
    segments = transform(
        "contested",
        lambda gap: struct(
            _slice_text_bytes(gap.start, gap.stop + window_size - 1).alias("piece"),
            gap.start,
        ),
    )
    return candidates.select("doc_id", inline(segments)).toDF(
        "doc_id", "piece", "start"
    )


def _build_shardable_pieces(
    segments: DataFrame, window_size: int, anchor_size: int, shard_bytes: int
) -> DataFrame:
    """Return the first occurrence of each distinct piece, split so that every anchor's pieces fit in one shard."""
    max_bytes = shard_bytes // 2
    cold_pieces, hot_pieces = _split_hot_anchors(
        _deduplicate_pieces(segments, window_size, anchor_size), max_bytes
    )
    if hot_pieces is None:
        return cold_pieces
    frequent_hashes = _estimate_frequent_substrings(hot_pieces, anchor_size, max_bytes)
    reanchored_pieces, hot_pieces = _split_hot_anchors(
        _deduplicate_pieces(hot_pieces, window_size, anchor_size, frequent_hashes),
        max_bytes,
    )
    single_windows = (
        []
        if hot_pieces is None
        else [_deduplicate_pieces(hot_pieces, window_size, window_size)]
    )
    return union_all([cold_pieces, reanchored_pieces, *single_windows])


def _split_hot_anchors(
    pieces: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pieces of anchors totalling at most ``max_bytes``, and those of hot anchors (or ``None``)."""
    pieces = materialize(pieces)
    sizes = pieces.groupBy("anchor").agg(F.sum(length("piece")).alias("bytes"))
    hot_anchors, n_hot_anchors = materialize_with_count(
        sizes.filter(col("bytes") > max_bytes).select("anchor")
    )
    if not n_hot_anchors:
        return pieces, None
    return pieces.join(
        with_lookup_join_hint(hot_anchors), "anchor", "left_anti"
    ), pieces.join(with_lookup_join_hint(hot_anchors), "anchor", "left_semi")


def _estimate_frequent_substrings(
    pieces: DataFrame, anchor_size: int, max_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of substrings likely to become hot anchors, estimated from a sample.

    The estimate affects partitioning only, not correctness: identical windows get the same anchor with any list.
    """

    def hash_substrings(batch: pa.Array) -> list[pa.Array]:
        data, bounds = from_texts(batch)
        counts = np.diff(bounds) - anchor_size + 1
        return [
            as_lists(
                substring_hashes(data, anchor_size)[
                    concat_ranges(bounds[:-1], counts)
                ].view(np.int64),
                lengths_to_bounds(counts),
            )
        ]

    sample = pieces.filter(
        deterministic_uniform("doc_id", "start") * max_bytes
        < _SAMPLES_PER_HOT_ANCHOR * length("piece")
    )
    hashes = derive(
        sample, col("piece"), hash_substrings, "hashes array<bigint>"
    ).select(explode("hashes").alias("hash"))
    frequent_hashes = (
        hashes.groupBy("hash")
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_ANCHOR / 4)
    )
    top_hashes = (
        frequent_hashes.orderBy(desc("count"), "hash").limit(MAX_AVOIDED).toArrow()
    )
    return np.sort(np.asarray(top_hashes["hash"]).view(np.uint64))


def _deduplicate_pieces(
    segments: DataFrame,
    window_size: int,
    anchor_size: int,
    frequent_hashes: np.ndarray | None = None,
) -> DataFrame:
    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "piece"):
            data, bounds = from_texts(batch["piece"])
            for anchor_runs in anchored_runs(
                data, bounds, window_size, anchor_size, frequent_hashes
            ):
                lengths = anchor_runs.stop - anchor_runs.start + window_size - 1
                contents = data[
                    concat_ranges(bounds[anchor_runs.row] + anchor_runs.start, lengths)
                ]
                yield pa.record_batch(
                    {
                        "anchor": anchor_runs.anchor,
                        "piece": as_binaries(contents, lengths_to_bounds(lengths)),
                        "periodic": anchor_runs.occurrences > 1,
                        "doc_id": batch["doc_id"].take(anchor_runs.row),
                        "start": np.asarray(batch["start"])[anchor_runs.row]
                        + anchor_runs.start,
                    }
                )

    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    grouped_pieces = segments.mapInArrow(split_into_pieces, _PIECE_SCHEMA).groupBy(
        "anchor", "piece", "periodic"
    )
    return grouped_pieces.agg(earliest).select(
        "anchor", "piece", "periodic", "earliest.*"
    )


def _find_first_windows(
    pieces: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of windows that are first occurrences in their shard, and therefore in the corpus.

    A piece skips the suffix array search if it is its anchor's only piece and contains that anchor only once.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            group_sizes = np.diff(runs(np.asarray(shard["anchor"])))
            needs_search = np.repeat(group_sizes > 1, group_sizes) | np.asarray(
                shard["periodic"]
            )
            singletons = shard.filter(~needs_search)
            stops = (
                np.asarray(singletons["start"])
                + np.asarray(pc.binary_length(singletons["piece"]))
                - (window_size - 1)
            )
            yield singletons.select(["doc_id", "start"]).append_column(
                "stop", pa.array(stops, pa.int32())
            )
            if needs_search.any():
                yield _find_first_windows_in_shard(
                    shard.filter(needs_search), window_size
                )

    by_anchor = repartition_by_keys(pieces, ["anchor"]).sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_partition, "doc_id bigint, start int, stop int")


def _find_first_windows_in_shard(
    shard: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Sort a shard's pieces in corpus order and use a suffix array to find each window's first occurrence."""
    sorted_pieces = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = from_texts(sorted_pieces["piece"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(bounds[:-1], np.diff(bounds) - window_size + 1)] = (
        True
    )
    first_offsets = first_occurrences(data, is_window_start, window_size)
    run_bounds = runs(
        first_offsets - np.arange(len(first_offsets)),
        np.searchsorted(first_offsets, bounds),
    )
    rows = np.searchsorted(bounds, first_offsets[run_bounds[:-1]], "right") - 1
    starts = (
        first_offsets[run_bounds[:-1]]
        - bounds[rows]
        + np.asarray(sorted_pieces["start"])[rows]
    ).astype(np.int32)
    stops = starts + np.diff(run_bounds).astype(np.int32)
    return pa.record_batch(
        {"doc_id": sorted_pieces["doc_id"].take(rows), "start": starts, "stop": stops}
    )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces so that no anchor spans multiple shards. The input must be sorted by anchor."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "piece", shard_bytes):
        pieces = pa.concat_batches([*pending, batch])
        last_anchor_start = runs(np.asarray(pieces["anchor"]))[-2]
        if last_anchor_start:
            yield pieces.slice(0, last_anchor_start)
        pending = [pieces.slice(last_anchor_start)]
    yield from pending


def _merge_ranges_by_document(window_ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint window ranges into the sorted array ``fresh``, merging adjacent ranges."""
    by_document = window_ranges.repartition("doc_id").groupBy("doc_id")
    starts = collect_list("start")
    stops = collect_list("stop")
    merged_starts = sort_array(array_except(starts, stops))
    merged_stops = sort_array(array_except(stops, starts))
    boundaries = by_document.agg(
        merged_starts.alias("start"), merged_stops.alias("stop")
    )
    return boundaries.select("doc_id", arrays_zip("start", "stop").alias("fresh"))


def _uncovered_byte_ranges(window_size: int, whole_characters: bool) -> Column:
    """Return the byte ranges not covered by any duplicate window, given the first occurrences in ``fresh``."""
    size = col("n_bytes")

    def to_byte_range(window_range: Column) -> Column:
        start = when(window_range.start == 0, 0).otherwise(
            window_range.start + window_size - 1
        )
        stop = when(window_range.stop == size - window_size + 1, size).otherwise(
            window_range.stop
        )
        return (
            _range(
                _align_to_character_boundary(start, 1),
                _align_to_character_boundary(stop, -1),
            )
            if whole_characters
            else _range(start, stop)
        )

    full_range = array(_range(lit(0), size))
    retained_ranges = when(size < window_size, full_range).otherwise(
        transform(coalesce("fresh", array()), to_byte_range)
    )
    return F.filter(retained_ranges, lambda span: span.start < span.stop)


def _align_to_character_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``direction``. A character is at most four bytes long."""
    candidates = [position + direction * step for step in range(3)]
    boundaries = [
        when(~_slice_text_bytes(pos, pos + 1).between(lit(b"\x80"), lit(b"\xbf")), pos)
        for pos in candidates
    ]
    return coalesce(*boundaries, position + direction * 3)


def _complement_ranges(ranges: Column, size: Column) -> Column:
    """Return the complement of sorted, disjoint ``ranges`` within ``[0, size)``."""
    gaps = zip_with(
        array_prepend(ranges.stop, 0), array_append(ranges.start, size), _range
    )
    return F.filter(gaps, lambda gap: gap.start < gap.stop)


def _range(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_text_bytes(start: Column, stop: Column) -> Column:
    return substring("text", start + 1, stop - start)
