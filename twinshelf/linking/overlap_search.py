"""Candidate pair generation by Jaccard similarity (word overlap) of titles."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    col,
    explode_outer,
    expr,
    size,
    sort_array,
    xxhash64,
)

from twinshelf.datasets import SIDES
from twinshelf.functions.text import text_digest, words
from twinshelf.kernels.sets import filter_and_sort_by_rank, minhash_bands
from twinshelf.linking.records import PAIR_IDS, keys_that_meet, one_side, record_titles
from twinshelf.operators.frames import alias_columns, union_all
from twinshelf.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_TILE,
    with_lookup_join_hint,
    tiled_join,
)
from twinshelf.operators.sampling import SEED
from twinshelf.sources.workspace import materialize, materialize_with_count

MIN_OVERLAP = 0.6

# Titles with up to this many words are indexed by word pairs. The number of pairs grows quadratically with length.
_MAX_WORDS_FOR_PAIRS = 32
_LEVELS = 2
_BYTES_PER_WORD = 8
_SET = ("side", "key", "size", "bits")


def title_overlap_candidates(
    a: DataFrame,
    b: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return exactly the pairs whose title Jaccard similarity is at least ``min_overlap``, with ``shared_words``.

    Uses prefix filtering: with each title's words sorted from rare to common, two similar titles must share two
    words early enough for the remaining words to reach the threshold. Titles are joined only on these signatures,
    so common words rarely produce candidates. Each candidate is then verified on its full word sets.
    """
    records, word_sets = _build_word_sets(a, b)
    signatures = _build_prefix_signatures(
        materialize(_sort_shared_words_by_rarity(word_sets)), min_overlap
    )
    return _find_similar_records(
        records, word_sets, signatures, min_overlap, rows_per_tile
    )


def approximate_title_candidates(
    a: DataFrame,
    b: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    miss_rate: float = 0.005,
    band_length: int = 4,
    max_copies: int = 3,
) -> DataFrame:
    """Find nearly all pairs of :func:`title_overlap_candidates` using MinHash LSH, with no false positives.

    A pair exactly at ``min_overlap`` is missed with probability ``miss_rate``, more similar pairs less often, and
    identical word sets never. Increasing ``band_length`` by one takes about 1 / ``min_overlap`` times as many bands
    and gives roughly 20x fewer collisions between unrelated titles; 6 or 7 suits a billion titles.

    Duplicates of a title are found or missed together, so titles occurring more than ``max_copies`` times use the
    exact search.
    """
    records, word_sets = _build_word_sets(a, b)
    n_bands = (
        1
        if min_overlap == 1
        else math.ceil(math.log(miss_rate, 1 - min_overlap**band_length))
    )
    multipliers = np.random.default_rng(SEED).integers(
        0, 2**64, (n_bands, band_length), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def compute_band_hashes(word_hashes: pa.Array) -> pa.Array:
        return minhash_bands(word_hashes, multipliers)

    band_hash = explode_outer(compute_band_hashes("words"))
    # The two sides' levels sum to 1, so their bands can join using only one slot each.
    signatures = word_sets.select(
        *_SET,
        *alias_columns(
            reach="size", signature=band_hash, level=expr("int(side = 'a')")
        ),
    )
    frequent_keys = (
        records.groupBy("side", "key").count().where(col("count") > max_copies)
    )
    frequent_keys, n_frequent_keys = materialize_with_count(frequent_keys)
    if n_frequent_keys:
        exact_signatures = _build_prefix_signatures(
            materialize(_sort_shared_words_by_rarity(word_sets)), min_overlap
        )
        # Hash the signatures of frequent sets with their own side and those of all sets with the opposite side,
        # so these signatures only join pairs that include a frequent set.
        roles = [
            (
                exact_signatures.join(frequent_keys, ["side", "key"], "left_semi"),
                "side = 'a'",
            ),
            (exact_signatures, "side != 'a'"),
        ]
        role_signatures = [
            df.withColumn("signature", xxhash64("signature", expr(role)))
            for df, role in roles
        ]
        signatures = union_all([signatures, *role_signatures])
    return _find_similar_records(
        records, word_sets, signatures, min_overlap, ROWS_PER_TILE
    )


def _to_integer_ratio(min_overlap: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio, so that an overlap of exactly 3/5 passes a threshold of 0.6."""
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    return Fraction(min_overlap).limit_denominator(1_000).as_integer_ratio()


def _build_word_sets(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with the ``key`` of their title word set, and each side's deduplicated word sets.

    Only distinct sets are searched, so duplicate titles add no search cost. ``bits`` is a 64-bit fingerprint in which
    each word flips one bit, so the Hamming distance between two fingerprints is a lower bound on the number of words
    in which the sets differ.
    """
    records = materialize(
        record_titles(a, b)
        .select(
            "side", "id", sort_array(array_distinct(words("title_norm"))).alias("words")
        )
        .withColumn("key", text_digest(array_join("words", " ")))
    ).where("key IS NOT NULL")
    word_sets = records.dropDuplicates(["side", "key"]).selectExpr(
        "side",
        "key",
        "size(words) AS size",
        "transform(words, word -> xxhash64(word)) AS words",
    )
    fingerprint = expr(
        "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, int(pmod(word, 64))))"
    )
    return records, materialize(word_sets.withColumn("bits", fingerprint))


def _sort_shared_words_by_rarity(word_sets: DataFrame) -> DataFrame:
    """Keep the words that occur in both catalogs, sorted by the number of title pairs each would generate.

    If the word ranking is small enough to broadcast, the sets are sorted without a shuffle. Otherwise a join is used.
    """
    exploded = word_sets.selectExpr(*_SET, "explode(words) AS word")
    pair_counts = exploded.groupBy("word").agg(
        expr("double(count_if(side = 'a')) * count_if(side = 'b') AS meetings")
    )
    shared_words, n_shared_words = materialize_with_count(
        pair_counts.where("meetings > 0")
    )
    if n_shared_words * _BYTES_PER_WORD > MAX_BROADCAST_BYTES:
        return (
            exploded.join(with_lookup_join_hint(shared_words), "word")
            .groupBy(*_SET)
            .agg(expr("sort_array(collect_list(struct(meetings, word))).word AS words"))
        )
    ranked_words = (
        shared_words.orderBy("meetings", "word").select("word").toArrow()["word"]
    )
    broadcast_ranking = word_sets.sparkSession.sparkContext.broadcast(
        pd.Index(np.asarray(ranked_words))
    )

    @arrow_udf("array<bigint>")
    def sort_by_rarity(word_hashes: pa.Array) -> pa.Array:
        return filter_and_sort_by_rank(broadcast_ranking.value, word_hashes)

    return word_sets.select(*_SET, sort_by_rarity("words").alias("words"))


def _build_prefix_signatures(word_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Return a signature row for each word or word pair that could be the rarest a set shares with a similar set.

    ``reach`` is the upper bound on the intersection size in that case, and ``level`` is 1 if that bound passes the
    threshold only against a smaller set. Single-word signatures are generated only for sets that may need them: those
    that could match a long title, and those for which one shared word can be enough.
    """
    numerator, denominator = _to_integer_ratio(min_overlap)
    exploded = word_sets.selectExpr("*", "posexplode(words) AS (place, word)")
    pair_signatures = (
        exploded.where(f"size <= {_MAX_WORDS_FOR_PAIRS}")
        .selectExpr(
            "*",
            "size(words) - place + 1 AS reach",
            "explode(slice(words, 1, place)) AS rarer",
        )
        .selectExpr(*_SET, "reach", "xxhash64(rarer, word) AS signature")
    )
    needs_word_signatures = f"size * {denominator} > {_MAX_WORDS_FOR_PAIRS * numerator} OR size * {numerator} <= {denominator}"
    word_signatures = exploded.where(needs_word_signatures).selectExpr(
        *_SET, "size(words) - place AS reach", "word AS signature"
    )
    level_expr = (
        f"int(reach * {numerator + denominator} < size * {2 * numerator}) AS level"
    )
    return (
        pair_signatures.union(word_signatures)
        .where(f"reach * {denominator} >= size * {numerator}")
        .selectExpr("*", level_expr)
    )


def _find_similar_records(
    records: DataFrame,
    word_sets: DataFrame,
    signatures: DataFrame,
    min_overlap: float,
    rows_per_tile: int,
) -> DataFrame:
    """Compare word sets that share a signature, and return the record pairs of those that reach ``min_overlap``."""
    numerator, denominator = _to_integer_ratio(min_overlap)

    def meets_threshold(shared_count_expr: str) -> Column:
        return expr(
            f"{shared_count_expr} * {numerator + denominator} >= (a_size + b_size) * {numerator}"
        )

    could_match = meets_threshold(
        "least(a_reach, b_reach, (a_size + b_size - bit_count(a_bits ^ b_bits)) / 2)"
    )
    similar_sets = materialize(
        keys_that_meet(signatures, _LEVELS, could_match, rows_per_tile)
        .join(one_side(word_sets, "a", "key", "size", "words"), "a_key")
        .join(one_side(word_sets, "b", "key", "size", "words"), "b_key")
        .withColumn("shared_words", size(array_intersect("a_words", "b_words")))
        .where(meets_threshold("shared_words"))
        .selectExpr(
            "a_key",
            "b_key",
            "shared_words",
            "shared_words / (a_size + b_size - shared_words) AS word_overlap",
        )
    )
    a_records, b_records = (one_side(records, side, "key", "id") for side in SIDES)
    a_matches = materialize(
        tiled_join(
            similar_sets, a_records, "a_key", ["b_key", "a_id"], rows_per_tile
        ).drop("a_key")
    )
    pairs = tiled_join(a_matches, b_records, "b_key", PAIR_IDS, rows_per_tile)
    return pairs.select(*PAIR_IDS, "shared_words", "word_overlap")
