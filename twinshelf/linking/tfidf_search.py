"""Find the nearest neighbours in catalog b for each record in catalog a by TF-IDF cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from twinshelf.kernels.sparse import top_k_cosine_neighbours, suffix_norms
from twinshelf.linking.records import (
    distinct_vectors,
    rank_records,
    record_titles,
    vector_key,
)
from twinshelf.operators import tfidf
from twinshelf.operators.frames import union_all
from twinshelf.operators.joins import assign_join_tiles
from twinshelf.operators.ordering import top_per_key
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.sources.workspace import materialize

COSINE_DECIMALS = 6

_ROUNDING = 10.0**-COSINE_DECIMALS
# Cosine thresholds for the early passes that run before the final pass at min_cosine.
_EARLY_SEARCHES = (0.9, 0.7)
# Each early pass reshuffles the vectors, which only pays off above this many candidates per vector on average.
_CROWDED = 2_000
# Vectors with more terms are too large to replicate per term, so they are compared with the entire other side.
_LONG = 500
_ENTRIES_PER_TASK = 150_000
_VECTORS_TO_PLAN_ON = 100_000


def tfidf_neighbours(
    a: DataFrame,
    b: DataFrame,
    k: int = 5,
    min_cosine: float = 0.5,
    rows_per_tile: int = 20_000,
) -> DataFrame:
    """Return each record's exact top ``k`` neighbours with a rounded TF-IDF cosine of at least ``min_cosine``.

    Uses prefix filtering, with terms ordered from rare to common. The cosine of two vectors is bounded by the product
    of their suffix norms at the first shared term, so they only need to be joined on terms where that product is
    large enough. Pairs are scored within each partition, and only each vector's top candidates are emitted.

    When many titles are similar, the search starts at a high threshold, which yields few candidates. Records with ``k``
    neighbours at that threshold are resolved; the rest continue with their ``k``-th best cosine as a lower bound.
    """
    if not _ROUNDING < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    titles = materialize(record_titles(a, b))
    vocabulary = materialize(tfidf.fit_vocabulary(titles, ["title_norm"]))
    title_vectors = tfidf.text_vectors(
        titles, ["title_norm"], vocabulary
    ).withColumnRenamed("text", "title_norm")
    records, vectors = distinct_vectors(
        titles, title_vectors.withColumn("key", vector_key("vector"))
    )

    tasks, use_early_passes = _plan_search(vectors, min_cosine)
    queries = vectors.filter("side = 'a'").withColumn("floor", lit(min_cosine))
    targets = vectors.filter("side = 'b'")
    resolved_dfs = []
    for threshold in (
        threshold
        for threshold in _EARLY_SEARCHES
        if use_early_passes and threshold > min_cosine
    ):
        neighbours = materialize(
            _top_k_neighbours(
                keys_that_meet(queries, targets, threshold, k, rows_per_tile, tasks), k
            )
        )
        lower_bounds = neighbours.groupBy(col("a_key").alias("key")).agg(
            when(count("*") >= k, F.min("cosine")).alias("kth")
        )
        updated_queries = (
            queries.join(lower_bounds, "key", "left")
            .withColumn("floor", greatest("floor", "kth"))
            .drop("kth")
        )
        queries = materialize(updated_queries.filter(col("floor") < threshold))
        resolved_dfs.append(neighbours.join(queries, expr("a_key = key"), "left_anti"))
    similar_pairs = union_all(
        [
            *resolved_dfs,
            _top_k_neighbours(
                keys_that_meet(queries, targets, min_cosine, k, rows_per_tile, tasks), k
            ),
        ]
    )
    return rank_records(similar_pairs, records, k).withColumnRenamed(
        "cosine", "tfidf_cos"
    )


def keys_that_meet(
    searching: DataFrame,
    targets: DataFrame,
    cosine: float,
    k: int,
    rows_per_tile: int,
    tasks: int,
) -> DataFrame:
    """Return each query vector's top ``k`` candidates per term, among those that could reach the ``cosine`` threshold.

    Each entry holds only the vector's suffix from that term on. A pair's ``cosine`` is therefore exact at its first
    shared term and underestimated at later ones, where it cannot displace a better candidate.
    """
    required_norm = (greatest("floor", lit(cosine)) - _ROUNDING) / col("rest")
    left = _build_prefix_entries(searching, cosine)
    right = _build_prefix_entries(targets, cosine)
    is_long = size("vector.terms") > _LONG
    cross_join_inputs = [
        (searching.filter(is_long), targets),
        (searching.filter(~is_long), targets.filter(is_long)),
    ]
    for signature, (a, b) in enumerate(cross_join_inputs):
        if not a.isEmpty() and not b.isEmpty():
            full_vector_exprs = [
                "* EXCEPT (title_norm, vector)",
                "vector.*",
                "1D AS rest",
                f"{signature}L AS signature",
            ]
            left = left.unionByName(a.selectExpr(*full_vector_exprs))
            right = right.unionByName(b.selectExpr(*full_vector_exprs))
    left = (
        left.withColumn("needs", required_norm).filter("needs < 1").drop("id", "rest")
    )
    left, right, tile_keys = assign_join_tiles(
        left, right, "signature", ["key", "key"], rows_per_tile
    )
    entries = (
        union_all([left, right])
        .withColumn("tile", xxhash64(*tile_keys))
        .drop(*tile_keys)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = [
            [batch.filter(pc.equal(batch["side"], side)) for side in "ab"]
            for batch in batches
        ]
        if split_batches:
            yield from top_k_cosine_neighbours(
                *map(pa.Table.from_batches, zip(*split_batches)), k, COSINE_DECIMALS
            ).to_batches()

    schema = f"a_key binary, b_key binary, id {targets.schema['id'].dataType.simpleString()}, cosine double"
    return entries.repartition(tasks, "tile").mapInArrow(score_partition, schema)


def _build_prefix_entries(vectors: DataFrame, cosine: float) -> DataFrame:
    """Explode short vectors into one suffix per term (``signature``) whose normalized norm reaches ``cosine``."""

    @arrow_udf("array<double>")
    def compute_suffix_norms(weights: pa.Array) -> pa.Array:
        return suffix_norms(weights)

    suffix_exprs = [
        f"slice(vector.{name}, place + 1, size(vector.{name})) AS {name}"
        for name in ("terms", "weights")
    ]
    return (
        vectors.filter(size("vector.terms") <= _LONG)
        .select(
            "*",
            posexplode_outer(compute_suffix_norms("vector.weights")).alias(
                "place", "rest"
            ),
        )
        .withColumn("rest", expr("rest / vector.length"))
        .filter(col("rest") > cosine - _ROUNDING)
        .selectExpr(
            "* EXCEPT (title_norm, vector, place)",
            "vector.terms[place] AS signature",
            "vector.length",
            *suffix_exprs,
        )
    )


def _plan_search(vectors: DataFrame, cosine: float) -> tuple[int, bool]:
    """Estimate the task count and whether to run early passes. Neither affects the result, so a sample is enough."""
    n_vectors = vectors.count()
    sample_fraction = min(_VECTORS_TO_PLAN_ON / max(n_vectors, 1), 1)
    passes_norm_bound = expr("rest * rest") > cosine
    a_count, b_count = (
        count_if(passes_norm_bound & (col("side") == side)) for side in "ab"
    )
    sample = _build_prefix_entries(
        vectors.filter(deterministic_uniform("side", "key") < sample_fraction), cosine
    )
    term_stats = sample.groupBy("signature").agg(
        count("*").alias("entries"), (a_count * b_count).alias("meetings")
    )
    n_entries, n_pairs = term_stats.selectExpr(
        "coalesce(sum(entries), 0)", "coalesce(sum(meetings), 0)"
    ).first()
    tasks = max(
        math.ceil(n_entries / sample_fraction / _ENTRIES_PER_TASK),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return tasks, n_pairs / sample_fraction**2 > _CROWDED * n_vectors


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = (
        candidates.repartition("a_key")
        .groupBy("a_key", "b_key", "id")
        .agg(F.max("cosine").alias("cosine"))
    )
    return top_per_key(pairs, ["a_key"], [desc("cosine"), "id"], k, "place").select(
        "a_key", "b_key", "cosine"
    )
