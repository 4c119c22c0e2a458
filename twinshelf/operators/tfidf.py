"""TF-IDF over the terms of normalized texts: words of two or more characters, and pairs of neighbouring ones.

The vocabulary has no size limit. Its commonest terms, which make up most of any text, are broadcast and weighted
where the texts lie. Only the other terms are joined, once for each distinct text and under fixed-size keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    log,
    map_from_arrays,
)

from twinshelf.datasets import SIDES
from twinshelf.functions.similarity import clamp_cosine, dot, sparse_dot
from twinshelf.functions.text import (
    extract_word_tokens,
    or_empty,
    text_digest,
    with_bigrams,
)
from twinshelf.functions.values import ratio_or_zero
from twinshelf.kernels.terms import TermIndex, term_keys
from twinshelf.operators.frames import alias_columns
from twinshelf.operators.joins import MAX_BROADCAST_BYTES
from twinshelf.sources.workspace import materialize

MIN_DOCUMENTS = 2

_BYTES_PER_TERM = 12


def unpivot_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The values of several columns as one column ``text``, repeats kept and nulls as ''."""
    return rows.select(explode(array(*map(or_empty, columns))).alias("text"))


def fit_vocabulary(
    rows: DataFrame, columns: Sequence[str], min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Each ``term`` with its ``doc_count`` and smoothed ``idf``. Every value of the columns is a document."""
    documents = rows.agg(F.count("*") * len(columns)).scalar()
    return (
        unpivot_texts(rows, columns)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("words", extract_word_tokens("text"))
        .select(explode(array_distinct(with_bigrams("words"))).alias("term"), "copies")
        .groupBy("term")
        .agg(F.sum("copies").alias("doc_count"))
        .where(col("doc_count") >= min_documents)
        .withColumn("idf", log((documents + 1) / expr("doc_count + 1")) + 1)
    )


def split_vocabulary(
    vocabulary: DataFrame, max_broadcast_bytes: int
) -> tuple[Broadcast, DataFrame | None]:
    """The fields of a ``TermIndex`` of as many of the commonest terms as fit, and the other terms if there are any."""
    levels = vocabulary.groupBy("idf").count().toArrow().sort_by("idf")
    idfs = np.asarray(levels["idf"])
    fitting = np.count_nonzero(
        np.cumsum(np.asarray(levels["count"])) * _BYTES_PER_TERM <= max_broadcast_bytes
    )
    is_rare = col("idf") >= float(idfs[fitting]) if fitting < len(idfs) else lit(False)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = np.searchsorted(idfs, np.asarray(batch["idf"])).astype(np.int32)
            yield pa.record_batch({"term": term_keys(batch["term"]), "level": level})

    # Sums run in the order of the index, so sorting it makes them repeatable.
    common = vocabulary.where(~is_rare).select("term", "idf").orderBy("term")
    packed = common.mapInArrow(pack, "term bigint, level int").toArrow()
    index = pd.Index(np.asarray(packed["term"])), np.asarray(packed["level"]), idfs
    rare = vocabulary.where(is_rare) if fitting < len(idfs) else None
    return vocabulary.sparkSession.sparkContext.broadcast(index), rare


def term_weights(
    rows: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """A row per distinct ``text`` and known ``term`` of it, with ``term_count`` and unit-length ``weight``."""
    weighted = _compute_tfidf_weights(
        unpivot_texts(rows, columns),
        *split_vocabulary(vocabulary, max_broadcast_bytes),
        spelled=True,
    )
    terms = weighted.selectExpr(
        "text", "length", "inline(arrays_zip(terms, counts, weights))"
    )
    return terms.selectExpr(
        "text", "terms AS term", "counts AS term_count", "weights / length AS weight"
    )


def text_vectors(
    rows: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The ``vector`` of each distinct ``text`` that has a known term: ``terms``, their ``weights`` and its ``length``.

    A term is a 64-bit hash. They run from the rarest to the most common, which makes sums over them repeatable and
    is the order that a similarity search needs. The weights are not scaled, because so they compress well.
    """
    weighted = _compute_tfidf_weights(
        unpivot_texts(rows, columns),
        *split_vocabulary(vocabulary, max_broadcast_bytes),
        spelled=False,
    )
    return weighted.selectExpr("text", "struct(terms, weights, length) AS vector")


def add_cosine(
    pairs: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame | None,
    output: str,
    shared: str | None = None,
    common: Broadcast | None = None,
) -> DataFrame:
    """Add the cosine of the two text ``columns`` and, if ``shared`` names it, their number of common known terms.

    The known terms are the ``common`` ones of :func:`split_vocabulary` and those of ``vocabulary``, which is joined.
    """
    common = common or pairs.sparkSession.sparkContext.broadcast(tuple(TermIndex()))

    @arrow_udf(
        "struct<cosine: double, shared: int, a_square: double, b_square: double, shares_more: boolean>"
    )
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return TermIndex(*common.value).compare(a, b)

    rows = pairs.withColumn("_common", compare(*columns))
    cosine = col("_common.cosine")
    count = col("_common.shared")
    if vocabulary is not None:
        rare = _weight_rare_terms(
            unpivot_texts(pairs, columns).distinct(), common, vocabulary
        )
        rows, cosine, count = _with_rare_terms(rows, columns, rare)
    return rows.select(
        *pairs.columns,
        *([count.alias(shared)] if shared else []),
        clamp_cosine(cosine).alias(output),
    )


def _with_rare_terms(
    rows: DataFrame, columns: Sequence[str], rare: DataFrame
) -> tuple[DataFrame, Column, Column]:
    """Join both texts' rare terms to compared pairs. Returns those, and their cosine and common terms over all.

    The joins need no text, and weights travel on only with the pairs that have a rare term in common.
    """
    vectors = {
        "_weights": map_from_arrays("terms", "weights"),
        "_square": dot("weights", "weights"),
    }
    stored = materialize(rare.select(*alias_columns(_key="key", **vectors)))
    keys = {
        f"_{side}_key": text_digest(or_empty(column))
        for side, column in zip(SIDES, columns, strict=True)
    }
    parts = {
        f"_{name}": col(f"_common.{name}")
        for name in ("shared", "a_square", "b_square", "shares_more")
    }
    product = expr("_common.cosine * sqrt(_common.a_square * _common.b_square)")
    rows = rows.withColumns({**keys, **parts, "_product": product}).drop("_common")
    for side in SIDES:
        own = {
            f"_{side}_weights": expr("if(_shares_more, _weights, NULL)"),
            f"_{side}_square": expr(f"_{side}_square + coalesce(_square, 0)"),
        }
        joined = rows.withColumnRenamed(f"_{side}_key", "_key").join(
            stored, "_key", "left"
        )
        rows = joined.withColumns(own).drop(*stored.columns)
    product = col("_product") + sparse_dot("_a_weights", "_b_weights")
    count = "_shared + coalesce(array_size(array_intersect(map_keys(_a_weights), map_keys(_b_weights))), 0)"
    return (
        rows,
        ratio_or_zero(product, expr("sqrt(_a_square * _b_square)")),
        expr(count),
    )


def _weight_rare_terms(
    texts: DataFrame, common: Broadcast, rare: DataFrame
) -> DataFrame:
    """Under the ``key`` of each distinct text that has rare ``terms``: those, their ``idfs`` and their ``weights``."""

    def list_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = TermIndex(*common.value).other_terms(batch["text"])
            columns = {
                "key": batch["key"].take(found["row"]),
                "term": found["term"],
                "term_count": found["count_all"],
            }
            yield from pa.table(columns).to_batches()

    @arrow_udf("bigint")
    def key_of(terms: pa.Array) -> pa.Array:
        return pa.array(term_keys(terms))

    keyed = texts.select(text_digest("text").alias("key"), "text")
    # Stored, the terms of a few texts are known to be few and are broadcast to the scan of the vocabulary.
    wanted = materialize(
        keyed.mapInArrow(list_others, "key binary, term bigint, term_count bigint")
    )
    return (
        wanted.join(
            rare.select(key_of.asNondeterministic()("term").alias("term"), "idf"),
            "term",
        )
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(term, idf, (1 + ln(term_count)) * idf AS weight))) AS found"
            )
        )
        .selectExpr(
            "key", "found.term AS terms", "found.idf AS idfs", "found.weight AS weights"
        )
    )


def _compute_tfidf_weights(
    texts: DataFrame, common: Broadcast, rare: DataFrame | None, spelled: bool
) -> DataFrame:
    """Each distinct ``text`` that has known ``terms``: those, spelled or as keys, their counts and their weights."""
    if rare is None:
        texts = texts.distinct().selectExpr(
            "text", "NULL::ARRAY<BIGINT> AS terms", "NULL::ARRAY<DOUBLE> AS idfs"
        )
    else:
        texts = materialize(texts.distinct())
        texts = texts.withColumn("key", text_digest("text")).join(
            _weight_rare_terms(texts, common, rare), "key", "left"
        )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield TermIndex(*common.value).weigh(*batch.columns, spelled)

    terms = f"terms array<{'string' if spelled else 'bigint'}>"
    schema = (
        f"text string, {terms}, counts array<int>, weights array<double>, length double"
    )
    return texts.select("text", "terms", "idfs").mapInArrow(weigh, schema)
