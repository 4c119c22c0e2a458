"""A toxicity classifier on character n-gram features scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012): an n-gram's feature value is 0 if it is absent from the text, and otherwise the log
ratio of its relative document frequencies in toxic and clean texts. A logistic regression is fitted on those features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when

from twinshelf.llm.batches import derive, sanitized_text
from twinshelf.llm.kernels.arrays import row_sums, slice_batches
from twinshelf.llm.kernels.text_features import BucketSet, character_ngrams
from twinshelf.llm.linear import fit_logistic, sigmoid
from twinshelf.llm.rows import working_space
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.sources.workspace import materialize, materialize_with_count

NGRAM_SIZES = range(3, 9)
HASH_BITS = 24

# An n-gram is selected only if it occurs in at least this many toxic examples, and the likelihood-ratio statistic
# for its association with the label reaches the critical value for p = 0.0001.
_MIN_TOXIC_EXAMPLES, _MIN_EVIDENCE = 3, 15.14
# N-grams are extracted once per distinct word in a slice, so larger slices reduce repeated work.
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash ``buckets`` of the selected n-grams, and each bucket's contribution to the log-odds."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, threshold: float = 0.7, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

        The full text is the only model input. Null or empty text scores the same as text with no known n-grams.
        Rows are scored independently, so rows with duplicate or null ids are preserved. Output columns overwrite
        ``keep`` columns of the same name.
        """
        featurizer = _NgramFeaturizer(self.buckets)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            feature_indices, offsets = featurizer(texts)
            scores = sigmoid(
                self.intercept
                + row_sums(self.weights[feature_indices], offsets, np.float64)
            )
            return [scores, (scores >= threshold).astype(np.int32)]

        return derive(
            docs,
            sanitized_text(),
            score_batch,
            "score double, predicted int",
            keep,
            _SLICE_BYTES,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_ngrams: int = 8_192,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    If more than ``max_examples`` are labelled, a deterministic sample of about that size is used. The model
    keeps the ``max_ngrams`` n-grams that are most significantly overrepresented in toxic texts.

    Other labels, including null, are ignored. Texts are deduplicated and treated as toxic if any duplicate is
    labelled toxic. If either class is missing, the model scores every text with the smoothed toxic class prior.
    """
    with working_space(docs.sparkSession):
        doc_labels = (
            labels.filter(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("toxic"))
        )
        doc_labels, n_labels = materialize_with_count(doc_labels)
        sampled_labels = broadcast(
            doc_labels.filter(deterministic_uniform("doc_id") * n_labels < max_examples)
        )
        labelled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        examples = labelled_docs.groupBy("text").agg(F.max("toxic").alias("positive"))
        examples = materialize(examples.withColumn("negative", 1 - col("positive")))

        buckets, ratios = _log_count_ratios(examples, max_ngrams)
        featurizer = _NgramFeaturizer(buckets)

        def featurize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            feature_indices, offsets = featurizer(texts)
            return feature_indices, ratios[feature_indices], offsets

        weights, intercept = fit_logistic(examples, featurize, len(buckets), penalty)
    return ToxicityModel(buckets, weights * ratios, intercept)


class _NgramFeaturizer:
    """Maps each text's n-grams to indices into ``buckets``. The lookup table is built lazily inside the task."""

    def __init__(self, buckets: np.ndarray) -> None:
        self.buckets, self.wanted = buckets, None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.wanted is None:
            self.wanted = BucketSet(self.buckets, HASH_BITS)
        matched_buckets, offsets = character_ngrams(
            texts, NGRAM_SIZES, HASH_BITS, self.wanted
        )
        return np.searchsorted(self.buckets, matched_buckets), offsets


def _log_count_ratios(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets of the most discriminative n-grams, and their smoothed log-count ratios."""
    n_toxic, n_clean = examples.agg(F.sum("positive"), F.sum("negative")).first()
    if not (n_toxic and n_clean):
        return np.empty(0, np.int64), np.empty(0)
    toxic, clean = col("toxic"), col("clean")
    pooled_log_likelihood = _log_likelihood(toxic + clean, n_toxic + n_clean)
    g_statistic = 2 * (
        _log_likelihood(toxic, n_toxic)
        + _log_likelihood(clean, n_clean)
        - pooled_log_likelihood
    )
    prior = 1 / (n_toxic + n_clean)
    ratio = log((toxic / n_toxic + prior) / (clean / n_clean + prior))

    toxic_counts = materialize(
        _bucket_document_counts(examples.filter("positive = 1"), "toxic").filter(
            toxic >= _MIN_TOXIC_EXAMPLES
        )
    )
    # The collected candidates are bounded by the number of hash buckets, regardless of input size.
    candidates = np.sort(toxic_counts.select("bucket").toArrow()["bucket"])
    counts = toxic_counts.join(
        _bucket_document_counts(examples.filter("positive = 0"), "clean", candidates),
        "bucket",
        "left",
    ).fillna(0)
    bucket_stats = counts.select(
        "bucket", g_statistic.alias("evidence"), ratio.alias("ratio")
    )
    significant_buckets = bucket_stats.filter(
        f"ratio > 0 AND evidence >= {_MIN_EVIDENCE}"
    ).orderBy(desc("evidence"), "bucket")
    top_buckets = significant_buckets.limit(max_ngrams).toArrow().sort_by("bucket")
    return np.asarray(top_buckets["bucket"]), np.asarray(top_buckets["ratio"])


def _bucket_document_counts(
    examples: DataFrame, count_col: str, candidates: np.ndarray | None = None
) -> DataFrame:
    """Count documents per ``bucket``, optionally limited to ``candidates``. Each task emits one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << HASH_BITS, np.int32)
        bucket_filter = None if candidates is None else BucketSet(candidates, HASH_BITS)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            np.add.at(
                counts,
                character_ngrams(batch["text"], NGRAM_SIZES, HASH_BITS, bucket_filter)[
                    0
                ],
                np.int32(1),
            )
        nonzero_buckets = np.flatnonzero(counts > 0)
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets.astype(np.int32),
                count_col: counts[nonzero_buckets],
            }
        )

    partial_counts = examples.select("text").mapInArrow(
        count_partition, f"bucket int, {count_col} int"
    )
    return partial_counts.groupBy("bucket").agg(F.sum(count_col).alias(count_col))


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        when(count > 0, count * log(count / trials)).otherwise(0.0)
        for count in (successes, trials - successes)
    )
