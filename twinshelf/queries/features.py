"""Queries for pair features, title similarities and the model feature matrix."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from twinshelf.datasets import TRAIN, filter_by_split
from twinshelf.models import imputation
from twinshelf.models.encoders import load_encoder
from twinshelf.models.featurizer import LABELLED_PAIR_COLUMNS, MODEL_FEATURES
from twinshelf.models.vector_cache import VectorCache, summarize_vectors, titles_of
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.operators import tfidf
from twinshelf.operators.cleaning import clean_pairs
from twinshelf.operators.frames import fill_missing_keys
from twinshelf.operators.scaling import Scaler
from twinshelf.queries.inputs import (
    RETAIL,
    all_pair_features,
    retail_feature_matrix,
    materialize_feature_matrix,
    word_vectors,
)
from twinshelf.sources.tables import TEXT_FIELDS, Tables
from twinshelf.sources.workspace import application_folder, materialize, scratch_path

# Spark config key for the pretrained sentence encoder, e.g. "onnx:/models/titles".
ENCODER_SETTING = "spark.twinshelf.encoder"
# Spark config key for the folder that persists the encoder's vectors across applications.
VECTOR_CACHE_SETTING = "spark.twinshelf.vectorCache"

_TEXT_COLUMNS = ("a_text", "b_text")


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word overlap, field match and price features for the cleaned pairs in all datasets."""
    return all_pair_features(spark, folder).drop("modelno_match")


def imputation_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each dataset's price ratio cap and imputation medians on its training pairs only."""
    train_df = filter_by_split(all_pair_features(spark, folder), TRAIN)
    train_df = materialize(train_df.select("dataset", *imputation.MEDIAN_FEATURES))
    pair_counts = train_df.groupBy("dataset").agg(count("*").alias("train_pairs"))
    parameters = pair_counts.join(
        imputation.fit_imputation_parameters(train_df, ["dataset"]), "dataset"
    )
    return fill_missing_keys(parameters, ["dataset"], TEXT_FIELDS, ["train_pairs"])


def imputed_structural_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight structural features for each cleaned pair, with ratios clipped and nulls imputed."""
    pairs = materialize(all_pair_features(spark, folder))
    parameters = imputation.fit_imputation_parameters(
        filter_by_split(pairs, TRAIN), ["dataset"]
    )
    return imputation.impute_by_key(pairs, parameters, ["dataset"])


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unigrams and bigrams in the retail training titles with their inverse document frequencies."""
    return _fit_train_vocabulary(_load_pair_texts(spark, folder, RETAIL, "title"))


def tfidf_title_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sparse, L2-normalized TF-IDF weights for each distinct retail title using the training vocabulary."""
    titles = materialize(_load_pair_texts(spark, folder, RETAIL, "title"))
    weights = tfidf.term_weights(
        titles, _TEXT_COLUMNS, materialize(_fit_train_vocabulary(titles))
    )
    return weights.selectExpr("text AS title_norm", "term", "term_count", "weight")


def tfidf_pair_cosine(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    """Compute the TF-IDF cosine similarity of each cleaned retail pair's titles, optionally filtered by split."""
    titles = _load_pair_texts(spark, folder, RETAIL, "title")
    titles = materialize(filter_by_split(titles, TRAIN, *splits) if splits else titles)
    selected_titles = filter_by_split(titles, *splits) if splits else titles
    return (
        Vocabulary.fit(filter_by_split(titles, TRAIN), _TEXT_COLUMNS)
        .add_cosine(selected_titles, _TEXT_COLUMNS, "tfidf_cos")
        .drop(*_TEXT_COLUMNS)
    )


def description_tfidf_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF cosine similarity and shared term count for each cleaned appliance pair's full descriptions."""
    texts = materialize(_load_pair_texts(spark, folder, "appliance", "description"))
    vocabulary = Vocabulary.fit(filter_by_split(texts, TRAIN), _TEXT_COLUMNS)
    return vocabulary.add_cosine(
        texts, _TEXT_COLUMNS, "description_cos", "shared_terms"
    ).drop(*_TEXT_COLUMNS)


def embedding_pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Compute title cosine similarity for each cleaned retail pair, using summed word vectors to capture synonyms."""
    titles = _load_pair_texts(spark, folder, RETAIL, "title")
    return (
        word_vectors(spark, folder)
        .add_cosine(titles, _TEXT_COLUMNS, "emb_cos")
        .drop(*_TEXT_COLUMNS)
    )


def model_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten model features for each cleaned retail pair, with all transforms fitted on the train split."""
    return retail_feature_matrix(spark, folder)


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the model features in all splits using the train split's mean and standard deviation."""
    matrix = materialize_feature_matrix(spark, folder)
    return (
        Scaler.fit(filter_by_split(matrix, TRAIN), MODEL_FEATURES)
        .transform(matrix, "_z")
        .drop(*MODEL_FEATURES)
    )


def refresh_title_vector_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a new vector cache with the retail pair titles, add the request titles, and summarize each entry."""
    cache = VectorCache(
        spark, scratch_path(spark, "title-vectors"), word_vectors(spark, folder)
    )
    for table in ("retail_pairs", "pair_requests"):
        cache.extend(titles_of(Tables(spark, folder).read(table, spread=True)))
    return summarize_vectors(
        cache.read().select("title_norm", "added_in_run", "known_words", "vector")
    )


def transformer_title_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and cache each distinct retail title as a unit vector, using the encoder in ``spark.twinshelf.encoder``.

    If no encoder is configured, warn and fall back to the word vectors in ``folder``. The ``encoder`` column records
    which was used. Vectors persist in the ``spark.twinshelf.vectorCache`` folder if set, and are otherwise cached for
    the lifetime of the application. Subsequent calls encode only uncached titles.
    """
    if not (encoder_spec := spark.conf.get(ENCODER_SETTING, None)):
        warnings.warn(
            f"{ENCODER_SETTING} names no sentence encoder, so word vectors are summed",
            stacklevel=2,
        )
    encoder = (
        load_encoder(spark, encoder_spec)
        if encoder_spec
        else word_vectors(spark, folder)
    )
    cache_path = (
        spark.conf.get(VECTOR_CACHE_SETTING, None)
        or f"{application_folder(spark)}/vectors-{encoder.digest}"
    )
    titles = titles_of(Tables(spark, folder).read("retail_pairs", spread=True))
    vectors = VectorCache(spark, cache_path, encoder).encode(titles)
    return vectors.select(
        "title_norm", lit(encoder.id.partition(":")[0]).alias("encoder"), "vector"
    )


def _load_pair_texts(
    spark: SparkSession, folder: str, dataset: str, field: str
) -> DataFrame:
    pairs = clean_pairs(Tables(spark, folder).dataset(dataset, spread=True))
    return pairs.selectExpr(
        *LABELLED_PAIR_COLUMNS, f"a_{field}_norm AS a_text", f"b_{field}_norm AS b_text"
    )


def _fit_train_vocabulary(texts: DataFrame) -> DataFrame:
    return tfidf.fit_vocabulary(filter_by_split(texts, TRAIN), _TEXT_COLUMNS)
