"""Queries for training, inspecting and applying the pair classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinshelf.datasets import TEST, TRAIN, filter_by_split
from twinshelf.models.bundle import Bundle
from twinshelf.models.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
    Learner,
    LogisticLearner,
)
from twinshelf.models.encoders import try_load_encoder, read_word_vectors
from twinshelf.models.featurizer import LABELLED_PAIR_COLUMNS, MODEL_FEATURES
from twinshelf.models.pair_encoder import PairEncoder, align_titles
from twinshelf.models.vector_cache import VectorCache, titles_of
from twinshelf.operators.cleaning import clean_pairs, drop_orphans
from twinshelf.plans import experiments, preparation, scoring, training
from twinshelf.queries import inputs
from twinshelf.queries.inputs import RETAIL
from twinshelf.sources.store import Store
from twinshelf.sources.tables import TEXT_FIELDS, Tables
from twinshelf.sources.workspace import materialize, scratch_path

_DECISION = ("probability", "threshold", "predicted")


def logistic_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the held-out retail pairs with class-balanced logistic regression."""
    return _match_scores(spark, folder, LogisticLearner())


def forest_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the held-out retail pairs with a class-balanced random forest."""
    return _match_scores(spark, folder, RandomForestLearner())


def boosted_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the held-out retail pairs with gradient-boosted trees and save the model for later inspection."""
    return inputs.train_retail_bundle(
        spark, folder, GradientBoostingLearner()
    ).decisions(GradientBoostingLearner.kind)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic regression coefficient for each standardized feature."""
    return (
        LogisticLearner()
        .fit(inputs.materialize_feature_matrix(spark, folder, TRAIN), MODEL_FEATURES)
        .terms(spark)
    )


def boosted_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of the saved gradient-boosted model by gain."""
    return inputs.retail_bundle(
        spark, folder, GradientBoostingLearner()
    ).classifier.importances(spark)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how adding lexical and then embedding similarity changes the boosted model's test metrics."""
    matrix = inputs.materialize_feature_matrix(spark, folder)
    return experiments.feature_ablation(
        matrix, MODEL_FEATURES, scratch_path(spark, "ablation")
    )


def tune_boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search two tree depths and two ensemble sizes for the boosted model, evaluating on the validation pairs."""
    return experiments.tune_boosted(
        inputs.materialize_feature_matrix(spark, folder), MODEL_FEATURES
    )


def cross_validated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold probability for each retail training pair."""
    return experiments.cross_validate(
        filter_by_split(inputs.retail_pairs(spark, folder), TRAIN),
        scratch_path(spark, "folds"),
    )


def cross_dataset_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well a model trained on one product domain ranks the test pairs in each domain."""
    return experiments.cross_dataset_transfer(
        inputs.all_pair_features(spark, folder), list(TEXT_FIELDS)
    )


def fine_tune_pair_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune a pair encoder and score the held-out retail pairs using only their titles."""
    tables = Tables(spark, folder)
    pairs = materialize(
        align_titles(
            clean_pairs(tables.dataset(RETAIL, spread=True)), LABELLED_PAIR_COLUMNS
        )
    )
    encoder = PairEncoder.fine_tune(
        filter_by_split(pairs, TRAIN),
        read_word_vectors(spark, tables.path("word_vectors")),
    )
    return training.predict_held_out(pairs, encoder)


def train_and_select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the retail snapshot, fit all three classifiers, save the best as a bundle, and return the comparison."""
    datasets = Tables(spark, folder).datasets(RETAIL, spread=True)
    snapshot = preparation.prepare_datasets(datasets, scratch_path(spark, "snapshot"))
    model_path = inputs.model_folder(spark, folder, "selected")
    return training.train_and_select(
        snapshot, RETAIL, inputs.word_vectors(spark, folder), model_path
    )


def reload_bundle_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the best bundle and rescore the test pairs, failing if its recorded F1 is not reproduced."""
    model_path = inputs.model_folder(spark, folder, "selected")
    bundle = inputs.load_or_train(
        spark, model_path, lambda: train_and_select_model(spark, folder)
    )
    return scoring.verify_bundle(bundle, _load_raw_test_pairs(spark, folder)).select(
        "pair_id",
        "label",
        lit(bundle.classifier.kind).alias("model"),
        *_DECISION,
        lit(bundle.test_metrics["f1"]).alias("stored_f1"),
    )


def training_run_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved feature importances for all three models, training first if no run exists."""
    run_store = Store(spark, inputs.model_folder(spark, folder, "selected"))
    if run_store.find_latest() is None:
        train_and_select_model(spark, folder)
    return run_store.latest().table("importances")


def train_without_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """The test pairs scored from a stored nine-feature logistic bundle, for when there is no title encoder."""
    model_path = scratch_path(spark, "model")
    training.train_bundle(
        inputs.retail_pairs(spark, folder),
        RETAIL,
        LogisticLearner(),
        try_load_encoder(spark, None),
        model_path,
    )
    bundle = Bundle.load(spark, model_path)
    scored_df = bundle.score(_load_raw_test_pairs(spark, folder), ("pair_id", "label"))
    return scored_df.select(
        "pair_id",
        "label",
        lit(len(bundle.classifier.features)).alias("n_features"),
        *_DECISION,
    )


def score_new_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score the deduplicated requests with the saved logistic bundle."""
    bundle = inputs.retail_bundle(spark, folder, LogisticLearner())
    scored_df = scoring.score_pairs(
        bundle,
        Tables(spark, folder).read("pair_requests"),
        scratch_path(spark, "scores"),
    )
    return scored_df.select(
        "request_id", "word_overlap", "tfidf_cos", "emb_cos", "price_ratio", *_DECISION
    )


def score_with_stored_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request using a vector cache warmed with the retail pair titles, and report cache hits."""
    tables = Tables(spark, folder)
    cache_path = scratch_path(spark, "title-vectors")
    encoder = inputs.retail_bundle(spark, folder, LogisticLearner()).featurizer.encoder
    VectorCache(spark, cache_path, encoder).extend(
        titles_of(tables.read("retail_pairs", spread=True))
    )
    model_path = inputs.model_folder(spark, folder, LogisticLearner.kind)
    scored_df = scoring.score_with_cache(
        spark,
        model_path,
        tables.read("pair_requests"),
        cache_path,
        scratch_path(spark, "scores"),
    )
    return scored_df.select(
        "request_id",
        "a_cached",
        "b_cached",
        "encoded_titles",
        "cache_titles",
        "emb_cos",
        *_DECISION,
    )


def match_errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the logistic model's test outcomes by brand, category, model number and price agreement."""
    bundle = inputs.retail_bundle(spark, folder, LogisticLearner())
    return scoring.review_errors(
        bundle, _load_raw_test_pairs(spark, folder), scratch_path(spark, "errors")
    )


def _match_scores(spark: SparkSession, folder: str, learner: Learner) -> DataFrame:
    matrix = inputs.materialize_feature_matrix(spark, folder)
    return training.predict_held_out(
        matrix, learner.fit(filter_by_split(matrix, TRAIN), MODEL_FEATURES)
    )


def _load_raw_test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return filter_by_split(
        drop_orphans(Tables(spark, folder).dataset(RETAIL, spread=True)), TEST
    )
