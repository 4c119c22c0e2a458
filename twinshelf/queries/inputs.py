"""Shared helpers for loading query inputs and model bundles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinshelf.models.bundle import Bundle
from twinshelf.models.classifiers import Learner
from twinshelf.models.encoders import TitleEncoder, word_vector_encoder
from twinshelf.models.featurizer import Featurizer
from twinshelf.operators.features import build_feature_table, featurize_pairs
from twinshelf.plans.training import ModelComparison, train_bundle
from twinshelf.sources import files
from twinshelf.sources.store import Store
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import application_folder, materialize

# The training dataset and the source tables its models depend on.
RETAIL = "retail"
_MODEL_TABLES = ("retail_a", "retail_b", "retail_pairs", "word_vectors")


def word_vectors(spark: SparkSession, folder: str) -> TitleEncoder:
    return word_vector_encoder(spark, Tables(spark, folder).path("word_vectors"))


def all_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_table(Tables(spark, folder).datasets(spread=True))


def retail_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned retail pairs with their structural features."""
    return featurize_pairs(Tables(spark, folder).dataset(RETAIL, spread=True))


def retail_feature_matrix(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    """Build the feature matrix for the retail pairs, optionally filtered by split."""
    return Featurizer.fit_transform(
        retail_pairs(spark, folder), word_vectors(spark, folder), splits
    )[1]


def materialize_feature_matrix(
    spark: SparkSession, folder: str, *splits: str
) -> DataFrame:
    """Materialize the retail feature matrix for queries that read it multiple times."""
    return materialize(retail_feature_matrix(spark, folder, *splits))


def model_folder(spark: SparkSession, folder: str, model_name: str) -> str:
    """Return an application-scoped model path, keyed by the source tables' fingerprint to avoid stale models."""
    fingerprint = files.fingerprint(
        spark, *map(Tables(spark, folder).path, _MODEL_TABLES)
    )
    return f"{application_folder(spark)}/model-{model_name}-{fingerprint}"


def load_or_train(
    spark: SparkSession, model_path: str, train_fn: Callable[[], object]
) -> Bundle:
    """Load the bundle at ``model_path``, first calling ``train_fn`` to publish one if none exists."""
    if Store(spark, model_path).find_latest() is None:
        train_fn()
    return Bundle.load(spark, model_path)


def train_retail_bundle(
    spark: SparkSession, folder: str, learner: Learner
) -> ModelComparison:
    model_path = model_folder(spark, folder, learner.kind)
    return train_bundle(
        retail_pairs(spark, folder),
        RETAIL,
        learner,
        word_vectors(spark, folder),
        model_path,
    )


def retail_bundle(spark: SparkSession, folder: str, learner: Learner) -> Bundle:
    """Load the learner's saved bundle, first training it on the retail pairs if none exists."""
    model_path = model_folder(spark, folder, learner.kind)
    return load_or_train(
        spark, model_path, lambda: train_retail_bundle(spark, folder, learner)
    )
