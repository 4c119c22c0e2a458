"""Feature analysis of the training pairs: correlations, class weights and PCA."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinshelf.datasets import TRAIN, filter_by_split
from twinshelf.models import classifiers
from twinshelf.models.featurizer import MODEL_FEATURES
from twinshelf.models.pca import PrincipalComponents
from twinshelf.operators import correlation
from twinshelf.operators.cleaning import drop_orphans
from twinshelf.operators.features import PAIR_FEATURES
from twinshelf.operators.frames import union_with_source
from twinshelf.operators.sampling import sample_rows
from twinshelf.queries.inputs import all_pair_features, retail_feature_matrix
from twinshelf.session import run_concurrently
from twinshelf.sources.tables import TEXT_FIELDS, Tables
from twinshelf.sources.workspace import materialize

PROJECTED_PAIRS = 3_000


def feature_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each dataset's pair features by their correlation with the label."""
    return correlation.label_correlations(
        filter_by_split(all_pair_features(spark, folder), TRAIN),
        ["dataset"],
        PAIR_FEATURES,
    )


def model_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the model features and the label."""
    train = materialize(retail_feature_matrix(spark, folder, TRAIN))
    return correlation.pairwise_correlations(train, [*MODEL_FEATURES, "label"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weights that correct for class imbalance in each dataset."""
    pairs = union_with_source(
        {
            dataset.name: drop_orphans(dataset)
            for dataset in Tables(spark, folder).datasets()
        }
    )
    return classifiers.class_weights(filter_by_split(pairs, TRAIN), ["dataset"])


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the explained variance per principal component of each dataset's pair features."""
    return _analyse_per_dataset(
        spark, folder, lambda pca, _: pca.explained_variance(spark)
    )


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature loadings of each dataset's first two principal components."""
    return _analyse_per_dataset(spark, folder, lambda pca, _: pca.loadings(spark))


def pca_projection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Project a deterministic sample of each dataset's pairs onto the first two components for a scatter plot."""

    def project_sample(pca: PrincipalComponents, train: DataFrame) -> DataFrame:
        sample = sample_rows(train, ["pair_id"], PROJECTED_PAIRS)
        return pca.project(sample).select("pair_id", "label", "pc1", "pc2")

    return _analyse_per_dataset(spark, folder, project_sample)


def _analyse_per_dataset(
    spark: SparkSession,
    folder: str,
    build_result: Callable[[PrincipalComponents, DataFrame], DataFrame],
) -> DataFrame:
    train = materialize(
        filter_by_split(all_pair_features(spark, folder), TRAIN).drop("modelno_match")
    )

    def analyse(name: str) -> DataFrame:
        dataset_df = train.filter(train.dataset == name)
        return build_result(
            PrincipalComponents.fit(dataset_df, PAIR_FEATURES), dataset_df
        )

    return union_with_source(
        dict(
            zip(
                TEXT_FIELDS,
                run_concurrently(
                    spark, [partial(analyse, name) for name in TEXT_FIELDS]
                ),
            )
        )
    )
