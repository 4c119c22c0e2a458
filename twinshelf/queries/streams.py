"""Streaming queries that process all available rows in a table and return the persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinshelf.models.classifiers import LogisticLearner
from twinshelf.models.vector_cache import summarize_vectors
from twinshelf.queries.inputs import RETAIL, retail_bundle, word_vectors
from twinshelf.sources.tables import SCHEMAS, Tables
from twinshelf.sources.workspace import scratch_path
from twinshelf.streaming import catalogs, requests
from twinshelf.streaming.runner import read_stream


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert retail catalog B, keeping the first record per id in file order regardless of arrival order."""
    job = catalogs.upsert_catalog(
        _read_table_stream(spark, folder, "retail_b"), scratch_path(spark, "catalog")
    )
    return job.result().select(
        "id", "line_no", "versions", "title_norm", "brand_norm", "price"
    )


def stream_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute structural features for each request and flag whether its ids exist in the catalogs."""
    catalog_a, catalog_b = (
        catalog.rows for catalog in Tables(spark, folder).catalogs(RETAIL)
    )
    return requests.start_pair_features_stream(
        _read_table_stream(spark, folder),
        catalog_a,
        catalog_b,
        scratch_path(spark, "features"),
    ).result()


def stream_match_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each request is a match using the saved logistic bundle."""
    bundle = retail_bundle(spark, folder, LogisticLearner())
    return requests.start_match_scoring_stream(
        _read_table_stream(spark, folder), bundle, scratch_path(spark, "decisions")
    ).result()


def stream_title_vector_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a vector cache with the request titles and summarize each entry."""
    encoder = word_vectors(spark, folder)
    job = requests.title_vectors(
        _read_table_stream(spark, folder), encoder, scratch_path(spark, "title-vectors")
    )
    return summarize_vectors(job.result().select("title_norm", "vector"))


def stream_hourly_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate request volume, lateness, price coverage and title similarity by hour."""
    return requests.hourly_profile(
        _read_table_stream(spark, folder), scratch_path(spark, "hours")
    ).result()


def stream_best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request with the highest title similarity for each record in catalog A."""
    return requests.best_candidates(
        _read_table_stream(spark, folder), scratch_path(spark, "best")
    ).result()


def _read_table_stream(
    spark: SparkSession, folder: str, table: str = "pair_requests"
) -> DataFrame:
    return read_stream(spark, Tables(spark, folder).path(table), SCHEMAS[table])
