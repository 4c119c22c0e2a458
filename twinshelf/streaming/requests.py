"""Streaming jobs for pair scoring requests.

Requests may be duplicated or arrive arbitrarily late. Each is counted exactly once, so the final output tables do
not depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour, isnotnull, to_date
from pyspark.sql.types import StructType

from twinshelf.datasets import SIDES, title_columns
from twinshelf.functions.values import parse_number
from twinshelf.models.bundle import Bundle
from twinshelf.models.encoders import TitleEncoder
from twinshelf.models.vector_cache import VectorCache, titles_of
from twinshelf.operators.cleaning import flag_known_ids, normalize_pairs
from twinshelf.operators.features import (
    STRUCTURAL_FEATURES,
    add_pair_features,
    title_overlap,
)
from twinshelf.operators.frames import alias_columns
from twinshelf.sources.batch_table import BatchTable
from twinshelf.sources.hashed import sort_by_key_hash, look_up
from twinshelf.sources.store import Store
from twinshelf.sources.workspace import materialize
from twinshelf.streaming.runner import StreamJob, write_stream_to_table, start

LATE_AFTER_SECONDS = 3_600

_IDS = ("request_id", "a_id", "b_id")


def start_pair_features_stream(
    requests: DataFrame,
    catalog_a_df: DataFrame,
    catalog_b_df: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Write each request's structural features and a ``known_ids`` flag, true if both ids exist in their catalogs.

    Catalog ids are indexed once at startup, so each micro-batch reads only the parts of the index it needs.
    """
    features_df = _deduplicate_requests(
        add_pair_features(normalize_pairs(requests)).select(*_IDS, *STRUCTURAL_FEATURES)
    )
    schema = features_df.selectExpr(
        "request_id", "true AS known_ids", *STRUCTURAL_FEATURES
    ).schema
    table = BatchTable(Store(requests.sparkSession, output), schema)
    id_indexes = [
        materialize(sort_by_key_hash(catalog_df.select("id").distinct(), "id"))
        for catalog_df in (catalog_a_df, catalog_b_df)
    ]

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        matched_ids = [
            look_up(index_df, batch_df.select(col(f"{side}_id").alias("id")))
            for side, index_df in zip(SIDES, id_indexes)
        ]
        flagged_df = flag_known_ids(batch_df, *matched_ids)
        table.add(
            batch_number,
            flagged_df.withColumn("known_ids", expr("a_known AND b_known")),
        )

    return StreamJob(start(features_df, output, write_batch, every), table.read)


def start_match_scoring_stream(
    requests: DataFrame, bundle: Bundle, output: str, every: str | None = None
) -> StreamJob:
    """Write each request's match probability and prediction, identical to batch scoring with the same bundle."""
    prediction_schema = StructType.fromDDL(
        "probability double, threshold double, predicted int"
    )
    table = BatchTable(
        Store(requests.sparkSession, output),
        StructType([*requests.select(*_IDS).schema, *prediction_schema]),
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.add(batch_number, bundle.score(batch_df, _IDS))

    return StreamJob(
        start(_deduplicate_requests(requests), output, write_batch, every), table.read
    )


def title_vectors(
    requests: DataFrame, encoder: TitleEncoder, output: str, every: str | None = None
) -> StreamJob:
    """Add each micro-batch's uncached titles to the vector cache in ``output``. The cache is the job's only state."""
    cache = VectorCache(requests.sparkSession, output, encoder)
    titles_df = requests.select(*title_columns(requests))
    return StreamJob(
        start(
            titles_df,
            output,
            lambda batch_df, _: cache.extend(titles_of(batch_df)),
            every,
        ),
        cache.read,
    )


def hourly_profile(
    requests: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Aggregate request volume, late arrivals, price coverage and title similarity by hour of ``requested_at``."""
    metrics_df = requests.filter("requested_at IS NOT NULL").select(
        "request_id",
        *alias_columns(
            request_day=to_date("requested_at"),
            request_hour=hour("requested_at"),
            is_late=expr(
                f"received_at > requested_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS"
            ),
            has_prices=isnotnull(parse_number("a_price"))
            & isnotnull(parse_number("b_price")),
            # Use decimals for a deterministic sum; floating-point addition depends on row order.
            overlap=title_overlap(requests).cast("decimal(28, 18)"),
        ),
    )
    hourly_df = (
        _deduplicate_requests(metrics_df)
        .groupBy("request_day", "request_hour")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(is_late) AS late_requests"),
            expr("count_if(has_prices) AS both_prices"),
            expr("double(sum(overlap)) / count(*) AS mean_word_overlap"),
        )
    )
    return write_stream_to_table(
        hourly_df, output, every, keys=["request_day", "request_hour"]
    )


def best_candidates(
    requests: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert the request with the highest title overlap per ``a_id``, breaking ties by lowest ``request_id``."""
    candidates_df = requests.dropna(subset=["a_id", "b_id"]).select(
        *_IDS, title_overlap(requests).alias("word_overlap")
    )
    best_candidates_df = (
        _deduplicate_requests(candidates_df)
        .groupBy("a_id")
        .agg(
            expr("count(*) AS requests"),
            expr(
                "min_by(struct(request_id, b_id, word_overlap), struct(-word_overlap, request_id)) AS best"
            ),
        )
        .select("a_id", "requests", "best.*")
    )
    return write_stream_to_table(best_candidates_df, output, every, keys=["a_id"])


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the first arrival.

    Streaming ``dropDuplicates`` shuffles all duplicates of a request to the same task. Deduplicating each Arrow batch
    first removes most of them, so skew from a client that endlessly retries one request doesn't stall the job.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_ids = batch["request_id"]
            yield batch.take(pc.index_in(request_ids.unique(), request_ids))

    return requests.mapInArrow(
        deduplicate_arrow_batches, requests.schema
    ).dropDuplicates(["request_id"])
