"""Tests that physical plans scale: scans are pruned, shuffles are minimal and skewed partitions are split."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import get_final_plan
from twinshelf.datasets import Dataset
from twinshelf.models import encoders
from twinshelf.models.classifiers import LogisticLearner
from twinshelf.operators import cleaning, joins, tfidf
from twinshelf.queries import evaluation, exploration, inputs
from twinshelf.session import session_settings
from twinshelf.sources.tables import Tables
from twinshelf.sources.workspace import materialize


@pytest.fixture
def hot_pairs(spark, like_a_cluster):
    """Yield skewed pairs where a third share one id and title, with AQE skew thresholds scaled down to match."""
    range_df = spark.range(60_000, numPartitions=8)
    ids_df = range_df.selectExpr(
        "id AS pair_id", "if(id % 3 = 0, 1, id) AS a_id", "id AS b_id"
    )
    pairs_df = materialize(
        ids_df.selectExpr("*", "'hub ' || a_id AS a_title", "'hub ' || b_id AS b_title")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_conf):
        yield pairs_df


def test_id_lookup_uses_skew_join(spark, hot_pairs):
    catalog_df = materialize(spark.range(50_000))
    assert "skew=true" in get_final_plan(
        cleaning.flag_known_ids(hot_pairs, catalog_df, catalog_df)
    )


def test_drop_orphans_shuffles_text_at_most_once(spark, hot_pairs):
    catalog_df = materialize(spark.range(59_997))
    pairs_df = materialize(hot_pairs.withColumn("b_id", expr("nullif(b_id, 5)")))
    for broadcast_threshold, expected_shuffles in (("-1", 1), ("10k", 0)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            valid_df = cleaning.drop_orphans(
                Dataset("hot", catalog_df, catalog_df, pairs_df)
            )
            assert (
                get_final_plan(valid_df).count(
                    "Exchange hashpartitioning(coalesce(a_id"
                )
                == expected_shuffles
            )
            assert {row.pair_id for row in valid_df.collect()} == set(range(59_997)) - {
                5
            }


def test_tfidf_cosine_uses_skew_join(hot_pairs):
    title_cols = ["a_title", "b_title"]
    vocabulary_df = materialize(tfidf.fit_vocabulary(hot_pairs, title_cols))
    assert "skew=true" in get_final_plan(
        tfidf.add_cosine(hot_pairs, title_cols, vocabulary_df, "cosine")
    )


def test_stored_vector_lookup_uses_skew_join(hot_pairs):
    title_cols = ["a_title", "b_title"]
    vectors_df = materialize(
        encoders.select_distinct_titles(hot_pairs, title_cols).selectExpr(
            "*", "array(1D) AS vector"
        )
    )
    assert "skew=true" in get_final_plan(
        encoders.add_cosine_from_vectors(hot_pairs, title_cols, vectors_df, "cosine")
    )


def test_tiled_join_spreads_many_to_many_key_across_partitions(spark):
    left_df, right_df = (
        materialize(spark.range(600).selectExpr("1 AS key", f"id AS {name}"))
        for name in ("a_id", "b_id")
    )
    joined_df = joins.tiled_join(
        left_df, right_df, "key", ["a_id", "b_id"], rows_per_tile=50
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == joined_df.distinct().count() == 600 * 600
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_small_tables_are_broadcast(spark, like_a_cluster):
    for num_rows, expect_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(num_rows), max_rows=10), "id"
        )
        assert (
            "BroadcastHashJoin" in get_final_plan(joined_df),
            joined_df.count(),
        ) == (expect_broadcast, num_rows)


def test_scoring_with_small_model_does_not_shuffle(spark, awkward):
    bundle = inputs.retail_bundle(spark, awkward, LogisticLearner())
    plan = get_final_plan(
        bundle.score(Tables(spark, awkward).read("pair_requests"), ("request_id",))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward):
    assert "ReadSchema: struct<label:int>" in get_final_plan(
        exploration.label_distribution(spark, awkward)
    )
    plan = get_final_plan(evaluation.confusion_counts(spark, awkward))
    assert "EqualTo(split,test)" in plan and "a_price" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, awkward):
    assert "row_number(), 3, Partial" in get_final_plan(
        exploration.example_pairs(spark, awkward)
    )
