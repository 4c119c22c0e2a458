"""Shared helpers for testing tree models on binned features."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from twinshelf.models.classifiers import load_classifier

FEATURES = ["x", "y", "constant"]


def make_noisy_pairs(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic labeled pairs. Feature cardinality is low enough for each value to get its own bin."""
    features = [
        "round(sin(id), 1) AS x",
        "round(cos(7.3 * id), 1) AS y",
        "1D AS constant",
    ]
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS pair_id", *features, "int(x + y + sin(id * id) > 1) AS label"
    )


def scores(classifier, df: DataFrame) -> np.ndarray:
    return np.asarray(classifier.score(df).toArrow().sort_by("pair_id")["probability"])


def save_and_reload(spark: SparkSession, classifier, model_dir: str):
    return load_classifier(
        spark, model_dir, json.loads(json.dumps(classifier.save(spark, model_dir)))
    )


def count_completed_stages(spark: SparkSession, job_group: str, action) -> int:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        bool(info and info.numCompletedTasks)
        for info in map(tracker.getStageInfo, stage_ids)
    )
