"""Logistic regression on sparse text features, trained with Spark ML."""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode
from pyspark.sql.types import StructField, StructType

from twinshelf.llm.batches import derive, sanitized_text
from twinshelf.llm.kernels.arrays import as_lists
from twinshelf.sources.workspace import materialize

# Maps texts to sparse features in CSR form: sorted indices, values and row bounds.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_EXAMPLES_PER_TASK = 4_000


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    train_df: DataFrame,
    featurize: Featurizer,
    n_features: int,
    l2_penalty: float,
    max_iterations: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients and intercept.

    ``train_df`` needs a ``text`` column and the sample weight columns ``positive`` and ``negative``. The objective is
    the summed loss plus ``l2_penalty`` times half the squared norm of the coefficients. If either class has zero total
    weight, training is skipped: the coefficients are zero and the intercept is the smoothed log-odds.
    """

    def to_vectors(texts: pa.Array) -> list[pa.Array]:
        indices, values, bounds = featurize(texts)
        fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), n_features, np.int32),
            "indices": as_lists(indices.astype(np.int32), bounds),
            "values": as_lists(values.astype(np.float64), bounds),
        }
        return [pa.record_batch(fields).to_struct_array()]

    totals = train_df.agg(count("*"), F.sum("positive"), F.sum("negative")).first()
    n_examples, positive_weight, negative_weight = (total or 0 for total in totals)
    if not (n_features and positive_weight and negative_weight):
        return np.zeros(n_features), log((positive_weight + 1) / (negative_weight + 1))

    schema = StructType([StructField("features", VectorUDT())])
    vectors_df = materialize(
        derive(train_df, sanitized_text(), to_vectors, schema, ["negative", "positive"])
    )
    weighted_df = vectors_df.select(
        "features", posexplode(array("negative", "positive")).alias("label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=l2_penalty / (positive_weight + negative_weight),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = estimator.fit(
        weighted_df.filter("weight > 0").coalesce(n_examples // _EXAMPLES_PER_TASK + 1)
    )
    return model.coefficients.toArray(), model.intercept
