"""A small text model that jointly encodes both titles of a pair, fine-tuned from pretrained word vectors.

Cosine similarity between separately encoded titles can't identify which words differ. This model aligns the titles
and pools the shared words and each side's unmatched words separately, so it learns which differences matter: a model
number does, a synonym doesn't. Training is data-parallel: tasks compute gradients, and Spark sums them by word.

The pretrained table can be any size, and each of its words that occurs in the training pairs is fine-tuned. The most
frequent words are broadcast. Rarer words stay in a table with their optimizer state and, like the untrained words,
are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from twinshelf.datasets import title_columns
from twinshelf.functions.text import words
from twinshelf.kernels.matrices import to_lists, to_matrix
from twinshelf.kernels.pair_network import PairNetwork
from twinshelf.operators.frames import alias_columns
from twinshelf.operators.joins import with_lookup_join_hint
from twinshelf.operators.sampling import assign_fold
from twinshelf.sources.workspace import (
    materialize,
    materialize_with_count,
    scratch_scope,
)

_WORD_GROUPS = ("shared", "only_a", "only_b")
_FROZEN_COLUMNS = tuple(f"frozen_{group}" for group in _WORD_GROUPS)
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Adam epsilon. It damps updates from smaller gradients, which keeps rare words close to their pretrained vectors.
_SMALL_GRADIENT = 3e-4


def align_titles(pairs: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return ``passthrough_columns`` and the normalized title words split into ``shared``, ``only_a`` and ``only_b``."""
    a, b = (coalesce(words(title), array()) for title in title_columns(pairs, "_norm"))
    groups = alias_columns(
        shared=array_intersect(a, b),
        only_a=array_except(a, b),
        only_b=array_except(b, a),
    )
    return pairs.select(*passthrough_columns, *groups)


@dataclass(frozen=True)
class PairEncoder:
    """A title pair model. ``weights`` holds the ``known`` words and the output layer; ``frozen`` holds all other words."""

    known: pd.Index
    weights: np.ndarray
    frozen: DataFrame

    @classmethod
    def fine_tune(
        cls,
        train: DataFrame,
        word_vectors: DataFrame,
        epochs: int = 6,
        n_batches: int = 6,
        learning_rate: float = 0.04,
        max_broadcast_words: int = 20_000,
    ) -> PairEncoder:
        """Train the word vectors and a new output layer on aligned, labelled pairs. Each epoch uses every pair."""
        if (first_row := word_vectors.first()) is None:
            raise ValueError("fine-tuning needs word vectors")
        vocabulary = materialize(
            _explode_words(train).groupBy("word").count().join(word_vectors, "word")
        )
        common = materialize(
            vocabulary.orderBy(desc("count"), "word").limit(max_broadcast_words)
        )
        zeros = f"array_repeat(0D, {len(first_row.vec)})"
        rare = vocabulary.join(broadcast(common.select("word")), "word", "left_anti")
        rare = rare.selectExpr(
            "word",
            "CAST(vec AS ARRAY<DOUBLE>) AS vec",
            f"{zeros} AS mean",
            f"{zeros} AS square",
        )
        rare, n_rare = materialize_with_count(rare)
        common_table = common.toArrow().sort_by("word")
        known = pd.Index(common_table["word"].to_numpy())
        vectors = to_matrix(common_table["vec"]).reshape(-1, len(first_row.vec))
        weights = np.pad(
            vectors.astype(np.float64),
            ((0, PairNetwork.UNKNOWN_ROWS + PairNetwork.HEAD_ROWS), (0, 0)),
        )
        batched = train.withColumn("batch", assign_fold(["pair_id"], n_batches))
        batched, n_pairs = materialize_with_count(batched.sortWithinPartitions("batch"))

        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for epoch in range(epochs):
            with scratch_scope(train.sparkSession) as materialize_outside_scope:
                for step in range(epoch * n_batches + 1, (epoch + 1) * n_batches + 1):
                    encoder, batch = cls(known, weights, rare), batched.where(
                        col("batch") == step % n_batches + 1
                    )
                    if n_rare:
                        batch = materialize(
                            with_frozen_vectors(
                                batch.withColumn("words", struct(*_WORD_GROUPS)), rare
                            )
                        )
                        rare_with_gradients = rare.join(
                            encoder.joined_gradient(batch), "word", "left"
                        )
                        materialize_state = (
                            materialize
                            if step % n_batches
                            else materialize_outside_scope
                        )
                        rare = materialize_state(
                            _adam_step(
                                rare_with_gradients,
                                n_batches / max(n_pairs, 1),
                                step,
                                learning_rate,
                            )
                        )
                    else:
                        batch = batch.withColumns(
                            dict.fromkeys(
                                _FROZEN_COLUMNS, array().cast("array<array<double>>")
                            )
                        )
                    gradient = encoder.gradient(batch) * n_batches / max(n_pairs, 1)
                    first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                    second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                    denominator = (
                        np.sqrt(second_moment / (1 - _SQUARE_DECAY**step))
                        + _SMALL_GRADIENT
                    )
                    weights = (
                        weights
                        - learning_rate
                        * first_moment
                        / (1 - _MEAN_DECAY**step)
                        / denominator
                    )
        unused = word_vectors.select("word", "vec").join(
            vocabulary.select("word"), "word", "left_anti"
        )
        return cls(
            known, weights, materialize(unused.union(rare.select("word", "vec")))
        )

    def gradient(self, aligned: DataFrame) -> np.ndarray:
        """Compute the gradient of the summed log loss. The pairs must have labels and frozen vector columns."""
        model = aligned.sparkSession.sparkContext.broadcast((self.known, self.weights))

        def compute_partition_gradient(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(model.value[1])
            for batch in batches:
                total += PairNetwork(batch.columns[1:], *model.value).gradient(
                    np.asarray(batch["label"])
                )
            nonzero_rows = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch(
                {"row": nonzero_rows, "slope": to_lists(total[nonzero_rows])}
            )

        inputs = aligned.select("label", *_WORD_GROUPS, *_FROZEN_COLUMNS)
        partition_gradients = inputs.mapInArrow(
            compute_partition_gradient, "row bigint, slope array<double>"
        )
        summed = _sum_gradients(
            partition_gradients, "row", self.weights.shape[1]
        ).toArrow()
        model.destroy()
        gradient = np.zeros_like(self.weights)
        gradient[np.asarray(summed["row"])] = to_matrix(summed["slope"]).reshape(
            -1, gradient.shape[1]
        )
        return gradient

    def joined_gradient(self, aligned: DataFrame) -> DataFrame:
        """Compute the log loss gradient (``slope``) per joined ``word``. Column ``words`` holds the pre-join groups."""
        model = aligned.sparkSession.sparkContext.broadcast((self.known, self.weights))

        def compute_word_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                network = PairNetwork(
                    batch.select([*_WORD_GROUPS, *_FROZEN_COLUMNS]).columns,
                    *model.value,
                )
                for group, gradients in zip(
                    _WORD_GROUPS, network.word_slopes(np.asarray(batch["label"]))
                ):
                    joined = batch[f"joined_{group}"]
                    pair_indices = np.asarray(pc.list_parent_indices(joined))
                    yield pa.record_batch(
                        {
                            "word": pc.list_flatten(joined),
                            "slope": to_lists(gradients[pair_indices]),
                        }
                    )

        joined_words = [
            array_except(f"words.{group}", group).alias(f"joined_{group}")
            for group in _WORD_GROUPS
        ]
        inputs = aligned.select("label", *_WORD_GROUPS, *_FROZEN_COLUMNS, *joined_words)
        word_gradients = inputs.mapInArrow(
            compute_word_gradients, "word string, slope array<double>"
        )
        return _sum_gradients(word_gradients, "word", self.weights.shape[1])

    def score(self, aligned: DataFrame, output: str = "probability") -> DataFrame:
        model = aligned.sparkSession.sparkContext.broadcast((self.known, self.weights))

        @arrow_udf("double")
        def predict_probability(*groups: pa.Array) -> pa.Array:
            return pa.array(PairNetwork(list(groups), *model.value).probabilities)

        inputs = with_frozen_vectors(aligned, self.frozen)
        return inputs.withColumn(
            output, predict_probability(*_WORD_GROUPS, *_FROZEN_COLUMNS)
        ).drop(*_WORD_GROUPS, *_FROZEN_COLUMNS)


def with_frozen_vectors(aligned: DataFrame, frozen: DataFrame) -> DataFrame:
    """Remove the frozen words from each word group and add their vectors as ``frozen_<group>``."""
    entries_agg = sort_array(collect_list(struct("word", "vec"))).alias("entries")
    vectors_by_pair = (
        _explode_words(aligned)
        .join(with_lookup_join_hint(frozen), "word")
        .groupBy("pair_id")
        .agg(entries_agg)
    )
    entries = "coalesce(entries, array())"
    columns = {}
    for group, vector_column in zip(_WORD_GROUPS, _FROZEN_COLUMNS):
        columns[group] = expr(f"array_except({group}, {entries}.word)")
        columns[vector_column] = expr(
            f"filter({entries}, entry -> array_contains({group}, entry.word)).vec"
        )
    return (
        aligned.join(vectors_by_pair, "pair_id", "left")
        .withColumns(columns)
        .drop("entries")
    )


def _sum_gradients(gradients: DataFrame, key: str, n_dims: int) -> DataFrame:
    totals = ", ".join(f"sum(slope[{index}])" for index in range(n_dims))
    return gradients.groupBy(key).agg(expr(f"array({totals}) AS slope"))


def _adam_step(
    state: DataFrame, scale: float, step: int, learning_rate: float
) -> DataFrame:
    """Apply one Adam update to ``vec``, ``mean`` and ``square``. The gradient is ``scale * slope``, or zero if null."""

    def compute_update(first_moment: Column, second_moment: Column) -> Column:
        denominator = sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _SMALL_GRADIENT
        return learning_rate * first_moment / (1 - _MEAN_DECAY**step) / denominator

    gradient = transform(
        coalesce("slope", array_repeat(lit(0.0), size("vec"))),
        lambda grad: grad * scale,
    )
    moments = {
        "mean": zip_with(
            "mean", gradient, lambda m, grad: m + (1 - _MEAN_DECAY) * (grad - m)
        ),
        "square": zip_with(
            "square",
            gradient,
            lambda v, grad: v + (1 - _SQUARE_DECAY) * (grad * grad - v),
        ),
    }
    updated_vector = zip_with(
        "vec",
        zip_with("mean", "square", compute_update),
        lambda weight, update: weight - update,
    )
    return state.withColumns(moments).select(
        "word", updated_vector.alias("vec"), "mean", "square"
    )


def _explode_words(aligned: DataFrame) -> DataFrame:
    return aligned.select("pair_id", explode(concat(*_WORD_GROUPS)).alias("word"))
