"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic rules vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates each
rule's reliability from their agreement. The resulting probabilistic labels train a linear model over hashed words
and word shapes, which also scores documents on which the rules abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, when

from twinshelf.llm.batches import derive, sanitized_text
from twinshelf.llm.kernels.arrays import row_sums
from twinshelf.llm.kernels.text_features import TextMetrics, measure, word_features
from twinshelf.llm.linear import fit_logistic, sigmoid
from twinshelf.llm.rows import working_space
from twinshelf.operators.sampling import deterministic_uniform
from twinshelf.sources.workspace import materialize

BAD, GOOD, SILENT = range(3)
HASH_BITS = 16
# Votes are aggregated by pattern over the whole corpus, giving at most 3 ** MAX_RULES groups.
MAX_RULES = 12


class Rule(NamedTuple):
    """SQL predicates over ``TextMetrics``. ``bad`` takes precedence, and the rule abstains if neither matches."""

    bad: str
    good: str


RULES = {
    "symbols": Rule("symbol_share > 0.08", "symbol_share < 0.02 AND n_words > 0"),
    "capitals": Rule(
        "capital_share > 0.4 AND n_words >= 3", "capital_share < 0.1 AND n_words > 0"
    ),
    "digits": Rule("digit_share > 0.4 AND n_words >= 20", "false"),
    "plain_words": Rule("plain_word_share < 0.6", "plain_word_share > 0.85"),
    "word_length": Rule("mean_word_bytes < 2.5 OR mean_word_bytes > 20", "false"),
    "one_word": Rule("top_word_share > 0.3 AND n_words >= 10", "top_word_share < 0.15"),
    "repeated_phrases": Rule(
        "repeated_phrase_share > 0.5", "repeated_phrase_share < 0.2 AND n_words > 0"
    ),
    "prose": Rule(
        "plain_word_share * (1 - repeated_phrase_share) < 0.4",
        "plain_word_share * (1 - repeated_phrase_share) > 0.7",
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with a class ``prior`` and vote probabilities ``confusion[rule, true class, vote]``."""

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Fit the model to vote pattern counts with EM. Each ``BAD`` vote halves the initial P(good)."""
        one_hot = np.eye(3, dtype=bool)[patterns]
        p_good = 0.5 ** (patterns == BAD).sum(axis=1)
        # Weak priors, as pseudo-counts of a few documents: rules are mostly correct and documents mostly good.
        vote_prior = np.array([[0.5, 0.25, 0.25], [0.05, 0.7, 0.25]])
        class_prior = np.array([1.0, 3.0])
        for _ in range(max_iterations):
            mass = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            vote_counts = np.einsum("pc,prv->rcv", mass, one_hot) + vote_prior
            class_counts = mass.sum(axis=0) + class_prior
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_prev = p_good
            p_good = sigmoid(
                model.prior_log_odds + np.einsum("prv,rv->p", one_hot, model.evidence)
            )
            if np.allclose(p_good, p_prev, rtol=0, atol=1e-9):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.prior[GOOD] / self.prior[BAD]))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint_probs = (self.confusion * self.prior[:, None])[:, :, :SILENT]
        return joint_probs.trace(axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = (
            sum(
                lit(row)[votes[rule]] for rule, row in enumerate(self.evidence.tolist())
            )
            + self.prior_log_odds
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, threshold: float = 0.5, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, each full text's ``score`` in [0, 1], and ``kept`` (``score >= threshold``).

        Null texts and texts without words score 0. Rows are scored independently, so those with duplicate or null
        ids are preserved. Output columns overwrite ``keep`` columns of the same name.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            buckets, values, bounds = word_features(texts, HASH_BITS)
            margins = self.intercept + row_sums(
                self.weights[buckets] * values, bounds, np.float64
            )
            scores = sigmoid(margins) * (np.diff(bounds) > 0)
            return [scores, scores >= threshold]

        return derive(
            docs, sanitized_text(), score_batch, "score double, kept boolean", keep
        )


def apply_labelling_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, each text's metrics, and a ``votes`` array with one entry per rule."""
    schema = ", ".join(f"{name} double" for name in TextMetrics._fields)
    votes = [
        when(expr(bad), BAD).when(expr(good), GOOD).otherwise(SILENT)
        for bad, good in rules.values()
    ]
    return derive(docs, sanitized_text(), measure, schema, keep).withColumn(
        "votes", array(*votes)
    )


def fit_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    max_examples: int = 20_000,
    l2_penalty: float = 0.03,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a deterministic sample.

    Only ``text`` is read. The sample is capped at roughly ``max_examples`` and deduplicated, so heavily duplicated
    texts cannot dominate it. Empty input produces a model that scores 0.5 for every text containing words.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    with working_space(docs.sparkSession):
        patterns = (
            apply_labelling_rules(docs, rules, keep=())
            .groupBy("votes")
            .count()
            .toArrow()
        )
        counts = np.asarray(patterns["count"])
        label_model = LabelModel.fit(
            np.array(patterns["votes"].to_pylist(), np.int8).reshape(-1, len(rules)),
            counts,
        )

        sample_df = (
            docs.select("text")
            .filter(deterministic_uniform("text") * int(counts.sum()) < max_examples)
            .distinct()
        )
        p_good = F.round(label_model.posterior(col("votes")), 3)
        train_df = apply_labelling_rules(sample_df, rules, ["text"]).filter(
            "n_words > 0"
        )
        train_df = materialize(
            train_df.select(
                "text", p_good.alias("positive"), (1 - p_good).alias("negative")
            )
        )
        model_params = fit_logistic(
            train_df, partial(word_features, bits=HASH_BITS), 1 << HASH_BITS, l2_penalty
        )
    return QualityModel(label_model, *model_params)
