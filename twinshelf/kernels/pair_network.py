"""Forward and backward passes of the pair encoder."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.kernels.matrices import scatter_add_rows
from twinshelf.kernels.words import look_up


class PairNetwork:
    """A forward pass of the pair encoder over a batch, given each pair's shared, a-only and b-only words.

    ``weights`` has one row per vocabulary word, two for out-of-vocabulary words (without and with a digit), and
    ``HEAD_ROWS`` for the output layer. ``groups`` holds the three word lists, followed by the embeddings of each
    list's additional, frozen words.
    """

    UNKNOWN_ROWS, HEAD_ROWS = 2, 4

    def __init__(
        self, groups: list[pa.Array], vocabulary: pd.Index, weights: np.ndarray
    ) -> None:
        self._weights, self._members = weights, [
            self._look_up(group, vocabulary) for group in groups[:3]
        ]
        sums = [
            scatter_add_rows(weights, word_ids, rows, len(groups[0]))
            for rows, word_ids in self._members
        ]
        for total, frozen in zip(sums, groups[3:], strict=True):
            vectors = np.asarray(pc.list_flatten(frozen, recursive=True)).reshape(
                -1, weights.shape[1]
            )
            np.add.at(total, np.asarray(pc.list_parent_indices(frozen)), vectors)
        self._shared, self._only_a, self._only_b = (
            np.tanh(total / 2) for total in sums
        )
        unshared = self._only_a + self._only_b
        interaction = self._only_a * self._only_b
        self._signals = np.stack(
            [self._shared, unshared, interaction, np.ones_like(unshared)], axis=1
        )
        logits = (self._signals * weights[-self.HEAD_ROWS :]).sum(axis=(1, 2))
        self.probabilities = (1 + np.tanh(logits / 2)) / 2

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's summed log loss with respect to the weights."""
        errors = (self.probabilities - labels)[:, None]
        gradient = np.zeros_like(self._weights)
        for (rows, word_ids), embedding_grad in zip(
            self._members, self.word_slopes(labels)
        ):
            gradient += scatter_add_rows(embedding_grad, rows, word_ids, len(gradient))
        gradient[-self.HEAD_ROWS :] = (errors[:, :, None] * self._signals).sum(axis=0)
        return gradient

    def word_slopes(self, labels: np.ndarray) -> list[np.ndarray]:
        """For each group, compute the gradient of every pair's log loss with respect to any word embedding in it."""
        errors = (self.probabilities - labels)[:, None]
        w_shared, w_unshared, w_interaction, _ = self._weights[-self.HEAD_ROWS :]
        logit_grads = (
            w_shared,
            w_unshared + w_interaction * self._only_b,
            w_unshared + w_interaction * self._only_a,
        )
        activations = (self._shared, self._only_a, self._only_b)
        return [
            errors * grad * (1 - activation**2) / 2
            for grad, activation in zip(logit_grads, activations)
        ]

    @staticmethod
    def _look_up(
        group: pa.Array, vocabulary: pd.Index
    ) -> tuple[np.ndarray, np.ndarray]:
        words = pc.list_flatten(group)
        word_ids = look_up(words, vocabulary)
        has_digit = np.asarray(pc.match_substring_regex(words, "[0-9]"))
        return np.asarray(pc.list_parent_indices(group)), np.where(
            word_ids >= 0, word_ids, len(vocabulary) + has_digit
        )
