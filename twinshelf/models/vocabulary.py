"""A fitted TF-IDF vocabulary, applied by broadcast or join depending on its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinshelf.operators import tfidf
from twinshelf.operators.joins import MAX_BROADCAST_BYTES
from twinshelf.sources.workspace import materialize


class Vocabulary:
    """A materialized table of ``term``, ``doc_count`` and ``idf``.

    Its size scales with the labelled pairs, not the pairs being scored. If it fits in ``max_broadcast_bytes``, at
    12 bytes per term, it is broadcast and pairs are compared without a shuffle. Otherwise only the most frequent
    terms are broadcast, and the rest are looked up with joins.
    """

    def __init__(
        self, terms: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self.terms = terms
        self._common, self._rare = tfidf.split_vocabulary(terms, max_broadcast_bytes)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        return cls(materialize(tfidf.fit_vocabulary(df, columns)))

    @property
    def works_in_place(self) -> bool:
        return self._rare is None

    def add_cosine(
        self,
        pairs: DataFrame,
        columns: Sequence[str],
        output: str,
        shared_count_column: str | None = None,
    ) -> DataFrame:
        """Add the cosine similarity of two normalized text columns and, optionally, their shared term count."""
        return tfidf.add_cosine(
            pairs, columns, self._rare, output, shared_count_column, self._common
        )
