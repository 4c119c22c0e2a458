"""Build the feature matrix for pairs. Training and scoring share this code to prevent training/serving skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from twinshelf.datasets import TRAIN, filter_by_split, title_columns
from twinshelf.models.encoders import TitleEncoder
from twinshelf.models.imputation import Imputation
from twinshelf.models.vocabulary import Vocabulary
from twinshelf.operators.features import STRUCTURAL_FEATURES
from twinshelf.session import run_concurrently
from twinshelf.sources.workspace import materialize

# Feature columns, in the order the classifiers expect.
MODEL_FEATURES = (
    "word_overlap",
    "tfidf_cos",
    "emb_cos",
    "brand_match",
    "category_match",
    "modelno_match",
    "price_diff",
    "price_ratio",
    "has_both_prices",
    "len_title_diff",
)
LABELLED_PAIR_COLUMNS = ("pair_id", "split", "label")

_TITLE_COLUMNS = ("_a_title", "_b_title")


@dataclass(frozen=True)
class Featurizer:
    """Feature transformers fitted on the training pairs. Without an encoder, ``emb_cos`` is omitted."""

    imputation: Imputation
    vocabulary: Vocabulary
    encoder: TitleEncoder | None

    @property
    def features(self) -> list[str]:
        return [name for name in MODEL_FEATURES if name != "emb_cos" or self.encoder]

    @classmethod
    def fit_transform(
        cls, pairs: DataFrame, encoder: TitleEncoder | None, splits: Sequence[str] = ()
    ) -> tuple[Featurizer, DataFrame]:
        """Fit on the train split and return the featurizer with the feature matrix for ``splits`` (default: all).

        ``pairs`` must already have structural features. Splits are filtered up front because filtering the result
        would still send the other splits' titles through the joins.
        """
        inputs = materialize(
            _select_inputs(
                filter_by_split(pairs, TRAIN, *splits) if splits else pairs,
                LABELLED_PAIR_COLUMNS,
            )
        )
        train = filter_by_split(inputs, TRAIN)
        imputation, vocabulary = run_concurrently(
            pairs.sparkSession,
            [
                lambda: Imputation.fit(train),
                lambda: Vocabulary.fit(train, _TITLE_COLUMNS),
            ],
        )
        featurizer = cls(imputation, vocabulary, encoder)
        return featurizer, featurizer._matrix(
            filter_by_split(inputs, *splits) if splits else inputs,
            LABELLED_PAIR_COLUMNS,
        )

    def transform(
        self, pairs: DataFrame, passthrough_columns: tuple[str, ...]
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the model features as non-null doubles. Requires structural features."""
        inputs = _select_inputs(pairs, passthrough_columns)
        is_single_pass = self.vocabulary.works_in_place and (
            self.encoder is None or self.encoder.works_in_place
        )
        return self._matrix(
            inputs if is_single_pass else materialize(inputs), passthrough_columns
        )

    def _matrix(
        self, inputs: DataFrame, passthrough_columns: tuple[str, ...]
    ) -> DataFrame:
        df = inputs
        models = {"tfidf_cos": self.vocabulary} | (
            {"emb_cos": self.encoder} if self.encoder else {}
        )
        # Apply shuffle-free models first, so the titles aren't carried through the other model's joins.
        for name in sorted(models, key=lambda name: not models[name].works_in_place):
            df = models[name].add_cosine(df, _TITLE_COLUMNS, name)
        df = self.imputation.transform(df)
        return df.selectExpr(
            *passthrough_columns,
            *[f"double({name}) AS {name}" for name in self.features],
        )


def _select_inputs(pairs: DataFrame, passthrough_columns: tuple[str, ...]) -> DataFrame:
    titles = [
        f"{column} AS {name}"
        for column, name in zip(title_columns(pairs, "_norm"), _TITLE_COLUMNS)
    ]
    return pairs.selectExpr(*passthrough_columns, *titles, *STRUCTURAL_FEATURES)
