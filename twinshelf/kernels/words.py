"""Vocabulary and word vector lookups for normalized texts against a broadcast model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.kernels.matrices import scatter_add_rows, l2_normalize_rows


def look_up(words: pa.Array, vocabulary: pd.Index) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    encoded = words.dictionary_encode()
    return vocabulary.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        np.asarray(encoded.indices)
    ]


def split_words(texts: pa.Array, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize normalized texts and return each word's row index and :func:`look_up` index, in order."""
    word_lists = pc.split_pattern(texts.fill_null(""), " ")
    return np.asarray(pc.list_parent_indices(word_lists)), look_up(
        pc.list_flatten(word_lists), vocabulary
    )


def sum_word_vectors(
    texts: pa.Array, vocabulary: pd.Index, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized sum of each text's in-vocabulary word embeddings, and the number of words summed."""
    rows, word_ids = split_words(texts, vocabulary)
    rows = rows[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    counts = np.bincount(rows, minlength=len(texts)).astype(np.int32)
    return (
        l2_normalize_rows(scatter_add_rows(embeddings, word_ids, rows, len(texts))),
        counts,
    )
