"""TF-IDF term extraction and weighting for batches of normalized texts. A term's key is a 64-bit hash of its words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def extract_term_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each unigram, then of each bigram, ignoring words under two characters."""
    rows, words, bigram_starts = _tokenize(texts)
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    keys = hashes.view(np.int64)[np.asarray(encoded.indices)]
    return np.concatenate([rows, rows[bigram_starts]]), np.concatenate(
        [keys, keys[bigram_starts] * _HASH_MULTIPLIER + keys[bigram_starts + 1]]
    )


def extract_term_strings(texts: pa.Array) -> pa.Array:
    """Return the terms of :func:`extract_term_keys` as strings, in the same order."""
    _, words, bigram_starts = _tokenize(texts)
    bigrams = pc.binary_join_element_wise(
        words.take(bigram_starts),
        words.take(bigram_starts + 1),
        pa.scalar(" ", words.type),
    )
    return pa.concat_arrays([words, bigrams])


def term_keys(terms: pa.Array) -> np.ndarray:
    """Return the key of each vocabulary term, which is the last key extracted from it."""
    rows, extracted_keys = extract_term_keys(terms)
    keys = np.zeros(len(terms), dtype=np.int64)
    keys[rows] = extracted_keys
    return keys


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each word's row index, the words, and the positions of the words that start a bigram."""
    word_lists = pc.split_pattern(texts.fill_null(""), " ")
    words = pc.list_flatten(word_lists)
    has_min_length = pc.greater_equal(pc.binary_length(words), 2)
    rows = np.asarray(pc.list_parent_indices(word_lists).filter(has_min_length))
    return rows, words.filter(has_min_length), np.flatnonzero(rows[:-1] == rows[1:])


class TermIndex(NamedTuple):
    """An index of vocabulary terms. Few IDF values are distinct, so ``levels`` stores each term's index in ``idfs``."""

    keys: pd.Index = pd.Index([], dtype=np.int64)
    levels: np.ndarray = np.zeros(0, dtype=np.int32)
    idfs: np.ndarray = np.zeros(0)

    def compare(self, a: pa.Array, b: pa.Array) -> pa.StructArray:
        """Compute row-wise cosine similarity, shared term count and squared norms of two text arrays.

        Only indexed terms are used. ``shares_more`` is false only if the texts share no unindexed term.
        """
        a_cells, a_weights, a_squared_norms, a_unindexed_rows, a_unindexed_hashes = (
            self._unit_weights(a)
        )
        b_cells, b_weights, b_squared_norms, _, b_unindexed_hashes = self._unit_weights(
            b
        )
        shared_cells, a_indices, b_indices = np.intersect1d(
            a_cells, b_cells, assume_unique=True, return_indices=True
        )
        rows = shared_cells // len(self.keys)
        fields = {
            "cosine": np.bincount(
                rows, a_weights[a_indices] * b_weights[b_indices], len(a)
            ).astype(np.float64),
            "shared": np.bincount(rows, minlength=len(a)).astype(np.int32),
            "a_square": a_squared_norms,
            "b_square": b_squared_norms,
            "shares_more": np.bincount(
                a_unindexed_rows[pd.Index(a_unindexed_hashes).isin(b_unindexed_hashes)],
                minlength=len(a),
            )
            > 0,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def other_terms(self, texts: pa.Array) -> pa.Table:
        """Return the ``row``, key (``term``) and frequency (``count_all``) of each text's distinct unindexed terms."""
        rows, keys = extract_term_keys(texts)
        unindexed = pa.table({"row": rows, "term": keys}).filter(
            self.keys.get_indexer(keys) < 0
        )
        return unindexed.group_by(["row", "term"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    def weigh(
        self,
        texts: pa.Array,
        extra_keys: pa.Array,
        extra_idfs: pa.Array,
        as_strings: bool,
    ) -> pa.RecordBatch:
        """Return each text's known terms by descending IDF, with their counts, TF-IDF weights and the vector's L2 norm.

        A term is known if it is in the index or is supplied with the texts through ``extra_keys`` and ``extra_idfs``.
        """
        rows, keys = extract_term_keys(texts)
        keys, first_indices, term_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        positions = self.keys.get_indexer(keys)
        idf = np.zeros(len(keys))
        idf[positions >= 0] = self.idfs[self.levels[positions[positions >= 0]]]
        idf[np.searchsorted(keys, np.asarray(extra_keys.flatten()))] = np.asarray(
            extra_idfs.flatten()
        )
        idf_order = np.argsort(-idf, kind="stable")
        cells, counts = np.unique(
            (rows * len(keys) + np.argsort(idf_order)[term_ids])[idf[term_ids] > 0],
            return_counts=True,
        )
        rows = cells // len(keys)
        term_ids = idf_order[cells % len(keys)]
        values = {
            "terms": (
                extract_term_strings(texts).take(first_indices[term_ids])
                if as_strings
                else keys[term_ids]
            ),
            "counts": counts.astype(np.int32),
            "weights": (1 + np.log(counts)) * idf[term_ids],
        }
        non_empty_rows, starts = np.unique(rows, return_index=True)
        offsets = np.append(starts, len(rows)).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in values.items()
        }
        norms = np.sqrt(np.bincount(rows, values["weights"] ** 2))[non_empty_rows]
        return pa.record_batch(
            {"text": texts.take(non_empty_rows), **list_columns, "length": norms}
        )

    def _unit_weights(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the row-major indices and L2-normalized weights of the document-term matrix's nonzero cells.

        Also returns each row's squared norm before normalization and, for each unindexed term, its row index and a
        hash of (row, term).
        """
        term_rows, keys = extract_term_keys(texts)
        term_ids = self.keys.get_indexer(keys)
        is_unindexed = term_ids < 0
        cells, counts = np.unique(
            (term_rows * len(self.keys) + term_ids)[~is_unindexed], return_counts=True
        )
        rows, term_ids = np.divmod(cells, len(self.keys))
        weights = (1 + np.log(counts)) * self.idfs[self.levels[term_ids]]
        squared_norms = np.bincount(rows, weights**2, len(texts)).astype(np.float64)
        return (
            cells,
            weights / np.sqrt(squared_norms)[rows],
            squared_norms,
            term_rows[is_unindexed],
            term_rows[is_unindexed] * _HASH_MULTIPLIER + keys[is_unindexed],
        )
