"""Batch extraction of hashed features and text metrics for the classifiers."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.llm.kernels.arrays import (
    as_binaries,
    lengths_to_bounds,
    distinct,
    distinct_per_row,
    from_texts,
    concat_ranges,
    row_numbers,
    row_sums,
)
from twinshelf.llm.kernels.hashing import GOLDEN, chain, hash_ranges, mix64, words

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
# Punctuation found in ordinary prose; other ASCII punctuation is classified as symbols.
_SENTENCE_PUNCTUATION = ".,;:'\"()-?"
_COARSE_BITS = 18


def _classify_character(character: str) -> int:
    predicates = (
        str.isspace,
        str.islower,
        str.isupper,
        str.isdigit,
        _SENTENCE_PUNCTUATION.__contains__,
    )
    return next(
        (
            char_class
            for char_class, predicate in enumerate(predicates)
            if predicate(character)
        ),
        _SYMBOL,
    )


# Treat non-ASCII bytes as lowercase letters so that non-Latin scripts are not classified as noise.
_CHARACTER_CLASSES = bytes(
    _classify_character(chr(byte)) if byte < 0x80 else _LOWER for byte in range(256)
)
_NON_ALNUM_TO_SPACE = bytes(
    byte if kind in (_LOWER, _UPPER, _DIGIT) else 0x20
    for byte, kind in enumerate(_CHARACTER_CLASSES)
)


class TextMetrics(NamedTuple):
    """Per-text metrics. Shares are fractions of the non-whitespace bytes or of the words, and 0 if there are none."""

    n_words: np.ndarray
    mean_word_bytes: np.ndarray
    capital_share: np.ndarray
    digit_share: np.ndarray
    symbol_share: np.ndarray
    # Fraction of words that start with a letter and end with a letter or sentence punctuation.
    plain_word_share: np.ndarray
    top_word_share: np.ndarray
    # Fraction of words that end a trigram seen earlier in the text.
    repeated_phrase_share: np.ndarray


class BucketSet:
    """A set of hash buckets. A coarse prefilter that fits in the CPU cache rejects most hashes."""

    def __init__(self, buckets: np.ndarray, bits: int) -> None:
        self._tables = {
            width: np.zeros(1 << width, bool)
            for width in (min(bits, _COARSE_BITS), bits)
        }
        for width, table in self._tables.items():
            table[buckets >> (bits - width)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes whose bucket is in the set."""
        candidates = np.flatnonzero(self._look_up(hashes, min(self._tables)))
        return candidates[self._look_up(hashes[candidates], max(self._tables))]

    def _look_up(self, hashes: np.ndarray, width: int) -> np.ndarray:
        return self._tables[width].take((hashes >> (64 - width)).view(np.int64))


def character_ngrams(
    texts: pa.Array,
    sizes: Sequence[int],
    bits: int,
    bucket_filter: BucketSet | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hash buckets of each text's character n-grams, and the row bounds.

    N-grams are extracted from lowercased words padded with a space on each side; each whole word is also a feature.
    Non-alphanumeric ASCII characters separate words. If ``bucket_filter`` is given, only its buckets are returned.
    """
    data, bounds = from_texts(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_ALNUM_TO_SPACE), np.uint8)
    starts, ends, word_bounds = words(data, bounds)
    encoded = pa.array(hash_ranges(data, starts, ends)).dictionary_encode()
    word_ids = np.asarray(encoded.indices)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[word_ids] = np.arange(len(word_ids))
    lengths = (ends - starts)[unique_idx]
    vocab = as_binaries(
        data[concat_ranges(starts[unique_idx], lengths)], lengths_to_bounds(lengths)
    ).cast(pa.string())

    word_hashes = np.asarray(encoded.dictionary)
    whole_word_ids = (
        np.arange(len(unique_idx))
        if bucket_filter is None
        else bucket_filter.find(word_hashes)
    )
    features = itertools.chain(
        [(whole_word_ids, word_hashes[whole_word_ids])],
        _ngrams(vocab, sizes, bucket_filter),
    )
    keys = [
        vocab_ids << bits | (hashes >> (64 - bits)).view(np.int64)
        for vocab_ids, hashes in features
    ]
    keys = distinct(np.concatenate(keys))
    key_bounds = lengths_to_bounds(np.bincount(keys >> bits, minlength=len(unique_idx)))

    doc_word_ids, _, doc_word_bounds = distinct_per_row(word_ids, word_bounds)
    counts = np.diff(key_bounds)[doc_word_ids]
    buckets = (keys & ((1 << bits) - 1)).astype(np.int32)[
        concat_ranges(key_bounds[doc_word_ids], counts)
    ]
    buckets, _, bucket_bounds = distinct_per_row(
        buckets, lengths_to_bounds(counts)[doc_word_bounds]
    )
    return buckets, bucket_bounds


def word_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as sparse unit vectors: sorted buckets, square roots of their relative frequencies, and row bounds.

    Each word contributes two features: its hash, and the bigram of the previous word's shape and its own.
    """
    hashes, shapes, bounds = _Words(texts).features()
    features = np.stack(
        [hashes, mix64(chain(_lag_within_rows(shapes, bounds), shapes))], axis=1
    ).ravel()
    buckets, counts, feature_bounds = distinct_per_row(
        (features >> (64 - bits)).astype(np.int32), 2 * bounds
    )
    return (
        buckets,
        np.sqrt(counts / np.repeat(2 * np.diff(bounds), np.diff(feature_bounds))),
        feature_bounds,
    )


def measure(texts: pa.Array) -> TextMetrics:
    tokens = _Words(texts)
    n_words = np.diff(tokens.bounds)
    n_word_bytes = row_sums(tokens.lengths, tokens.bounds)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(n_word_bytes, 1)
    is_plain = np.isin(tokens.first_kinds, (_LOWER, _UPPER)) & np.isin(
        tokens.last_kinds, (_LOWER, _UPPER, _PUNCTUATION)
    )

    _, counts, count_bounds = distinct_per_row(tokens.hashes, tokens.bounds)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, row_numbers(count_bounds), counts)
    ngram_hashes = tokens.hashes
    for _ in range(2):
        ngram_hashes = chain(
            _lag_within_rows(ngram_hashes, tokens.bounds), tokens.hashes
        )
    n_distinct_trigrams = np.diff(distinct_per_row(ngram_hashes, tokens.bounds)[2])

    return TextMetrics(
        n_words.astype(np.float64),
        n_word_bytes * per_word,
        *[
            row_sums(tokens.kinds == kind, tokens.byte_bounds) * per_byte
            for kind in (_UPPER, _DIGIT, _SYMBOL)
        ],
        np.diff(lengths_to_bounds(is_plain)[tokens.bounds]) * per_word,
        top_counts * per_word,
        (n_words - n_distinct_trigrams) * per_word,
    )


def _ngrams(
    vocab: pa.Array, sizes: Sequence[int], bucket_filter: BucketSet | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the word ids and hashes of the space-padded words' n-grams that pass the filter."""
    padded = pc.binary_join_element_wise(" ", vocab, " ", "")
    code_points = np.frombuffer(
        from_texts(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(np.arange(len(vocab)), np.asarray(pc.utf8_length(padded)))
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, min(max(sizes), len(code_points)) + 1):
        hashes = hashes[:-1]
        hashes ^= code_points[size - 1 :]
        hashes *= GOLDEN
        if size in sizes:
            starts = (
                np.arange(len(hashes))
                if bucket_filter is None
                else bucket_filter.find(hashes)
            )
            valid_starts = starts[word_ids[starts] == word_ids[size - 1 :][starts]]
            yield word_ids[valid_starts], hashes[valid_starts]


class _Words:
    def __init__(self, texts: pa.Array) -> None:
        data, self.byte_bounds = from_texts(texts)
        starts, ends, self.bounds = words(data, self.byte_bounds)
        self.kinds = np.frombuffer(
            data.tobytes().translate(_CHARACTER_CLASSES), np.uint8
        )
        self.hashes = hash_ranges(data, starts, ends)
        self.lengths = ends - starts
        self.first_kinds, self.last_kinds = self.kinds[starts], self.kinds[ends - 1]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word hashes, word shapes and row bounds.

        A shape encodes the character classes of the word's first and last bytes, whether it exceeds 20 bytes, and
        whether it repeats the previous word.
        """
        is_repeat = self.hashes == _lag_within_rows(self.hashes, self.bounds)
        shapes = (
            1
            + self.first_kinds
            + 6 * self.last_kinds
            + 36 * (self.lengths > 20)
            + 72 * is_repeat
        )
        return self.hashes, shapes.astype(np.uint64), self.bounds


def _lag_within_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous value within each row, or 0 for a row's first value."""
    shifted = np.append(np.uint64(0), values)
    shifted[bounds] = 0
    return shifted[:-1]
