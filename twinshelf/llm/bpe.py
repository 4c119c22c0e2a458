"""Byte-level BPE: encode texts to token ids and offsets, and decode ids back to text."""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from twinshelf.llm.batches import derive, sanitized_text
from twinshelf.llm.kernels import tokens
from twinshelf.llm.kernels.arrays import as_lists, release_freed_memory

# Larger batches have a lower proportion of distinct pieces to encode.
ENCODED_AT_ONCE = 2 * 1024 * 1024

# Computing ids and offsets takes about 60 bytes of working memory per byte of text.
_LISTED_AT_ONCE = 256 * 1024
_DECODED_AT_ONCE = 256 * 1024


class ByteBpe:
    """A byte-level tokenizer from the ``tokenizers`` library, broadcast once to each Python worker.

    Each worker caches ids for ``remembered`` text pieces, at 56 bytes each. A smaller cache only affects speed.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: Tokenizer,
        remembered: int = tokens.MAX_CACHED_PIECES,
    ) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "the tokenizer must split by the byte-level pattern and add no leading space"
            )
        if tokenizer.normalizer or tokenizer.truncation or tokenizer.padding:
            raise ValueError("the tokenizer must not normalize, truncate or pad")
        # Each worker stores its piece cache in the empty list so that it persists across tasks.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _token_bytes(tokenizer), [])
        )
        self._remembered = remembered

    @classmethod
    def from_json(
        cls, spark: SparkSession, path: str, remembered: int = tokens.MAX_CACHED_PIECES
    ) -> ByteBpe:
        """Load a ``tokenizers`` JSON file. Its special tokens are recognized when they appear in the input text."""
        return cls(spark, Tokenizer.from_file(path), remembered)

    @classmethod
    def from_ranks(
        cls, spark: SparkSession, path: str, remembered: int = tokens.MAX_CACHED_PIECES
    ) -> ByteBpe:
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. No special tokens are defined."""
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        return cls(spark, _build_tokenizer_from_ranks(ranks), remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the boundaries of each text within it."""
        tokenizer, _, cache_holder = self._shared.value
        if not cache_holder:
            # Loading a tokenizer peaks at three times its steady-state memory usage.
            release_freed_memory()
            cache_holder.append(tokens.PieceCache(self._remembered))
        return tokens.encode(texts, tokenizer, cache_holder[0])

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return self._shared.value[1]


def encode(
    docs: DataFrame,
    vocabulary: ByteBpe,
    with_offsets: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full, returning the ``keep`` columns, ``ids`` and optional ``starts`` and ``ends``.

    Offsets are in characters, and tokens that split a character each span the whole character. Null or empty text
    yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so rows with duplicate or
    null document ids are preserved. Output columns replace ``keep`` columns of the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = vocabulary.encode(texts)
        offsets = (
            tokens.character_offsets(texts, ids, bounds, vocabulary.token_bytes)
            if with_offsets
            else ()
        )
        return [as_lists(values, bounds) for values in (ids, *offsets)]

    schema = "ids array<int>" + (
        ", starts array<int>, ends array<int>" if with_offsets else ""
    )
    return derive(docs, sanitized_text(), encode_batch, schema, keep, _LISTED_AT_ONCE)


def decode(
    rows: DataFrame, vocabulary: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids``, returning the ``keep`` columns, the exact bytes as ``decoded`` and the string as ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Incomplete
    characters become U+FFFD in ``text``. A null or unknown id decodes to U+FFFD, and a null list to an empty
    value. Output columns replace ``keep`` columns of the same name.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [tokens.decode(ids, vocabulary.token_bytes)]

    decoded = derive(
        rows, col("ids"), decode_batch, "decoded binary", keep, _DECODED_AT_ONCE
    )
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def round_trip(
    docs: DataFrame, vocabulary: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the ``ids``, ``starts`` and ``ends`` of :func:`encode` and the ``decoded`` bytes in one pass."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = vocabulary.encode(texts)
        offsets = tokens.character_offsets(texts, ids, bounds, vocabulary.token_bytes)
        encoded_columns = [as_lists(values, bounds) for values in (ids, *offsets)]
        return [
            *encoded_columns,
            tokens.decode(encoded_columns[0], vocabulary.token_bytes),
        ]

    schema = "ids array<int>, starts array<int>, ends array<int>, decoded binary"
    return derive(
        docs, sanitized_text(), round_trip_batch, schema, keep, _LISTED_AT_ONCE
    )


def _build_tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer. Ranks only list merge results, so every split into two tokens is a merge at that rank."""
    byte_to_char = tokens.byte_characters()
    token_to_id = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in ranks.items()
    }
    splits = (
        (token[:i], token[i:])
        for token in sorted(token_to_id, key=token_to_id.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in splits
        if left in token_to_id and right in token_to_id
    ]
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(tokens.byte_characters())
    }
    id_to_bytes = {
        token_id: special.content.encode()
        for token_id, special in tokenizer.get_added_tokens_decoder().items()
    }
    for token, token_id in tokenizer.get_vocab().items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
