"""Test that byte-level BPE matches tiktoken and tokenizers on full texts and round-trips losslessly."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose, rank_encoding, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows
from twinshelf.llm import bpe, queries
from twinshelf.llm.kernels import tokens
from twinshelf.llm.kernels.arrays import as_lists
from twinshelf.llm.queries import vocabulary_path

FRAGMENTS = [
    *" \t\n\r\x85\xa0 　\x1c'sSdl1.-_éà×ɏ漢\U0001f600",
    "'re",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.ByteBpe:
    return bpe.ByteBpe.from_ranks(spark, vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def with_special_tokens(spark, library) -> bpe.ByteBpe:
    return bpe.ByteBpe(spark, library)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_splitting_into_pieces_preserves_token_ids(
    vocabulary, with_special_tokens, library, texts
):
    tiktoken_ids = [rank_encoding().encode_ordinary(text) for text in texts]
    assert as_lists(*vocabulary.encode(pa.array(texts))).to_pylist() == tiktoken_ids
    hf_ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert as_lists(*with_special_tokens.encode(pa.array(texts))).to_pylist() == hf_ids


@pytest.mark.parametrize("capacity", [1, 2, 200])
def test_piece_cache_stays_within_capacity(library, capacity):
    rng = random.Random(1)
    cache = tokens.PieceCache(capacity)
    for text in (f"{prose(rng, 80)} {'漢' * size}" for size in range(30)):
        ids, _ = tokens.encode(pa.array([text]), library, cache)
        assert ids.tolist() == library.encode(text).ids and len(cache) <= capacity


def test_piece_cache_misses_only_on_new_or_long_pieces():
    cache, cache_misses = tokens.PieceCache(), []

    def fake_encode(pieces: pa.Array) -> pa.Array:
        cache_misses.append(pieces.to_pylist())
        return pa.array([piece.upper() for piece in cache_misses[-1]], pa.binary())

    for pieces in ([b"a", b" bc", b"d" * 30], [b"d" * 30, b"e", b" bc", b"a"], [b"e"]):
        assert cache.ids_of(pa.array(pieces), fake_encode).to_pylist() == [
            piece.upper() for piece in pieces
        ]
    assert cache_misses[1:] == [[b"d" * 30, b"e"], []]


def test_short_whitespace_and_character_combinations_match_tiktoken(vocabulary):
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product(" \n\xa0\u3000sé'1", repeat=size)
    ]
    expected = [rank_encoding().encode_ordinary(text) for text in texts]
    assert as_lists(*vocabulary.encode(pa.array(texts))).to_pylist() == expected


def test_all_rows_round_trip_with_offsets(spark, vocabulary):
    rows = with_edge_case_rows(
        [prose(random.Random(2), size) for size in (5, 50, 500, 450_000)]
    )
    docs = documents(spark, rows)
    encoded = bpe.encode(docs, vocabulary, keep=docs.columns)
    actual = collect_rows(
        bpe.decode(encoded, vocabulary, keep=["doc_id", "ids", "starts", "ends"])
    )

    hf_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    assert sorted((repr(row["doc_id"]), row["text"]) for row in actual) == sorted(
        (repr(n), t or "") for n, t in rows
    )
    for row in actual:
        assert (
            row["ids"] == rank_encoding().encode_ordinary(row["text"])
            and row["decoded"] == row["text"].encode()
        )
        assert (
            list(zip(row["starts"], row["ends"]))
            == hf_tokenizer.encode(row["text"]).offsets
        )


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary
):
    ids = rank_encoding().encode_ordinary("a\U0001f52cb")
    df = documents(
        spark,
        enumerate([ids, ids[:2], [ids[0], None, -1, 10**6], None]),
        "doc_id int, ids array<int>",
    )
    decoded = bpe.decode(df, vocabulary).orderBy("doc_id").collect()
    assert [row.text for row in decoded] == ["a\U0001f52cb", "a�", "a���", ""]
    assert "a\U0001f52cb".encode().startswith(decoded[1].decoded)


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert bpe.round_trip(invalid_df, vocabulary).first().decoded.decode() == "a�b"
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="the tokenizer must"):
        bpe.ByteBpe.from_json(spark, vocabulary_path("word_bpe_49k.json"))


def test_round_trip_query_matches_reference_digests(spark, tiny, tiny_texts):
    ids = {
        doc_id: rank_encoding().encode_ordinary(text)
        for doc_id, text in tiny_texts.items()
    }
    hf_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    offsets = {
        doc_id: sum(zip(*hf_tokenizer.encode(text).offsets), ())
        for doc_id, text in tiny_texts.items()
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids[doc_id]),
            "ids_sha256": sha256(" ".join(map(str, ids[doc_id])).encode()).hexdigest(),
            "decoded_sha256": sha256(text.encode()).hexdigest(),
            "offsets_sha256": sha256(
                " ".join(map(str, offsets[doc_id])).encode()
            ).hexdigest(),
        }
        for doc_id, text in tiny_texts.items()
    ]
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, tiny)), expected)
