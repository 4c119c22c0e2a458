"""Test that token files round-trip losslessly for both full and range reads."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose, with_edge_case_rows
from tests.support import collect_rows
from twinshelf.llm import queries
from twinshelf.llm.bpe import ByteBpe
from twinshelf.llm.kernels import grammar
from twinshelf.llm.token_files import TokenFiles, write_token_files


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.vocabulary_path("byte_bpe_50k.json"))


def encode_to_bytes(tokenizer: Tokenizer, text: str | None, end_id: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), min_size=1, max_size=300),
    st.integers(2, 7),
    st.data(),
)
def test_grammar_round_trips_any_range_and_replaces_frequent_pairs(
    ids, min_count, data
):
    restored = grammar.from_bytes(
        grammar.to_bytes(grammar.compress(np.array(ids), min_count))
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(restored, 0, len(ids)).tolist() == ids
    assert grammar.expand(restored, start, stop).tolist() == ids[start:stop]
    assert (
        max(Counter(pairwise(restored.sequence.tolist())).values(), default=0)
        < min_count
    )


def test_repeated_passage_compresses_to_roughly_one_copy():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    compressed = grammar.compress(np.tile(passage, 200), 6)
    assert compressed.rules.size + len(compressed.sequence) < 3 * len(passage)


def test_round_trips_all_rows_in_order_and_supports_range_reads(
    spark, library, tmp_path, like_a_cluster
):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [*(prose(rng, rng.randrange(200)) for _ in range(60)), prose(rng, 60_000)]
    )
    write_token_files(
        documents(spark, rows),
        ByteBpe(spark, library),
        str(tmp_path),
        end_id=7,
        shard_bytes=4_000,
    )
    token_files = TokenFiles.open(spark, str(tmp_path))
    actual = collect_rows(token_files.documents().orderBy("start"))

    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(
        (n, encode_to_bytes(library, t, 7)) for n, t in rows
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *(row["n_tokens"] for row in actual)]
    )[:-1].tolist()
    stream = b"".join(row["ids"] for row in actual)
    for start, stop in (
        (0, 1),
        (1_234, 9_876),
        (50, 50),
        (len(stream) // 4 - 3, 10**9),
    ):
        chunks = sorted(map(tuple, token_files.between(start, stop).collect()))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_empty_input_writes_empty_stream(spark, library, tmp_path):
    token_files = write_token_files(
        documents(spark, []), ByteBpe(spark, library), str(tmp_path), end_id=0
    )
    assert token_files.documents().count() == token_files.between(0, 5).count() == 0


def test_token_file_digests_query_matches_reference(spark, library, tiny, tiny_texts):
    expected, start = [], 0
    for doc_id, text in tiny_texts.items():
        ids = encode_to_bytes(library, text, 0)
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids) // 4,
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids) // 4
    assert (
        sorted(
            collect_rows(queries.token_file_digests(spark, tiny)),
            key=lambda row: row["doc_id"],
        )
        == expected
    )
