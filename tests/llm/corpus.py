"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import base64
import random
from collections.abc import Iterable
from functools import cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from twinshelf.llm.queries import vocabulary_path
from twinshelf.operators.frames import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 12,5%  off!!\n\n  we'll  see   　\n\x85 x\x1c y",
    "nul\x00byte <|endoftext|> and  <|endoftext|>",
    "Ünï İ ΟΔΟΣ 漢字かな \U0001f469‍\U0001f52c à b",
    "la " * 900,
]

# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SYLLABLES = "ka lo mi ne su ta ré vo bi du pa ge".split()
_CONFLICTING_COLUMNS = "node size count score kept ids start row first slot share vector cell Spans odd.name".split()


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    names = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *[create_map(lit(name), lit(1)).alias(name) for name in names]
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return with_conflicting_columns(local_table(spark, rows, schema)).coalesce(3)


def with_edge_case_rows(texts: Iterable) -> list[tuple]:
    """Build shuffled (id, text) rows from ``texts`` and the edge-case texts, adding extreme, null and duplicate ids."""
    rows = [
        (3 * i - 20, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    ]
    extreme_id_rows = [(-(2**63), rows[1][1]), (2**63 - 1, rows[2][1])]
    rows += [
        *extreme_id_rows,
        (None, rows[0][1]),
        rows[0],
        (rows[3][0], "zz another text under a used id"),
    ]
    return random.Random(0).sample(rows, len(rows))


def deduplicate_by_id(rows: Iterable[tuple]) -> dict:
    """Return the smallest value for each non-null id, ordered by id."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], row[1] or ""),
    )
    value_by_id = {}
    for key, value in sorted_rows:
        value_by_id.setdefault(key, value)
    return value_by_id


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for u, v in edges:
        if components[u] is not components[v]:
            components[u] |= components[v]
            components.update(dict.fromkeys(components[v], components[u]))
    return {node: min(component) for node, component in components.items()}


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    with open(vocabulary_path(name), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
