"""Test that each pipeline stage transforms the previous stage's output. The insult is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rank_encoding
from twinshelf.llm.mixing import mix_sources, tempered_shares
from twinshelf.operators.frames import local_table
from twinshelf.sources.store import Store
from twinshelf.sources.workspace import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("labelled")
    labels = local_table(
        spark, [(n, int(n % 10 == 9)) for n in range(300)], "doc_id bigint, toxic int"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def collect_stage_results(spark, docs, sf_dir: str) -> list[list]:
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sf_dir))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, folder):
    rng = random.Random(1)
    texts = [prose(rng, 100) + " grumblewort" * (n % 10 == 9) for n in range(400)]
    texts += [
        texts[0],
        f"{texts[1]} tail",
        f"{prose(rng, 90)}|{texts[2]}|end",
        prose(rng, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["hot"] * 6 + ["a", "b", None]
    rows = [(n, text, None, sources[n % 9], None) for n, text in enumerate(texts)]
    docs = documents(
        spark, [*rows, rows[3], (None, "no id", None, None, None)], DOCUMENT_SCHEMA
    )
    filtered, deduped, trimmed, mixed, encoded = collect_stage_results(
        spark, docs, folder
    )

    non_toxic_ids = {
        n for n, text in enumerate(texts) if "grumblewort" not in (text or "")
    }
    assert Counter(row.doc_id for row in filtered) == Counter([*non_toxic_ids, 3, None])
    assert sorted(row.doc_id for row in deduped) == sorted(non_toxic_ids - {400, 401})

    changed_texts = {
        row.doc_id: row.text for row in trimmed if row.text != texts[row.doc_id]
    }
    assert changed_texts == {
        402: texts[402].replace(texts[2], ""),
        len(texts) - 1: "la ",
    }
    assert len(trimmed) == len(deduped) and all(
        row.n_chars == len(row.text or "") for row in trimmed
    )

    before, after = (
        Counter(row.source for row in stage_rows) for stage_rows in (trimmed, mixed)
    )
    assert after["hot"] < 0.85 * before["hot"] and after["a"] > 0.75 * before["a"]
    decoded = {row.doc_id: rank_encoding().decode(row.ids) for row in encoded}
    assert decoded == {row.doc_id: row.text or "" for row in mixed}
    assert sorted(row.position for row in encoded) == list(range(len(mixed)))


def test_tokenize_preserves_mixture_order_across_multiple_files(
    spark, folder, like_a_cluster
):
    rng = random.Random(2)
    rows = [
        (n, prose(rng, rng.randrange(40)), None, "aaaabbc"[n % 7], None)
        for n in range(500)
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "-1 AS position", "'own' AS _metadata"
    )
    mixed = materialize(corpus_pipeline.mix(spark, docs, folder))
    scheduled = (
        mix_sources(docs, tempered_shares(docs))
        .filter("selected")
        .orderBy("slot", "place")
        .collect()
    )
    encoded = corpus_pipeline.tokenize(spark, mixed, folder).select(
        "position", "doc_id"
    )
    assert len(mixed.inputFiles()) > 1
    assert sorted(map(tuple, encoded.collect())) == list(
        enumerate(row.doc_id for row in scheduled)
    )


def test_rare_and_null_sources_are_retained_in_tokenized_output(spark, folder):
    sizes = {"hot": 10_000, **{f"mid{i}": 400 for i in range(20)}, "rare": 4, None: 1}
    docs = documents(
        spark,
        [
            (n, "word", None, name, 4)
            for n, name in enumerate(Counter(sizes).elements())
        ],
        DOCUMENT_SCHEMA,
    )
    encoded = corpus_pipeline.tokenize(
        spark, materialize(corpus_pipeline.mix(spark, docs, folder)), folder
    )
    source_counts = dict(encoded.groupBy("source").count().collect())
    assert source_counts == sizes | {"hot": pytest.approx(18_005 * 100 / 503, abs=16)}

    block_counts = {
        "hot": 448,
        **{f"mid{i}": 50 for i in range(20)},
        "rare": 1,
        None: 1,
    }
    weights = (
        mix_sources(docs, tempered_shares(docs)).select("source", "weight").distinct()
    )
    assert dict(weights.collect()) == {
        name: count / 1_450 for name, count in block_counts.items()
    }


def test_position_is_null_for_unmaterialized_input(spark, folder):
    encoded = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, "one", None, "a", 3)], DOCUMENT_SCHEMA), folder
    )
    assert [(row.position, row.n_tokens) for row in encoded.collect()] == [(None, 1)]


def test_tokenize_returns_token_offsets(spark, folder):
    encoded = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, "one two", None, "a", 7)], DOCUMENT_SCHEMA), folder
    )
    assert [(row.starts, row.ends) for row in encoded.collect()] == [([0, 3], [3, 7])]


def test_empty_input_publishes_empty_table(spark, folder, tmp_path, monkeypatch):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", "--tables", folder, "--output", str(tmp_path)],
    )
    corpus_pipeline.main()
    assert Store(spark, str(tmp_path)).latest().table("tokens").count() == 0
