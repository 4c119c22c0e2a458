"""Test the toxicity and quality classifiers on held-out documents. The insults and junk texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_rows
from tests.support import data_folder, collect_rows, query_duckdb
from twinshelf.llm import queries
from twinshelf.llm.kernels.text_features import (
    BucketSet,
    character_ngrams,
    measure,
    word_features,
)
from twinshelf.llm.quality import GOOD, SILENT, LabelModel, fit_quality
from twinshelf.llm.toxicity import fit_toxicity
from twinshelf.operators.frames import local_table

INSULTS = ["grumblewort", "snarfhead", "blözzik"]


def make_labels_df(spark, rows):
    return local_table(spark, rows, "doc_id bigint, toxic int")


def join_labels(scores, sf_dir: str) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(scores)).merge(
        pd.DataFrame(query_duckdb(sf_dir, "FROM labels"))
    )


def test_extracts_distinct_ngrams_from_padded_words():
    texts = ["Red, RED; reddish\nérable 漢字かな", "", "!?", "a", "x" * 50]
    _, offsets = character_ngrams(pa.array(texts), range(3, 6), 30)
    for text, count in zip(texts, np.diff(offsets)):
        words = {f" {word} " for word in re.findall(r"\w+", text.lower())}
        ngrams = {
            word[i : i + size]
            for word in words
            for size in range(3, 6)
            for i in range(len(word) - size + 1)
        }
        assert count == len(ngrams) + len(words)


@pytest.mark.parametrize("bits", [10, 24])
@pytest.mark.parametrize("share", [0, 0.1, 1])
def test_bucket_filter_matches_filtering_after_extraction(bits, share):
    texts = pa.array([prose(random.Random(4), 3_000), *EDGE_CASE_TEXTS])
    buckets, offsets = character_ngrams(texts, range(3, 9), bits)
    selected_buckets = np.flatnonzero(
        np.random.default_rng(0).random(1 << bits) < share
    )
    actual_buckets, actual_offsets = character_ngrams(
        texts, range(3, 9), bits, BucketSet(selected_buckets, bits)
    )
    mask = np.isin(buckets, selected_buckets)
    assert actual_buckets.tolist() == buckets[mask].tolist()
    assert actual_offsets.tolist() == [mask[:offset].sum() for offset in offsets]


def test_detects_insult_at_end_of_long_text(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 40)} {rng.choice(INSULTS) * (n % 5 == 0)} {prose(rng, 9)}"
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    model = fit_toxicity(
        documents(spark, [*enumerate([*texts, None]), (None, "x")]),
        make_labels_df(spark, labels),
    )

    long_text = prose(rng, 200_000)
    toxic_texts = ["Such a SNARFHEAD!", "blözziks", f"{long_text} {INSULTS[0]}"]
    rows = with_edge_case_rows([prose(rng, 30), prose(rng, 3), long_text, *toxic_texts])
    docs = documents(spark, rows)
    scored = model.score(docs, keep=docs.columns).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.predicted == any(word in (row.text or "").lower() for word in INSULTS)
        for row in scored
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(0, "one"), (1, "two"), (2, None)])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert [(row.score, row.predicted) for row in model.score(docs).collect()] == [
        (pytest.approx(score), 0)
    ] * 3
    assert model.score(documents(spark, [])).count() == 0


def test_toxicity_f1_on_held_out_documents(spark):
    sf_dir = data_folder("sf0.1")
    scored = join_labels(queries.toxicity_scores(spark, sf_dir), sf_dir)
    assert 0.3 < scored.held_out.mean() < 0.37
    assert (
        brute_force.f1(*scored[scored.held_out][["toxic", "predicted"]].to_numpy().T)
        > 0.9
    )


def test_text_metrics_and_features_match_known_values():
    texts = pa.array(["a b c a b c A1! ##", *EDGE_CASE_TEXTS])
    metrics = {name: values[0] for name, values in measure(texts)._asdict().items()}
    assert metrics == pytest.approx(
        {
            "n_words": 8,
            "mean_word_bytes": 11 / 8,
            "capital_share": 1 / 11,
            "digit_share": 1 / 11,
            "symbol_share": 3 / 11,
            "plain_word_share": 6 / 8,
            "top_word_share": 2 / 8,
            "repeated_phrase_share": 1 / 8,
        }
    )
    _, values, offsets = word_features(texts, 16)
    assert [
        np.sum(part**2) for part in np.split(values, offsets[1:-1])
    ] == pytest.approx([1, 0, 0, 0, 1, 1, 1, 1, 1])


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.5])
    true_labels = (rng.random((40_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = SILENT
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02) and model.prior[
        GOOD
    ] == pytest.approx(0.7, abs=0.02)


def test_quality_model_separates_junk_from_prose_without_labels(spark):
    rng = random.Random(2)
    good_texts = [prose(rng, 60) + "." for _ in range(300)] + [prose(rng, 100_000)]
    junk_texts = [
        prose(rng, 40).replace(" ", rng.choice([" ### ", "$$$ "])).upper()
        for _ in range(60)
    ]
    rows = with_edge_case_rows([*good_texts, *junk_texts, *[junk_texts[0]] * 200])
    docs = documents(spark, rows)
    scored = (
        fit_quality(docs, max_examples=400).score(docs, keep=docs.columns).collect()
    )
    kept_texts = {row.text for row in scored if row.kept}
    assert (
        len(scored) == len(rows)
        and kept_texts >= set(good_texts)
        and not kept_texts & set(junk_texts)
    )
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}


def test_quality_model_handles_empty_training_set(spark):
    scored = fit_quality(documents(spark, [])).score(
        documents(spark, [(1, "any words")])
    )
    assert [tuple(row) for row in scored.collect()] == [(1, 0.5, True)]


def test_quality_predictions_agree_with_unseen_labels(spark, small):
    keep_rate = (
        join_labels(queries.quality_scores(spark, small), small)
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05
