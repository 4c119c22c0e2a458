"""Test that mixing is earliest-deadline-first and deviates from the target weights by less than one block."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest

from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_final_plan, collect_rows
from twinshelf.llm import queries
from twinshelf.llm.mixing import mix_sources, tempered_shares
from twinshelf.operators.frames import local_table


def make_source_docs(spark, sizes: dict, extra_rows: tuple = ()):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [*enumerate(sources), *extra_rows], "doc_id bigint, source string"
    )


def make_shares_df(spark, shares):
    return local_table(spark, shares, "source string, share int")


def earliest_deadline_first(shares: dict, block_counts: dict) -> list:
    weights = {name: Fraction(n, sum(shares.values())) for name, n in shares.items()}
    emitted = Counter()
    schedule = []
    while True:
        released = [
            name
            for name in sorted(weights)
            if emitted[name] // weights[name] <= len(schedule)
        ]
        next_source = min(
            released, key=lambda name: math.ceil((emitted[name] + 1) / weights[name])
        )
        if emitted[next_source] == block_counts[next_source]:
            return schedule
        emitted[next_source] += 1
        schedule.append(next_source)


def assert_proportional_mix(mixed: pd.DataFrame) -> None:
    blocks = mixed[mixed.selected].drop_duplicates("slot").sort_values("slot")
    assert blocks.slot.tolist() == list(range(len(blocks)))
    assert ((blocks.release <= blocks.slot) & (blocks.slot < blocks.deadline)).all()
    assert not mixed[mixed.selected].duplicated(["slot", "place"]).any()
    for name, weight in blocks.groupby("source").weight.first().items():
        assert (
            (blocks.source == name).cumsum() - weight * (blocks.slot + 1)
        ).abs().max() < 1


@pytest.mark.parametrize("block_docs", [1, 4])
def test_high_weight_source_respects_release_times(spark, like_a_cluster, block_docs):
    rng = random.Random(block_docs)
    shares = {"heavy": 41, **{f"light{i}": rng.randint(1, 5) for i in range(9)}}
    sizes = {name: 14 * share + rng.randrange(30) for name, share in shares.items()}
    mixed = pd.DataFrame(
        collect_rows(
            mix_sources(
                make_source_docs(spark, sizes),
                make_shares_df(spark, shares.items()),
                block_docs,
            )
        )
    )

    assert sorted(mixed.doc_id) == list(range(sum(sizes.values())))
    expected = earliest_deadline_first(
        shares, {name: math.ceil(size / block_docs) for name, size in sizes.items()}
    )
    assert (
        mixed[mixed.selected]
        .drop_duplicates("slot")
        .sort_values("slot")
        .source.tolist()
        == expected
    )
    assert_proportional_mix(mixed)


def test_handles_edge_case_rows_and_shares(spark):
    docs = make_source_docs(
        spark,
        {"a": 6, None: 2, "unlisted": 1, "off": 2, "void": 1},
        [(None, "a"), (0, "a"), (0, "off")],
    )
    shares = make_shares_df(
        spark, [("a", 1), ("a", 1), (None, 1), ("off", 0), ("void", None)]
    )
    mixed = mix_sources(docs, shares, block_docs=1)
    assert Counter(
        (row.source, row.selected, row.slot is None) for row in mixed.collect()
    ) == {
        ("a", True, False): 6,
        (None, True, False): 2,
        ("unlisted", True, False): 1,
        ("off", False, True): 2,
        ("void", False, True): 1,
    }
    assert_same_rows(
        collect_rows(mix_sources(docs.repartition(5), shares, block_docs=1)),
        collect_rows(mixed),
    )


def test_empty_source_ends_mixture_at_its_first_slot(spark):
    mixed = mix_sources(
        make_source_docs(spark, {"a": 9}),
        make_shares_df(spark, [("a", 3), ("gone", 1)]),
        block_docs=1,
    )
    assert mixed.where("selected").count() == 3


def test_tempering_downsamples_dominant_source_and_keeps_long_tail(spark):
    tail_sizes = {f"tail{i}": 1 for i in range(100)}
    docs = make_source_docs(spark, {"hot": 1_600, "mid": 100, **tail_sizes})
    assert dict(tempered_shares(docs, block_docs=1).collect()) == {
        "hot": 480,
        "mid": 100,
        **tail_sizes,
    }


def test_many_small_sources_are_fully_retained_alongside_dominant_source(spark):
    docs = make_source_docs(
        spark, {"hot": 10_000, **{f"tail{i}": 9 for i in range(2_000)}}
    )
    mixed = pd.DataFrame(collect_rows(mix_sources(docs, tempered_shares(docs))))
    hot = mixed[mixed.source == "hot"]
    tail = mixed[mixed.source != "hot"]
    hot_blocks = math.ceil(28_000 * 100 / (100 + 2_000 * 3) / 8)
    assert (
        len(tail) == 18_000
        and tail.selected.all()
        and set(tail.weight) == {2 / (4_000 + hot_blocks)}
    )
    # The hot source gets one extra block: it is scheduled first in the next period, before any exhausted source.
    assert hot.selected.sum() == 8 * (hot_blocks + 1)
    assert_proportional_mix(mixed)


def test_period_split_across_tasks_matches_earliest_deadline_first(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("twinshelf.llm.mixing._LOCAL_BITS", 4)
    rng = random.Random(3)
    shares = {
        "heavy": 151,
        "mid": 64,
        **{f"light{i}": rng.randint(1, 9) for i in range(40)},
    }
    sizes = {name: 2 * share + 1 for name, share in shares.items()}
    mixed = pd.DataFrame(
        collect_rows(
            mix_sources(
                make_source_docs(spark, sizes),
                make_shares_df(spark, shares.items()),
                block_docs=1,
            )
        )
    )
    assert mixed[mixed.selected].sort_values(
        "slot"
    ).source.tolist() == earliest_deadline_first(shares, sizes)
    assert_proportional_mix(mixed)


def test_handles_empty_input_and_long_period(spark):
    empty_docs = make_source_docs(spark, {})
    assert mix_sources(empty_docs, tempered_shares(empty_docs)).count() == 0
    shares = {"a": 20_001, "b": 997, "c": 1}
    mixed = pd.DataFrame(
        collect_rows(
            mix_sources(
                make_source_docs(spark, shares),
                make_shares_df(spark, shares.items()),
                block_docs=1,
            )
        )
    )
    assert mixed.selected.all() and mixed.sort_values(
        "slot"
    ).source.tolist() == earliest_deadline_first(shares, shares)


def test_source_mixture_query_uses_no_python_udfs(spark, tiny, tiny_texts):
    mixed = queries.source_mixture(spark, tiny)
    assert not any(
        keyword in get_final_plan(mixed)
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    mixed_pdf = pd.DataFrame(collect_rows(mixed))
    assert (
        sorted(mixed_pdf.doc_id) == list(tiny_texts) and mixed_pdf.selected.mean() > 0.5
    )
    assert_proportional_mix(mixed_pdf)
