"""Running totals, quantiles and top rows, both within one partition and across many."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from twinshelf.operators.distributions import box_plot_summary, describe, histogram
from twinshelf.operators.frames import local_table
from twinshelf.operators.ordering import first_per_key, add_running_totals, top_per_key
from twinshelf.operators.quantiles import quantile_grid, rank_values


@pytest.fixture(params=["one partition", "many partitions"])
def layout(request):
    if request.param == "many partitions":
        request.getfixturevalue("like_a_cluster")


def make_grouped_df(spark, groups: dict):
    return local_table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v double",
    )


def assert_exact_quantiles(spark, groups: dict, steps: int):
    actual = quantile_grid(
        rank_values(make_grouped_df(spark, groups), ["k"], "v"), ["k"], steps
    ).collect()
    non_null_groups = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        (key, step): np.quantile(values, step / steps)
        for key, values in non_null_groups.items()
        for step in range(steps + 1)
        if values
    }
    assert {(row.k, row.step): row.quantile for row in actual} == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("steps", [4, 499])
def test_quantiles_are_exact_on_skewed_data(spark, layout, steps):
    rng = random.Random(1)
    skewed = [0.5] * 1_000 + [rng.gauss(0, 3) for _ in range(2_000)]
    assert_exact_quantiles(
        spark,
        {1: skewed, 2: [7.0], 3: [None], 4: [1.0, None, 2.0], 5: [0.0, -0.0, 0.0]},
        steps,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-5, 5).map(float), max_size=30), max_size=12
    ),
    st.integers(1, 120),
)
def test_quantiles_match_numpy(spark, groups, steps):
    assert_exact_quantiles(spark, dict(enumerate(groups)), steps)


def test_running_totals_carry_across_range_partitions(spark, layout):
    sizes = {1: 3_000, 2: 1, 3: 40}
    df = make_grouped_df(
        spark, {key: map(float, range(size)) for key, size in sizes.items()}
    ).distinct()
    actual = (
        add_running_totals(df, ["k"], [desc("v")], ["v"])
        .orderBy("k", desc("v"))
        .collect()
    )
    assert [row.running_v for row in actual] == [
        t for size in sizes.values() for t in accumulate(reversed(range(size)))
    ]
    assert {(row.k, row.total_v) for row in actual} == {
        (key, sum(range(size))) for key, size in sizes.items()
    }


def test_first_per_key_preserves_nulls(spark):
    rows = [(1, 9, "later"), (1, 2, None), (None, 5, "a"), (None, 4, "b")]
    df = local_table(spark, rows, "id int, line int, x string")
    assert set(map(tuple, first_per_key(df, ["id"], "line").collect())) == {
        (1, 2, None),
        (None, 4, "b"),
    }


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_per_key_is_exact_below_and_above_window_group_limit(spark, k):
    top_df = top_per_key(
        make_grouped_df(spark, {1: map(float, range(20_000)), 2: [5.0]}),
        ["k"],
        ["v"],
        k,
        "place",
    )
    assert sorted(map(tuple, top_df.collect())) == [
        *[(1, float(v), v + 1) for v in range(k)],
        (2, 5.0, 1),
    ]


def test_skewness_and_kurtosis_have_no_bias_correction(spark):
    stats = describe(
        make_grouped_df(spark, {1: [1.0, 2.0, 2.0, 9.0, None]}), ["k"], "v"
    ).first()
    assert (stats.n_values, stats.n_missing, stats.q1) == (4, 1, 1.75)
    assert (stats.skewness, stats.excess_kurtosis, stats.std) == pytest.approx(
        (1.0970254, -0.7055324, 3.6968455)
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, layout):
    summary_df = box_plot_summary(
        make_grouped_df(
            spark, {1: [0.0, 2.0, 3.0, 4.0, 7.0], 2: [0.0, 2.0, 3.0, 4.0, 7.1]}
        ),
        ["k"],
        "v",
    )
    assert {
        (row.k, row.whisker_high, row.outliers) for row in summary_df.collect()
    } == {(1, 7.0, 0), (2, 4.0, 1)}


def test_histogram_assigns_edge_value_to_upper_bin(spark):
    bins_df = histogram(
        make_grouped_df(spark, {1: [0.0, 0.1, 0.4], 2: [5.0, 5.0]}), ["k"], "v", 4, "n"
    ).orderBy("k", "bin_no")
    assert [row.n for row in bins_df.collect()] == [1, 1, 0, 1, 0, 0, 2, 0]
