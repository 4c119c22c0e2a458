"""Tests that approximate profiling queries stay within their error bounds."""

from __future__ import annotations

import math

import pytest

from tests.support import data_folder, collect_rows, query_duckdb
from twinshelf.queries import exploration, exploration_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward) -> str:
    return data_folder("sf0.1") if request.param == "large" else awkward


def test_price_quantiles_are_within_rank_error_bound(spark, folder):
    prices = {
        row["table_name"]: row["prices"]
        for row in query_duckdb(folder, exploration_sql.SORTED_PRICES)
    }
    estimates = exploration.approximate_price_quantiles(spark, folder).collect()
    assert len(estimates) == 4 * len(prices)
    for row in estimates:
        sorted_prices = prices[row.table_name]
        quantile = row.pct / 100
        min_rank = max(math.floor((quantile - 0.001) * len(sorted_prices)), 1)
        max_rank = min(
            math.ceil((quantile + 0.001) * len(sorted_prices) + 1), len(sorted_prices)
        )
        assert (
            row.n_prices == len(sorted_prices)
            and sorted_prices[min_rank - 1]
            <= row.estimate
            <= sorted_prices[max_rank - 1]
        )


def test_cardinalities_are_within_five_percent(spark, folder):
    rows = collect_rows(exploration.approximate_cardinalities(spark, folder))
    estimates = {(row["dataset"], row["field_name"]): row for row in rows}
    for exact in query_duckdb(folder, exploration_sql.EXACT_CARDINALITIES):
        estimate = estimates.pop((exact["dataset"], exact["field_name"]))
        assert estimate["n_values"] == exact["n_values"]
        for name in ("distinct_a", "distinct_b", "distinct_either"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)
        intersection_size = (
            exact["distinct_a"] + exact["distinct_b"] - exact["distinct_either"]
        )
        assert estimate["shared_values"] == pytest.approx(
            intersection_size, abs=max(0.1 * exact["distinct_either"], 4)
        )
    assert not estimates
