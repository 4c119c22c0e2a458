"""Exact-key blocking, and recall evaluation for any candidate generation strategy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
)

from twinshelf.datasets import SIDES, Dataset, find_role_field
from twinshelf.functions.similarity import exact_match
from twinshelf.functions.text import normalize
from twinshelf.linking.records import PAIR_IDS, one_side
from twinshelf.operators.cleaning import drop_orphans, deduplicate_by_id
from twinshelf.operators.frames import (
    fill_missing_keys,
    alias_columns,
    union_with_source,
)
from twinshelf.operators.joins import ROWS_PER_TILE, tiled_join
from twinshelf.sources.workspace import materialize


def model_number_candidates(
    a: DataFrame, b: DataFrame, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return pairs with the same normalized model number. Values without a digit are ignored as placeholders."""

    def select_blocking_keys(catalog: DataFrame) -> DataFrame:
        brand = find_role_field(catalog.columns, "brand")
        columns = alias_columns(
            modelno_norm=normalize("modelno"),
            brand=normalize(brand) if brand else expr("string(NULL)"),
        )
        return deduplicate_by_id(catalog).select("id", *columns)

    records = union_with_source(
        dict(zip(SIDES, map(select_blocking_keys, (a, b)))), "side"
    )
    valid_records = materialize(records).filter("modelno_norm RLIKE '[0-9]'")
    left, right = (
        one_side(valid_records, side, "id", "brand", shared=("modelno_norm",))
        for side in SIDES
    )
    joined = tiled_join(left, right, "modelno_norm", PAIR_IDS, rows_per_tile)
    return joined.select(
        *PAIR_IDS,
        "modelno_norm",
        exact_match("a_brand", "b_brand").alias("brand_match"),
    )


def blocking_recall(strategies: Mapping[str, DataFrame], dataset: Dataset) -> DataFrame:
    """Report recall of known matches and candidate volume for each strategy and for their union ('either')."""
    known_pairs = materialize(
        drop_orphans(dataset).filter("label = 1").select(*PAIR_IDS).distinct()
    )
    candidates = union_with_source(
        {name: df.select(*PAIR_IDS) for name, df in strategies.items()}, "strategy"
    )
    counts = (
        candidates.unionByName(known_pairs, allowMissingColumns=True)
        .groupBy(*PAIR_IDS)
        .agg(
            collect_set("strategy").alias("strategies"),
            expr("any(strategy IS NULL) AS is_known"),
        )
        .filter("size(strategies) > 0")
        .selectExpr(
            "explode(array_append(strategies, 'either')) AS strategy", "is_known"
        )
        .groupBy("strategy")
        .agg(*alias_columns(candidates=count("*"), found_matches=count_if("is_known")))
    )
    n_a_ids, n_b_ids = (
        catalog.agg(count_distinct("id").cast("double")).scalar()
        for catalog in (dataset.a, dataset.b)
    )
    n_known_matches = known_pairs.agg(count("*")).scalar()
    return fill_missing_keys(
        counts, ["strategy"], [*strategies, "either"], ["candidates", "found_matches"]
    ).select(
        "strategy",
        "candidates",
        n_known_matches.alias("known_matches"),
        "found_matches",
        try_divide("found_matches", n_known_matches).alias("recall"),
        try_divide("candidates", n_a_ids * n_b_ids).alias("candidate_share"),
    )
