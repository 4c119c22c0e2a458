"""Deduplication, normalization and cleaning of catalogs and pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from twinshelf.datasets import SIDES, Catalog, Dataset, list_catalogs, pair_text_fields
from twinshelf.functions.text import normalize, tidy
from twinshelf.functions.values import null_if_missing, parse_number
from twinshelf.operators import fields
from twinshelf.operators.frames import fill_missing_keys, union_with_source, union_all
from twinshelf.operators.joins import distinct_keys, is_below_broadcast_threshold
from twinshelf.operators.ordering import first_per_key
from twinshelf.operators.quantiles import percentiles, rank_values
from twinshelf.operators.scaling import standardize_by_key
from twinshelf.sources.workspace import materialize

PRICE_CUTOFF_PERCENTILE = 99


def deduplicate_by_id(catalog: DataFrame) -> DataFrame:
    """Keep the first row per id in file order, even if a later row is more complete.

    A catalog without ``line_no`` is assumed to be deduplicated already, and is not shuffled again.
    """
    return (
        first_per_key(catalog, ["id"], "line_no")
        if "line_no" in catalog.columns
        else catalog
    )


def normalize_catalogs(catalogs: Sequence[Catalog]) -> list[Catalog]:
    """Deduplicate by id, strip the text fields, and add a ``<field>_norm`` column for each."""
    stripped = {
        name: tidy(name)
        for name in {name for catalog in catalogs for name in catalog.text_fields}
    }
    # Normalize the raw text, because stripping can turn ordinary text into a missing-value marker.
    normalized = {
        name: when(isnotnull(value), normalize(name))
        for name, value in stripped.items()
    }

    def normalize_records(catalog: Catalog) -> DataFrame:
        names = catalog.text_fields
        columns = {name: stripped[name] for name in names} | {
            f"{name}_norm": normalized[name] for name in names
        }
        return deduplicate_by_id(catalog.rows).withColumns(columns)

    return [replace(catalog, rows=normalize_records(catalog)) for catalog in catalogs]


def materialize_catalogs(catalogs: Sequence[Catalog]) -> list[Catalog]:
    """Materialize all catalogs in a single job for reuse by downstream steps."""
    materialized = materialize(
        union_with_source(
            {catalog.table_name: catalog.rows for catalog in catalogs}, "table_name"
        )
    )
    catalog_dfs = [
        materialized.filter(col("table_name") == catalog.table_name).select(
            *catalog.rows.columns
        )
        for catalog in catalogs
    ]
    return [replace(catalog, rows=df) for catalog, df in zip(catalogs, catalog_dfs)]


def clean_catalogs(catalogs: Sequence[Catalog]) -> list[Catalog]:
    """Deduplicate and normalize the records, and set outlier prices to null."""
    return nullify_extreme_prices(normalize_catalogs(catalogs))


def nullify_extreme_prices(catalogs: Sequence[Catalog]) -> list[Catalog]:
    """Parse the prices of normalized catalogs, and null those above their catalog's 99th percentile.

    These outliers are mostly misplaced decimal points, so they are nulled rather than clipped.
    """
    ranked = rank_values(fields.prices(catalogs), ["table_name"], "price")
    cutoffs = dict(
        percentiles(ranked, ["table_name"], {"cut": PRICE_CUTOFF_PERCENTILE}).take(
            len(catalogs)
        )
    )
    price = parse_number("price")

    def apply_price_cutoff(catalog: Catalog) -> DataFrame:
        return catalog.rows.withColumn(
            "price", when(price <= lit(cutoffs.get(catalog.table_name)), price)
        )

    return [replace(catalog, rows=apply_price_cutoff(catalog)) for catalog in catalogs]


def price_zscores(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return each cleaned price with its z-score ``z``, computed across both catalogs of its dataset."""
    prices = materialize(
        fields.prices(clean_catalogs(catalogs)).drop("line_no")
    ).filter("price IS NOT NULL")
    return standardize_by_key(prices, ["dataset"], "price", "z")


def normalized_values(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return every text value of every catalog row, normalized for comparison."""
    values = fields.values(catalogs, fields.text)
    return values.select(
        "table_name", "line_no", "field_name", normalize("value").alias("text_norm")
    )


def drop_orphans(dataset: Dataset) -> DataFrame:
    """Keep the pairs whose ids both exist in the catalogs. Duplicate catalog ids don't cause join fan-out.

    Joining against large catalogs would shuffle the pairs' text twice. In that case, orphans are identified from the
    id columns alone and removed with an anti join, which shuffles the text once, or not at all if orphans are few.
    """
    pairs = dataset.pairs
    id_columns = ["a_id", "b_id"]
    a_ids = distinct_keys(dataset.a, "id", "_a")
    b_ids = distinct_keys(dataset.b, "id", "_b")
    if is_below_broadcast_threshold(a_ids) and is_below_broadcast_threshold(b_ids):
        return pairs.join(a_ids, expr("a_id = _a"), "left_semi").join(
            b_ids, expr("b_id = _b"), "left_semi"
        )
    unmatched = flag_known_ids(pairs.select(*id_columns), dataset.a, dataset.b).filter(
        "NOT (a_known AND b_known)"
    )
    orphans = materialize(unmatched.select(*id_columns).distinct()).toDF("_a", "_b")
    return pairs.join(orphans, expr("a_id <=> _a AND b_id <=> _b"), "left_anti")


def flag_known_ids(
    pairs: DataFrame, catalog_a: DataFrame, catalog_b: DataFrame
) -> DataFrame:
    """Add ``a_known`` and ``b_known`` flags indicating whether each id exists in its side's catalog."""
    for side, catalog in zip(SIDES, (catalog_a, catalog_b)):
        joined = pairs.join(
            distinct_keys(catalog, "id", "_known"),
            col(f"{side}_id") == col("_known"),
            "left",
        )
        pairs = joined.withColumn(f"{side}_known", isnotnull("_known")).drop("_known")
    return pairs


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and add ``<side>_<field>_norm`` for each text column."""
    text_columns = [
        f"{side}_{name}" for name in pair_text_fields(pairs) for side in SIDES
    ]
    price_columns = [
        name
        for name, dtype in pairs.dtypes
        if name in ("a_price", "b_price") and dtype == "string"
    ]
    normalized = {f"{name}_norm": normalize(name) for name in text_columns}
    return pairs.withColumns(
        {
            **{name: null_if_missing(name) for name in (*text_columns, *price_columns)},
            **normalized,
        }
    )


def clean_pairs(dataset: Dataset) -> DataFrame:
    """Drop orphan pairs and normalize the rest. Duplicate pairs and outlier prices are retained."""
    return normalize_pairs(drop_orphans(dataset))


def cleaning_report(datasets: Sequence[Dataset]) -> DataFrame:
    """Return row counts before and after cleaning, for each catalog and each split of each pair table."""
    catalogs = list_catalogs(datasets)
    catalog_counts = (
        union_all(catalog.labelled() for catalog in catalogs)
        .groupBy("table_name", "id")
        .count()
        .groupBy("table_name")
        .agg(expr("sum(count) AS rows_before"), expr("count(*) AS rows_after"))
    )
    catalog_counts = fill_missing_keys(
        catalog_counts,
        ["table_name"],
        fields.table_names(catalogs),
        ["rows_before", "rows_after"],
    )
    pair_counts = (
        union_with_source(
            {
                f"{dataset.name}_pairs": flag_known_ids(
                    dataset.pairs, dataset.a, dataset.b
                )
                for dataset in datasets
            },
            "table_name",
        )
        .groupBy("table_name", "split")
        .agg(
            expr("count(*) AS rows_before"),
            expr("count_if(a_known AND b_known) AS rows_after"),
        )
    )
    report = pair_counts.unionByName(catalog_counts.withColumn("split", lit("all")))
    return report.selectExpr("*", "rows_before - rows_after AS rows_removed")
