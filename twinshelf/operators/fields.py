"""Unpivot catalogs with different schemas to long format, so that one aggregation can profile all their fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from twinshelf.datasets import Catalog
from twinshelf.functions.values import null_if_missing, parse_number
from twinshelf.operators.frames import local_table, union_all

FieldSelector = Callable[[Catalog], Sequence[str]]

_LINEAGE_COLUMNS = ["dataset", "side", "table_name", "line_no"]
_LONG_SCHEMA = "dataset string, side string, table_name string, line_no bigint, field_name string, value string"


def text(catalog: Catalog) -> list[str]:
    return catalog.text_fields


def categorical(catalog: Catalog) -> list[str]:
    return catalog.categorical_fields


def every(catalog: Catalog) -> list[str]:
    return [name for name in catalog.rows.columns if name != "line_no"]


def values(catalogs: Sequence[Catalog], selector: FieldSelector) -> DataFrame:
    """Unpivot to one row per catalog row and selected field, with its ``field_name`` and raw string ``value``."""
    dfs = [
        catalog.labelled()
        .selectExpr(
            *_LINEAGE_COLUMNS,
            *[f"string(`{name}`) AS `{name}`" for name in selector(catalog)],
        )
        .unpivot(_LINEAGE_COLUMNS, None, "field_name", "value")
        for catalog in catalogs
        if selector(catalog)
    ]
    return (
        union_all(dfs)
        if dfs
        else local_table(catalogs[0].rows.sparkSession, [], _LONG_SCHEMA)
    )


def non_missing_values(
    catalogs: Sequence[Catalog], selector: FieldSelector
) -> DataFrame:
    return values(catalogs, selector).filter(null_if_missing("value").isNotNull())


def canonical_values(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return :func:`values` for all fields, plus ``usable``: the value with prices normalized, or null if missing."""
    canonical_price = (parse_number("value") + 0.0).cast("string")
    canonical_value = when(col("field_name") == "price", canonical_price).otherwise(
        null_if_missing("value")
    )
    return values(catalogs, every).withColumn("usable", canonical_value)


def table_field_keys(
    catalogs: Sequence[Catalog], selector: FieldSelector
) -> list[tuple[str, str]]:
    return [
        (catalog.table_name, name) for catalog in catalogs for name in selector(catalog)
    ]


def dataset_field_keys(
    catalogs: Sequence[Catalog], selector: FieldSelector
) -> list[tuple[str, str]]:
    return sorted(
        {(catalog.dataset, name) for catalog in catalogs for name in selector(catalog)}
    )


def table_names(catalogs: Sequence[Catalog]) -> list[str]:
    return [catalog.table_name for catalog in catalogs]


def prices(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return each catalog row's ``id`` and parsed ``price``. Non-numeric prices become null."""
    price = parse_number("price").alias("price")
    return union_all(
        catalog.labelled().select(*_LINEAGE_COLUMNS, "id", price)
        for catalog in catalogs
    )


def title_lengths(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return each catalog row's title ``length`` in code points, or null if the title is missing."""
    return union_all(
        catalog.labelled().select(
            "table_name", length(null_if_missing(catalog.title_field)).alias("length")
        )
        for catalog in catalogs
    )
