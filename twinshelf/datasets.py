"""The data model: a dataset consists of two sellers' catalogs and a table of labelled candidate pairs.

A catalog has ``line_no`` (the record's position in its source file), ``id``, ``price`` and any number of text fields.
A pair has ``pair_id``, ``split``, ``label``, ``a_id``, ``b_id`` and a denormalized copy of both records' fields,
named ``a_<field>`` and ``b_<field>``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

SIDES = ("a", "b")
TRAIN, VALID, TEST = "train", "valid", "test"

# Candidate fields for each comparison role; the first one present in a table is used.
ROLE_FIELDS = {
    "title": ("title", "name"),
    "brand": ("manufacturer", "brand"),
    "category": ("category",),
    "modelno": ("modelno",),
}
CATEGORICAL_FIELDS = ("manufacturer", "brand", "category", "modelno")

_NON_TEXT_COLUMNS = ("dataset", "side", "table_name", "line_no", "id", "price")
_DERIVED_SUFFIXES = ("_norm", "_enc")


@dataclass(frozen=True)
class Catalog:
    dataset: str
    side: str
    rows: DataFrame

    @property
    def table_name(self) -> str:
        return f"{self.dataset}_{self.side}"

    @property
    def text_fields(self) -> list[str]:
        return text_fields(self.rows.columns)

    @property
    def categorical_fields(self) -> list[str]:
        return [field for field in self.text_fields if field in CATEGORICAL_FIELDS]

    @property
    def title_field(self) -> str:
        return title_field(self.text_fields)

    def labelled(self) -> DataFrame:
        """Add ``dataset``, ``side`` and ``table_name`` columns so the rows can be unioned with other catalogs."""
        source_metadata = {
            "dataset": self.dataset,
            "side": self.side,
            "table_name": self.table_name,
        }
        return self.rows.withColumns(
            {name: lit(value) for name, value in source_metadata.items()}
        )


@dataclass(frozen=True)
class Dataset:
    name: str
    a: DataFrame
    b: DataFrame
    pairs: DataFrame

    @property
    def catalogs(self) -> list[Catalog]:
        return [Catalog(self.name, "a", self.a), Catalog(self.name, "b", self.b)]


def list_catalogs(datasets: Iterable[Dataset]) -> list[Catalog]:
    return [catalog for dataset in datasets for catalog in dataset.catalogs]


def get_pairs_by_dataset(datasets: Iterable[Dataset]) -> dict[str, DataFrame]:
    return {dataset.name: dataset.pairs for dataset in datasets}


def text_fields(columns: Iterable[str]) -> list[str]:
    """Return a catalog's source text fields, excluding metadata and derived columns."""
    return [
        name
        for name in columns
        if name not in _NON_TEXT_COLUMNS and not name.endswith(_DERIVED_SUFFIXES)
    ]


def pair_text_fields(pairs: DataFrame) -> list[str]:
    """Return the text fields present on both sides of a pair table."""
    columns = pairs.columns
    return text_fields(
        name[2:]
        for name in columns
        if name.startswith("a_") and f"b_{name[2:]}" in columns
    )


def find_role_field(fields: Sequence[str], role: str) -> str | None:
    return next((field for field in ROLE_FIELDS[role] if field in fields), None)


def title_field(fields: Sequence[str]) -> str:
    field = find_role_field(fields, "title")
    if field is None:
        raise ValueError(
            f"expected one of {ROLE_FIELDS['title']} among the text fields {list(fields)}"
        )
    return field


def title_columns(pairs: DataFrame, suffix: str = "") -> tuple[str, str]:
    """Return the names of a pair table's two title columns, such as ``a_name`` and ``b_name``."""
    field = title_field(pair_text_fields(pairs))
    return f"a_{field}{suffix}", f"b_{field}{suffix}"


def filter_by_split(pairs: DataFrame, *splits: str) -> DataFrame:
    return pairs.filter(col("split").isin(*splits))
