"""Parsing for deliveries: datasets that arrive as five CSV files.

The input is a DataFrame of records (``line_no``, ``file_name``, ``raw_text``). Empty records and repeated headers
are skipped; every other record is either accepted or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_csv,
    isnull,
    lit,
    map_from_arrays,
    raise_error,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from twinshelf.functions.values import null_if_missing, parse_integer, parse_number

# Map file names to their side or split, and pair file header prefixes to their side.
CATALOG_FILES = {"tableA.csv": "a", "tableB.csv": "b"}
PAIR_FILES = {"train.csv": "train", "valid.csv": "valid", "test.csv": "test"}
HEADER_SIDES = {"table1": "a", "table2": "b"}

# Patterns for the contents of a quoted field and for any complete field. Records are validated against these before
# parsing, because Spark's CSV parser silently repairs malformed quoting.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'

_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class Layout:
    """The expected headers of a delivery's catalog files and pair files."""

    catalog_header: Sequence[str]
    pair_header: Sequence[str]

    @classmethod
    def of(cls, text_fields: Sequence[str]) -> Layout:
        """Build the standard layout, in which pair files interleave the columns of the two sides."""
        columns = ("id", *text_fields, "price")
        return cls(
            columns,
            (
                "_id",
                "label",
                *[f"{table}.{name}" for name in columns for table in HEADER_SIDES],
            ),
        )


DEFAULT_LAYOUT = Layout.of(("title", "category", "brand", "modelno"))


@dataclass(frozen=True)
class ParseResult:
    """Parsed records. Rejected records have a non-null ``reason``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop(
            "file_name", "raw_text", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL").select(
            "line_no", "file_name", "reason", "raw_text"
        )


def is_well_formed(text: Column) -> Column:
    """Check that every field in a record is either fully quoted or free of commas, quotes and line breaks."""
    return text.rlike(rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def parse_catalogs(records_df: DataFrame, layout: Layout) -> ParseResult:
    """Parse both catalogs, tagged by ``side``. A non-numeric price becomes null without rejecting the record."""
    parsed_df = _parse(records_df, layout.catalog_header, CATALOG_FILES, "side")
    return ParseResult(parsed_df.withColumn("price", parse_number("price")))


def parse_pair_texts(records_df: DataFrame, layout: Layout) -> ParseResult:
    """Parse all pair files, tagged by ``split``, leaving every field as a string."""
    return ParseResult(_parse(records_df, layout.pair_header, PAIR_FILES, "split"))


def parse_pairs(
    records_df: DataFrame, layout: Layout, strict: bool = False
) -> ParseResult:
    """Parse all pair files with integer labels. An invalid label rejects the record, or fails the job if ``strict``."""
    label = parse_integer("label")
    error_message = expr(
        "'the label of line ' || line_no || ' in ' || file_name || ' is no integer'"
    )
    label_error = raise_error(error_message) if strict else lit("label is no integer")
    reason = coalesce("reason", when(label.isNull(), label_error))
    return ParseResult(
        parse_pair_texts(records_df, layout).rows.withColumns(
            {"label": label, "reason": reason}
        )
    )


def _parse(
    records_df: DataFrame,
    header: Sequence[str],
    source_by_file: Mapping[str, str],
    source_column: str,
) -> DataFrame:
    columns = [_column_name(header_field) for header_field in header]
    schema = StructType([StructField(name, StringType()) for name in columns])
    text = col("raw_text")
    is_valid = text.rlike(
        rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    rejection_reason = when(
        is_well_formed(text), f"not {len(columns)} fields"
    ).otherwise("broken quoting")
    return (
        records_df.filter(
            col("file_name").isin(*source_by_file) & ~text.isin("", ",".join(header))
        )
        # Wrap from_csv in explode so it runs once per record; a plain expression would be inlined into later filters.
        .withColumn(
            "fields",
            explode(
                array(from_csv(when(is_valid, text), schema.toDDL(), _CSV_OPTIONS))
            ),
        ).select(
            "line_no",
            _lookup(source_by_file, "file_name").alias(source_column),
            *[null_if_missing(f"fields.`{name}`").alias(name) for name in columns],
            "file_name",
            "raw_text",
            when(isnull("fields"), rejection_reason).alias("reason"),
        )
    )


def _column_name(header_field: str) -> str:
    table, separator, name = header_field.partition(".")
    if separator and table in HEADER_SIDES:
        return f"{HEADER_SIDES[table]}_{name}"
    return "pair_id" if header_field == "_id" else header_field


def _lookup(mapping: Mapping[str, str], column: str) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), column
    )
