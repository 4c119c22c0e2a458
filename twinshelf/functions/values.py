"""Missing-value handling and numeric helpers. Downstream of these functions, missing values are always null."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

# Missing-value markers used by spreadsheets and CSV exports. Matching is case-sensitive, with no trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number. Spark's cast alone would also accept '12d', 'NaN' and 'inf'.
NUMBER_PATTERN = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]{1,9}\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


@cache
def _markers() -> Column:
    return lit(list(MISSING_MARKERS))


def null_if_missing(text: Column | str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    text = as_column(text)
    return when(array_contains(_markers(), text), None).otherwise(text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal number as a finite double. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse an optional sign and one to nine digits as an int. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return try_divide(as_column(part) * 100.0, total)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even in double arithmetic, which is several times cheaper than ``bround``'s decimal conversion."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale
