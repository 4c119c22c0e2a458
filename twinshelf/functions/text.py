"""Text cleaning, normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    trim,
    unhex,
    when,
)

from twinshelf.functions.values import as_column, null_if_missing

_SPACE = r"\p{IsWhite_Space}"
_PADDING = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _PADDING, "")


def tidy(text: Column | str) -> Column:
    """Convert missing-value markers to null, then strip whitespace. Among padded markers, only 'nan' becomes null."""
    return nullif(strip(null_if_missing(text)), lit("nan"))


def normalize(text: Column | str) -> Column:
    """Normalize text for comparison as lowercase a-z0-9 tokens separated by single spaces.

    Return null if the text is missing or has no tokens. Nothing is transliterated, so accented characters split words.
    """
    cleaned = regexp_replace(lower(null_if_missing(text)), "[^a-z0-9]+", " ")
    return nullif(trim(cleaned), lit(""))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(normalized: Column | str) -> Column:
    """Split normalized text into words, keeping duplicates. Return null for null input."""
    return split(normalized, " ")


def extract_word_tokens(normalized: Column | str) -> Column:
    """Extract tokens of two or more characters from normalized text. Return null for null input."""
    return regexp_extract_all(normalized, lit(r"\p{Alnum}\p{Alnum}+"), 0)


def with_bigrams(tokens_column: str) -> Column:
    """Append space-separated bigrams to an array of tokens."""
    next_tokens = F.slice(tokens_column, 2, array_size(tokens_column))
    bigrams = transform(
        next_tokens,
        lambda token, index: concat_ws(" ", get(tokens_column, index), token),
    )
    return concat(tokens_column, bigrams)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by Unicode whitespace."""
    return regexp_count(text, lit(f"[^{_SPACE}]++"))


def preview(text: Column | str, max_length: int, ellipsis: str = "") -> Column:
    """Truncate text to ``max_length`` code points for display, appending ``ellipsis`` if truncated."""
    truncated = concat(substring(text, 1, max_length), lit(ellipsis))
    return when(length(text) > max_length, truncated).otherwise(as_column(text))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest of the text for use as a fixed-size shuffle and join key."""
    return unhex(substring(sha2(text, 256), 1, 32))
