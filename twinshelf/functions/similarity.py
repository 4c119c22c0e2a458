"""Row-wise similarity measures for the two sides of a pair."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    expr,
    greatest,
    least,
    length,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from twinshelf.functions.text import or_empty, words
from twinshelf.functions.values import as_column, finite_or_null, ratio_or_zero

# Added to the denominator of a price ratio so that a zero price gives a large ratio instead of an error.
PRICE_EPSILON = 1e-8

_SMALL_MAP_THRESHOLD = 100


def exact_match(a: Column | str, b: Column | str) -> Column:
    """Return 1 if both values are non-null and equal, else 0. Two nulls are not evidence of a match."""
    return when(as_column(a) == as_column(b), 1).otherwise(0)


def length_difference(a: Column | str, b: Column | str) -> Column:
    return F.abs(length(or_empty(a)) - length(or_empty(b)))


def word_overlap(a: Column | str, b: Column | str) -> Column:
    """Return the Jaccard similarity of the word sets of two normalized texts, or 0 if either has no words."""
    a_words, b_words = words(a), words(b)
    intersection = array_intersect(a_words, b_words)
    union = array_union(a_words, b_words)
    return ratio_or_zero(array_size(intersection), array_size(union))


def price_difference(a: Column, b: Column) -> Column:
    return finite_or_null(F.abs(a - b))


def price_ratio(a: Column, b: Column) -> Column:
    return finite_or_null(try_divide(a, b + PRICE_EPSILON))


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    return array_sum(zip_with(a, b, lambda x, y: x * y))


def l2_normalize(vector: Column) -> Column:
    """Scale an array of doubles to unit L2 norm, leaving a zero vector unchanged."""
    # Referencing the norm expression inside the lambda would recompute it for every element.
    norms = array_repeat(sqrt(dot(vector, vector)), array_size(vector))
    return zip_with(
        vector, norms, lambda value, norm: when(norm > 0, value / norm).otherwise(value)
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    return expr(
        " + ".join(
            f"`{name}` * double('{float(weight)!r}')"
            for name, weight in weights.items()
        )
    )


def sparse_dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two key-to-weight maps, or 0 if either is null.

    Each key lookup scans the map. Lookups are fastest for small maps; large maps are zipped in linear time.
    """
    a, b = as_column(a), as_column(b)
    lookup_products = transform(
        array_intersect(map_keys(a), map_keys(b)), lambda key: a[key] * b[key]
    )
    zip_products = array_compact(map_values(map_zip_with(a, b, lambda _, x, y: x * y)))
    products = when(
        least(size(a), size(b)) <= _SMALL_MAP_THRESHOLD, lookup_products
    ).otherwise(zip_products)
    return coalesce(array_sum(products), lit(0.0))


def clamp_cosine(cosine: Column) -> Column:
    """Clamp a dot product of unit vectors to [-1, 1] to guard against floating-point error."""
    return greatest(least(cosine, lit(1.0)), lit(-1.0))
