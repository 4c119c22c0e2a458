"""Error analysis: model predictions segmented by field agreement between the two records of a pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, map_from_arrays, when

from twinshelf.datasets import SIDES, pair_text_fields, find_role_field
from twinshelf.functions.text import normalize
from twinshelf.functions.values import parse_number
from twinshelf.operators.metrics import DECISION_METRICS
from twinshelf.operators.thresholds import metric_value

_COMPARED_ROLES = ("brand", "category", "modelno")


def pair_segments(raw_pairs: DataFrame) -> Column:
    """Build a map column from each available field to the pair's segment for that field.

    Brand, category and model number are 'equal', 'different', or 'missing' if absent on either side. Price is
    'present' if both prices are numeric, and 'missing' otherwise.
    """
    segments = {}
    for role in _COMPARED_ROLES:
        if field := find_role_field(pair_text_fields(raw_pairs), role):
            a, b = (normalize(f"{side}_{field}") for side in SIDES)
            segments[role] = (
                when(a == b, "equal").when(a != b, "different").otherwise("missing")
            )
    has_both_prices = (
        parse_number("a_price").isNotNull() & parse_number("b_price").isNotNull()
    )
    segments["price"] = when(has_both_prices, "present").otherwise("missing")
    return map_from_arrays(lit(list(segments)), array(*segments.values()))


def errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per ``field_name`` and ``segment``.

    ``predictions`` must be labelled and have a ``segments`` column.
    """
    return (
        predictions.select("*", explode("segments").alias("field_name", "segment"))
        .groupBy("field_name", "segment")
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(label = 1) AS matches"),
            expr("avg(probability) AS mean_probability"),
            expr("max(threshold) AS threshold"),
            expr("count_if(predicted = 1 AND label = 1) AS tp"),
            expr("count_if(predicted = 1 AND label != 1) AS fp"),
            expr("count_if(predicted = 0 AND label = 1) AS fn"),
            expr("count_if(predicted = 0 AND label != 1) AS tn"),
        )
        .withColumns({name: metric_value(name) for name in DECISION_METRICS})
    )
