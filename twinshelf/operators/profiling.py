"""Data profiling for raw catalogs and pairs. Inputs are not cleaned, so duplicates and orphan pairs are included."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from twinshelf.datasets import (
    SIDES,
    TRAIN,
    Catalog,
    filter_by_split,
    pair_text_fields,
    find_role_field,
    title_columns,
)
from twinshelf.functions.text import preview, text_digest, word_count
from twinshelf.functions.values import null_if_missing, percentage
from twinshelf.operators import distributions, fields
from twinshelf.operators.frames import (
    fill_missing_keys,
    local_table,
    alias_columns,
    union_with_source,
)
from twinshelf.operators.joins import broadcast_if_small
from twinshelf.operators.ordering import top_per_key
from twinshelf.operators.quantiles import approximate_percentiles

_TABLE_KEYS = ["table_name"]
_FIELD_KEYS = ["table_name", "field_name"]
_FIELD_KINDS = {"id": "id", "price": "number"}
# 2^14 HyperLogLog registers give a standard error under 1%.
_SKETCH_BITS = 14


def label_distribution(pairs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and percentage of pairs per label within each dataset."""
    counts = (
        union_with_source(pairs)
        .groupBy("dataset", "label")
        .agg(F.count("*").alias("pairs"))
    )
    return counts.withColumn(
        "share_pct",
        percentage("pairs", F.sum("pairs").over(Window.partitionBy("dataset"))),
    )


def match_ratios(pairs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the pair count, match count and match ratio per split, with dataset totals under split 'all'."""
    split_counts = (
        union_with_source(pairs)
        .groupBy("dataset", "split")
        .agg(*alias_columns(pairs=F.count("*"), matches=_count_matches()))
    )
    totals = split_counts.groupBy("dataset").agg(
        *alias_columns(pairs=F.sum("pairs"), matches=F.sum("matches"))
    )
    overall = fill_missing_keys(
        totals, ["dataset"], pairs, ["pairs", "matches"]
    ).withColumn("split", lit("all"))
    return split_counts.unionByName(overall).withColumn(
        "match_ratio", try_divide("matches", "pairs")
    )


def example_pairs(
    pairs: Mapping[str, DataFrame], count: int = 3, length: int = 120
) -> DataFrame:
    """Return title previews for the first ``count`` training pairs per dataset and label."""
    train_pairs = {
        name: filter_by_split(df, TRAIN).select(
            "label", "pair_id", *_title_previews(df, length)
        )
        for name, df in pairs.items()
    }
    examples = top_per_key(
        union_with_source(train_pairs),
        ["dataset", "label"],
        ["pair_id"],
        count,
        "example_no",
    )
    return examples.select(
        "dataset", "label", "example_no", "pair_id", "a_preview", "b_preview"
    )


def same_brand_non_matches(
    pairs: Mapping[str, DataFrame], examples: int = 3, length: int = 100
) -> DataFrame:
    """Return training non-matches with the same brand, ignoring case, and flag the first ``examples`` per dataset.

    Datasets without a brand field are skipped.
    """
    non_matches_by_dataset = {}
    for name, df in pairs.items():
        if brand_field := find_role_field(pair_text_fields(df), "brand"):
            brand_cols = alias_columns(
                a_brand=null_if_missing(f"a_{brand_field}"),
                b_brand=null_if_missing(f"b_{brand_field}"),
            )
            non_matches = filter_by_split(df, TRAIN).filter("label = 0")
            non_matches_by_dataset[name] = non_matches.select(
                "pair_id", *brand_cols, *_title_previews(df, length)
            )
    if not non_matches_by_dataset:
        raise ValueError("none of the datasets has a brand field")
    hard_negatives = union_with_source(non_matches_by_dataset).filter(
        "lower(a_brand) = lower(b_brand)"
    )
    example_ids = top_per_key(
        hard_negatives.select("dataset", "pair_id"),
        ["dataset"],
        ["pair_id"],
        examples,
        "example_no",
    )
    joined = hard_negatives.join(
        broadcast_if_small(example_ids), ["dataset", "pair_id"], "left"
    )
    return joined.selectExpr(
        *hard_negatives.columns, "example_no IS NOT NULL AS is_example"
    )


def schema_profile(catalogs: Sequence[Catalog], first_rows: int = 3) -> DataFrame:
    """List each catalog's columns with their type, row, non-missing and distinct counts, and first values."""
    field_metadata = local_table(
        catalogs[0].rows.sparkSession,
        [
            (catalog.table_name, name, position, _FIELD_KINDS.get(name, "text"))
            for catalog in catalogs
            for position, name in enumerate(fields.every(catalog), start=1)
        ],
        "table_name string, field_name string, field_no int, kind string",
    )
    counts = (
        fields.canonical_values(catalogs)
        .groupBy(*_FIELD_KEYS)
        .agg(
            *alias_columns(
                n_rows=F.count("*"),
                n_values=F.count("usable"),
                n_distinct=count_distinct(text_digest("usable")),
            )
        )
    )
    truncated_catalogs = [
        replace(catalog, rows=catalog.rows.orderBy("line_no").limit(first_rows))
        for catalog in catalogs
    ]
    first_values = _pivot_first_values(
        fields.values(truncated_catalogs, fields.every), first_rows, "value"
    )
    return (
        field_metadata.join(counts, _FIELD_KEYS, "left")
        .fillna(0)
        .join(first_values, _FIELD_KEYS, "left")
    )


def price_statistics(catalogs: Sequence[Catalog]) -> DataFrame:
    """Compute the missing rate and summary statistics of each catalog's numeric prices."""
    summary = distributions.describe(fields.prices(catalogs), _TABLE_KEYS, "price")
    return fill_missing_keys(
        summary, _TABLE_KEYS, fields.table_names(catalogs), ["n_values", "n_missing"]
    ).selectExpr(
        "table_name",
        "n_values AS n_prices",
        "n_missing",
        "try_divide(100D * n_missing, n_values + n_missing) AS missing_pct",
        "mean AS mean_price",
        "std AS std_price",
        "min AS min_price",
        "q1",
        "median AS median_price",
        "q3",
        "max AS max_price",
        "skewness",
        "excess_kurtosis",
    )


def price_histogram(
    catalogs: Sequence[Catalog], bins: int = 40, ceiling: float = 10_000.0
) -> DataFrame:
    """Build a histogram of each catalog's prices strictly between 0 and ``ceiling``."""
    in_range_prices = fields.prices(catalogs).filter(
        (col("price") > 0) & (col("price") < ceiling)
    )
    return distributions.histogram(
        in_range_prices, _TABLE_KEYS, "price", bins, "prices"
    )


def approximate_price_quantiles(
    catalogs: Sequence[Catalog], percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate price percentiles in one pass using a fixed-size sketch, without shuffling individual prices."""
    estimates = approximate_percentiles(
        fields.prices(catalogs), _TABLE_KEYS, "price", percentiles
    )
    return estimates.selectExpr("table_name", "pct", "n_values AS n_prices", "estimate")


def categorical_profile(catalogs: Sequence[Catalog]) -> DataFrame:
    """Compute the cardinality and mode of each categorical field, breaking ties by the smallest value."""
    profile = (
        fields.non_missing_values(catalogs, fields.categorical)
        .groupBy(*_FIELD_KEYS, "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(*_FIELD_KEYS)
        .agg(
            *alias_columns(
                n_values=F.sum("copies"),
                n_distinct=F.count("*"),
                mode_value=min_by("value", struct(-col("copies"), "value")),
                mode_count=F.max("copies"),
            )
        )
        .withColumn("mode_pct", percentage("mode_count", "n_values"))
    )
    return fill_missing_keys(
        profile,
        _FIELD_KEYS,
        fields.table_field_keys(catalogs, fields.categorical),
        ["n_values", "n_distinct"],
    )


def text_field_profile(
    catalogs: Sequence[Catalog], examples: int = 2, length: int = 100
) -> DataFrame:
    """Profile each text field's fill rate, cardinality and character and word counts, with example values."""
    values = fields.values(catalogs, fields.text).withColumn(
        "value", null_if_missing("value")
    )
    length_aggs = {
        f"{unit}_{name}": agg_func(unit)
        for unit in ("chars", "words")
        for name, agg_func in (("mean", avg), ("min", F.min), ("max", F.max))
    }
    profile = (
        values.select(
            *_FIELD_KEYS,
            *alias_columns(
                key=text_digest("value"),
                chars=F.length("value"),
                words=word_count("value"),
            ),
        )
        .groupBy(*_FIELD_KEYS)
        .agg(
            *alias_columns(
                n_values=F.count("chars"),
                filled_pct=percentage(F.count("chars"), F.count("*")),
                n_distinct=count_distinct("key"),
                **length_aggs,
            )
        )
    )
    previews = fields.non_missing_values(catalogs, fields.text).withColumn(
        "value", preview("value", length, "...")
    )
    profile = fill_missing_keys(
        profile,
        _FIELD_KEYS,
        fields.table_field_keys(catalogs, fields.text),
        ["n_values", "n_distinct"],
    )
    return profile.join(
        _pivot_first_values(previews, examples, "example"), _FIELD_KEYS, "left"
    )


def approximate_cardinalities(catalogs: Sequence[Catalog]) -> DataFrame:
    """Estimate each text field's cardinality per side and for the union and intersection of both sides."""
    sketches = (
        fields.non_missing_values(catalogs, fields.text)
        .groupBy("dataset", "field_name", "side")
        .agg(
            *alias_columns(
                n_values=F.count("*"),
                sketch=hll_sketch_agg(xxhash64("value"), _SKETCH_BITS),
            )
        )
    )
    side_estimates = {
        f"distinct_{side}": expr(
            f"sum(if(side = '{side}', hll_sketch_estimate(sketch), 0))"
        )
        for side in SIDES
    }
    union_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    estimates = (
        sketches.groupBy("dataset", "field_name")
        .agg(
            *alias_columns(
                n_values=F.sum("n_values"),
                **side_estimates,
                distinct_either=union_estimate,
            )
        )
        .selectExpr(
            "*",
            "greatest(distinct_a + distinct_b - distinct_either, 0) AS shared_values",
        )
    )
    keys = estimates.columns[:2]
    count_cols = estimates.columns[2:]
    return fill_missing_keys(
        estimates, keys, fields.dataset_field_keys(catalogs, fields.text), count_cols
    )


def title_length_histogram(catalogs: Sequence[Catalog], bins: int = 30) -> DataFrame:
    return distributions.histogram(
        fields.title_lengths(catalogs), _TABLE_KEYS, "length", bins, "titles"
    )


def title_length_box_summary(catalogs: Sequence[Catalog]) -> DataFrame:
    summary = distributions.box_plot_summary(
        fields.title_lengths(catalogs), _TABLE_KEYS, "length"
    )
    summary = fill_missing_keys(
        summary, _TABLE_KEYS, fields.table_names(catalogs), ["n_values", "outliers"]
    )
    report = summary.select(
        "table_name",
        "n_values",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )
    return report.withColumnsRenamed({"n_values": "titles", "median": "median_length"})


def _count_matches() -> Column:
    return count_if(col("label") == 1)


def _title_previews(pairs: DataFrame, length: int) -> list[Column]:
    a_preview, b_preview = (
        preview(null_if_missing(title_col), length)
        for title_col in title_columns(pairs)
    )
    return alias_columns(a_preview=a_preview, b_preview=b_preview)


def _pivot_first_values(values: DataFrame, count: int, prefix: str) -> DataFrame:
    """Pivot each field's first ``count`` values, in file order, into ``<prefix>_1``, ``<prefix>_2`` and so on."""
    first_values = top_per_key(
        values.select(*_FIELD_KEYS, "line_no", "value"),
        _FIELD_KEYS,
        ["line_no"],
        count,
        "place",
    )
    pivot_aggs = [
        expr(f"max(value) FILTER (WHERE place = {rank}) AS {prefix}_{rank}")
        for rank in range(1, count + 1)
    ]
    return first_values.groupBy(*_FIELD_KEYS).agg(*pivot_aggs)
