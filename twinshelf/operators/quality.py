"""Data quality checks for raw catalogs and pairs: missing values, duplicates, outliers, orphan ids, invalid labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    row_number,
    struct,
    to_json,
    when,
)

from twinshelf.datasets import Catalog, Dataset, list_catalogs, get_pairs_by_dataset
from twinshelf.functions.text import or_empty, text_digest
from twinshelf.functions.values import (
    null_if_missing,
    parse_integer,
    parse_number,
    percentage,
)
from twinshelf.operators import distributions, fields
from twinshelf.operators.cleaning import flag_known_ids
from twinshelf.operators.frames import (
    fill_missing_keys,
    alias_columns,
    union_with_source,
    union_all,
)
from twinshelf.sources.delivery import CATALOG_FILES, PAIR_FILES

_TABLE_KEYS = ["table_name"]
_CATALOG_CHECKS = [
    "missing_values",
    "empty_strings",
    "repeated_ids",
    "repeated_rows",
    "price_outliers",
]
_PAIR_CHECKS = ["repeated_pairs", "orphan_a", "orphan_b"]


def missing_by_catalog(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return the fields with missing values in each catalog. Non-numeric prices count as missing."""
    return (
        _count_missing_values(catalogs)
        .filter("n_missing > 0")
        .select("table_name", "field_name", "n_rows", "n_missing")
        .withColumn("missing_pct", percentage("n_missing", "n_rows"))
    )


def missing_by_dataset(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return the fields with missing values across each dataset's two catalogs, ranked most complete first."""
    missing_pct = percentage(F.sum("n_missing"), F.sum("n_rows"))
    return (
        _count_missing_values(catalogs)
        .groupBy("dataset", "field_name")
        .agg(*alias_columns(n_missing=F.sum("n_missing"), missing_pct=missing_pct))
        .filter("n_missing > 0")
        .withColumn(
            "rank_no",
            row_number().over(
                Window.partitionBy("dataset").orderBy("n_missing", "field_name")
            ),
        )
    )


def empty_string_counts(catalogs: Sequence[Catalog]) -> DataFrame:
    return (
        _count_missing_values(catalogs)
        .filter("n_empty > 0")
        .select("table_name", "field_name", "n_empty")
    )


def duplicate_records(catalogs: Sequence[Catalog]) -> DataFrame:
    """Count duplicate ids and fully duplicate records per catalog, excluding first occurrences.

    Missing-value markers and price formats are normalized before records are compared.
    """

    def hash_records(catalog: Catalog) -> DataFrame:
        values = [
            *map(null_if_missing, catalog.text_fields),
            parse_number("price") + 0.0,
        ]
        return catalog.labelled().select(
            "table_name", "id", text_digest(to_json(struct(*values))).alias("content")
        )

    duplicate_counts = (
        union_all(map(hash_records, catalogs))
        .groupBy("table_name", "id")
        .agg(*alias_columns(copies=count("*"), variants=count_distinct("content")))
        .groupBy("table_name")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("sum(copies - 1) AS repeated_ids"),
            expr("sum(copies - variants) AS repeated_rows"),
        )
    )
    return fill_missing_keys(
        duplicate_counts,
        _TABLE_KEYS,
        fields.table_names(catalogs),
        duplicate_counts.columns[1:],
    )


def duplicate_pairs(pairs_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate id pairs within each split, ignoring labels and excluding first occurrences."""
    return (
        union_with_source(pairs_by_dataset)
        .groupBy("dataset", "split", "a_id", "b_id")
        .agg(count("*").alias("copies"))
        .groupBy("dataset", "split")
        .agg(expr("sum(copies) AS pairs"), expr("sum(copies - 1) AS repeated_pairs"))
    )


def conflicting_pairs(pairs_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Return id pairs that have conflicting labels or leak across splits. Leakage inflates held-out metrics."""
    return (
        union_with_source(pairs_by_dataset)
        .groupBy("dataset", "a_id", "b_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(label) < max(label) AS labels_differ"),
            expr("min(split) < max(split) AS splits_differ"),
        )
        .filter("labels_differ OR splits_differ")
    )


def price_outlier_summary(catalogs: Sequence[Catalog]) -> DataFrame:
    """Return price IQR fences, whiskers and outlier counts per catalog. The reported lower limit is clamped to 0."""
    prices = fields.prices(catalogs)
    row_counts = prices.groupBy("table_name").agg(count("*").alias("n_rows"))
    stats = row_counts.join(
        distributions.box_plot_summary(prices, _TABLE_KEYS, "price"),
        _TABLE_KEYS,
        "left",
    )
    return fill_missing_keys(
        stats,
        _TABLE_KEYS,
        fields.table_names(catalogs),
        ["n_rows", "n_values", "outliers"],
    ).selectExpr(
        "table_name",
        "n_values AS n_prices",
        "n_rows - n_values AS n_missing",
        "q1",
        "q3",
        "q3 - q1 AS iqr",
        "if(low_fence < 0, 0, low_fence) AS lower_limit",
        "high_fence AS upper_limit",
        "whisker_low",
        "whisker_high",
        "outliers",
        "coalesce(try_divide(100D * outliers, n_values), 0) AS outlier_pct",
    )


def price_outlier_records(catalogs: Sequence[Catalog]) -> DataFrame:
    prices = fields.prices(catalogs).select("table_name", "line_no", "id", "price")
    return distributions.outliers(prices, _TABLE_KEYS, "price")


def orphan_report(datasets: Sequence[Dataset]) -> DataFrame:
    """Check referential integrity: per split and side, count pairs whose id is found in or missing from the catalog."""
    flagged = union_with_source(
        {data.name: flag_known_ids(data.pairs, data.a, data.b) for data in datasets}
    )
    return flagged.groupBy("dataset", "split").agg(
        expr("count(*) AS pairs"),
        expr("count_if(a_known) AS a_found"),
        expr("count_if(NOT a_known) AS a_orphans"),
        expr("count_if(b_known) AS b_found"),
        expr("count_if(NOT b_known) AS b_orphans"),
    )


def label_domain(pairs: DataFrame) -> DataFrame:
    """Count and validate each raw ``label`` value. ``warning`` is set unless exactly two distinct integers occur."""
    counts = pairs.groupBy(or_empty("label").alias("label_text")).agg(
        count("*").alias("n_records")
    )
    parsed_label = parse_integer("label_text")
    status = when(col("label_text").isin("0", "1"), "ok").when(
        parsed_label.isNotNull(), "unexpected"
    )
    n_integer_labels = counts.agg(count_distinct(parsed_label)).scalar()
    return counts.withColumns(
        {"status": status.otherwise("invalid"), "warning": n_integer_labels != 2}
    )


def audit(datasets: Sequence[Dataset]) -> DataFrame:
    """Return the number of findings per table and check, including zero counts."""
    catalogs = list_catalogs(datasets)
    table_name_expr = "dataset || '_pairs' AS table_name"
    pair_reports = [
        duplicate_pairs(get_pairs_by_dataset(datasets)).selectExpr(
            table_name_expr, "pairs AS n_rows", "repeated_pairs"
        ),
        orphan_report(datasets).selectExpr(
            table_name_expr, "a_orphans AS orphan_a", "b_orphans AS orphan_b"
        ),
    ]
    return _summarize_findings(
        _catalog_reports(catalogs), fields.table_names(catalogs), _CATALOG_CHECKS
    ).union(
        _summarize_findings(
            pair_reports, [f"{data.name}_pairs" for data in datasets], _PAIR_CHECKS
        )
    )


def audit_delivery(dataset: Dataset, rejected: DataFrame) -> DataFrame:
    """Return the number of findings per check for each of a delivery's five files, including zero counts."""
    table = col("table_name")
    catalog_file = coalesce(
        *[when(table.endswith(side), name) for name, side in CATALOG_FILES.items()]
    )
    pair_file = coalesce(
        *[when(col("split") == split, name) for name, split in PAIR_FILES.items()]
    )
    rejections = rejected.groupBy(col("file_name").alias("table_name")).agg(
        count("*").alias("rejected_records")
    )
    catalog_reports = [
        report.withColumn("table_name", catalog_file)
        for report in _catalog_reports(dataset.catalogs)
    ]
    pair_reports = [
        report.withColumn("table_name", pair_file)
        for report in (
            duplicate_pairs(get_pairs_by_dataset([dataset])).selectExpr(
                "split", "pairs AS n_rows", "repeated_pairs"
            ),
            orphan_report([dataset]).selectExpr(
                "split", "a_orphans AS orphan_a", "b_orphans AS orphan_b"
            ),
            dataset.pairs.groupBy("split").agg(
                expr("count_if(label NOT IN (0, 1)) AS unexpected_labels")
            ),
        )
    ]
    # Skip the empty string check because empty strings are converted to nulls on load.
    catalog_checks = [
        "rejected_records",
        *(check for check in _CATALOG_CHECKS if check != "empty_strings"),
    ]
    findings = _summarize_findings(
        [*catalog_reports, rejections], list(CATALOG_FILES), catalog_checks
    ).union(
        _summarize_findings(
            [*pair_reports, rejections],
            list(PAIR_FILES),
            ["rejected_records", *_PAIR_CHECKS, "unexpected_labels"],
        )
    )
    return findings.withColumnRenamed("table_name", "file_name")


def _catalog_reports(catalogs: Sequence[Catalog]) -> list[DataFrame]:
    price_stats = distributions.box_plot_summary(
        fields.prices(catalogs), _TABLE_KEYS, "price"
    )
    return [
        _count_missing_values(catalogs).selectExpr(
            "table_name", "n_missing AS missing_values", "n_empty AS empty_strings"
        ),
        duplicate_records(catalogs),
        price_stats.selectExpr("table_name", "outliers AS price_outliers"),
    ]


def _summarize_findings(
    reports: Sequence[DataFrame], tables: Sequence[str], checks: list[str]
) -> DataFrame:
    count_cols = ["n_rows", *checks]
    totals = (
        union_all(reports)
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    unpivoted = fill_missing_keys(totals, _TABLE_KEYS, tables, count_cols).unpivot(
        ["table_name", "n_rows"], checks, "check_name", "findings"
    )
    return unpivoted.select("table_name", "check_name", "n_rows", "findings")


def _count_missing_values(catalogs: Sequence[Catalog]) -> DataFrame:
    return (
        fields.canonical_values(catalogs)
        .groupBy("dataset", "table_name", "field_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(usable IS NULL) AS n_missing"),
            expr("count_if(value = '') AS n_empty"),
        )
    )
