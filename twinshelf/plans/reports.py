"""Profiling and data quality reports for raw datasets. Each run replaces the previously published report."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from twinshelf.datasets import Dataset, list_catalogs, get_pairs_by_dataset
from twinshelf.operators import profiling, quality
from twinshelf.operators.frames import union_with_source
from twinshelf.plans.preparation import load_delivery
from twinshelf.session import run_concurrently
from twinshelf.sources.csv_files import read_delivery
from twinshelf.sources.delivery import DEFAULT_LAYOUT, Layout
from twinshelf.sources.store import Store, Version


def profile_report(datasets: Sequence[Dataset], output_path: str) -> Version:
    """Profile the datasets and publish each profile as a separate table."""
    return _publish_reports(
        datasets[0].pairs.sparkSession, _profile_builders(datasets), output_path
    )


def quality_audit(datasets: Sequence[Dataset], output_path: str) -> DataFrame:
    """Publish and return the findings of all data quality checks. Findings never fail the job."""
    _warn_if_labels_not_binary(datasets)
    with Store(datasets[0].pairs.sparkSession, output_path).publish() as draft:
        return draft.write_table("findings", quality.audit(datasets))


def inspect_delivery(
    records: DataFrame,
    output_path: str,
    name: str = "delivery",
    layout: Layout = DEFAULT_LAYOUT,
) -> Version:
    """Publish all profiles, per-file ``findings`` and the ``quarantine`` table for a DataFrame of CSV records.

    The data is not cleaned, and findings never fail the job. Pairs are identified by line number because the ids in
    a source file may not be unique.
    """
    loaded, rejected = load_delivery(records, name, layout)
    dataset = replace(loaded, pairs=loaded.pairs.withColumn("pair_id", col("line_no")))
    _warn_if_labels_not_binary([dataset])
    builders = {
        "findings": partial(quality.audit_delivery, dataset, rejected),
        "missing_by_catalog": partial(quality.missing_by_catalog, dataset.catalogs),
        "quarantine": lambda: rejected,
    }
    return _publish_reports(
        records.sparkSession, builders | _profile_builders([dataset]), output_path
    )


def inspect_csv_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    name: str = "delivery",
    layout: Layout = DEFAULT_LAYOUT,
) -> Version:
    """Inspect the dataset in a folder of five CSV files: two catalogs, and train, valid and test pairs."""
    return inspect_delivery(
        read_delivery(spark, input_path, layout), output_path, name, layout
    )


def _profile_builders(
    datasets: Sequence[Dataset],
) -> dict[str, Callable[[], DataFrame]]:
    catalogs = list_catalogs(datasets)
    pairs = get_pairs_by_dataset(datasets)
    return {
        "schema": partial(profiling.schema_profile, catalogs),
        "text_field_profile": partial(profiling.text_field_profile, catalogs),
        "price_statistics": partial(profiling.price_statistics, catalogs),
        "categorical_profile": partial(profiling.categorical_profile, catalogs),
        "title_length_histogram": partial(profiling.title_length_histogram, catalogs),
        "title_length_box_summary": partial(
            profiling.title_length_box_summary, catalogs
        ),
        "price_histogram": partial(profiling.price_histogram, catalogs),
        "label_distribution": partial(profiling.label_distribution, pairs),
        "match_ratio_by_split": partial(profiling.match_ratios, pairs),
        "example_pairs": partial(profiling.example_pairs, pairs),
    }


def _publish_reports(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_path: str,
) -> Version:
    store = Store(spark, output_path)
    with store.publish() as draft:

        def write_report(name: str, builder: Callable[[], DataFrame]) -> None:
            draft.write_table(name, builder())

        run_concurrently(
            spark,
            [
                partial(write_report, name, builder)
                for name, builder in builders.items()
            ],
        )
    return store.latest()


def _warn_if_labels_not_binary(datasets: Sequence[Dataset]) -> None:
    label_counts = (
        union_with_source(get_pairs_by_dataset(datasets))
        .groupBy("dataset")
        .agg(count_distinct("label"))
    )
    counts_by_dataset = dict(label_counts.take(len(datasets)))
    for dataset in datasets:
        if (count := counts_by_dataset.get(dataset.name, 0)) != 2:
            warnings.warn(
                f"the pairs of {dataset.name} have {count} distinct labels, not 2",
                stacklevel=3,
            )
