"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and crashes."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, collect_rows, query_duckdb
from tests.tables import write_table
from twinshelf.models.classifiers import LogisticLearner
from twinshelf.queries import inputs, streams_sql
from twinshelf.sources.batch_table import BatchTable
from twinshelf.sources.store import StagedVersion
from twinshelf.sources.tables import SCHEMAS, Tables
from twinshelf.streaming import catalogs, requests
from twinshelf.streaming.runner import read_stream


class Crash(Exception):
    pass


@pytest.fixture
def run_with_crashes(spark, awkward, tmp_path, monkeypatch):
    """Stream a shuffled table as three files, injecting crashes just before and after the second batch commits."""
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    original_add = BatchTable.add

    def crash(*_):
        raise Crash

    def run(table_name: str, start_stream):
        rows = pq.read_table(f"{awkward}/{table_name}.parquet").to_pylist()
        random.Random(2).shuffle(rows)

        def process_available_files():
            return start_stream(
                read_stream(
                    spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
                ),
                output_dir,
            ).result()

        write_table(table_name, rows[0::3], input_dir / "0.parquet")
        process_available_files()
        for file_index in (1, 2):
            write_table(
                table_name, rows[file_index::3], input_dir / f"{file_index}.parquet"
            )
        for fault in (
            (StagedVersion, "write_document", crash),
            (BatchTable, "add", lambda *args: crash(original_add(*args))),
        ):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                patch.setattr(*fault)
                process_available_files()
        return process_available_files()

    return run


def test_catalog_upsert(run_with_crashes, awkward):
    expected = query_duckdb(awkward, streams_sql.STREAM_CATALOG_UPSERT)
    assert_same_rows(
        collect_rows(
            run_with_crashes("retail_b", catalogs.upsert_catalog).select(*expected[0])
        ),
        expected,
    )


def test_pair_features(run_with_crashes, spark, awkward):
    retail = Tables(spark, awkward).dataset("retail")

    def start_stream(df, output_dir):
        return requests.start_pair_features_stream(df, retail.a, retail.b, output_dir)

    stored_df = run_with_crashes("pair_requests", start_stream)
    assert_same_rows(
        collect_rows(stored_df), query_duckdb(awkward, streams_sql.STREAM_PAIR_FEATURES)
    )


def test_match_decisions(run_with_crashes, spark, awkward):
    bundle = inputs.retail_bundle(spark, awkward, LogisticLearner())
    stored_df = run_with_crashes(
        "pair_requests",
        lambda df, output_dir: requests.start_match_scoring_stream(
            df, bundle, output_dir
        ),
    )
    expected_df = bundle.score(
        Tables(spark, awkward).read("pair_requests").distinct(),
        ("request_id", "a_id", "b_id"),
    )
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(expected_df.select(*stored_df.columns)),
        tolerance=0,
    )


def test_hourly_profile(run_with_crashes, awkward):
    stored_df = run_with_crashes("pair_requests", requests.hourly_profile)
    assert_same_rows(
        collect_rows(stored_df),
        query_duckdb(awkward, streams_sql.STREAM_HOURLY_REQUEST_PROFILE),
    )


def test_best_candidates(run_with_crashes, awkward):
    stored_df = run_with_crashes("pair_requests", requests.best_candidates)
    assert_same_rows(
        collect_rows(stored_df),
        query_duckdb(awkward, streams_sql.STREAM_BEST_CANDIDATE),
    )
