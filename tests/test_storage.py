"""Tests for output publishing, batch tables and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import get_final_plan
from twinshelf.operators.frames import local_table
from twinshelf.session import run_concurrently
from twinshelf.sources import files, workspace
from twinshelf.sources.batch_table import BatchTable
from twinshelf.sources.store import Store


def test_interrupted_publish_is_not_visible_and_rerun_replaces_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.publish() as staged:
        staged.write_table("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.publish() as staged:
        staged.write_table("numbers", spark.range(50))
        raise KeyboardInterrupt
    assert store.latest().table("numbers").count() == 3

    with store.publish() as staged:
        staged.write_table("numbers", spark.range(5))
        staged.write_document("notes", {"café": [1.5, None]})
    latest = store.latest()
    assert (
        latest.number,
        latest.table("numbers").count(),
        latest.document("notes"),
    ) == (2, 5, {"café": [1.5, None]})


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        with Store(spark, str(tmp_path)).publish() as staged:
            staged.write_table("numbers", spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = local_table(spark, [], "part string, x double")
    with Store(spark, str(tmp_path)).publish() as staged:
        staged.write_table("empty", empty_df, ["part"])
    stored_df = Store(spark, str(tmp_path)).latest().table("empty")
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


@pytest.mark.parametrize("fan_in", [2, 100])
@pytest.mark.parametrize("keys", [(), ("k",)])
def test_batch_writes_are_idempotent(spark, tmp_path, keys, fan_in):
    schema = StructType.fromDDL("k int, v string")
    table = BatchTable(Store(spark, str(tmp_path)), schema, keys, fan_in)
    assert table.read().count() == 0
    batches = {
        1: [(1, "old"), (2, "kept")],
        2: [(1, "newer")],
        3: [(1, None), (3, "late")],
    }
    for batch_id in (1, 2, 2, 3, 3):
        table.add(batch_id, local_table(spark, batches[batch_id], schema))
    expected = (
        [(1, None), (2, "kept"), (3, "late")]
        if keys
        else [row for rows in batches.values() for row in rows]
    )
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_write_amplification_and_file_listing_stay_bounded(
    spark, tmp_path, monkeypatch
):
    schema = StructType.fromDDL("id bigint")
    listing_sizes = []
    original_glob = files.glob
    table = BatchTable(
        Store(spark, str(tmp_path)), schema, fan_in=3, settled_bytes=20_000
    )
    table.add(1, spark.range(0))

    def glob_spy(*args) -> list[str]:
        listing_sizes.append(len(paths := original_glob(*args)))
        return paths

    monkeypatch.setattr(files, "glob", glob_spy)
    for batch_id in range(50, 1_050, 50):
        table.add(
            batch_id,
            spark.range(1_000, numPartitions=1).selectExpr(
                f"xxhash64(id, {batch_id}) AS id"
            ),
        )
    assert table.read().distinct().count() == table.read().count() == 20_000
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("v*/*/*.parquet")
    ]
    assert max(rows_per_file) <= 3_000 and sum(rows_per_file) <= 40_000
    assert max(listing_sizes) <= 11 and len(table.parts()) <= 8


def test_lookup_pushes_down_key_hash_filter(spark, tmp_path):
    table = BatchTable(
        Store(spark, str(tmp_path)),
        StructType.fromDDL("title string"),
        fan_in=2,
        indexed_by="title",
    )
    for batch_id in (1, 2, 3):
        table.add(
            batch_id, spark.range(100).selectExpr(f"'hub {batch_id} ' || id AS title")
        )
    matched_df = table.look_up(
        local_table(
            spark, [("hub 1 7",), ("hub 3 8",), ("lamp",), (None,)], "title string"
        )
    )
    assert sorted(row.title for row in matched_df.collect()) == ["hub 1 7", "hub 3 8"]
    assert "PushedFilters: [In(_hash" in get_final_plan(matched_df)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    stored_df, count = workspace.materialize_with_count(spark.range(4))
    assert count == 4
    assert all(
        urlparse(spark.sparkContext.getCheckpointDir()).path in path
        for path in stored_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(1)).inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._temporary_folder("yarn")
