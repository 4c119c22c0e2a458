"""Tests for ingesting source files and writing snapshots and reports. The malformed CSV records are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows, query_duckdb
from tests.tables import format_csv_record
from twinshelf.operators.frames import local_table
from twinshelf.plans import reports
from twinshelf.queries import exploration_sql, ingest
from twinshelf.session import session_settings
from twinshelf.sources.csv_files import read_records
from twinshelf.sources.delivery import Layout, parse_catalogs, parse_pairs
from twinshelf.sources.tables import Tables


def make_raw_records_df(spark, file_name: str, raw_texts: list):
    rows = [(line_no, file_name, text) for line_no, text in enumerate(raw_texts)]
    return local_table(spark, rows, "line_no bigint, file_name string, raw_text string")


def read_in_blocks(spark, path, block_bytes: int) -> list[tuple[int, str]]:
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        return sorted(
            (row.line_no, row.raw_text)
            for row in read_records(spark, [str(path)]).collect()
        )


def write_source_files(folder, layout: Layout, **records: list[str]) -> None:
    for name in ("tableA", "tableB", "train", "valid", "test"):
        header = ",".join(
            layout.catalog_header if name.startswith("table") else layout.pair_header
        )
        (folder / f"{name}.csv").write_text(
            "\n".join([header, *records.get(name, []), ""])
        )


def make_random_fields(num_rows: int) -> list[list[str]]:
    rng = random.Random(3)
    return [
        [
            "".join(rng.choices('",\n\r\\ ax\x00#é', k=rng.randrange(7)))
            for _ in range(3)
        ]
        for _ in range(num_rows)
    ]


def test_csv_round_trip_preserves_arbitrary_fields(spark):
    fields = make_random_fields(3_000)
    raw_df = make_raw_records_df(
        spark, "tableA.csv", [format_csv_record([*row, "1"]) for row in fields]
    )
    parsed = (
        parse_catalogs(raw_df, Layout.of(["x", "y"]))
        .accepted.orderBy("line_no")
        .collect()
    )
    assert [[row.id or "", row.x or "", row.y or ""] for row in parsed] == fields


def test_each_record_is_skipped_rejected_or_accepted(spark):
    layout = Layout.of([])
    raw_texts = [
        ",".join(layout.pair_header),
        None,
        "",
        "1,2,a,b,,NA",
        "1,1.0,a,b,,",
        "1,1",
        "1,1,a,b,,,",
        '1,1,a"b,c,,',
    ]
    parsed = parse_pairs(make_raw_records_df(spark, "test.csv", raw_texts), layout)
    assert [tuple(row) for row in parsed.accepted.collect()] == [
        (3, "test", "1", 2, "a", "b", None, None)
    ]
    assert {row.line_no: row.reason for row in parsed.rejected.collect()} == {
        4: "label is no integer",
        5: "not 6 fields",
        6: "not 6 fields",
        7: "broken quoting",
    }


@pytest.mark.parametrize("block_bytes", [23, 1 << 20])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_read_across_input_splits(
    spark, tmp_path, block_bytes, ending
):
    raw_texts = [
        format_csv_record(row)
        for row in [*make_random_fields(120), ["a", "plain line\n" * 12, "b"], ["last"]]
    ]
    path = tmp_path / "tableA.csv"
    path.write_bytes(ending.join(raw_texts).encode())
    start_lines = [
        1 + sum(text.count("\n") + 1 for text in raw_texts[:index])
        for index in range(len(raw_texts))
    ]
    assert read_in_blocks(spark, path, block_bytes) == list(zip(start_lines, raw_texts))


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path):
    path = tmp_path / "tableA.csv"
    lines = [
        '1,24" wide',
        "2,fine",
        '3,"never closed',
        '4,"quoted"',
        '5,"also, fine"',
        '6,"open',
        "a",
        "b",
        "c",
        "d",
    ]
    path.write_text("\ufeff" + "\n".join(lines) + "\n")
    assert read_in_blocks(spark, path, 16) == list(enumerate(lines, start=1))


def test_read_records_matches_sequential_parser_on_random_lines(
    spark, tmp_path, like_a_cluster
):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices('",a\r', [6, 5, 3, 1], k=rng.randrange(6)))
        for _ in range(4_000)
    ]
    (path := tmp_path / "tableA.csv").write_bytes("\n".join([*lines, ""]).encode())
    assert read_in_blocks(spark, path, 1_000) == brute_force.parse_csv_records(
        list(enumerate(lines, start=1))
    )


def test_upload_records_match_sequential_parser(spark, small):
    lines = query_duckdb(small, "FROM upload_lines ORDER BY file_name, line_no")
    expected = [
        {
            "line_no": line_no,
            "file_name": file_name,
            "raw_text": text,
            "well_formed": brute_force.is_csv_record(text),
        }
        for file_name, file_lines in groupby(lines, key=lambda line: line["file_name"])
        for line_no, text in brute_force.parse_csv_records(
            [(line["line_no"], line["line_text"] or "") for line in file_lines]
        )
    ]
    assert_same_rows(collect_rows(ingest.upload_records(spark, small)), expected)


def test_inspect_csv_folder_reports_raw_data_issues_with_custom_layout(spark, tmp_path):
    layout = Layout.of(["name", "description"])
    pairs = [
        "1,1,1,07,hub,hub,,,2,2",
        "2,2,1,07,hub,lamp,,,,",
        "3,0,,7,,,,,,",
        "4,yes,1,7,,,,,,",
    ]
    write_source_files(
        tmp_path,
        layout,
        tableA=["1,hub,,2", "1,hub,NA,2.0"],
        tableB=["7,hub,new,x"],
        train=pairs,
    )
    with pytest.warns(UserWarning, match="3 distinct labels"):
        report = reports.inspect_csv_folder(
            spark, str(tmp_path), str(tmp_path / "report"), layout=layout
        )
    assert {
        tuple(row) for row in report.table("findings").filter("findings > 0").collect()
    } == {
        ("tableA.csv", "missing_values", 2, 2),
        ("tableA.csv", "repeated_ids", 2, 1),
        ("tableA.csv", "repeated_rows", 2, 1),
        ("tableB.csv", "missing_values", 1, 1),
        ("train.csv", "rejected_records", 3, 1),
        ("train.csv", "repeated_pairs", 3, 1),
        ("train.csv", "orphan_a", 3, 1),
        ("train.csv", "orphan_b", 3, 2),
        ("train.csv", "unexpected_labels", 3, 1),
    }
    assert len(report.schemas) == 13 and report.table("example_pairs").count() == 3


def test_profile_report_stores_every_profile(spark, awkward, tmp_path):
    report = reports.profile_report(Tables(spark, awkward).datasets(), str(tmp_path))
    assert len(report.schemas) == 10
    for name in report.schemas.keys() - {"schema"}:
        assert_same_rows(
            collect_rows(report.table(name)),
            query_duckdb(awkward, getattr(exploration_sql, name.upper())),
        )


def test_quality_audit_warns_about_labels_without_failing(spark, barren, tmp_path):
    with pytest.warns(UserWarning, match="retail have 1 distinct labels"):
        assert (
            reports.quality_audit(
                Tables(spark, barren).datasets("retail"), str(tmp_path)
            ).count()
            == 13
        )
