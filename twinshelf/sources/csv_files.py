"""Parallel CSV record reader that supports line breaks inside quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This reader splits files into blocks of lines as
usual, then appends the few lines that start inside a quoted field to the preceding line.

A record ends at the first unquoted line break, with no length limit. If the result is malformed (e.g. an unclosed
quote), only its first line is emitted as a record, which the parser rejects, and reading resumes at the next line.
A stray quote therefore invalidates only one line, and a valid multiline record is never split into separate records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    when,
)

from twinshelf.operators.frames import union_all
from twinshelf.operators.joins import broadcast_if_small
from twinshelf.operators.ordering import add_running_totals
from twinshelf.sources.delivery import (
    CATALOG_FILES,
    FIELD_PATTERN,
    PAIR_FILES,
    QUOTED_TEXT_PATTERN,
    Layout,
)
from twinshelf.sources.workspace import materialize

_UNCLOSED_FIELD_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
# Quote state transitions: a line can open a quoted field or, if it starts inside one, end inside one or end the record.
_OPENS_QUOTE_PATTERN = rf"^{_UNCLOSED_FIELD_PATTERN}"
_CONTINUES_QUOTE_PATTERN = rf'^{QUOTED_TEXT_PATTERN}(?:\z|",{_UNCLOSED_FIELD_PATTERN})'
_CLOSES_QUOTE_PATTERN = rf'^{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'

# A DataFrame of lines is partitioned into blocks of 2 ** _BLOCK_BITS line numbers.
_BLOCK_BITS = 17


def read_delivery(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read the data records from a delivery's five CSV files. Raise ``ValueError`` on a header mismatch."""
    headers = dict.fromkeys(CATALOG_FILES, layout.catalog_header) | dict.fromkeys(
        PAIR_FILES, layout.pair_header
    )
    records_df = materialize(
        read_records(spark, [f"{folder}/{name}" for name in headers])
    )
    for header_row in records_df.filter("line_no = 1").take(len(headers)):
        if header_row.raw_text.replace('"', "") != (
            expected := ",".join(headers[header_row.file_name])
        ):
            raise ValueError(
                f"{header_row.file_name} starts with {header_row.raw_text!r} and not with the header {expected!r}"
            )
    return records_df.filter("line_no > 1")


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each record's ``file_name``, ``raw_text`` and starting ``line_no``. File names must be unique."""
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )
    return _merge_multiline_records(_with_quote_state(lines_df))


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Like :func:`read_records`, for a DataFrame of ``line_no``, ``file_name`` and ``line_text`` (null means empty)."""
    blocks_df = lines_df.selectExpr(
        "file_name",
        f"shiftright(line_no, {_BLOCK_BITS}) AS block",
        "line_no AS position",
        "coalesce(line_text, '') AS text",
    )
    return _merge_multiline_records(
        _with_quote_state(blocks_df).withColumn("line_no", col("position"))
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each complete multiline record. Every other line becomes its own record."""
    record_keys = ["file_name", "running_runs"]
    is_fragment = expr("ends_open OR starts_open AND closes")
    record_start_expr = "int(ends_open AND NOT (starts_open AND continues)) AS runs"
    fragments_df = lines_df.filter(is_fragment).selectExpr(
        "line_no", "file_name", "text", "ends_open", record_start_expr
    )
    fragments_df = materialize(
        add_running_totals(fragments_df, ["file_name"], ["line_no"], ["runs"])
    )
    complete_keys_df = fragments_df.filter("NOT ends_open").select(*record_keys)
    multiline_df = (
        fragments_df.join(complete_keys_df, record_keys, "left_semi")
        .groupBy(*record_keys)
        .agg(expr("sort_array(collect_list(struct(line_no, text))) AS lines"))
        .selectExpr(
            "lines[0].line_no AS line_no",
            "file_name",
            "array_join(lines.text, '\\n') AS text",
        )
    )
    records_df = union_all(
        [
            multiline_df,
            fragments_df.join(complete_keys_df, record_keys, "left_anti"),
            lines_df.filter(~is_fragment),
        ]
    )
    return records_df.select(
        "line_no", "file_name", regexp_replace("text", r"\r\z", "").alias("raw_text")
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1 and flag those that start or end inside quotes (``starts_open``, ``ends_open``).

    A line that neither continues nor closes an open field resets the state and starts a new record. Continuation
    lines contain an even number of quotes and cannot open a field on their own, so no backtracking is needed.
    """
    opens, continues, closes = (
        col("text").rlike(pattern)
        for pattern in (
            _OPENS_QUOTE_PATTERN,
            _CONTINUES_QUOTE_PATTERN,
            _CLOSES_QUOTE_PATTERN,
        )
    )
    transitions_df = lines_df.withColumns(
        {"from_outside": opens, "continues": continues, "closes": closes}
    )
    transitions_df = transitions_df.withColumn(
        "from_inside", expr("continues OR from_outside AND NOT closes")
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("position")
    lines_df = materialize(
        _accumulate_quote_state(transitions_df, block_window).withColumn(
            "place", row_number().over(block_window)
        )
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"),
        *[
            max_by(name, "place").alias(name)
            for name in ("from_outside", "from_inside")
        ],
    )
    block_starts_df = _accumulate_quote_state(blocks_df, file_window).select(
        "file_name",
        "block",
        col("before_from_outside").alias("block_starts_open"),
        (F.sum("lines").over(file_window) - col("lines")).alias("lines_before"),
    )
    return lines_df.join(
        broadcast_if_small(block_starts_df), ["file_name", "block"]
    ).selectExpr(
        "lines_before + place AS line_no",
        "position",
        "file_name",
        "text",
        "continues",
        "closes",
        "if(block_starts_open, before_from_inside, before_from_outside) AS starts_open",
        "if(block_starts_open, from_inside, from_outside) AS ends_open",
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute inclusive and exclusive prefix scans of per-line or per-block quote state transitions.

    ``from_outside`` and ``from_inside`` indicate whether a quote is open after a transition that starts outside or
    inside a quoted field. If they are equal, the transition resets the state; otherwise it preserves or toggles it.
    """
    is_reset = expr("from_outside = from_inside")
    toggle = expr("int(from_outside)")
    toggle_count = F.sum(toggle).over(window)
    is_open = "(_flips - coalesce(_settled_at, 0)) % 2 = 1"
    return (
        transitions_df.withColumn("_flips", toggle_count)
        .withColumn(
            "_settled_at", F.max(when(is_reset, col("_flips") - toggle)).over(window)
        )
        .withColumns(
            {
                "from_outside": expr(is_open),
                "from_inside": expr(f"({is_open}) != isnull(_settled_at)"),
            }
        )
        .withColumn("before_from_outside", lag("from_outside", 1, False).over(window))
        .withColumn("before_from_inside", lag("from_inside", 1, True).over(window))
        .drop("_flips", "_settled_at")
    )
