"""Streaming upserts into a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from twinshelf.datasets import text_fields
from twinshelf.functions.text import normalize
from twinshelf.functions.values import parse_number
from twinshelf.operators.frames import alias_columns
from twinshelf.streaming.runner import StreamJob, write_stream_to_table


def upsert_catalog(rows: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Upsert each id's first record by ``line_no``, normalized and with a ``versions`` count, in any arrival order."""
    normalized_columns = {
        f"{name}_norm": normalize(name) for name in text_fields(rows.columns)
    } | {"price": parse_number("price")}
    catalog_df = (
        rows.select("id", "line_no", *alias_columns(**normalized_columns))
        .groupBy("id")
        .agg(
            *alias_columns(line_no=F.min("line_no"), versions=count("*")),
            *[min_by(name, "line_no").alias(name) for name in normalized_columns],
        )
    )
    return write_stream_to_table(catalog_df, output, every, keys=["id"])
