from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.support import data_folder, query_duckdb
from twinshelf.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use fewer shuffle partitions, since task startup dominates the operators' many short jobs on small inputs."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def tiny() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="package")
def tiny_texts(tiny) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in query_duckdb(tiny, "FROM documents ORDER BY doc_id")
    }
