from __future__ import annotations

import multiprocessing
from collections.abc import Iterator
from multiprocessing.pool import AsyncResult

import pytest
from pyspark.sql import SparkSession

from tests import tables, tree_runs
from tests.support import data_folder
from twinshelf.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Make small inputs behave like large ones: many partitions and no automatic broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return tables.write(
        tables.make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def barren(tmp_path_factory) -> str:
    return tables.write(
        tables.make_degenerate_tables(), tmp_path_factory.mktemp("barren")
    )


@pytest.fixture(scope="session")
def tree_run(small, tmp_path_factory) -> Iterator[AsyncResult]:
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            tree_runs.run_all, (small, str(tmp_path_factory.mktemp("trees")))
        )


@pytest.fixture(scope="session", autouse=True)
def start_trees_early(request) -> None:
    """Train the full-size ensembles in the background, since they run thousands of short sequential jobs."""
    if any("tree_run" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("tree_run")
