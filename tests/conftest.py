"""Shared fixtures for the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from freightflow.session import build_session, setting
from freightflow.sources.storage import Storage
from tests.helpers import LARGE_DATA_CONFIG, QueryResult, rows, write_tables
from tests.odd_tables import generate_edge_case_tables, generate_sparse_network

# These settings only reduce the fixed overhead of running many tiny queries.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local session with cross joins disabled and a DST time zone, which must not affect any result."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", {**config, **FAST_STARTUP_CONFIG})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with ExitStack() as stack:
        for key, value in LARGE_DATA_CONFIG.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sparse"), **generate_sparse_network())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory. Unspecified tables are empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def storage_with(spark, tmp_path, tables):
    """Return a factory for a ``Storage`` rooted at ``tmp_path`` whose input tables contain the given rows."""
    return lambda **table_rows: Storage(
        spark, str(tmp_path), tables(**table_rows) if table_rows else None
    )


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Start the queries for a module's selected ``parametrize_query`` tests.

    They run concurrently, since a single query leaves most cores idle.
    """

    def run_query(query, data_dir, config):
        session = spark.newSession()
        for key, value in config.items():
            session.conf.set(key, value)
        df = query(session, data_dir)
        return QueryResult(df.columns, rows(df))

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    futures = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["folder"])
        for test in tests
    )
    with ThreadPoolExecutor(5) as pool:
        for query, folder in futures:
            config = LARGE_DATA_CONFIG if folder in ("odd_dir", "sparse_dir") else {}
            futures[query, folder] = pool.submit(
                run_query, query, request.getfixturevalue(folder), config
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, folder):
    """Return the columns and sorted rows produced by the query of a ``parametrize_query`` test."""
    return started_queries[query, folder].result()


@pytest.fixture
def data_dir(request, folder):
    """Return the data directory from the fixture named by the ``folder`` test parameter."""
    return request.getfixturevalue(folder)
