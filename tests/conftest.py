"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import create_large_data_session, write_data_folder
from tests.odd_tables import make_edge_case_tables
from tickerloom.queries.catalog import QUERIES
from tickerloom.session import build_session

# Most test jobs are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    return create_large_data_session(spark, partitions=3)


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    """Input directory, parametrized over the sample tables and hand-built edge-case tables."""
    if request.param == "sample":
        return sample_dir
    return write_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "queries(*names): the named queries that a test reads"
    )


@pytest.fixture(scope="session")
def results(request, spark, large_spark, data_dir, sample_dir):
    """Run the queries marked on the selected tests once, in parallel, and yield a result lookup.

    The edge-case tables use the large-data plans, so that both kinds of plan are covered.
    """

    def run_query(name):
        return QUERIES[name](
            spark if data_dir == sample_dir else large_spark, data_dir
        ).toArrow()

    marks = [
        mark for item in request.session.items for mark in item.iter_markers("queries")
    ]
    query_names = dict.fromkeys(name for mark in marks for name in mark.args)
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)
