"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from cellcast.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Increase the JVM code cache because the suite generates thousands of classes.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    limits = {"spark.cellcast.broadcastBytes": "4000", "spark.cellcast.taskRows": "25"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture(scope="class")
def side_by_side(request: pytest.FixtureRequest) -> Callable:
    """Run a check concurrently for the ``job`` of every selected test in a class, giving each test its own result.

    Jobs on tiny tables spend most of their time in Spark planning and scheduling, so they parallelise well.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    futures = {}

    def get_result(check: Callable, job: Callable):
        if not futures:
            with ThreadPoolExecutor(6) as pool:
                futures.update(
                    {
                        selected_job: pool.submit(check, selected_job)
                        for selected_job in jobs
                    }
                )
        return futures[job].result()

    return get_result
