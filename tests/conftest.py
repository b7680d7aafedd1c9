import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.records import write_exports
from tillworks.session import SHARED_FOLDER_SETTING, build_session
from tillworks.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        # Retry each failed task once, as a cluster would after losing an executor.
        "local[*,2]",
        {
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # The +05:45 offset exposes date or hour logic that uses the session time zone instead of UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def started_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, started_cases) -> Callable:
    """Provide a function that returns ``func(**params)`` for the current case of a parametrized test.

    Small Spark jobs leave most cores idle, so the first case submits all selected cases to a thread pool.
    """

    def run_concurrently(func: Callable):
        if request.node.nodeid not in started_cases:
            pool = ThreadPoolExecutor(max_workers=6)
            for case in request.session.items:
                if case.function is request.function:
                    started_cases[case.nodeid] = pool.submit(
                        func, **case.callspec.params
                    )
            pool.shutdown(wait=False)
        return started_cases.pop(request.node.nodeid).result()

    return run_concurrently


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing one year of realistic, dirty feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory containing small feeds with many ties, hot keys and extreme values."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory containing empty feeds."""
    return write_exports(tmp_path_factory.mktemp("empty"))
