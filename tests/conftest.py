"""Shared fixtures for a small local Spark session and the test data folders."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barsignals.session import build_session
from barsignals.sources.inputs import SCHEMAS
from barsignals.sources.warehouse import Warehouse
from tests import awkward
from tests.building import write_tables
from tests.settings import LARGE_INPUT_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable]:
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def plan_of(capsys) -> Callable:
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
