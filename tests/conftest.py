import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from boxtally.distributed import ordered
from boxtally.jobs.warehouse import Warehouse
from boxtally.session import build_session, using_settings
from tests import messy
from tests.build import write_data_folder
from tests.compare import to_sorted_tuples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def samples_dir() -> str:
    """Return the root directory of the realistic sample datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_dir: str) -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables covering a wide range of edge cases."""
    return messy.write_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a helper that runs a query on the given game logs and other tables.

    The helper returns sorted tuples, selecting only ``columns`` if given.
    """

    def run_query(
        query: Callable, logs: list[dict], *columns: str, **tables: list[dict]
    ) -> list[tuple]:
        folder = write_data_folder(
            tmp_path_factory.mktemp("tables"), player_game_logs=logs, **tables
        )
        return to_sorted_tuples(query(spark, folder), *columns)

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Adjust the slicing thresholds so that small groups are split like large ones."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(ordered, "SLICES_PER_TASK", 50)
    monkeypatch.setattr(ordered, "LARGE_GROUP_HITS", 1)
