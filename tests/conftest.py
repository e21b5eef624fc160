import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snaptrain.session import build_session
from snaptrain.sources.workspace import Workspace
from tests import awkward
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to check that no result depends on the session zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("snaptrain tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample workspaces `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.generate_input_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def workspace_with(spark, tmp_path) -> Callable[..., Workspace]:
    """Return a workspace factory that takes rows by table name. Repeated calls append files."""

    def build_workspace(**tables: list[dict]) -> Workspace:
        source = write_tables(tmp_path / "source", **tables)
        return Workspace(spark, source, str(tmp_path / "target"))

    return build_workspace


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
