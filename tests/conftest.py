import os
from pathlib import Path

import pytest

from railtide.session import start_session
from tests.support import NetworkBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST, to expose unintended session time zone conversions."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with start_session("railtide tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def network(spark, tmp_path):
    return NetworkBuilder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
