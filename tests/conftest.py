"""Fixtures shared by all tests."""

import os

import pytest

from barwright.session import build_session
from tests.odd_dataset import write_dataset
from tests.support import STRESS_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "barwright-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture(params=["usual", "strained"])
def any_session(request):
    """Run a test with the default Spark settings, and again with ``STRESS_SETTINGS``."""
    if request.param == "strained":
        request.getfixturevalue("strained")
