"""Shared Spark session and test data fixtures."""

import os

import pytest

from tapwarden.operators.labels import ClassDictionary
from tapwarden.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.training_tables import write_training_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tapwarden-tests",
        {
            # Allow one retry per task, as needed on a cluster that loses an executor.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of sample tables with enough flows to train on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Directory of small tables containing edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    """Directory with the saved models and empty traffic tables."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def training_dir(tmp_path_factory) -> str:
    """Directory of small splits whose classes are separable by a few features."""
    folder = tmp_path_factory.mktemp("training")
    write_training_tables(folder)
    return str(folder)


@pytest.fixture
def folder(tmp_path) -> str:
    """Output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def three_classes() -> ClassDictionary:
    return ClassDictionary(("Benign", "DoS", "Probe"), high_priority=(1,))
