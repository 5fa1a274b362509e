"""Shared fixtures: a local Spark session and the test data directories."""

import os

import pytest

from feedloom.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    """Return the paths of two pre-generated datasets, plus an edge-case and an empty dataset built here."""
    if not (generated_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return {
        "small": f"{generated_dir}/sf0.001",
        "medium": f"{generated_dir}/sf0.01",
        "awkward": samples.write_folder(
            tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
        ),
        "empty": samples.write_folder(tmp_path_factory.mktemp("empty"), {}),
    }
