"""Shared fixtures: the Spark session and the input tables for the bank job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cellferry import Workspace, build_session
from tests import awkward_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a function mapping a dataset (``awkward``, ``empty`` or a scale factor like ``sf0.01``) to its directory."""
    generated_dirs = {}

    def get_data_dir(name: str) -> str:
        if name.startswith("sf"):
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        if name not in generated_dirs:
            generated_dirs[name] = tmp_path_factory.mktemp(name)
            awkward_tables.write(
                generated_dirs[name], rows={"awkward": 400, "empty": 0}[name]
            )
        return str(generated_dirs[name])

    return get_data_dir
