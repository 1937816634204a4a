"""Shared fixtures: one local Spark session for the suite, and the test-data folders.

TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1 (and `odd`).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("postline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    """A new folder for one test's tables and checkpoints."""
    return str(tmp_path)
