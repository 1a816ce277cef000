"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from usagelake.session import configure


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="usagelake-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("usagelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(scratch)
    configure(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")
