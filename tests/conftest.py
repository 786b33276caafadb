"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` is read from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]")
               .appName("deflator-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
