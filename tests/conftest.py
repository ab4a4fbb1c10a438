"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("claimscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="claimscope-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint folder for one test."""
    from claimscope.sources import new_run_dir

    return new_run_dir(spark, "tests")
