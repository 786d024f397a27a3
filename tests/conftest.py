"""Shared fixtures: one local Spark session, the test-table folders, small literal tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from compare import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.join(REPO, "tests"))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (REPO, os.path.join(REPO, "tests"), os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from sightline.session import build_session

    ckpt = tempfile.mkdtemp(prefix="sightline-tests-")
    session = build_session("local[4]", app_name="sightline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture
def tables(tmp_path, spark):
    """Write small literal tables as ``<name>.parquet`` and return their folder."""

    def make(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return make
