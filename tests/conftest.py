"""Shared fixtures: one local Spark session for the whole test run, and the
folder of generated input tables (TEST_DATA_DIR, holding sf0.001, sf0.01 and
sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest

from neighbourly.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="neighbourly-tests-")
    session = build_session(
        "local[4]",
        app_name="neighbourly-tests",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def ratings_frame(spark, rows):
    """A ratings table (user_id, item_id, rating) from Python tuples."""
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double")
