"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from forecourt.sources.scratch import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the folder containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])
