from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plantspark import build_session
from plantspark.queries.plant import Plant
from plantspark.session import (
    BUCKET_BYTES,
    MAX_BLOCK_ROWS,
    MAX_KEY_ROWS,
    MAX_LISTED_KEYS,
)
from plantspark.sources.layers import Layer
from tests.odd_plant import write_edge_case_plant


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sessions(spark: SparkSession) -> dict[str, SparkSession]:
    """Return sessions whose thresholds force small tables through each large-table partitioning layout.

    They also vary settings that must not affect results, such as the time zone and ANSI mode.
    """
    configs_by_layout = {
        "whole": {},
        "blocks": {
            MAX_KEY_ROWS.key: 40,
            "spark.sql.session.timeZone": "America/New_York",
        },
        "ranges": {
            MAX_KEY_ROWS.key: 1,
            MAX_BLOCK_ROWS.key: 60,
            BUCKET_BYTES.key: 100,
            "spark.sql.ansi.enabled": False,
        },
        "one large": {MAX_KEY_ROWS.key: 300, MAX_BLOCK_ROWS.key: 500},
        "too many to list": {
            MAX_KEY_ROWS.key: 300,
            MAX_BLOCK_ROWS.key: 500,
            MAX_LISTED_KEYS.key: 0,
        },
    }
    sessions_by_layout = {layout: spark.newSession() for layout in configs_by_layout}
    for layout, session in sessions_by_layout.items():
        for key, value in configs_by_layout[layout].items():
            session.conf.set(key, value)
    return sessions_by_layout


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample plants sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_plant(tmp_path_factory.mktemp("odd_plant"))


@pytest.fixture
def plant(spark: SparkSession, odd_dir: str) -> Plant:
    return Plant(spark, odd_dir)


@pytest.fixture
def layer(spark: SparkSession, tmp_path: Path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))
