from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bidloom import settings
from bidloom.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.SMALL_INPUT_BYTES.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 60)
    configure(settings.TINY_INVENTORY_BYTES.key, 0)
    configure(settings.BROADCAST_INVENTORY_BYTES.key, 0)
    configure(settings.OFFERS_PER_PAGE.key, 3)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def week_dir() -> str:
    """Return the path to a dataset with enough traffic for statistical assertions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")
