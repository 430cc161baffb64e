"""Shared fixtures for the SparkSession and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.frames import settings
from tests.support.odd_helpdesk import write_edge_case_helpdesk
from ticket_marts.operators.sequences import HOT_KEY_SETTING
from ticket_marts.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Xmn512m -Duser.timezone=UTC -Dderby.system.home={base_dir}"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small helpdesk dataset with nulls, ties, duplicates and hot keys."""
    return write_edge_case_helpdesk(tmp_path_factory.mktemp("odd-helpdesk"))


@pytest.fixture
def small_keys_are_hot(spark: SparkSession) -> Iterator[None]:
    """Detect hot keys by row share alone, so that small inputs also trigger skew handling."""
    with settings(spark, {HOT_KEY_SETTING: "0"}):
        yield
