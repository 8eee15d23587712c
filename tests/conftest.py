"""Shared fixtures for the local Spark session and the sample data directory."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cuadre.session import STARTUP_CONF, apply_default_settings
from cuadre.sources.datasets import SEGMENT_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **STARTUP_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = apply_default_settings(
        SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_segments(spark: SparkSession) -> Iterator[None]:
    """Set the segment size of indexed datasets to ten rows."""
    spark.conf.set(SEGMENT_ROWS, "10")
    yield
    spark.conf.unset(SEGMENT_ROWS)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
