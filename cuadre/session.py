"""Spark session configuration. These settings affect performance only, never results.

They apply only to sessions created by :func:`start_session` or passed to :func:`apply_default_settings`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Session config key: whether opening a table may tune the session's settings for that table's size.
FIT_TO_INPUT = "spark.cuadre.fitToInput"

TUNING_CONF = {
    FIT_TO_INPUT: "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join when partitions are small at runtime: long keys with common prefixes sort slowly.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress well, so their size on disk underestimates the memory needed to broadcast them.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Rows are small but expensive to parse and sort, so even a small shuffle benefits from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # HotSpot does not JIT-compile larger methods, so wide parsing stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Inferred not-null filters would run the text parsers a second time for every join key.
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM's case mappings are sufficient for Spanish and avoid loading ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

LARGE_INPUT_BYTES = 2**30
LARGE_INPUT_CONF = {
    # A join that AQE converts to a broadcast after its shuffle gets about one task per key, with no skew splitting.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# This much Parquet decompresses to a shuffle partition that a task can sort in memory.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

# Settings that only take effect when the session is created.
STARTUP_CONF = {
    # A monthly close compiles several hundred generated classes, some of which are reused across many steps.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site costs several calls into the JVM for every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_CONF
) -> SparkSession:
    """Apply the library's default settings without overriding any already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Tune the session for the input size, scaling up shuffle partitions unless their count is set explicitly."""
    if spark.conf.get(FIT_TO_INPUT, None) != "true":
        return
    if input_bytes > LARGE_INPUT_BYTES:
        apply_default_settings(spark, LARGE_INPUT_CONF)
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        required_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        current_partitions = int(
            spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
        )
        spark.conf.set(conf_key, max(required_partitions, current_partitions))


def start_session(app_name: str = "cuadre") -> SparkSession:
    """Return a tuned session; master and resources come from ``spark-submit``."""
    return apply_default_settings(
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONF).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
