"""Helpers for staging intermediate tables in shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cuadre.filesystem import Location

_SCOPED_LOCATIONS: ContextVar[list[Location] | None] = ContextVar(
    "scratch_in_scope", default=None
)

# A narrow table of this size on disk still fits comfortably in driver and executor memory once decompressed.
MAX_BROADCAST_BYTES = 8 * 2**20


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuadre-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/cuadre-{label}-{uuid.uuid4().hex}"


def register_for_cleanup(location: Location) -> None:
    """Register a newly created directory for deletion when the active scratch scope ends, or at application exit."""
    location.discard_at_exit()
    if (scoped_locations := _SCOPED_LOCATIONS.get()) is not None:
        scoped_locations.append(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate in long-running applications."""
    scoped_locations: list[Location] = []
    token = _SCOPED_LOCATIONS.set(scoped_locations)
    try:
        yield
    finally:
        _SCOPED_LOCATIONS.reset(token)
        for location in scoped_locations:
            location.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning for each reader, and gives Spark accurate size
    statistics, so it broadcasts the table only when it is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    register_for_cleanup(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table within ``MAX_BROADCAST_BYTES``, unless auto-broadcast is disabled.

    Intended for joins with a much larger table. ``spark.sql.autoBroadcastJoinThreshold`` considers only the
    small side of the join and ignores the cost of shuffling the large side.
    """
    broadcast_enabled = not staged_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    size_bytes = int(
        staged_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        staged_df.hint("broadcast")
        if broadcast_enabled and size_bytes <= MAX_BROADCAST_BYTES
        else staged_df
    )
