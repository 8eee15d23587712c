"""Shared Spark helpers for the corpus operators: row keys, SQL let bindings and materialization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.scratch import materialize

TEXT = "coalesce(CAST(text AS STRING), '')"
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(text_hash: str = f"xxhash64({TEXT})") -> str:
    """Return SQL for a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last.

    All keys are cast to exactly the same type. Otherwise, a join would cast one side and reshuffle it.
    """
    return f"CAST(struct(doc_id IS NULL, doc_id, {text_hash}) AS {KEY_TYPE})"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT} AS text")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``. Rows with the same id and text share a key."""
    return documents.selectExpr(f"{document_key()} AS key", f"{TEXT} AS text")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``key`` and the full input row, nested in a ``row`` struct to avoid clashes with intermediate columns."""
    return documents.select(
        F.expr(document_key()).alias("key"), F.struct("*").alias("row")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if its input files are so few and small that most cores would be idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_cores)
        if size_bytes < split_bytes and 0 < len(df.inputFiles()) < n_cores / 2
        else df
    )


def let(body: str, /, **bindings: str) -> str:
    """Return a SQL expression that evaluates each binding once, however often a lambda in ``body`` references it."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def settle(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and immediately clean up its upstream shuffle files."""
    conf = frame.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(frame)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
