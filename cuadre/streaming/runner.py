"""Helpers for idempotent streaming writes, so a micro-batch replayed after a restart is counted only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.sql import exprs, aliased_columns
from cuadre.operators.skew import Keys, join_null_safe
from cuadre.scratch import scratch_scope, materialize
from cuadre.sources.datasets import Dataset

BatchHandler = Callable[[DataFrame, int], object]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler`` and checkpoints under ``output``.

    If ``every`` is a trigger interval such as ``"10 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{output}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def update_running_totals(
    dataset: Dataset, parts: DataFrame, key: Keys, batch_id: int, **aggregates: str
) -> DataFrame:
    """Merge a micro-batch into the stored running totals and return the totals for the affected keys.

    The aggregates must support re-aggregating partial results, as sums do. Each stored row records the ID of
    the last batch that updated it, so a replayed batch is not counted twice.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(*key).agg(
                *aliased_columns(**aggregates, batch_id="max(batch_id)")
            )
        )

    totals = aggregate_by_key(parts.withColumns(exprs(batch_id=f"{batch_id}L")))
    if dataset.exists():
        existing = join_null_safe(
            dataset.read_near(totals, key), totals.select(*key), key, "left_semi"
        )
        unapplied = join_null_safe(
            totals,
            existing.filter(f"batch_id >= {batch_id}").select(*key),
            key,
            "left_anti",
        )
        totals = aggregate_by_key(existing.unionByName(unapplied))
    dataset.upsert(totals, key)
    return totals
