"""Incrementally update each order's latest status and payout as sales exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.dates import month_of
from cuadre.functions.numbers import sum_or_null
from cuadre.functions.sql import exprs, aliased_columns
from cuadre.operators.sales import clean_sales
from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize
from cuadre.sources.datasets import Dataset
from cuadre.streaming.runner import update_running_totals, start_stream

_ORDER_KEY = ("store", "order_id")
_SNAPSHOT_KEY = (*_ORDER_KEY, "source_modified_at", "source_file")


class OrderStatusTracker:
    """Aggregates each order per export first, since a file may span micro-batches, then selects the latest snapshot."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.snapshots = Dataset(
            spark, output, "order_snapshots", ["seen_month"], index_by=_ORDER_KEY
        )
        self.current = Dataset(
            spark, output, "current_orders", ["seen_month"], index_by=_ORDER_KEY
        )

    def start(self, order_rows: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over ``order_rows``."""
        sales = clean_sales(
            order_rows.select(*_SNAPSHOT_KEY, "row_index", "status", "total")
        )
        order_lines = sales.filter("order_id IS NOT NULL").selectExpr(
            *_SNAPSHOT_KEY,
            "row_index AS first_row",
            "status",
            "1L AS row_count",
            "total AS payout",
        )
        return start_stream(order_lines, self.apply, self.output, "orders", every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the snapshots, then recompute the affected orders from all their snapshots."""
        affected = update_running_totals(
            self.snapshots,
            batch_df.withColumns(exprs(seen_month=month_of("source_modified_at"))),
            ["seen_month", *_SNAPSHOT_KEY],
            batch_id,
            first_row="min(first_row)",
            status="min_by(status, first_row)",
            row_count="sum(row_count)",
            payout=sum_or_null("payout"),
        )
        latest_snapshot_expr = (
            "max(struct(source_modified_at, source_file, row_count, status, payout))"
        )
        orders = (
            join_null_safe(
                self.snapshots.read_near(affected, _ORDER_KEY),
                affected.select(*_ORDER_KEY).distinct(),
                _ORDER_KEY,
                "left_semi",
            )
            .groupBy(*_ORDER_KEY)
            .agg(
                *aliased_columns(
                    newest=latest_snapshot_expr,
                    snapshots="count(*)",
                    first_seen="min(source_modified_at)",
                )
            )
            .select(
                *_ORDER_KEY,
                "newest.*",
                "snapshots",
                "first_seen",
                *aliased_columns(seen_month=month_of("first_seen")),
            )
        )
        self.current.upsert(materialize(orders), _ORDER_KEY)
