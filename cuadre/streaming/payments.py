"""Incrementally track whether each payment has been billed, paid out or both as either feed arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.numbers import sum_or_zero, totals
from cuadre.functions.sql import exprs, case_when
from cuadre.functions.text import normalize_id
from cuadre.keys import LINEAGE_COLUMNS, ROW_KEY, RUN
from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize
from cuadre.sources.datasets import Dataset
from cuadre.sources.feeds import (
    cash_feed_expr,
    parse_cash_headers,
    parse_cash_movements,
)
from cuadre.streaming.runner import update_running_totals, start_stream

_PAYMENT_KEY = (*RUN, "payment_id")
_FILE_KEY = ("run_day", "source_file")


def _with_run_day(df: DataFrame) -> DataFrame:
    """Add the ``run_day`` partition column. Each key belongs to one run, so a batch can skip earlier days' partitions."""
    return df.withColumns(exprs(run_day="substr(run_id, 1, 8)"))


class PaymentMatcher:
    """Aggregates charges and cash into one row per payment, which avoids join fan-out and allows any arrival order.

    A cash line cannot be parsed without its file's header. Lines that arrive before it are buffered in a separate table.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.status = Dataset(
            spark,
            output,
            "payment_status",
            ["run_day"],
            index_by=["store", "payment_id"],
        )
        self.layouts = Dataset(spark, output, "cash_layouts", ["run_day"])
        self.waiting = Dataset(spark, output, "waiting_cash_lines", ["run_day"])

    def start(
        self, charge_rows: DataFrame, cash_lines: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over the union of ``charge_rows`` and ``cash_lines``."""
        charges = charge_rows.filter("amount IS NOT NULL").selectExpr(
            *RUN, f"{normalize_id('payment_id')} AS payment_id", "amount AS billed"
        )
        lines = cash_lines.filter(
            f"{cash_feed_expr()} = 'settlement' AND line_text <> ''"
        )
        return start_stream(
            charges.unionByName(lines, allowMissingColumns=True),
            self.apply,
            self.output,
            "payments",
            every,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Buffered lines are deleted only after they have been added to the totals."""
        batch_df = materialize(batch_df)
        lines = _with_run_day(
            batch_df.filter("line_text IS NOT NULL").select(
                *LINEAGE_COLUMNS, "line_text"
            )
        )
        self.layouts.upsert(parse_cash_headers(lines, "run_day"), _FILE_KEY)
        layouts = self.layouts.read_near(lines, _FILE_KEY).drop("run_day")
        if self.waiting.exists():
            lines = materialize(
                lines.unionByName(
                    self.waiting.read_near(lines, _FILE_KEY)
                ).dropDuplicates(list(ROW_KEY))
            )

        charges = batch_df.filter("billed IS NOT NULL").selectExpr(
            *_PAYMENT_KEY, "1L AS charges", "billed"
        )
        cash_movements = parse_cash_movements(lines, layouts).selectExpr(
            *_PAYMENT_KEY, "1L AS movements", "net AS cash"
        )
        unmatched_cases = {
            f"{sum_or_zero('movements')} = 0": "awaiting_cash",
            f"{sum_or_zero('charges')} = 0": "unbilled",
        }
        update_running_totals(
            self.status,
            _with_run_day(
                charges.unionByName(cash_movements, allowMissingColumns=True).filter(
                    "payment_id IS NOT NULL"
                )
            ),
            ["run_day", *_PAYMENT_KEY],
            batch_id,
            charges=sum_or_zero("charges"),
            movements=sum_or_zero("movements"),
            **totals("billed", "cash"),
            state=case_when(unmatched_cases, "matched"),
        )
        self.waiting.upsert(
            join_null_safe(lines, layouts, ["source_file"], "left_anti"),
            _FILE_KEY,
            lines,
        )
