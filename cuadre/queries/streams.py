"""Queries that run a streaming job until all available input is processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.queries.common import columns
from cuadre.scratch import new_scratch_path
from cuadre.sources.tables import ParquetTables
from cuadre.streaming.fees import MonthlyFeeAggregator
from cuadre.streaming.orders import OrderStatusTracker
from cuadre.streaming.payments import PaymentMatcher
from cuadre.streaming.workbooks import WorkbookUpsert


def stream_workbook_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from the workbook stream and return each record's latest version and occurrence count."""
    tables = ParquetTables(spark, data_dir)
    job = WorkbookUpsert(spark, tables.glossary, new_scratch_path(spark, "stream"))
    job.start(tables.stream("workbooks")).awaitTermination()
    return columns(
        job.records(),
        "dataset source_file row_index store record_id order_id occurred_at amount copies",
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status and payout from the stream of sales exports."""
    tables = ParquetTables(spark, data_dir)
    job = OrderStatusTracker(spark, new_scratch_path(spark, "stream"))
    job.start(tables.stream("order_rows")).awaitTermination()
    return columns(
        job.current.read(),
        "store order_id source_file snapshots row_count status payout first_seen",
    )


def stream_monthly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fees by store, month and category, deduplicating each charge to its latest version."""
    tables = ParquetTables(spark, data_dir)
    job = MonthlyFeeAggregator(
        spark, tables.glossary, new_scratch_path(spark, "stream")
    )
    job.start(tables.stream("charge_rows")).awaitTermination()
    return columns(
        job.totals.read(), "store charge_month category charges voided amount"
    )


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the charge and cash streams by payment and report whether either side is still pending."""
    tables = ParquetTables(spark, data_dir)
    job = PaymentMatcher(spark, new_scratch_path(spark, "stream"))
    job.start(
        tables.stream("charge_rows"), tables.stream("cash_lines")
    ).awaitTermination()
    return columns(
        job.status.read(), "store run_id payment_id charges billed movements cash state"
    )
