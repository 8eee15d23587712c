"""Queries for order-to-cash reconciliation and for auditing billed charges against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.operators.close import cash
from cuadre.queries.common import build_close_plan, columns


def settlement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly settlement totals and summary statistics for the withholding tax rate across payments."""
    return columns(
        build_close_plan(spark, data_dir).settlement_stats,
        """store period settlements gross fee tax net refunds net_all rated rate_mean rate_stddev rate_median
        at_median""",
    )


def cash_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net cash per payment, using the best available feed in each download run."""
    return columns(
        cash.cash_by_payment(build_close_plan(spark, data_dir).movements),
        "store run_id payment_id feed movements cash",
    )


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale's payout against the cash received."""
    return columns(
        build_close_plan(spark, data_dir).reconciled,
        "store period source_file row_index order_id payments payout cash difference outcome shipping_explained",
    )


def top_cash_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest payout-to-cash differences per store and month, plus one row aggregating the rest."""
    return columns(
        build_close_plan(spark, data_dir).top_cash_differences,
        "store period place order_id row_count payout cash difference",
    )


def order_to_cash_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's sales by first billing month and first payout month."""
    return columns(
        cash.order_to_cash_lag(build_close_plan(spark, data_dir).reconciled),
        "store period charge_month cash_month row_count payout payout_share",
    )


def payment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payout against cash for each cluster of sales linked by shared packs or payments."""
    return columns(
        build_close_plan(spark, data_dir).payment_clusters,
        "store period cluster_key sale_rows payments payout cash agrees",
    )


def orphan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreversed fees billed for orders that are missing from the sales export."""
    return columns(
        build_close_plan(spark, data_dir).orphan_charges,
        "store period order_key charges amount",
    )


def unreversed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled sales whose billed fees were never reversed."""
    return columns(
        build_close_plan(spark, data_dir).unreversed_cancellations,
        "store period source_file row_index order_id status charges amount",
    )


def partial_refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partially refunded sales whose commission was deducted twice, with the amount to add back."""
    return columns(
        build_close_plan(spark, data_dir).partial_refunds,
        """store period source_file row_index order_key commission reversed refund expected_refund payout cash
        by_cash accepted""",
    )
