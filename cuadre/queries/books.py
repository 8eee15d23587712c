"""Queries on each close's sales, charges and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs.close import report_unusable
from cuadre.operators.close import sales
from cuadre.queries.common import build_close_plan, columns
from cuadre.scratch import new_scratch_path
from cuadre.session import run_concurrently


def select_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run used to close each store and month. Stores without a usable run are written to a report."""
    close = build_close_plan(spark, data_dir)
    closes, _ = run_concurrently(
        spark,
        lambda: close.closes,
        lambda: report_unusable(close, new_scratch_path(spark, "runs")),
    )
    return columns(closes, "store period run_id site tier candidates")


def unusable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with no usable run, and runs whose manifest specifies an unknown country."""
    return columns(
        build_close_plan(spark, data_dir).unusable_downloads, "store run_id problem"
    )


def close_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close's sales with costs made positive, the implied coupon derived and after-sales rows flagged."""
    return columns(
        build_close_plan(spark, data_dir).sales,
        """store period source_file row_index order_id pack_id status sku sold_at in_period units unit_price gmv
        ship_income subsidy fee_and_tax ship_cost refund coupon payout blank_total abnormal""",
    )


def charge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close's charges, with reversals linked to the original fee and each fee assigned to a bucket."""
    return columns(
        build_close_plan(spark, data_dir).ledger,
        """store period source_file row_index doc charge_id reverses_id sale_key pack_key payment_id detail channel
        status charged_at sold_at amount in_period is_reversal fee parent_channel bucket fee_level""",
    )


def order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order and pack ID in each close's export, flagging those that appear in the month's sales."""
    return columns(
        build_close_plan(spark, data_dir).order_keys, "store period order_key in_month"
    )


def linked_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges from any bill that match the month's sales on either the sale key or the pack key."""
    return columns(
        build_close_plan(spark, data_dir).linked,
        "store period source_file row_index order_key matched_on bucket is_reversal in_period amount",
    )


def billing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's billing day and the cycles overlapping the month, flagging missing or open bills."""
    return columns(
        build_close_plan(spark, data_dir).cycles,
        "store period bill_month cycle_day cycle_start cycle_end present still_open",
    )


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and order composition metrics per store and month."""
    return columns(
        build_close_plan(spark, data_dir).sales_metrics,
        """store period row_count orders units gmv ship_income subsidy fee_and_tax ship_cost refund coupon payout
        abnormal_rows blank_total_rows flagged_rows multi_unit_rows multi_sku_orders""",
    )


def coupon_denominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each seller-funded coupon value implied by the month's payouts."""
    return columns(
        sales.coupon_denominations(build_close_plan(spark, data_dir).month_sales),
        "store period coupon row_count amount",
    )


def linked_fee_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees billed on the month's orders and the implied withheld tax."""
    return columns(
        build_close_plan(spark, data_dir).order_metrics,
        """store period commission commission_reversed shipping shipping_reversed return_fee withheld withheld_rate
        vat_in_gmv""",
    )


def bill_level_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount of each account fee per store and month, with unregistered amounts in separate rows."""
    return columns(
        build_close_plan(spark, data_dir).bill_level_fees,
        "store period fee bucket amount bucket_total",
    )


def unknown_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee names missing from the glossary, and registered fees billed at the wrong level."""
    return columns(
        build_close_plan(spark, data_dir).unknown_fees,
        "store period finding detail charges amount channels",
    )


def channel_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's charges by settlement channel and the amount still payable by the seller."""
    return columns(
        build_close_plan(spark, data_dir).bill_metrics,
        """store period billed deducted invoiced cancelled deducted_rows invoiced_rows cancelled_rows reversed
        by_name payable""",
    )


def bill_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total payable and paid amounts per bill, and the portion of payments applied to the month's charges."""
    return columns(
        build_close_plan(spark, data_dir).bill_payments,
        "store period bill_month has_file bill_payable paid credit_notes applied pay_types last_paid_on complete",
    )


def fee_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the month's fees by description and channel, with subtotals and share of sales."""
    return columns(
        build_close_plan(spark, data_dir).fee_detail,
        "store period scope channel detail charges amount invoice_reversals note_reversals gmv_share",
    )


def fee_basis_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fee line of the statement with the month's bill."""
    return columns(
        build_close_plan(spark, data_dir).fee_basis_compare,
        "store period item statement billed difference",
    )


def warehouse_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse fee reports against the corresponding billed fees."""
    return columns(
        build_close_plan(spark, data_dir).warehouse_fee_totals,
        "store period sheets reported billed missing_bills outcome",
    )


def storage_accrual_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily storage accruals with billed storage fees."""
    return columns(
        build_close_plan(spark, data_dir).storage_accruals,
        "store period cycle_day first_day last_day days_covered accrued billed difference",
    )
