"""Month-end close queries: earnings, statements, bridges, checks and publication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs import close as jobs
from cuadre.jobs.reports import write_report_set
from cuadre.operators.close import checks, provenance, statements
from cuadre.operators.close.selection import join_close_tables
from cuadre.plans.close import Close
from cuadre.plans.downloads import DownloadTables
from cuadre.plans.selection import Selection
from cuadre.queries.common import (
    build_close_plan,
    columns,
    load_dictionaries,
    load_download_tables,
)
from cuadre.scratch import new_scratch_path
from cuadre.sources.catalog import mark_incomplete_as_failed
from cuadre.sources.tables import FrameTables, ParquetTables

_IMPACT_COLUMNS = (
    "store period site used_run best_run source_file report failure effect"
)


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the close for each store and month, write the earnings and check results, and read the records back."""
    return columns(
        jobs.close_months(
            build_close_plan(spark, data_dir), new_scratch_path(spark, "close")
        ).read(),
        """store period site run_id orders gmv ship_income coupon refund partial_adj commission ship_cost
        return_fee unknown_order bill_fees contribution withheld payout payable paid incomplete""",
    )


def close_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings per store and month directly from the raw sales and billing workbooks.

    ``failed_files`` and ``failed_paths`` hold the count and paths of unreadable exports excluded from the totals.
    These include exports that prevented the close from using a better run, reported as ``lost_run``.
    """
    tables = ParquetTables(spark, data_dir)
    close_plan = Close(DownloadTables(tables["workbooks"], **load_dictionaries(tables)))
    metrics_df = join_close_tables(
        close_plan.earnings.filter("usable"), close_plan.order_shapes
    )
    return columns(
        provenance.with_failed_paths(metrics_df, close_plan.failed_downloads),
        """store period run_id orders gmv ship_income coupon refund partial_adj commission ship_cost return_fee
        unknown_order bill_fees contribution withheld payout failed_files lost_run failed_paths""",
    )


def failed_download_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each undecodable file's impact on a close: missing data, a better run rejected, or a blocked close."""
    return columns(
        Selection(load_download_tables(spark, data_dir)).failed_downloads,
        _IMPACT_COLUMNS,
    )


def short_download_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of treating empty and incomplete exports as failed, and which months have a fallback run."""
    tables = ParquetTables(spark, data_dir)
    strict_inputs = {
        "export_files": mark_incomplete_as_failed(tables["export_files"]),
        "glossary": tables["glossary"],
    }
    return columns(
        Selection(FrameTables(spark, strict_inputs)).failed_downloads, _IMPACT_COLUMNS
    )


def metrics_history(
    spark: SparkSession, data_dir: str, built_on: date = date(2026, 3, 1)
) -> DataFrame:
    """Upsert every close into the metrics library and return its records with month-over-month changes."""
    metrics_library = jobs.upsert_metrics_library(
        build_close_plan(spark, data_dir), new_scratch_path(spark, "library"), built_on
    )
    return columns(
        jobs.with_monthly_changes(metrics_library.read()),
        """store period site run_id built_on incomplete notice gmv contribution storage_billed storage_accrued
        gmv_change contribution_change""",
    )


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fixed-layout P&L statements with memo items per store and per country, and read them back."""
    return columns(
        jobs.write_statements(
            build_close_plan(spark, data_dir), new_scratch_path(spark, "statements")
        ).read(),
        "site period store line_no line amount gmv_share",
    )


def profit_and_loss_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write billed-basis P&L statements, with net fees recognised by charge date, and read them back."""
    return columns(
        jobs.write_billed_statements(
            build_close_plan(spark, data_dir), new_scratch_path(spark, "statements")
        ).read(),
        "site period store line_no line billed_basis order_basis difference",
    )


def statement_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's memo items, which are excluded from profit: withheld tax, VAT and payout."""
    close_plan = build_close_plan(spark, data_dir)
    close_plan.keep("earnings")
    return columns(
        statements.statement_memos(close_plan.earnings.filter("usable")).rows(),
        "site period store withheld withheld_rate vat_in_gmv gmv_before_vat payout residual",
    )


def payout_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three bridges per store and month: sales to payout, exported to billed fees, and payout to profit."""
    return columns(
        statements.payout_bridges(build_close_plan(spark, data_dir).profit),
        "store period bridge line_no line amount",
    )


def bridge_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's billed total to the amounts payable and paid."""
    return columns(
        build_close_plan(spark, data_dir).bridge_invoice,
        """store period billed deducted invoiced cancelled payable order_linked paid credit_notes difference
        outcome""",
    )


def bridge_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withheld tax as a share of sales and of VAT, or the evidence that no tax was withheld."""
    return columns(
        build_close_plan(spark, data_dir).bridge_tax,
        """store period site gmv withheld vat_in_gmv share_of_gross share_of_net share_of_vat remainder feed_tax
        compared agreeing""",
    )


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each close has usable, complete sales and billing inputs."""
    return columns(
        build_close_plan(spark, data_dir).input_checks,
        "store period site check_key severity outcome",
    )


def money_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each close's payout, bill, tax, warehouse fees, cash and audits reconcile."""
    return columns(
        build_close_plan(spark, data_dir).money_checks,
        "store period site check_key severity outcome",
    )


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed checks by country and month, listing the stores that failed each check."""
    return columns(
        checks.check_rollup(build_close_plan(spark, data_dir).checks),
        "site period severity check_key store_count stores",
    )


def check_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for each failed check: compared amounts, their difference, thresholds and missing bills."""
    return columns(
        build_close_plan(spark, data_dir).check_evidence,
        " ".join(["store period site check_key severity", *checks.EVIDENCE_TYPES]),
    )


def publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the closes that pass the quality gate and return each close's decision with its reasons."""
    return columns(
        jobs.publish(
            build_close_plan(spark, data_dir), new_scratch_path(spark, "publication")
        ).read(),
        "store period site decision errors warnings blocking combined_published",
    )


def close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly close status per store and country: clean, written but needing review, or not written."""
    status = build_close_plan(spark, data_dir).status
    return columns(
        status.rows(), "site period store outcome status strict_status stores written"
    )


def warehouse_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage space and aged stock costs, and inspection or storage reports that do not match the period."""
    return columns(
        build_close_plan(spark, data_dir).warehouse_findings,
        "store period code priority amount units share first_day last_day",
    )


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's tax, fee, inspection and warehouse rates, and read them back."""
    rates_df = jobs.write_country_rates(
        build_close_plan(spark, data_dir), new_scratch_path(spark, "rates")
    ).read()
    return columns(
        rates_df.filter("store IS NULL"), "site period section label amount base share"
    )


def action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close's action items ranked by priority, with their codes and supporting figures."""
    return columns(
        build_close_plan(spark, data_dir).action_items,
        "store period code priority list_rank figure",
    )


def month_end_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten report sections per store and per country, and list the tables with their row counts."""
    return write_report_set(
        build_close_plan(spark, data_dir), new_scratch_path(spark, "reports")
    )
