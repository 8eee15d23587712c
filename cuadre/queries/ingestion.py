"""Queries over the download directory tree and its export files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cuadre.functions.sql import exprs, literal
from cuadre.jobs import decode
from cuadre.jobs.build import screen_workbooks
from cuadre.operators.charges import normalise_charges
from cuadre.operators.sales import clean_sales, with_delivery_and_margin
from cuadre.plans.downloads import DECODED_REPORTS, MAIN_SHEETS
from cuadre.plans.workbooks import Exports, Sheets
from cuadre.queries.common import build_close_plan, columns, load_download_tables
from cuadre.scratch import new_scratch_path
from cuadre.sources import feeds, sheets, workbooks
from cuadre.sources.catalog import with_notice_flags
from cuadre.sources.tables import ParquetTables


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all downloaded exports, including unrecognised ones, with report type, seller, period and notice flags."""
    return columns(
        build_close_plan(spark, data_dir).exports,
        """source_file store run_id report seller_id bill_month range_start range_end size_bytes incomplete
        still_open""",
    )


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download run's country, accounting period, download time and sales lookback window."""
    return columns(
        build_close_plan(spark, data_dir).runs,
        "store run_id run_date has_manifest site period downloaded_at window_months window_start",
    )


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected reports missing from each run, flagging those required for the close."""
    return columns(
        build_close_plan(spark, data_dir).missing_exports,
        "store run_id report bill_month expected found empty_files affects_close",
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode readable workbooks into one row per cell, with its sheet, row number and column number."""
    rows_df = Sheets(ParquetTables(spark, data_dir)["workbooks"]).rows
    return columns(
        sheets.explode_cells(rows_df),
        "source_file sheet row_no col_no cell_text is_number",
    )


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header row position and detection method, allowing for leading banner rows."""
    headers_df = Sheets(ParquetTables(spark, data_dir)["workbooks"]).headers
    return columns(headers_df, "source_file sheet header_row method header_cells")


def export_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banner text above each sheet's header, flagging notices of missing rows or an open bill."""
    headers_df = Sheets(ParquetTables(spark, data_dir)["workbooks"]).headers
    return columns(
        with_notice_flags(headers_df),
        "source_file sheet head_text incomplete still_open",
    )


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells below each header with their record index and field name."""
    parsed_sheets = Sheets(ParquetTables(spark, data_dir)["workbooks"])
    return columns(
        sheets.explode_record_cells(parsed_sheets.body, parsed_sheets.fields),
        "source_file sheet row_index col_no field cell_text",
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sales and billing workbooks, quarantine invalid ones, and return the result for each file."""
    tables = ParquetTables(spark, data_dir)
    exports = Exports(tables["workbooks"], tables.glossary)
    validation_df = screen_workbooks(exports, new_scratch_path(spark, "quarantine"))
    outcome = literal(workbooks.get_ingest_outcome(exports.verdicts))
    return columns(
        validation_df.withColumns(exprs(outcome=outcome)),
        "source_file store run_id report failure message row_count is_current outcome",
    )


def decode_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all downloads into input tables and return each file's validation result and output control totals."""
    tables = load_download_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "decoded")
    outcome = literal(decode.decode_downloads(tables, output_dir))
    totals_df = decode.compute_file_totals(
        tables.exports.verdicts, ParquetTables(spark, output_dir)
    )
    return columns(
        totals_df.withColumns(exprs(outcome=outcome)),
        "source_file store run_id report failure row_count amount outcome",
    )


def side_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payment, warehouse, stock and cash file so that an invalid file is never treated as zero."""
    reports = (
        report for report in DECODED_REPORTS if report not in workbooks.RECORD_REPORTS
    )
    validation_df = screen_workbooks(
        load_download_tables(spark, data_dir, *reports).exports,
        new_scratch_path(spark, "quarantine"),
    )
    return columns(validation_df, "source_file store run_id report failure message")


def side_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed payment, warehouse fee and inspection rows, regardless of banners or header language."""
    exports = load_download_tables(
        spark, data_dir, "payments", "warehouse_fees", "inspections"
    ).exports
    (inspections_sheet,) = MAIN_SHEETS["inspections"]
    report_dfs = (
        exports.payment_rows.withColumns(exprs(report="'payments'")),
        exports.warehouse_fee_rows.withColumns(exprs(report="'warehouse_fees'")),
        exports.inspection_rows.withColumns(
            exprs(report="'inspections'", sheet=literal(inspections_sheet))
        ),
    )
    return columns(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs),
        """source_file sheet row_index store run_id report payment_no credit_note_no pay_type paid_on charged_on
        size_class amount order_id sku reviewed_on product_state review_result money_state""",
    )


def sale_claims_and_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed kit, tracking, return shipment and claim fields for every downloaded sale."""
    return columns(
        with_delivery_and_margin(
            clean_sales(load_download_tables(spark, data_dir, "sales")["order_rows"])
        ),
        """source_file row_index store run_id order_id sku sold_at in_kit ship_method carrier tracking_no tracking_url
        returned_units return_method return_shipped_at return_delivered_at return_carrier return_tracking_no
        return_tracking_url money_favours claim_units claim_open claims_closed mediated""",
    )


def charge_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale details on each downloaded bill line: category rate, quantity, price, shipment and listing."""
    return columns(
        normalise_charges(
            load_download_tables(spark, data_dir, *workbooks.DOCUMENT_TYPES)[
                "charge_rows"
            ]
        ),
        """source_file row_index store run_id doc charge_id reverses_id sale_key shipment_id detail amount
        category_rate quantity unit_price title listing_type""",
    )


def stock_workbook_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock workbooks, which have a three-row header, and return each listing with its total units."""
    tables = ParquetTables(spark, data_dir)
    parsed_sheets = Sheets(tables["workbooks"].filter(workbooks.is_stock_file()))
    return columns(
        workbooks.normalize_stock_listings(
            workbooks.stock_rows(parsed_sheets.rows, tables.glossary)
        ),
        "source_file row_no listing_code sku in_transit sellable unsellable aged sales30_units total_units",
    )


def cash_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse settlement and release files of any layout into a common schema."""
    return columns(
        feeds.parse_cash_movements(ParquetTables(spark, data_dir)["cash_lines"]),
        "source_file row_index store run_id feed payment_id movement_type moved_at gross fee tax net",
    )


def return_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse English and Spanish warehouse inspections into a common schema, normalising values to Spanish."""
    tables = ParquetTables(spark, data_dir)
    return columns(
        feeds.parse_return_inspections(tables["inspection_rows"], tables.glossary),
        "source_file row_index store run_id order_id sku reviewed_on product_state review_result money_state",
    )


def storage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the storage reports' daily columns into storage cost per SKU and day."""
    return columns(
        feeds.unpivot_daily_storage(ParquetTables(spark, data_dir)["storage_rows"]),
        "source_file row_index col_no store run_id sku stored_on cost",
    )
