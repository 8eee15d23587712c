"""Queries that apply the accounting rules to Mexican sales exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs import review, validate
from cuadre.operators.rules import fees
from cuadre.operators.snapshots import CHARGE_RECORD, newest_copies
from cuadre.plans.validation import Validation
from cuadre.queries.common import columns, load_dictionaries, load_undecoded_files
from cuadre.scratch import new_scratch_path
from cuadre.sources.tables import ParquetTables


def _build_validation_plan(spark: SparkSession, data_dir: str) -> Validation:
    return Validation(ParquetTables(spark, data_dir))


def validated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the accounting rules to every export, write the rows without buyer PII, and read them back."""
    column_names = """source_file row_index store run_id period order_id sku units revenue fee_and_tax total components
        difference matches counted exclusion_reason tax platform_fee sales_channel"""
    return validate.validate_sales(
        _build_validation_plan(spark, data_dir), new_scratch_path(spark, "validated")
    ).read(*column_names.split())


def allocate_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each package's amounts across its products to the cent, or record why allocation was skipped."""
    return columns(
        _build_validation_plan(spark, data_dir).allocated,
        """source_file row_index store run_id order_id sku row_role package_id units revenue fee_and_tax
        ship_income ship_cost exchange_ship_cost declared_ship_cost dimension_adjustment discount refund total
        allocated is_returned package_note""",
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download run's row count and monetary totals before and after applying the rules."""
    return columns(
        _build_validation_plan(spark, data_dir).control_totals,
        "store run_id metric source_value output_value difference",
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input and output row counts per run and count the rows whose components sum to their payout."""
    return columns(
        _build_validation_plan(spark, data_dir).row_accounting,
        """store run_id rows_in parents_removed parents_kept rows_out matching differing unchecked net_difference
        largest_difference""",
    )


def review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked review lists of payout mismatches, excluded sales and package rows."""
    return columns(
        _build_validation_plan(spark, data_dir).review_lists,
        """store run_id list_name list_rank source_file row_index order_id total difference exclusion_reason
        package_id package_note""",
    )


def listing_sku_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to its top-selling SKU so that charges can be attributed to products."""
    return columns(
        _build_validation_plan(spark, data_dir).listings,
        "store run_id listing_id sku units sku_count",
    )


def fees_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed commission, shipping and return fees by SKU and sale month."""
    return columns(
        _build_validation_plan(spark, data_dir).fees_by_sku,
        "store run_id period sku commission commission_reversal shipping shipping_reversal return_fee fee_total",
    )


def fees_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate charges across all bills and aggregate net fees by order."""
    return columns(
        fees.fees_by_order(
            newest_copies(
                _build_validation_plan(spark, data_dir).invoices, CHARGE_RECORD
            )
        ),
        "store order_id commission shipping return_fee other_fees fee_total",
    )


def account_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advertising and warehouse costs that are not attributable to a sale, by charge month."""
    return columns(
        _build_validation_plan(spark, data_dir).account_costs,
        "store run_id charge_month advertising storage",
    )


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed amounts by month and description, counting the charges that reference an order."""
    return columns(
        _build_validation_plan(spark, data_dir).cost_breakdown,
        "store run_id is_total charge_month detail category charges tied_to_sale amount",
    )


def charge_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounting ledger of invoice lines alongside the credit notes, and read the ledger back."""
    return columns(
        validate.write_charge_ledger(
            _build_validation_plan(spark, data_dir), new_scratch_path(spark, "ledger")
        ).read(),
        """source_file row_index store run_id charge_month category code sku short_sale short_pack charge_seq
        amount tax deductible deduction_month""",
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each export's sales, fees, tax and payout by month, with excluded revenue and account costs."""
    return columns(
        _build_validation_plan(spark, data_dir).monthly_summary,
        """store run_id period orders units revenue platform_fee tax ship_income ship_cost refund payout
        unexplained excluded_orders excluded_revenue gross_revenue advertising storage net_after_costs""",
    )


def sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by SKU and month, with the expected settlement based on billed fees."""
    return columns(
        _build_validation_plan(spark, data_dir).sku_summary,
        """store run_id period sku orders units revenue tax ship_income fee_total settlement platform_fee ship_cost
        refund payout unit_payout""",
    )


def accountant_review_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a review pack for each raw Mexican sales export, and read back each section's row count and total."""
    tables = ParquetTables(spark, data_dir)
    review_packs = review.write_review_packs(
        load_undecoded_files(tables),
        new_scratch_path(spark, "review"),
        **load_dictionaries(tables),
    )
    return columns(
        review_packs.contents(),
        "source_file store run_id failed_bills section row_count amount",
    )
