"""Queries on returns, profit per product, trends and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs.close import write_by_country
from cuadre.operators.close import products, returns, trend
from cuadre.operators.close.countries import CountryTable
from cuadre.queries.common import build_close_plan, columns
from cuadre.scratch import new_scratch_path


def returns_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate after-sales rows by status, with refunds, the party that keeps the funds and the stock disposition."""
    return columns(
        build_close_plan(spark, data_dir).returns_by_status,
        "store period status row_count units gmv refund refund_ratio money_to stock_to",
    )


def returns_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-sales rate, refund rate, return fees and stock disposition per store and month."""
    return columns(
        build_close_plan(spark, data_dir).returns_kpis,
        "store period after_sales_rate refund_rate return_fee relisted_rows lost_rows seller_keeps_rows lost_gmv",
    )


def inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month's inspected units with their dates, then aggregate them by reason and by result."""
    close = build_close_plan(spark, data_dir)
    outputs = {"inspected_units": CountryTable(close.inspected_units)}
    (units_table,) = write_by_country(
        close, new_scratch_path(spark, "inspections"), outputs
    )
    return columns(
        returns.inspection_summary(units_table.read()),
        "store period grouped_by label units share refunded kept first_day last_day",
    )


def abnormal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each after-sales row as never shipped, returned in resellable condition, or neither."""
    return columns(
        build_close_plan(spark, data_dir).abnormal_outcomes,
        "store period source_file row_index order_id verdict_source reviewed_on resellable kind",
    )


def split_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sale's combined fee into commission and withheld tax, with totals that match the statement."""
    return columns(
        build_close_plan(spark, data_dir).commission_split,
        "store period source_file row_index order_id basis fee_and_tax commission withheld",
    )


def package_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts allocated from each package parent to each product row, so SKU metrics are traceable."""
    return columns(
        build_close_plan(spark, data_dir).package_shares,
        "store period source_file parent_row row_index gmv fee_and_tax ship_income ship_cost refund coupon commission",
    )


def split_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's sales with each package's amounts allocated to its products."""
    return columns(
        build_close_plan(spark, data_dir).packages_split,
        """store period source_file row_index order_id sku units gmv fee_and_tax ship_income ship_cost refund
        coupon commission""",
    )


def split_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend :func:`split_packages` by allocating amounts from exchange rows without a SKU to the order's products."""
    return columns(
        build_close_plan(spark, data_dir).exchanges_split,
        """store period source_file row_index order_id sku units gmv fee_and_tax ship_income ship_cost refund
        coupon commission received""",
    )


def sku_normal_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per SKU on sales without after-sales events, plus a row per after-sales type and a store total."""
    return columns(
        products.sku_normal_profit(build_close_plan(spark, data_dir).product_sales),
        """store period kind sku row_count units gmv ship_income commission fee_and_tax ship_cost refund coupon
        cogs profit margin""",
    )


def sku_true_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per SKU with lost and unresolved returns charged to the originating product."""
    return columns(
        products.sku_true_profit(build_close_plan(spark, data_dir).product_sales),
        """store period kind sku row_count units gmv ship_income commission fee_and_tax ship_cost refund coupon
        cogs profit margin lost_units lost_share""",
    )


def monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each past month's combined fee into commission and tax: measured where bills cover it, else imputed."""
    return columns(
        build_close_plan(spark, data_dir).sale_months,
        "store period sale_month gmv fee_and_tax coverage measured commission tax suspect",
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, fee rates, refunds and payout across each close's full export."""
    return columns(
        build_close_plan(spark, data_dir).trend,
        """store period sale_month row_count units gmv coupon payout gmv_per_row commission_rate tax_rate
        shipping_rate refund_rate payout_rate after_sales_rate measured is_partial""",
    )


def trend_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's peak month, change from peak, fee rate ranges and month with the highest refund rate."""
    return columns(
        trend.trend_extremes(build_close_plan(spark, data_dir).trend),
        """store period peak_month peak_gmv change_from_peak commission_low commission_high shipping_low
        shipping_high tax_low tax_high worst_refund_month worst_refund_rate""",
    )


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores within each country and month by GMV and fee rate, and report the overall tax rate."""
    return columns(
        build_close_plan(spark, data_dir).store_comparison,
        """site period stores gmv largest_store highest_store highest_rate lowest_store lowest_rate notable
        tax_rate""",
    )


def trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per SKU from the seller's own sales in the 30 days up to each stock snapshot."""
    return columns(
        build_close_plan(spark, data_dir).trailing_sales,
        "store period sku snapshot_on units gmv",
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per SKU with its value, days of cover and whether the platform's sales count matches the seller's."""
    return columns(
        build_close_plan(spark, data_dir).valued_stock,
        """store period sku in_transit sellable unsellable aged to_list to_discard total_units platform_units
        own_units month_units verdict cover_days stock_value""",
    )


def stock_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the SKUs that need action: stock-outs, discards, mismatches, then the rest."""
    return columns(
        build_close_plan(spark, data_dir).stock_worklist,
        "store period sku list_rank priority actions verdict sellable",
    )


def stock_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse units by status, with turnover days, per store and per country."""
    return columns(
        build_close_plan(spark, data_dir).stock_structure.rows(),
        """site period store skus in_transit transfer returned sellable unsellable lost in_review cancelled
        total_units aged platform_units own_units avg_stock turnover_days""",
    )
