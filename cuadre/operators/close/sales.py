"""Sales export rows and totals for each monthly close."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import is_in_month, spanish_time
from cuadre.functions.numbers import (
    to_money,
    plain_amount,
    plain_count,
    total,
    sum_or_zero,
    totals,
)
from cuadre.functions.sql import exprs, aliased_columns, only, with_pushdown_barrier
from cuadre.functions.text import normalize_id, trim_to_null
from cuadre.keys import CLOSE_KEY, ROW_KEY
from cuadre.operators.close.selection import aggregate_per_close, join_to_closes
from cuadre.operators.sales import is_abnormal
from cuadre.sites import site_config_expr, within_tolerance

# Sale amounts that can be allocated to products. The payout is excluded because it is their net total.
SALE_AMOUNT_COLUMNS = (
    "gmv",
    "fee_and_tax",
    "ship_income",
    "ship_cost",
    "refund",
    "coupon",
)


def close_sales(order_rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Return all sales rows from each close's run, with positive costs and ``in_period`` flagging the close month.

    The export has no column for seller-funded coupons, so ``coupon`` is derived as the net of the payout
    components minus the payout. Where the discount column holds a shipping subsidy, it is added to shipping income.
    """

    def amount_or_zero(column: str) -> str:
        return f"coalesce({plain_amount(column)}, 0)"

    rows = join_to_closes(order_rows, closes).withColumns(
        exprs(has_date_cell="sold_at IS NOT NULL")
    )
    dated_sales = with_pushdown_barrier(rows, "sold_at", spanish_time("sold_at"))
    typed_sales = dated_sales.select(
        *CLOSE_KEY,
        *ROW_KEY,
        *("sold_at", "has_date_cell", "package_flag", "reviewed_at", "review_result"),
        *aliased_columns(
            order_id=normalize_id("order_id"),
            pack_id=normalize_id("pack_id"),
            status=trim_to_null("status"),
            sku=trim_to_null("sku"),
            units=f"coalesce({plain_count('units')}, 0)",
            unit_price=amount_or_zero("unit_price"),
            gmv=amount_or_zero("revenue"),
            ship_income=amount_or_zero("ship_income"),
            subsidy=f"IF({site_config_expr('discount_is_subsidy')}, greatest({amount_or_zero('discount')}, 0), 0)",
            **{
                cost: f"-{amount_or_zero(cost)}"
                for cost in ("fee_and_tax", "ship_cost", "refund")
            },
            payout=plain_amount("total"),
        ),
    )
    return typed_sales.withColumns(
        exprs(
            in_period=is_in_month("sold_at"),
            ship_income=to_money("ship_income + subsidy"),
            coupon=to_money(
                "coalesce(gmv + ship_income + subsidy - fee_and_tax - ship_cost - refund - payout, 0)"
            ),
            payout="coalesce(payout, 0)",
            blank_total="payout IS NULL",
            abnormal=is_abnormal(),
        )
    )


def sales_totals(month_sales: DataFrame, closes: DataFrame) -> DataFrame:
    """Aggregate sales amounts and row counts per close, returning zeros for a month without sales."""
    return aggregate_per_close(
        closes,
        month_sales,
        row_count="count(row_index)",
        units=sum_or_zero("units"),
        **totals(*SALE_AMOUNT_COLUMNS, "subsidy", "payout"),
        abnormal_rows="count_if(abnormal)",
        blank_total_rows="count_if(blank_total)",
        flagged_rows="count_if(package_flag = 'Sí')",
        multi_unit_rows="count_if(units > 1)",
        coupon_rows=f"count_if(NOT {within_tolerance('coupon_tolerance', 'coupon')})",
    )


def order_shapes(month_sales: DataFrame, closes: DataFrame) -> DataFrame:
    """Count total and multi-SKU orders per close."""
    orders = (
        month_sales.filter("order_id IS NOT NULL")
        .groupBy(*CLOSE_KEY, "order_id")
        .agg(*aliased_columns(several_skus="min(sku) <> max(sku)"))
    )
    return aggregate_per_close(
        closes,
        orders,
        orders="count(order_id)",
        multi_sku_orders="count_if(several_skus)",
    )


def check_sales_usability(sales: DataFrame, closes: DataFrame) -> DataFrame:
    """Flag each close as usable unless its export has rows but no parseable dates.

    ``why_unusable`` distinguishes a missing date column from dates that fail to parse.
    """
    is_usable = "(count(row_index) = 0 OR count(sold_at) > 0)"
    reason = only(
        "IF(bool_or(has_date_cell), 'unreadable_dates', 'no_date_column')",
        f"NOT {is_usable}",
    )
    return aggregate_per_close(
        closes,
        sales,
        usable=is_usable,
        why_unusable=reason,
        export_rows="count(row_index)",
    )


def coupon_denominations(month_sales: DataFrame) -> DataFrame:
    """Count and total each coupon value per close. A few recurring values indicate real coupons rather than errors."""
    return (
        month_sales.filter(f"NOT {within_tolerance('coupon_tolerance', 'coupon')}")
        .groupBy(*CLOSE_KEY, "coupon")
        .agg(*aliased_columns(row_count="count(*)", amount=total("coupon")))
    )
