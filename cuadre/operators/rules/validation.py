"""Sales rules: allocate package amounts, validate payouts, separate tax from commission, and flag zero-payout sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from cuadre.functions.dates import month_of
from cuadre.functions.numbers import to_money, sum_non_null
from cuadre.functions.sql import exprs, case_when, aliased_columns, only
from cuadre.functions.text import mentions
from cuadre.keys import RUN
from cuadre.operators.allocation import allocate_amounts
from cuadre.operators.packages import with_package_roles
from cuadre.operators.sales import AMOUNTS, COMPONENTS, clean_sales
from cuadre.operators.skew import (
    GroupOperations,
    join_null_safe,
    transform_by_group_size,
    force_shuffle_join,
)
from cuadre.sites import SITES

# Share of a sale's price before VAT that the platform withholds in Mexico.
WITHHOLDING_RATE = Decimal("0.105")

# A product in a package counts as returned if its status contains any of RETURN_KEYWORDS and none of STILL_PAID_PHRASES.
RETURN_KEYWORDS = ("devoluci", "reembolso", "cancelad")
STILL_PAID_PHRASES = ("te dimos el dinero", "descartamos el producto")

# Maps word stems in a zero-payout sale's status to its exclusion reason. The first match takes precedence.
EXCLUSION_REASONS = {
    "mediaci": "mediation",
    "cancel": "cancelled",
    "devoluci": "returned",
}

# A row that is not part of a package forms its own group.
_PACKAGE_KEY = ("source_file", "first_row")


def withheld_tax(price: str) -> str:
    """Return SQL for the tax withheld on a VAT-inclusive price, as a positive amount."""
    return to_money(
        f"bround(({price}) * {WITHHOLDING_RATE} / {1 + SITES['mx'].vat}, 2)"
    )


def allocate_packages(order_rows: DataFrame) -> DataFrame:
    """Clean raw sales rows and allocate each package's amounts to its unreturned products.

    Products are weighted by units times unit price. A refund is netted into revenue first, and returned
    products receive no allocation. The parent row is then dropped. A package that cannot be allocated
    reliably is left unchanged, with the reason in ``package_note`` on all its rows.
    """

    def allocate(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        sales = with_package_roles(
            clean_sales(group_ops.gather(df, ["source_file"])), group_ops
        )
        return _allocate_to_unreturned_products(
            _mark_returns(sales, group_ops), group_ops
        )

    return transform_by_group_size(order_rows, ["source_file"], allocate)


def _mark_returns(sales: DataFrame, group_ops: GroupOperations) -> DataFrame:
    """Flag returned products in refunded packages, and the packages whose refund prevents allocation."""
    is_child = "row_role = 'package_child'"
    is_parent = "row_role = 'package_parent'"
    is_returned_child = f"{is_child} AND {mentions('status', *RETURN_KEYWORDS)} AND NOT {mentions('status', *STILL_PAID_PHRASES)}"
    with_counts = group_ops.totals(
        sales.withColumns(
            exprs(
                went_back=is_returned_child, first_row="coalesce(parent_row, row_index)"
            )
        ),
        _PACKAGE_KEY,
        children=f"count_if({is_child})",
        returned_children="count_if(went_back)",
        refunds=f"count_if({is_parent} AND refund <> 0)",
    )
    skip_reasons = {
        "has_refund AND returned_children = 0": "refund_without_identifiable_item",
        "has_refund AND returned_children = children": "fully_returned",
    }
    return with_counts.withColumns(
        exprs(
            has_refund="children > 0 AND refunds > 0",
            is_returned="has_refund AND went_back",
            package_note=case_when(skip_reasons),
            is_payer=is_parent,
            is_taker=f"{is_child} AND NOT is_returned AND package_note IS NULL",
        )
    ).drop("went_back", "returned_children", "refunds")


def _allocate_to_unreturned_products(
    sales: DataFrame, group_ops: GroupOperations
) -> DataFrame:
    amount_exprs = {name: name for name in AMOUNTS} | {
        "revenue": "IF(has_refund, coalesce(revenue, 0) + refund, revenue)",
        "refund": only("refund", "NOT has_refund"),
    }
    shares = allocate_amounts(
        sales,
        group_ops,
        _PACKAGE_KEY,
        ["coalesce(units, 1) * coalesce(unit_price, 0)"],
        amount_exprs,
    )
    zero_weight_note = only(
        "'no_unit_prices_to_split_on'", "children > 0 AND NOT shared"
    )
    return (
        shares.filter("NOT (shared AND is_payer)")
        .withColumns(
            exprs(
                **{name: f"coalesce({name}_share, {name})" for name in AMOUNTS},
                allocated="shared AND is_taker",
                package_note=f"coalesce(package_note, {zero_weight_note})",
            )
        )
        .drop("first_row", "children", "has_refund", "is_payer", "is_taker", "shared")
        .drop(*(f"{name}_share" for name in AMOUNTS))
    )


def apply_row_rules(sales: DataFrame) -> DataFrame:
    """Validate each row against its payout, flag whether it counts as revenue, and split its combined fee and tax.

    Only a payout of exactly zero is excluded: a null payout is unknown and a negative one is a real cost.
    """
    reason_expr = case_when(
        {
            mentions("status", stem): reason
            for stem, reason in EXCLUSION_REASONS.items()
        },
        "zero_payout",
    )
    return sales.withColumns(
        exprs(
            period=month_of("sold_at"),
            components=sum_non_null(COMPONENTS),
            difference=to_money("components - total"),
            matches="difference = 0",
            counted="NOT total <=> 0",
            exclusion_reason=only(reason_expr, "NOT counted"),
            tax=withheld_tax("-revenue"),
            platform_fee=to_money("abs(tax) - abs(fee_and_tax)"),
        )
    )


def with_sales_channel(sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add each order's first non-null sales channel from the invoices in the same download."""
    channels = (
        invoices.filter("sale_key IS NOT NULL AND sales_channel IS NOT NULL")
        .withColumnRenamed("sale_key", "order_id")
        .groupBy(*RUN, "order_id")
        .agg(
            *aliased_columns(
                sales_channel="min_by(sales_channel, struct(source_file, row_index))"
            )
        )
    )
    return join_null_safe(sales, force_shuffle_join(channels), [*RUN, "order_id"])
