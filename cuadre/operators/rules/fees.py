"""Invoiced fees by order, product and account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import month_of
from cuadre.functions.numbers import sum_non_null, total, sum_or_zero, sum_or_null
from cuadre.functions.sql import exprs, is_in, literal, lookup, aliased_columns, only
from cuadre.functions.text import short_id
from cuadre.keys import ROW_KEY, RUN
from cuadre.operators.rules.validation import withheld_tax
from cuadre.operators.skew import (
    GroupOperations,
    join_null_safe,
    transform_by_group_size,
    force_shuffle_join,
)

# Status of a charge reversed on a credit note. The invoice itself has no offsetting line for it.
VOIDED_BY_CREDIT_NOTE = "Anulado en nota de crédito"

# Maps each order-level fee to the categories that roll up into it.
ORDER_FEES = {
    "commission": ("commission", "commission_reversal"),
    "shipping": ("shipping", "shipping_reversal"),
    "return_fee": ("return_fee",),
}

# The accountant's posting code for each fee category.
LEDGER_CODES = {
    "commission": "YJ",
    "commission_reversal": "YJ",
    "shipping": "YF",
    "shipping_reversal": "YF",
    "return_fee": "YF",
    "storage": "CC",
    "pickup": "CC",
    "stock_withdrawal": "CC",
    "advertising": "GG",
    "maintenance": "Y",
    "maintenance_reversal": "Y",
}

_ORDER_CATEGORIES = [
    category for categories in ORDER_FEES.values() for category in categories
]
_VOIDED = f"(status <=> {literal(VOIDED_BY_CREDIT_NOTE)})"
_LISTING_KEY = (*RUN, "listing_id")


def listing_sku_map(sales: DataFrame) -> DataFrame:
    """Map each listing to its top SKU by units sold, breaking ties by lowest SKU. Invoices have listing IDs but no SKUs."""
    return (
        sales.filter("listing_id IS NOT NULL AND sku IS NOT NULL")
        .groupBy(*_LISTING_KEY, "sku")
        .agg(*aliased_columns(sold=sum_or_zero("units")))
        .groupBy(*_LISTING_KEY)
        .agg(
            *aliased_columns(
                sku="min_by(sku, struct(-sold, sku))",
                units="max(sold)",
                sku_count="count(*)",
            )
        )
    )


def fees_by_sku(invoices: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum billed order fees per SKU and sale month, as negative amounts; null where nothing was billed."""
    billed = invoices.filter(
        f"sold_at IS NOT NULL AND {is_in('category', _ORDER_CATEGORIES)} AND NOT {_VOIDED}"
    )
    return (
        join_null_safe(
            billed,
            force_shuffle_join(listings.select(*_LISTING_KEY, "sku")),
            _LISTING_KEY,
            "inner",
        )
        .groupBy(*RUN, *aliased_columns(period=month_of("sold_at")), "sku")
        .agg(
            *aliased_columns(
                **{
                    name: sum_or_null("-amount", f"category = '{name}'")
                    for name in _ORDER_CATEGORIES
                }
            )
        )
        .withColumns(exprs(fee_total=sum_non_null(_ORDER_CATEGORIES)))
    )


def fees_by_order(invoices: DataFrame) -> DataFrame:
    """Sum each fee per order, net of its reversals. The charges in ``invoices`` must already be deduplicated."""
    return (
        invoices.filter("sale_key IS NOT NULL AND category IS NOT NULL")
        .groupBy("store", *aliased_columns(order_id="sale_key"))
        .agg(
            *aliased_columns(
                **{
                    fee: sum_or_null("amount", is_in("category", categories))
                    for fee, categories in ORDER_FEES.items()
                },
                other_fees=sum_or_null(
                    "amount", f"NOT {is_in('category', _ORDER_CATEGORIES)}"
                ),
                fee_total=sum_or_null("amount"),
            )
        )
    )


def account_costs(invoices: DataFrame) -> DataFrame:
    """Sum advertising and warehouse costs that have no listing ID per charge month, as negative amounts."""
    return (
        invoices.filter(
            f"listing_id IS NULL AND charge_month IS NOT NULL AND NOT {_VOIDED}"
        )
        .groupBy(*RUN, "charge_month")
        .agg(
            *aliased_columns(
                advertising=sum_or_null("-amount", "category = 'advertising'"),
                storage=sum_or_null("-amount", "category IN ('storage', 'pickup')"),
            )
        )
    )


def cost_breakdown(invoices: DataFrame) -> DataFrame:
    """Aggregate charges by month and description, with one total row per download."""
    group_keys = [*RUN, "charge_month", "detail", "category"]
    return invoices.groupingSets([group_keys, list(RUN)], *group_keys).agg(
        *aliased_columns(
            is_total="grouping_id() > 0",
            charges="count(*)",
            tied_to_sale="count(sale_key)",
            amount=total("amount"),
        )
    )


def charge_detail(
    invoices: DataFrame, listings: DataFrame, source: DataFrame
) -> DataFrame:
    """Build the working ledger: each invoice line with its posting code, SKU, short IDs, sequence number and tax.

    A charge voided by credit note is deducted in its charge month, and only if it maps to a SKU.
    ``source`` holds the raw invoice lines, whose count is an upper bound on the lines per order.
    """

    def add_charge_sequence(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.number(df, [*RUN, "short_sale"], ROW_KEY, "charge_seq")

    with_short_ids = invoices.withColumns(
        exprs(short_sale=short_id("sale_key"), short_pack=short_id("pack_key"))
    )
    numbered = transform_by_group_size(
        with_short_ids, RUN, add_charge_sequence, census=source
    )
    return join_null_safe(
        numbered, listings.select(*_LISTING_KEY, "sku"), _LISTING_KEY
    ).withColumns(
        exprs(
            code=lookup("category", LEDGER_CODES),
            charge_seq=only("charge_seq", "short_sale IS NOT NULL"),
            tax=withheld_tax("sale_total"),
            deductible=f"{_VOIDED} AND sku IS NOT NULL",
            deduction_month=only("charge_month", _VOIDED),
        )
    )
