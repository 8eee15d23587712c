"""After-sales metrics: returns, disputes, cancellations and stock disposition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import (
    is_in_month,
    infer_following_year,
    parse_partial_timestamp,
)
from cuadre.functions.numbers import ratio, total, totals
from cuadre.functions.sql import exprs, case_when, lookup, aliased_columns, only
from cuadre.functions.text import mentions, trim_whitespace
from cuadre.glossary import Glossary
from cuadre.keys import CLOSE_KEY, RUN
from cuadre.operators.close.selection import aggregate_per_close, join_to_closes
from cuadre.operators.skew import join_null_safe

# Review results that indicate whether goods are resellable, in sales rows and warehouse inspections respectively.
RESELLABLE_BY_RESULT = {
    "Apto para la venta": True,
    "No apto para la venta": False,
    "Regresado al comprador": False,
}
BACK_ON_SALE = "De nuevo a la venta"
AWAITING_PICKUP = "Para retirar"

# Refund statuses in an inspection's ``money_state`` column.
REFUNDED, KEPT = "Reembolsado", "Conservado"

_STATUS_KINDS = ("money_to", "stock_to")


def returns_by_status(month_sales: DataFrame, glossary: Glossary) -> DataFrame:
    """Aggregate after-sales rows by status, with payment and stock disposition. A null status marks the total row."""
    disposition_exprs = {
        kind: only(
            glossary.meaning(kind, "status", "unconfirmed"), "status IS NOT NULL"
        )
        for kind in _STATUS_KINDS
    }
    return (
        month_sales.filter("abnormal")
        .groupingSets([[*CLOSE_KEY, "status"], list(CLOSE_KEY)], *CLOSE_KEY, "status")
        .agg(
            *aliased_columns(
                row_count="count(*)", units="sum(units)", **totals("gmv", "refund")
            )
        )
        .withColumns(exprs(refund_ratio=ratio("refund", "gmv"), **disposition_exprs))
    )


def stock_outcomes(
    month_sales: DataFrame, closes: DataFrame, glossary: Glossary
) -> DataFrame:
    """Per close, count sales with relisted goods, lost goods or payment kept by the seller, and sum the lost GMV."""
    return aggregate_per_close(
        closes,
        month_sales.withColumns(
            exprs(**{kind: glossary.meaning(kind, "status") for kind in _STATUS_KINDS})
        ),
        relisted_rows="count_if(stock_to = 'relisted')",
        lost_rows="count_if(stock_to = 'lost')",
        seller_keeps_rows="count_if(money_to = 'seller_keeps')",
        lost_gmv=total("gmv", "stock_to = 'lost'"),
    )


def with_return_rates(metrics: DataFrame) -> DataFrame:
    """Add the share of rows that had an after-sales event and the share of sales that was refunded."""
    return metrics.withColumns(
        exprs(
            after_sales_rate=ratio("abnormal_rows", "row_count"),
            refund_rate=ratio("refund", "gmv"),
        )
    )


def inspected_units(inspections: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the units that the warehouse inspected in each close's month, regardless of sale date."""
    return join_to_closes(inspections, closes).filter(is_in_month("reviewed_on"))


def inspection_summary(units: DataFrame) -> DataFrame:
    """Aggregate the month's inspections by reason and by result. The share denominator includes unlabelled units."""
    by_label = (
        units.selectExpr(
            "*",
            "stack(2, 'reason', product_state, 'result', review_result) AS (grouped_by, label)",
        )
        .filter("label IS NOT NULL")
        .groupBy(*CLOSE_KEY, "grouped_by", "label")
        .agg(
            *aliased_columns(
                units="count(*)",
                refunded=f"count_if(money_state = '{REFUNDED}')",
                kept=f"count_if(money_state = '{KEPT}')",
                first_day="min(reviewed_on)",
                last_day="max(reviewed_on)",
            )
        )
    )
    close_totals = units.groupBy(*CLOSE_KEY).agg(*aliased_columns(inspected="count(*)"))
    return (
        join_null_safe(by_label, close_totals, CLOSE_KEY)
        .withColumns(exprs(share=ratio("units", "inspected")))
        .drop("inspected")
    )


def with_outcome(
    sales: DataFrame, inspections: DataFrame, glossary: Glossary
) -> DataFrame:
    """Add each sale's ``kind``: ``normal``, or for after-sales rows ``cancel``, ``back`` or ``other``.

    Unshipped goods and resellable returns incur no COGS; lost or unresolved ones do. The review result on
    the sales row takes precedence, then the order's last inspection, then the disposition implied by the status.
    """
    last_inspections = (
        inspections.filter("order_id IS NOT NULL")
        .groupBy(*RUN, "order_id")
        .agg(
            *aliased_columns(
                inspection="max_by(struct(reviewed_on, review_result), struct(source_file, row_index))"
            )
        )
    )
    source_cases = {
        "verdict NOT IN ('', '-')": "sale",
        "inspection IS NOT NULL": "inspection",
    }
    kind_cases = {
        "NOT abnormal": "normal",
        mentions("status", "cancel"): "cancel",
        f"coalesce(resellable, {glossary.meaning('stock_to', 'status')} = 'relisted')": "back",
    }

    def select_by_source(sale_expr: str, inspection_expr: str) -> str:
        return f"IF(verdict_source = 'sale', {sale_expr}, {inspection_expr})"

    return (
        join_null_safe(sales, last_inspections, [*RUN, "order_id"])
        .withColumns(
            exprs(
                verdict=trim_whitespace("review_result"),
                verdict_day=parse_partial_timestamp("reviewed_at"),
                verdict_source=case_when(source_cases, "none"),
                reviewed_on=select_by_source(
                    infer_following_year("verdict_day", "sold_at"),
                    "inspection.reviewed_on",
                ),
                resellable=select_by_source(
                    lookup("verdict", RESELLABLE_BY_RESULT),
                    f"inspection.review_result = '{BACK_ON_SALE}'",
                ),
                kind=case_when(kind_cases, "other"),
            )
        )
        .drop("verdict", "verdict_day", "inspection")
    )
