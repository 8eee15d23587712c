"""Validated sales aggregated by month and by product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.numbers import (
    divide_to_cents,
    to_money,
    total,
    sum_or_zero,
    totals,
)
from cuadre.functions.sql import exprs, aliased_columns, only
from cuadre.keys import RUN
from cuadre.operators.rules.validation import withheld_tax
from cuadre.operators.skew import join_null_safe, force_shuffle_join

_SUM_COLUMNS = ("revenue", "platform_fee", "ship_income", "ship_cost", "refund")


def monthly_summary(validated: DataFrame, account_costs: DataFrame) -> DataFrame:
    """Aggregate sales, fees and payout per download and month, along with excluded revenue and account-level costs."""
    month_keys = [*RUN, "period"]
    order_totals = validated.groupBy(*month_keys, "counted", "order_id").agg(
        *aliased_columns(
            units="sum(units)", **totals(*_SUM_COLUMNS, "tax", "total", "difference")
        )
    )
    monthly_totals = order_totals.groupBy(*month_keys).agg(
        *aliased_columns(
            orders="count_if(counted AND order_id IS NOT NULL)",
            units=sum_or_zero("units", "counted"),
            **totals(*_SUM_COLUMNS, "tax", where="counted"),
            payout=total("total", "counted"),
            unexplained=total("difference", "counted"),
            excluded_orders="count_if(NOT counted AND order_id IS NOT NULL)",
            excluded_revenue=total("revenue", "NOT counted"),
            gross_revenue=total("revenue"),
        )
    )
    return join_null_safe(
        monthly_totals,
        account_costs.withColumnRenamed("charge_month", "period"),
        month_keys,
    ).withColumns(
        exprs(
            net_after_costs=to_money(
                "payout + coalesce(advertising, 0) + coalesce(storage, 0)"
            )
        )
    )


def sku_summary(validated: DataFrame, fees_by_sku: DataFrame) -> DataFrame:
    """Aggregate sales per SKU and month, and derive the expected settlement from the billed fees.

    Tax is rounded once on the month's revenue, so it can differ by cents from the sum of the row-level tax.
    """
    sku_keys = [*RUN, "period", "sku"]
    sku_totals = (
        validated.filter("counted")
        .groupBy(*sku_keys)
        .agg(
            *aliased_columns(
                orders="count(DISTINCT order_id)",
                units=sum_or_zero("units"),
                **totals(*_SUM_COLUMNS),
                payout=total("total"),
            )
        )
    )
    return join_null_safe(
        sku_totals,
        force_shuffle_join(fees_by_sku.select(*sku_keys, "fee_total")),
        sku_keys,
    ).withColumns(
        exprs(
            tax=withheld_tax("-revenue"),
            settlement=to_money("revenue + tax + ship_income + coalesce(fee_total, 0)"),
            unit_payout=only(divide_to_cents("payout", "units"), "units <> 0"),
        )
    )
