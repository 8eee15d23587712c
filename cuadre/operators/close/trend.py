"""Monthly trends over each close's full sales export, and store comparisons within a country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import truncate_to_month, month_of
from cuadre.functions.numbers import (
    divide_to_cents,
    exceeds_by,
    to_money,
    ratio,
    sum_or_zero,
    totals,
)
from cuadre.functions.sql import exprs, aliased_columns, only
from cuadre.keys import CLOSE_KEY, COUNTRY_MONTH_KEY, STORE_MONTH_KEY
from cuadre.operators.close.ledger import GROSS_COMMISSION
from cuadre.operators.close.selection import with_country_aggregates
from cuadre.sites import site_config_expr

# An imputed commission rate this far below the lowest measured one suggests that the tax rate has changed.
SUSPECT_GAP = 0.03
# Flag stores for review when their deduction rates differ by more than this threshold.
NOTABLE_GAP = 0.02

_AMOUNTS = ("gmv", "fee_and_tax", "ship_cost", "refund", "coupon", "payout")


def _monthly_sales_totals(sales: DataFrame, matched_charges: DataFrame) -> DataFrame:
    """Compute monthly sales totals, billed commission and coverage (the share of orders with a billed commission)."""
    month_key = [*CLOSE_KEY, "sale_month"]
    dated_sales = sales.filter("sold_at IS NOT NULL").selectExpr(
        *CLOSE_KEY,
        f"{truncate_to_month('sold_at')} AS sale_month",
        "order_id",
        "units",
        "abnormal",
        *_AMOUNTS,
    )
    matched_months = (
        "array_union(coalesce(sale_months, array()), coalesce(pack_months, array()))"
    )
    order_key = "IF(array_contains(sale_months, sale_month), sale_key, pack_key)"
    billed_commissions = (
        matched_charges.filter(GROSS_COMMISSION)
        .selectExpr("*", f"explode({matched_months}) AS sale_month")
        .selectExpr(*month_key, f"{order_key} AS order_id", "amount AS billed")
    )
    combined = dated_sales.unionByName(billed_commissions, allowMissingColumns=True)
    count_exprs = {
        "row_count": "count(gmv)",
        "units": sum_or_zero("units"),
        "abnormal_rows": "count_if(abnormal)",
    }
    monthly_totals = combined.groupBy(*month_key).agg(
        *aliased_columns(**count_exprs, **totals(*_AMOUNTS, "billed"))
    )
    # Only coverage needs an order-level shuffle, so keep the amount columns out of it.
    coverage = (
        combined.filter("order_id IS NOT NULL")
        .groupBy(*STORE_MONTH_KEY, "sale_month", "order_id")
        .agg(
            *aliased_columns(
                was_sold="bool_or(gmv IS NOT NULL)",
                was_billed="bool_or(billed IS NOT NULL)",
            )
        )
        .filter("was_sold")
        .groupBy(*STORE_MONTH_KEY, "sale_month")
        .agg(*aliased_columns(coverage=ratio("count_if(was_billed)", "count(*)")))
    )
    return monthly_totals.join(
        coverage, [*STORE_MONTH_KEY, "sale_month"], "left"
    ).selectExpr(
        *CLOSE_KEY,
        f"{month_of('sale_month')} AS sale_month",
        *count_exprs,
        *_AMOUNTS,
        "billed",
        "nvl(coverage, 0) AS coverage",
    )


def monthly_commission(sales: DataFrame, matched_charges: DataFrame) -> DataFrame:
    """Split each historical month's combined fee into commission and tax.

    The export has more history than the bills. Commission is measured for months with enough billing coverage;
    other months are imputed using the measured months' tax rate. Each window partition holds one close's months.
    """

    def aggregate_measured(agg_func: str, value_expr: str) -> str:
        return f"{agg_func}({only(value_expr, 'measured AND gmv > 0')}) OVER (PARTITION BY store, period)"

    tax_at_measured_rate = divide_to_cents(
        f"gmv * {to_money('measured_tax')}", "measured_gmv"
    )
    imputed_tax = f"coalesce({tax_at_measured_rate}, bround(gmv * {site_config_expr('usual_withholding')}, 2))"
    is_rate_too_low = exceeds_by("lowest_rate", ratio("commission", "gmv"), SUSPECT_GAP)
    return (
        _monthly_sales_totals(sales, matched_charges)
        .withColumns(
            exprs(measured=f"coverage >= {site_config_expr('measured_coverage')}")
        )
        .withColumns(
            exprs(
                measured_tax=aggregate_measured("sum", "fee_and_tax - billed"),
                measured_gmv=aggregate_measured("sum", "gmv"),
                lowest_rate=aggregate_measured("min", ratio("billed", "gmv")),
            )
        )
        .withColumns(
            exprs(
                tax=to_money(f"IF(measured, fee_and_tax - billed, {imputed_tax})"),
                commission=to_money("fee_and_tax - tax"),
                suspect=f"coalesce(NOT measured AND {site_config_expr('withholds_tax')} AND gmv > 0 AND {is_rate_too_low}, false)",
            )
        )
        .drop("billed", "measured_tax", "measured_gmv", "lowest_rate")
    )


def trend_rates() -> dict[str, str]:
    """Return SQL expressions for the rates derived from monthly totals."""
    numerators = {
        "commission": "commission",
        "tax": "tax",
        "shipping": "ship_cost",
        "refund": "refund",
        "payout": "payout",
    }
    return {
        "gmv_per_row": ratio("gmv", "row_count"),
        **{f"{name}_rate": ratio(amount, "gmv") for name, amount in numerators.items()},
        "after_sales_rate": ratio("abnormal_rows", "row_count"),
    }


def monthly_trend(monthly_totals: DataFrame) -> DataFrame:
    """Add monthly rates and flag the first and last months of a country's exports as partial, except the close month."""
    is_partial = "sale_month IN (first_month, last_month) AND sale_month <> period"
    return (
        with_country_aggregates(
            monthly_totals, first_month="min(sale_month)", last_month="max(sale_month)"
        )
        .withColumns(exprs(**trend_rates(), is_partial=is_partial))
        .drop("first_month", "last_month")
    )


def trend_extremes(trend: DataFrame) -> DataFrame:
    """Compute peak GMV, change from peak, fee rate ranges and max refund rate for closes with two or more full months."""
    rate_filters = {
        "commission": "gmv <> 0",
        "shipping": "gmv <> 0",
        "tax": "gmv <> 0 AND measured",
    }
    rate_bounds = {
        f"{fee}_{bound}": f"{agg_func}({only(f'{fee}_rate', condition)})"
        for fee, condition in rate_filters.items()
        for bound, agg_func in (("low", "min"), ("high", "max"))
    }
    return (
        trend.filter("NOT is_partial")
        .groupBy(*CLOSE_KEY)
        .agg(
            *aliased_columns(
                months="count(*)",
                own_gmv=f"max({only('gmv', 'sale_month = period')})",
                peak_month="min_by(sale_month, struct(-gmv, sale_month))",
                peak_gmv="max(gmv)",
                **rate_bounds,
                worst_refund_month=f"min_by(sale_month, {only('struct(-refund_rate, sale_month)', 'gmv <> 0')})",
                worst_refund_rate=f"max({only('refund_rate', 'gmv <> 0')})",
            )
        )
        .filter("months >= 2 AND own_gmv IS NOT NULL")
        .withColumns(
            exprs(
                change_from_peak=only(
                    ratio("own_gmv - peak_gmv", "peak_gmv"), "peak_gmv > 0"
                )
            )
        )
        .drop("months", "own_gmv")
    )


def store_comparison(metrics: DataFrame) -> DataFrame:
    """Find the top store by GMV, the highest- and lowest-fee-rate stores, and the overall tax rate per country and month."""
    return (
        metrics.withColumns(exprs(rate=ratio("fee_and_tax + ship_cost", "gmv")))
        .groupBy(*COUNTRY_MONTH_KEY)
        .agg(
            *aliased_columns(
                stores="count(*)",
                **totals("gmv"),
                largest_store="min_by(store, struct(-gmv, store))",
                highest_store="min_by(store, struct(-rate, store))",
                highest_rate="max(rate)",
                lowest_store="min_by(store, struct(rate, store))",
                lowest_rate="min(rate)",
                notable=exceeds_by("max(rate)", "min(rate)", NOTABLE_GAP),
                tax_rate=ratio("sum(withheld)", "sum(gmv)"),
            )
        )
    )
