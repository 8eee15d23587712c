"""Warehouse stock metrics. Stock is a snapshot as of the download date, not a month-end balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import extract_partial_date, infer_preceding_year
from cuadre.functions.numbers import to_money, ratio, total, sum_or_zero
from cuadre.functions.sql import array, exprs, case_when, literal, aliased_columns, only
from cuadre.functions.text import trim_to_null
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY
from cuadre.operators.close.products import with_unit_cost
from cuadre.operators.close.countries import CountryTable, summed
from cuadre.operators.close.selection import join_to_closes
from cuadre.operators.skew import (
    GroupOperations,
    join_null_safe,
    transform_by_group_size,
)
from cuadre.sources.schemas import STOCK_STATES

# Lookback window for the sales that the platform reports with each snapshot.
SALES_WINDOW_DAYS = 30
# Absolute and relative tolerances for comparing platform and seller unit counts. The larger applies.
AGREEMENT_UNITS, AGREEMENT_SHARE = 2, 0.05
# Days-of-cover thresholds: reorder below the first, flag overstock above the second.
REORDER_DAYS, OVERSTOCK_DAYS = 14, 120

_SOLD = "NOT abnormal AND sku IS NOT NULL"


def latest_snapshot_dates(stock_rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Return each close's latest snapshot date. The report omits the year, so it is inferred from the run date."""
    return (
        join_to_closes(stock_rows, closes, "run_date")
        .withColumns(exprs(day=extract_partial_date("updated_text")))
        .groupBy(*STORE_MONTH_KEY)
        .agg(
            *aliased_columns(
                snapshot_on=f"max({infer_preceding_year('day', 'run_date')})"
            )
        )
    )


def trailing_sales(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sum the seller's sales per SKU over the window ending on the snapshot date, excluding abnormal sales."""
    return (
        join_null_safe(sales.filter(_SOLD), snapshots, STORE_MONTH_KEY, "inner")
        .filter(f"datediff(snapshot_on, sold_at) BETWEEN 0 AND {SALES_WINDOW_DAYS}")
        .groupBy(*CLOSE_KEY, "sku", "snapshot_on")
        .agg(*aliased_columns(units="sum(units)", gmv=total("gmv")))
    )


def close_listings(stock_rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the listings from each close's run, excluding the report's totals row."""
    return join_to_closes(stock_rows.filter("listing_code IS NOT NULL"), closes).select(
        *CLOSE_KEY,
        *STOCK_STATES,
        *("aged", "to_list", "to_discard"),
        *aliased_columns(
            sku=trim_to_null("sku"),
            total_units=" + ".join(f"coalesce({state}, 0)" for state in STOCK_STATES),
            platform_units="sales30_units",
            avg_stock="nanvl(coalesce(avg_stock, 0), 0)",
        ),
    )


def reconcile_stock(
    listings: DataFrame, trailing_totals: DataFrame, month_sales: DataFrame
) -> DataFrame:
    """Compute stock and days of cover per SKU, and reconcile the platform's units sold with the seller's."""
    count_columns = (
        *("in_transit", "sellable", "unsellable", "aged", "to_list", "to_discard"),
        *("total_units", "platform_units", "own_units", "month_units"),
    )
    skus = (
        listings.filter("sku IS NOT NULL")
        .unionByName(
            trailing_totals.selectExpr(*CLOSE_KEY, "sku", "units AS own_units"),
            allowMissingColumns=True,
        )
        .unionByName(
            month_sales.filter(_SOLD).selectExpr(
                *CLOSE_KEY, "sku", "units AS month_units"
            ),
            True,
        )
        .groupBy(*CLOSE_KEY, "sku")
        .agg(
            *aliased_columns(
                is_stocked="count(total_units) > 0",
                is_selling="count(own_units) > 0",
                **{name: sum_or_zero(name) for name in count_columns},
            )
        )
        .filter("is_stocked OR is_selling")
    )
    verdict_cases = {
        "NOT is_selling AND platform_units > 0": "not_in_sales",
        "NOT is_stocked": "not_in_stock",
        f"abs(own_units - platform_units) <= greatest({AGREEMENT_UNITS}, {AGREEMENT_SHARE} * platform_units)": "agrees",
        "own_units > platform_units": "platform_under",
    }
    cover_days = only(
        ratio(f"{SALES_WINDOW_DAYS} * sellable", "platform_units"), "platform_units > 0"
    )
    return (
        join_null_safe(
            skus, listings.select(*STORE_MONTH_KEY).distinct(), STORE_MONTH_KEY, "inner"
        )
        .withColumns(
            exprs(
                verdict=case_when(verdict_cases, "platform_over"), cover_days=cover_days
            )
        )
        .drop("is_stocked", "is_selling")
    )


def with_stock_value(skus: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Add ``stock_value``: sellable units at purchase cost, or 0 if the cost is missing."""
    valued_skus = with_unit_cost(skus, unit_costs).withColumns(
        exprs(stock_value=to_money("sellable * coalesce(unit_cost, 0)"))
    )
    return valued_skus.drop("unit_cost")


def stock_worklist(skus: DataFrame) -> DataFrame:
    """Rank SKUs that need action by priority. Stock that is entirely in transit is not flagged as shortage or excess."""
    not_all_in_transit = "NOT (in_transit > 0 AND in_transit = total_units)"
    action_rules = {
        "discard": "to_discard > 0",
        "unsellable": "unsellable > 0",
        "aged": "aged > 0",
        "stock_out": f"platform_units > 0 AND sellable <= 0 AND {not_all_in_transit}",
        "no_sales": f"sellable > 0 AND platform_units <= 0 AND {not_all_in_transit}",
        "reorder": f"sellable > 0 AND cover_days < {REORDER_DAYS}",
        "overstock": f"cover_days > {OVERSTOCK_DAYS} AND {not_all_in_transit}",
        "unlisted": "to_list > 0",
    }
    actions = f"array_compact({array(only(literal(action), condition) for action, condition in action_rules.items())})"
    priority = case_when(
        {
            action_rules["stock_out"]: 1,
            action_rules["discard"]: 2,
            "verdict <> 'agrees'": 3,
        },
        4,
    )

    def rank_by_priority(rows: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.number(
            rows, STORE_MONTH_KEY, ["priority", F.desc("sellable"), "sku"], "list_rank"
        )

    sku_actions = skus.select(
        *CLOSE_KEY,
        "sku",
        "verdict",
        "sellable",
        *aliased_columns(actions=actions, priority=priority),
    )
    return transform_by_group_size(
        sku_actions.filter("size(actions) > 0 OR verdict <> 'agrees'"),
        STORE_MONTH_KEY,
        rank_by_priority,
        census=skus,
    )


def stock_structure(listings: DataFrame, trailing_totals: DataFrame) -> CountryTable:
    """Compute units by stock state and turnover days, per store and per country."""
    count_columns = (*STOCK_STATES, "total_units", "aged", "platform_units")
    stock_totals = listings.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(
            skus="count(DISTINCT sku)",
            avg_stock="sum(avg_stock)",
            **{name: sum_or_zero(name) for name in count_columns},
        )
    )
    units_sold = trailing_totals.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(own_units="sum(units)")
    )
    turnover_days = f"try_divide({SALES_WINDOW_DAYS} * avg_stock, platform_units)"
    stores = (
        stock_totals.join(units_sold, list(CLOSE_KEY), "left")
        .fillna(0, "own_units")
        .withColumns(exprs(turnover_days=turnover_days))
    )
    return CountryTable(
        stores,
        summed(
            [],
            ["skus", *count_columns, "own_units", "avg_stock"],
            turnover_days=turnover_days,
        ),
    )
