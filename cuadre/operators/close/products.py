"""Profit per SKU. Package and exchange amounts must first be allocated to their product rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuadre.functions.numbers import to_money, ratio, total, sum_or_zero, totals
from cuadre.functions.sql import exprs, case_when, aliased_columns, only
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY
from cuadre.operators.allocation import allocate_amounts
from cuadre.operators.close.sales import SALE_AMOUNT_COLUMNS
from cuadre.operators.packages import with_package_claims
from cuadre.operators.skew import (
    GroupOperations,
    join_null_safe,
    left_join_salting_nulls,
)

# This pattern requires the plural "productos" and allows trailing text.
PACKAGE_STATUS_PATTERN = "(?i)^Paquete de ([0-9]+) productos"

_SHEET_KEY = (*STORE_MONTH_KEY, "source_file")
_AMOUNTS_TO_ALLOCATE = {name: name for name in SALE_AMOUNT_COLUMNS}
_INCURS_COGS = "kind IN ('normal', 'other')"


def with_billed_commission(
    month_sales: DataFrame, commission_by_order: DataFrame
) -> DataFrame:
    """Join each sale to the commission billed for its order id, its pack id, and its whole close."""
    sales = month_sales
    for key_type in ("order", "pack"):
        billed = commission_by_order.selectExpr(
            *STORE_MONTH_KEY,
            f"order_key AS {key_type}_id",
            f"billed AS {key_type}_billed",
        )
        sales = left_join_salting_nulls(
            sales, billed, STORE_MONTH_KEY, f"{key_type}_id"
        )
    return join_null_safe(
        sales,
        commission_by_order.groupBy(*STORE_MONTH_KEY).agg(
            *aliased_columns(close_billed="sum(billed)")
        ),
        STORE_MONTH_KEY,
    )


def split_commission(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    """Split each row's combined fee into commission and withheld tax, so that the totals reconcile with the statement.

    A row gets its order's commission, falling back to a share of its pack's. The residual is allocated to
    unmatched rows, or to all rows if every row matched. Shares are weighted by the absolute combined fee.
    Expects the columns added by :func:`with_billed_commission`.
    """

    def prorate(amount: str, scope: str) -> str:
        fee_ratio = f"double(abs(fee_and_tax)) / double({scope}_weight)"
        return (
            f"double({amount}) * IF({scope}_weight = 0, 1 / {scope}_rows, {fee_ratio})"
        )

    def build_weight_aggs(scope: str, condition: str = "true") -> dict[str, str]:
        return {
            f"{scope}_weight": f"sum({only('abs(fee_and_tax)', condition)})",
            f"{scope}_rows": f"count_if({condition})",
        }

    basis_cases = {
        "order_billed IS NOT NULL": "order",
        "pack_billed IS NOT NULL": "pack",
    }
    non_pack_row_key = only("row_index", "basis <> 'pack'")
    with_basis = groups.gather(sales, STORE_MONTH_KEY).withColumns(
        exprs(basis=case_when(basis_cases, "none"), alone=non_pack_row_key)
    )
    assigned = groups.totals(
        with_basis, [*STORE_MONTH_KEY, "pack_id", "alone"], **build_weight_aggs("pack")
    ).withColumns(
        exprs(
            assigned=f"coalesce(double(order_billed), {prorate('pack_billed', 'pack')}, 0)"
        )
    )
    with_totals = groups.totals(
        assigned,
        STORE_MONTH_KEY,
        all_assigned="sum(CAST(assigned AS DECIMAL(28,10)))",
        **build_weight_aggs("all"),
        **build_weight_aggs("unmatched", "basis = 'none'"),
    )
    residual = "round(coalesce(close_billed, 0) - all_assigned, 2)"
    correction = f"IF(unmatched_rows = 0, {prorate(residual, 'all')}, IF(basis = 'none', {prorate(residual, 'unmatched')}, 0))"
    passthrough_cols = [name for name in sales.columns if not name.endswith("_billed")]
    return with_totals.selectExpr(
        *passthrough_cols,
        "basis",
        f"assigned + {correction} AS commission",
        "double(fee_and_tax) - commission AS withheld",
    )


def _add_allocated_amounts(
    df: DataFrame, columns: Sequence[str], suffix: str, *extra_exprs: str
) -> DataFrame:
    updated_amounts = {
        name: to_money(f"{name} + coalesce({name}_{suffix}, 0)")
        for name in SALE_AMOUNT_COLUMNS
    }
    updated_amounts["commission"] = f"commission + coalesce(commission_{suffix}, 0)"
    return df.selectExpr(
        *(f"{updated_amounts.get(name, name)} AS {name}" for name in columns),
        *extra_exprs,
    )


def _package_claims(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    return with_package_claims(
        sales,
        groups,
        _SHEET_KEY,
        PACKAGE_STATUS_PATTERN,
        child=("row_index", "units", "unit_price"),
    )


def _allocate_package_claims(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    claims = _package_claims(sales, groups)
    weights = ["units * unit_price", "units", "1"]
    return allocate_amounts(
        claims,
        groups,
        [*_SHEET_KEY, "parent_row"],
        weights,
        _AMOUNTS_TO_ALLOCATE,
        unrounded=["commission"],
    )


def package_shares(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return the audit trail of :func:`split_packages`: the amounts allocated from ``parent_row`` to ``row_index``."""
    share_cols = (
        f"{name}_share AS {name}" for name in (*SALE_AMOUNT_COLUMNS, "commission")
    )
    return (
        _allocate_package_claims(sales, groups)
        .filter("is_taker")
        .selectExpr(*_SHEET_KEY, "parent_row", "row_index", *share_cols)
    )


def split_packages(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    """Allocate each package's amounts to its products and drop the parent row, preserving column totals.

    Unlike the accounting rules, this never rejects a package: products are weighted by units times price,
    falling back to units and then to equal weights.
    """
    shares = _allocate_package_claims(sales, groups)
    share_aggs = {
        f"{name}_gain": f"sum({name}_share)"
        for name in (*SALE_AMOUNT_COLUMNS, "commission")
    }
    remaining = groups.totals(shares, [*_SHEET_KEY, "place"], **share_aggs).filter(
        "NOT (is_taker OR shared)"
    )
    return _add_allocated_amounts(remaining, sales.columns, "gain")


def without_package_parents(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return the rows that :func:`split_packages` keeps without allocating amounts, for callers that need only units."""
    claims = groups.totals(
        _package_claims(sales, groups),
        [*_SHEET_KEY, "parent_row"],
        children="count_if(is_taker)",
    )
    return claims.filter("children = 0").selectExpr(*sales.columns)


def split_exchanges(sales: DataFrame, groups: GroupOperations) -> DataFrame:
    """If an order has one row with amounts but no SKU, as in an exchange, allocate them to its product rows."""
    flagged = sales.withColumns(
        exprs(
            is_payer="order_id IS NOT NULL AND sku IS NULL AND abs(gmv) > 0.01",
            is_taker="sku IS NOT NULL",
        )
    )
    shares = allocate_amounts(
        flagged,
        groups,
        [*STORE_MONTH_KEY, "order_id"],
        ["units", "1"],
        _AMOUNTS_TO_ALLOCATE,
        unrounded=["commission"],
    )
    remaining = shares.filter("NOT (shared AND is_payer)")
    return _add_allocated_amounts(
        remaining, sales.columns, "share", "shared AND is_taker AS received"
    )


def with_unit_cost(df: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Add the seller's purchase cost for the row's store and SKU, null if none was entered."""
    costs = unit_costs.groupBy("store", "sku").agg(
        *aliased_columns(unit_cost="max(unit_cost)")
    )
    return join_null_safe(df, costs, ["store", "sku"])


def with_cost_of_goods(sales: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Add ``cogs``, which is zero for goods that were never shipped or were returned in resellable condition."""
    cogs = f"IF({_INCURS_COGS}, units * coalesce(unit_cost, 0), 0)"
    return with_unit_cost(sales, unit_costs).withColumns(exprs(cogs=cogs))


def _profit_lines(sales_with_cogs: DataFrame, line: str, by_sku: str) -> DataFrame:
    """Aggregate sales by line, and by SKU where ``by_sku`` is true; add a total line per close."""
    return (
        sales_with_cogs.withColumns(exprs(line=line, sku=only("sku", by_sku)))
        .groupingSets(
            [[*CLOSE_KEY, "line", "sku"], list(CLOSE_KEY)], *CLOSE_KEY, "line", "sku"
        )
        .agg(
            *aliased_columns(
                row_count="count(*)",
                units="sum(units)",
                commission="sum(commission)",
                **totals(*SALE_AMOUNT_COLUMNS),
                cogs=total("cogs"),
                lost_units=sum_or_zero("units", "kind = 'other'"),
            )
        )
        .withColumns(
            exprs(
                kind="coalesce(line, 'total')",
                profit=to_money(
                    "gmv + ship_income - fee_and_tax - ship_cost - refund - coupon - cogs"
                ),
                margin=ratio("profit", "gmv + ship_income"),
                lost_share=ratio("lost_units", "units"),
            )
        )
        .drop("line")
    )


def sku_normal_profit(sales_with_cogs: DataFrame) -> DataFrame:
    """Compute profit per SKU on normal sales, with one line per after-sales kind. Useful for pricing."""
    return _profit_lines(sales_with_cogs, line="kind", by_sku="kind = 'normal'").drop(
        "lost_units", "lost_share"
    )


def sku_true_profit(sales_with_cogs: DataFrame) -> DataFrame:
    """Compute profit per SKU including its lost and unresolved returns. Useful for deciding what to sell."""
    return _profit_lines(
        sales_with_cogs, line=f"IF({_INCURS_COGS}, 'sku', kind)", by_sku=_INCURS_COGS
    )
