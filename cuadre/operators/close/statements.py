"""Financial statements and reconciliation bridges, unpivoted from each close's wide row of metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cuadre.functions.numbers import to_money, ratio, total
from cuadre.functions.sql import (
    array,
    exprs,
    literal,
    aliased_columns,
    only,
    named_struct,
)
from cuadre.keys import CLOSE_KEY, COUNTRY_MONTH_KEY, STORE_MONTH_KEY
from cuadre.operators.close.countries import CountryTable, summed
from cuadre.operators.close.selection import aggregate_per_close, join_close_tables
from cuadre.operators.skew import join_null_safe
from cuadre.sites import site_config_expr, within_tolerance

RECORDED_COUNTS = (
    *("row_count", "orders", "units", "coupon_rows"),
    *("abnormal_rows", "relisted_rows", "lost_rows", "seller_keeps_rows"),
)
RECORDED_AMOUNTS = (
    *(
        "gmv",
        "vat_in_gmv",
        "ship_income",
        "coupon",
        "refund",
        "partial_adj",
        "lost_gmv",
    ),
    *(
        "fee_and_tax",
        "commission",
        "withheld",
        "ship_cost",
        "shipping",
        "return_fee",
        "unknown_order",
    ),
    *(
        "bill_fees",
        "ads",
        "warehouse",
        "storage",
        "subscription",
        "misc",
        "unknown_bill",
    ),
    *(
        "contribution",
        "payout",
        "residual",
        "billed",
        "payable",
        "paid",
        "credit_notes",
    ),
)

# Tax bases, and withheld tax as a share of each base for countries that withhold tax.
TAX_BASES = {"gross": "gmv", "net": "gmv - vat_in_gmv", "vat": "vat_in_gmv"}
TAX_SHARES = {
    f"share_of_{name}": only(ratio("withheld", base), site_config_expr("withholds_tax"))
    for name, base in TAX_BASES.items()
}

_PAYOUT_COMPONENTS = {
    "gmv": "gmv",
    "ship_income": "ship_income",
    **{cost: f"-{cost}" for cost in ("fee_and_tax", "ship_cost", "refund", "coupon")},
}


def _sum_expr(amounts: Mapping[str, str]) -> str:
    return f"({' + '.join(amounts.values())})"


def _negate_costs(*names: str) -> dict[str, str]:
    return {name: f"-{name}" for name in names}


def accepted_adjustments(partial_refunds: DataFrame, closes: DataFrame) -> DataFrame:
    """Count partial refunds per close and sum the commission to add back for the accepted ones."""
    return aggregate_per_close(
        closes,
        partial_refunds,
        partial_refunds="count(commission)",
        partial_adj=total("commission", "accepted"),
    )


def with_contribution(metrics: DataFrame) -> DataFrame:
    """Add ``contribution`` (profit before COGS) and ``residual`` (the payout not explained by its components).

    Withheld tax is a prepayment of the seller's own tax, so it is not treated as a cost.
    """
    return metrics.withColumns(
        exprs(
            contribution=to_money(
                "gmv + ship_income - coupon - refund + partial_adj"
                " - commission - ship_cost - return_fee - unknown_order - bill_fees"
            ),
            residual=to_money(f"payout - {_sum_expr(_PAYOUT_COMPONENTS)}"),
        )
    )


def metrics_records(metrics: DataFrame, fees: DataFrame) -> DataFrame:
    """Select the metrics retained across months, with account fees as a map from fee name to amount."""
    fee_entries = fees.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(entries="sort_array(collect_list(struct(fee, amount)))")
    )
    return join_close_tables(metrics, fee_entries).selectExpr(
        *CLOSE_KEY,
        *RECORDED_COUNTS,
        *RECORDED_AMOUNTS,
        "withheld_rate",
        "map_from_entries(coalesce(entries, array())) AS account_fees",
        "incomplete_files > 0 AS incomplete",
        "failed_files",
        "lost_run",
    )


def _fixed_statement_lines(
    order_fees: Sequence[str], account_fees: str, unknown_bill: str
) -> dict[str, str]:
    """Map line names to signed amount expressions for one fee basis, in order, excluding itemized account fees."""
    income = {"gmv": "gmv", "ship_income": "ship_income", "coupon": "-coupon"}
    refunds = {"refund": "-refund", "partial_adj": "partial_adj"}
    fee_names = ("commission", "ship_cost", "return_fee", "unknown_order")
    order_fee_lines = {
        name: f"-{amount}" for name, amount in zip(fee_names, order_fees, strict=True)
    }
    account_fee_total = f"-({account_fees} + {unknown_bill})"
    net_sales = f"{_sum_expr(income)} + {_sum_expr(refunds)}"
    order_margin = f"{net_sales} + {_sum_expr(order_fee_lines)}"
    contribution = f"{order_margin} + {account_fee_total}"
    return {
        **income,
        "revenue": _sum_expr(income),
        **refunds,
        "net_sales": net_sales,
        **order_fee_lines,
        "order_fees": _sum_expr(order_fee_lines),
        "order_margin": order_margin,
        "unknown_bill": f"-({unknown_bill})",
        "bill_fees": account_fee_total,
        "contribution": contribution,
        "cogs": "-cogs",
        "pretax_profit": f"{contribution} - cogs",
    }


def profit_and_loss(
    metrics: DataFrame, fees: DataFrame, fee_count: int
) -> CountryTable:
    """Build a P&L statement per close and per country, itemizing the account ``fees`` after the order margin.

    ``order_basis`` includes fees for the month's orders, regardless of billing date. ``billed_basis`` includes
    the net amount of each fee in the month it was charged, so it reconciles to the bill.
    """
    order_basis_lines = _fixed_statement_lines(
        ("commission", "ship_cost", "return_fee", "unknown_order"),
        "bill_fees - unknown_bill",
        "unknown_bill",
    )
    billed_basis_lines = _fixed_statement_lines(
        ("billed_commission", "billed_shipping", "billed_returns", "unknown_order"),
        "billed_account",
        "billed_unclassified - unknown_order",
    )
    fee_offset = list(order_basis_lines).index("order_margin") + 1
    line_structs = (
        named_struct(
            line_no=str(line_no if line_no <= fee_offset else line_no + fee_count),
            line=literal(name),
            order_basis=to_money(order_basis_lines[name]),
            billed_basis=to_money(billed_basis_lines[name]),
        )
        for line_no, name in enumerate(order_basis_lines, 1)
    )
    common_columns = (*COUNTRY_MONTH_KEY, "store", "gmv")
    fee_lines = fees.join(
        metrics.select(*CLOSE_KEY, "gmv"), list(CLOSE_KEY)
    ).selectExpr(
        *common_columns,
        f"CAST({fee_offset} + fee_no AS INT)",
        "fee",
        "-amount",
        "-billed",
    )
    lines = metrics.selectExpr(*common_columns, f"inline({array(line_structs)})").union(
        fee_lines
    )
    derived_columns = {
        "gmv_share": ratio("order_basis", "gmv"),
        "difference": to_money("billed_basis - order_basis"),
    }
    country_rollup = summed(
        ["line_no", "line"], ["gmv", "order_basis", "billed_basis"], **derived_columns
    )
    return CountryTable(lines.withColumns(exprs(**derived_columns)), country_rollup)


def on_order_basis(statement: CountryTable) -> CountryTable:
    """Return the statement with only the order-basis value of each line, renamed to ``amount``."""
    stores = statement.stores.withColumnRenamed("order_basis", "amount").drop(
        "billed_basis", "difference"
    )
    return CountryTable(
        stores,
        summed(
            ["line_no", "line"], ["gmv", "amount"], gmv_share=ratio("amount", "gmv")
        ),
    )


def statement_memos(metrics: DataFrame) -> CountryTable:
    """Return each statement's memo items, which are neither income nor cost: withheld tax, VAT and payout."""
    amount_columns = ("gmv", "withheld", "vat_in_gmv", "payout", "residual")
    derived_columns = {
        "withheld_rate": ratio("withheld", "gmv"),
        "gmv_before_vat": to_money("gmv - vat_in_gmv"),
    }
    stores = metrics.select(
        *COUNTRY_MONTH_KEY,
        "store",
        *amount_columns,
        *aliased_columns(**derived_columns),
    )
    return CountryTable(stores, summed([], amount_columns, **derived_columns))


def payout_bridges(metrics: DataFrame) -> DataFrame:
    """Build three reconciliation bridges per close: sales to payout, exported to billed fees, and payout to profit."""
    fee_lines = {
        "fee_and_tax": "fee_and_tax",
        "ship_cost": "ship_cost",
        **_negate_costs("withheld", "commission", "shipping"),
    }
    contribution_lines = {
        **{name: name for name in ("payout", "partial_adj", "withheld")},
        **_negate_costs(
            "return_fee",
            "ads",
            "warehouse",
            "subscription",
            "misc",
            "unknown_order",
            "unknown_bill",
        ),
    }
    contribution = _sum_expr(contribution_lines)
    bridges = {
        "payout": {**_PAYOUT_COMPONENTS, "payout": "payout", "residual": "residual"},
        "fees": {**fee_lines, "difference": _sum_expr(fee_lines)},
        "profit": {
            **contribution_lines,
            "contribution": contribution,
            "cogs": "-cogs",
            "pretax_profit": f"{contribution} - cogs",
        },
    }
    line_structs = (
        named_struct(
            bridge=literal(bridge),
            line_no=str(line_no),
            line=literal(line),
            amount=to_money(amount),
        )
        for bridge, lines in bridges.items()
        for line_no, (line, amount) in enumerate(lines.items(), 1)
    )
    return metrics.selectExpr(*CLOSE_KEY, f"inline({array(line_structs)})")


def commission_agreement(
    month_sales: DataFrame, commission_by_order: DataFrame, closes: DataFrame
) -> DataFrame:
    """For sites without withholding, count sales with both a combined fee and a billed commission, and how many match."""
    sales_with_fees = month_sales.filter(
        f"NOT {site_config_expr('withholds_tax')} AND NOT {within_tolerance('zero_tolerance', 'fee_and_tax')}"
    )
    billed_commissions = commission_by_order.withColumnRenamed("order_key", "order_id")
    return aggregate_per_close(
        closes,
        join_null_safe(
            sales_with_fees, billed_commissions, [*STORE_MONTH_KEY, "order_id"], "inner"
        ),
        compared="count(billed)",
        agreeing=f"count_if({within_tolerance('total_tolerance', 'fee_and_tax - billed')})",
    )


def bridge_tax(metrics: DataFrame) -> DataFrame:
    """Return withheld tax as a share of sales and VAT or, for sites without withholding, checks that none was withheld."""
    withholds_tax = site_config_expr("withholds_tax")
    return metrics.select(
        *CLOSE_KEY,
        *("gmv", "withheld", "vat_in_gmv"),
        *aliased_columns(
            **TAX_SHARES,
            remainder=only(to_money("withheld - return_fee"), f"NOT {withholds_tax}"),
            **{
                name: only(name, f"NOT {withholds_tax}")
                for name in ("feed_tax", "compared", "agreeing")
            },
        ),
    )
