"""Build the month-end report: ten sections of tables at store and country level."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from cuadre.functions.numbers import ratio
from cuadre.functions.sql import exprs, literal, aliased_columns
from cuadre.jobs.close import write_by_country
from cuadre.keys import CLOSE_KEY, COUNTRY_MONTH_KEY
from cuadre.operators.close import products, statements, trend
from cuadre.operators.close.countries import CountryTable, from_total_row, summed
from cuadre.operators.close.sales import SALE_AMOUNT_COLUMNS
from cuadre.operators.close.selection import join_close_tables
from cuadre.plans.close import Close
from cuadre.scratch import materialize
from cuadre.session import run_concurrently
from cuadre.sites import site_config_expr

Section = Callable[[Close], dict[str, CountryTable]]

_FINDINGS = (
    "orphan_charges",
    "unreversed_cancellations",
    "partial_refunds",
    "unknown_fees",
)


def _as_store_only_tables(**tables: DataFrame) -> dict[str, CountryTable]:
    """Wrap store-level tables that have no meaningful country rollup."""
    return {name: CountryTable(df) for name, df in tables.items()}


def _build_notes_section(close: Close) -> dict[str, CountryTable]:
    """Build the tables that describe the report's source data and data quality."""
    status, checks = close.status, close.checks
    counts = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("passed", "failed", "skipped")
    }
    sum_cols = ("gmv", "contribution", "payout", *counts)
    basis = join_close_tables(
        close.dated_closes,
        close.earnings,
        checks.groupBy(*CLOSE_KEY).agg(*aliased_columns(**counts)),
    ).selectExpr(
        *CLOSE_KEY,
        *("tier", "window_start", "cycle_day", "usable", "why_unusable"),
        *("incomplete_files", "failed_files", "lost_run"),
        f"{site_config_expr('currency')} AS currency",
        *sum_cols,
    )
    failures = (
        {"failed_downloads": close.failed_downloads} if close.may_have_failures else {}
    )
    store_tables = _as_store_only_tables(checks=checks, bills=close.cycles, **failures)
    return {
        "basis": CountryTable(basis, summed(["currency"], sum_cols)),
        "status": status,
        **store_tables,
    }


def _build_statement_section(close: Close) -> dict[str, CountryTable]:
    return {
        "lines": close.profit_and_loss,
        "memos": statements.statement_memos(close.profit),
    }


def _build_bridges_section(close: Close) -> dict[str, CountryTable]:
    close.keep("profit", "bridge_tax")
    invoice_sum_cols = (
        "billed",
        "deducted",
        "invoiced",
        "cancelled",
        "payable",
        "paid",
        "credit_notes",
        "difference",
    )
    tax_sum_cols = (
        "gmv",
        "withheld",
        "vat_in_gmv",
        "remainder",
        "feed_tax",
        "compared",
        "agreeing",
    )
    payout = statements.payout_bridges(close.profit)
    return {
        "payout": CountryTable(
            payout, summed(["bridge", "line_no", "line"], ["amount"])
        ),
        "invoice": CountryTable(
            close.bridge_invoice, summed([], [*invoice_sum_cols, "order_linked"])
        ),
        "tax": CountryTable(
            close.bridge_tax, summed([], tax_sum_cols, **statements.TAX_SHARES)
        ),
        **_as_store_only_tables(cash_differences=close.top_cash_differences),
    }


def _build_fees_section(close: Close) -> dict[str, CountryTable]:
    """Build the fee tables. The detail has one ``sales``-scope row per close, so stores with no fees still count in GMV."""
    close.keep("fee_detail", "account_fees")
    sales = close.sales_totals.selectExpr(
        *CLOSE_KEY, "'sales' AS scope", "gmv AS amount", "1D AS gmv_share"
    )
    detail_rollup = summed(
        ["scope", "channel", "detail"],
        ["charges", "amount", "invoice_reversals", "note_reversals"],
        gmv_share=ratio("amount", from_total_row("amount", "scope = 'sales'")),
    )
    warehouse_rollup = summed([], ["reported", "billed"])
    return {
        "detail": CountryTable(
            close.fee_detail.unionByName(sales, allowMissingColumns=True), detail_rollup
        ),
        "basis": CountryTable(
            close.fee_basis_compare,
            summed(["item"], ["statement", "billed", "difference"]),
        ),
        "warehouse": CountryTable(
            close.warehouse_fee_totals,
            lambda df: warehouse_rollup(df.filter("missing_bills = 0")),
        ),
        "storage": CountryTable(
            close.storage_accruals, summed([], ["accrued", "billed", "difference"])
        ),
    }


def _build_returns_section(close: Close) -> dict[str, CountryTable]:
    close.keep("returns_by_status", "stock_outcomes")
    status_cols = ["status", "money_to", "stock_to"]
    sum_cols = ["row_count", "units", "gmv", "refund"]
    outcome_cols = [
        "abnormal_rows",
        "return_fee",
        "relisted_rows",
        "lost_rows",
        "seller_keeps_rows",
        "lost_gmv",
    ]
    rates = {
        "after_sales_rate": ratio("abnormal_rows", "row_count"),
        "refund_rate": ratio("refund", "gmv"),
    }
    kpis = close.returns_kpis.select(*CLOSE_KEY, *sum_cols, *outcome_cols, *rates)
    return {
        "by_status": CountryTable(
            close.returns_by_status,
            summed(status_cols, sum_cols, refund_ratio=ratio("refund", "gmv")),
        ),
        "kpis": CountryTable(kpis, summed([], sum_cols + outcome_cols, **rates)),
    }


def _build_inspections_section(close: Close) -> dict[str, CountryTable]:
    """Build the inspection tables. The summary has one ``total`` row per close, which includes unlabeled units."""
    close.keep("inspected_units")
    totals = close.inspected_units.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(grouped_by="'total'", units="count(*)", share="1D")
    )
    share = ratio("units", from_total_row("units", "grouped_by = 'total'"))
    country_rollup = summed(
        ["grouped_by", "label"], ["units", "refunded", "kept"], share=share
    )
    summary = close.inspection_summary.unionByName(totals, allowMissingColumns=True)
    return {
        "summary": CountryTable(summary, country_rollup),
        **_as_store_only_tables(units=close.inspected_units),
    }


def _build_skus_section(close: Close) -> dict[str, CountryTable]:
    close.keep("product_sales")
    sum_cols = [
        "row_count",
        "units",
        *SALE_AMOUNT_COLUMNS,
        "commission",
        "cogs",
        "profit",
    ]
    build_sku_rollup = partial(
        summed, ["kind", "sku"], margin=ratio("profit", "gmv + ship_income")
    )
    rollup_with_losses = build_sku_rollup(
        [*sum_cols, "lost_units"], lost_share=ratio("lost_units", "units")
    )
    return {
        "normal_profit": CountryTable(
            materialize(products.sku_normal_profit(close.product_sales)),
            build_sku_rollup(sum_cols),
        ),
        "true_profit": CountryTable(
            materialize(products.sku_true_profit(close.product_sales)),
            rollup_with_losses,
        ),
    }


def _build_trend_section(close: Close) -> dict[str, CountryTable]:
    amount_cols = [
        "gmv",
        "fee_and_tax",
        "commission",
        "tax",
        "ship_cost",
        "refund",
        "coupon",
        "payout",
    ]
    sum_cols = ["row_count", "abnormal_rows", "units", *amount_cols]
    store_metrics = close.usable_metrics.select(
        *CLOSE_KEY, "gmv", "fee_and_tax", "ship_cost", "withheld"
    )
    return {
        "months": CountryTable(
            close.trend,
            summed(["sale_month", "is_partial"], sum_cols, **trend.trend_rates()),
        ),
        **_as_store_only_tables(extremes=trend.trend_extremes(close.trend)),
        "store_comparison": CountryTable(store_metrics, trend.store_comparison),
    }


def _build_stock_section(close: Close) -> dict[str, CountryTable]:
    return {
        **_as_store_only_tables(worklist=close.stock_worklist, skus=close.valued_stock),
        "structure": close.stock_structure,
    }


def _build_actions_section(close: Close) -> dict[str, CountryTable]:
    """Build the action items and the findings that need escalation to the platform or a glossary update."""
    close.keep("sale_months")
    close.keep("action_items")
    items = close.action_items.withColumns(exprs(stores="1L"))
    findings = _as_store_only_tables(
        **{name: getattr(close, name) for name in (*_FINDINGS, "warehouse_findings")}
    )
    return {
        "items": CountryTable(items, summed(["code", "priority"], ["stores"])),
        **findings,
    }


SECTIONS: dict[str, Section] = {
    "notes": _build_notes_section,
    "statement": _build_statement_section,
    "bridges": _build_bridges_section,
    "fees": _build_fees_section,
    "returns": _build_returns_section,
    "inspections": _build_inspections_section,
    "skus": _build_skus_section,
    "trend": _build_trend_section,
    "stock": _build_stock_section,
    "actions": _build_actions_section,
}


def write_report_set(close: Close, output: str) -> DataFrame:
    """Write each table as ``<section>_<table>``, partitioned by country and month, and return an index of the stored data.

    The index holds each table's row count per store; a null store denotes the country-level rollup.
    """

    def write_section(section: str) -> list[DataFrame]:
        tables = SECTIONS[section](close)
        datasets = write_by_country(
            close,
            output,
            {f"{section}_{name}": table for name, table in tables.items()},
        )
        return [
            dataset.read().select(
                *COUNTRY_MONTH_KEY,
                "store",
                *aliased_columns(section=literal(section), table_name=literal(name)),
            )
            for name, dataset in zip(tables, datasets, strict=True)
        ]

    close.keep_books()
    close.keep("dated_closes", "cash_outcomes", "commission_by_order", *_FINDINGS)
    close.keep(
        "order_metrics",
        "usability",
        "bridge_invoice",
        "warehouse_fee_totals",
        "storage_accruals",
    )
    sections = run_concurrently(
        close.spark, *(partial(write_section, section) for section in SECTIONS)
    )
    written_df = reduce(
        DataFrame.union, (table for tables in sections for table in tables)
    )
    return written_df.groupBy(*written_df.columns).agg(
        *aliased_columns(row_count="count(*)")
    )
