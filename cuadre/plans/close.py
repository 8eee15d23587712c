"""Month-end close pipeline, from run selection to statements, checks and action items.

Steps are lazy, so a query reads only the columns it needs. A step that fans out first materializes
the inputs its branches share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.numbers import total
from cuadre.functions.sql import exprs, only
from cuadre.keys import CLOSE_KEY, RUN
from cuadre.lazy import step
from cuadre.operators.close import (
    actions,
    checks,
    products,
    rates,
    returns,
    statements,
    trend,
)
from cuadre.operators.close.countries import CountryTable
from cuadre.operators.close.selection import aggregate_per_close, join_close_tables
from cuadre.plans.analysis import Analysis
from cuadre.sources import catalog

# Steps with one row per close that are materialized because several steps read them. The rest are joined lazily.
_SHARED_FIGURES = ("earnings", "payment_figures")


class Close(Analysis):
    """Compute earnings, data quality checks and action items for each store."""

    @step
    def adjustments(self) -> DataFrame:
        return statements.accepted_adjustments(self.partial_refunds, self.closes)

    @step
    def earnings(self) -> DataFrame:
        """One wide row per close with all metrics up to contribution, including unusable closes."""
        return statements.with_contribution(
            self._figures("usability", "order_metrics", "bill_metrics", "adjustments")
        )

    @step
    def profit(self) -> DataFrame:
        """Earnings and cost of goods for usable closes."""
        return self._figures("earnings", "cost_of_goods").filter("usable")

    @step
    def profit_and_loss(self) -> CountryTable:
        self.keep_books()
        self.keep("profit", "account_fees")
        return statements.profit_and_loss(
            self.profit, self.account_fees, self.tables.glossary.bill_fee_count
        )

    @step
    def country_rates(self) -> CountryTable:
        self.keep("sales", "ledger")
        self.keep("usable_metrics", "warehouse_fee_totals", "storage_accruals")
        cross_checks = self.warehouse_fee_totals, self.storage_accruals
        return rates.country_rates(
            self.usable_metrics, self.month_charges, self.inspected_units, *cross_checks
        )

    @step
    def payment_figures(self) -> DataFrame:
        metric_cols = (
            "paid",
            "credit_notes",
            "incomplete_payments",
            "outcome AS payment_outcome",
        )
        return self.bridge_invoice.selectExpr(*CLOSE_KEY, *metric_cols)

    @step
    def warehouse_figures(self) -> DataFrame:
        metric_cols = (
            "missing_bills AS missing_warehouse_reports",
            "outcome AS warehouse_outcome",
        )
        return self.warehouse_fee_totals.selectExpr(
            *CLOSE_KEY, "reported AS warehouse_reported", *metric_cols
        )

    @step
    def storage_figures(self) -> DataFrame:
        return self.storage_accruals.selectExpr(
            *CLOSE_KEY, "difference AS storage_difference"
        )

    @step
    def cash_figures(self) -> DataFrame:
        counts = {
            "cash_differing": "count_if(outcome = 'differ')",
            "cash_agreeing": "count_if(outcome = 'agree')",
        }
        is_compared = "outcome IN ('agree', 'differ')"
        sums = {
            "cash_received": total("cash", is_compared),
            "cash_expected": total("payout", is_compared),
        }
        return join_close_tables(
            aggregate_per_close(self.closes, self.cash_outcomes, **counts, **sums),
            self.feed_tax,
        )

    @step
    def audit_figures(self) -> DataFrame:
        orphan_totals = aggregate_per_close(
            self.closes,
            self.orphan_charges,
            orphans="count(amount)",
            orphan_amount=total("amount"),
        )
        unreversed_aggs = {
            "unreversed": "count(amount)",
            "unreversed_amount": total("amount"),
        }
        return join_close_tables(
            orphan_totals,
            aggregate_per_close(
                self.closes, self.unreversed_cancellations, **unreversed_aggs
            ),
        )

    @step
    def fee_name_figures(self) -> DataFrame:
        return aggregate_per_close(
            self.closes,
            self.unknown_fees,
            unregistered_names="count_if(finding = 'unregistered')",
            misplaced_names="count_if(finding <> 'unregistered')",
        )

    @step
    def upkeep_figures(self) -> DataFrame:
        """Seller maintenance metrics: glossary issues, missing unit costs and returned stock awaiting pickup."""
        skus = products.with_unit_cost(
            self.month_sales.select(*CLOSE_KEY, "sku").distinct(),
            self.table("unit_costs"),
        )
        missing_costs = aggregate_per_close(
            self.closes, skus.filter("unit_cost IS NULL"), uncosted_skus="count(sku)"
        )
        share_expr = only(
            "share", f"grouped_by = 'result' AND label = '{returns.AWAITING_PICKUP}'"
        )
        pickups = aggregate_per_close(
            self.closes, self.inspection_summary, pickup_share=f"max({share_expr})"
        )
        return join_close_tables(self.fee_name_figures, missing_costs, pickups)

    @step
    def trend_figures(self) -> DataFrame:
        """Partial month count per close. Does not materialize ``sale_months``, so Spark can prune unused aggregates."""
        return aggregate_per_close(
            self.closes,
            trend.monthly_trend(self.sale_months),
            partial_months="count_if(is_partial)",
        )

    @step
    def input_checks(self) -> DataFrame:
        metrics = join_close_tables(
            self.dated_closes, self.usability, self.bill_metrics
        )
        return checks.run_checks(metrics, checks.INPUT_CHECKS)

    @step
    def money_checks(self) -> DataFrame:
        metrics = self._figures(
            "earnings",
            "payment_figures",
            "warehouse_figures",
            "cash_figures",
            "audit_figures",
            "fee_name_figures",
        )
        return checks.run_checks(metrics, checks.MONEY_CHECKS)

    @step
    def checks(self) -> DataFrame:
        return self.money_checks.unionByName(self.input_checks)

    @step
    def check_evidence(self) -> DataFrame:
        self.keep("checks")
        return checks.check_evidence(self.checks)

    @step
    def metrics(self) -> DataFrame:
        """The metrics record stored for each usable close."""
        metrics = self._figures(
            "earnings", "order_shapes", "stock_outcomes", "payment_figures"
        ).filter("usable")
        return statements.metrics_records(metrics, self.account_fees)

    @step
    def full_metrics(self) -> DataFrame:
        """Metrics records with billed and accrued storage fees and any incomplete-sales notice."""
        records = join_close_tables(
            self.metrics,
            self.storage_accruals.selectExpr(*CLOSE_KEY, "accrued AS storage_accrued"),
        )
        return records.join(
            catalog.get_incomplete_notices(self.exports), list(RUN), "left"
        ).withColumns(
            exprs(
                storage_billed="storage",
                storage_accrued="coalesce(storage_accrued, 0)",
                notice="nvl(notice, '')",
            )
        )

    @step
    def status(self) -> CountryTable:
        self.keep("checks")
        return checks.close_status(self.checks, self.stranded_months)

    @step
    def warehouse_findings(self) -> DataFrame:
        usable_closes = self._figures("earnings").filter("usable")
        return actions.warehouse_findings(
            usable_closes, self.account_fees, self.inspections, self.storage_accruals
        )

    @step
    def action_items(self) -> DataFrame:
        metrics = self._figures(
            *("sales_totals", "bill_metrics", "payment_figures", "warehouse_figures"),
            *("storage_figures", "cash_figures", "upkeep_figures", "trend_figures"),
        )
        return actions.action_items(metrics)

    def _figures(self, *step_names: str) -> DataFrame:
        """Join the named steps, each with one row per close, to ``closes``."""
        self.keep_books()
        self.keep(*(name for name in step_names if name in _SHARED_FIGURES))
        return join_close_tables(
            self.closes, *(getattr(self, name) for name in step_names)
        )
