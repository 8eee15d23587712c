"""Accounting steps of a close: reconcile its sales, charges and cash."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.keys import CLOSE_KEY, ROW_KEY
from cuadre.lazy import step
from cuadre.operators.close import (
    audits,
    billing,
    cash,
    fees,
    ledger,
    sales,
    statements,
)
from cuadre.operators.close.selection import join_close_tables
from cuadre.plans.selection import Selection
from cuadre.scratch import broadcast_if_small, materialize
from cuadre.sources import feeds


class Books(Selection):
    """Sales, charge and cash steps. See the corresponding operators in :mod:`cuadre.operators.close` for details."""

    @step
    def sales(self) -> DataFrame:
        return sales.close_sales(self.table("order_rows"), self.closes)

    @property
    def month_sales(self) -> DataFrame:
        return self.sales.filter("in_period")

    @step
    def charge_lines(self) -> DataFrame:
        return ledger.charge_lines(self.table("charge_rows"), self.closes)

    @property
    def charges(self) -> DataFrame:
        """Charges for steps that need no fee classification: the ledger if materialized, else the charge lines."""
        return self.ledger if self.is_kept("ledger") else self.charge_lines

    @step
    def ledger(self) -> DataFrame:
        return ledger.build_charge_ledger(self.charge_lines, self.tables.glossary)

    @property
    def month_charges(self) -> DataFrame:
        return self.ledger.filter("in_period")

    @step
    def order_keys(self) -> DataFrame:
        return ledger.order_keys(self.sales)

    @step
    def matched(self) -> DataFrame:
        """Charges with unaudited text pruned, matched against all sales in the export regardless of month."""
        return ledger.match_charges(
            audits.prune_unaudited_text(self.ledger), self.order_keys
        )

    @property
    def linked(self) -> DataFrame:
        return ledger.linked_charges(
            ledger.match_charges(self.ledger, ledger.order_keys(self.month_sales))
        )

    @property
    def linked_figures(self) -> DataFrame:
        """Linked charges for steps that only aggregate them and can therefore reuse a materialized match."""
        return ledger.linked_charges(self._match(self.ledger, self.month_sales))

    @step
    def commission_by_order(self) -> DataFrame:
        return ledger.commission_by_order(self.linked_figures)

    @step
    def movements(self) -> DataFrame:
        lines = self.table("cash_lines")
        return feeds.parse_cash_movements(
            lines, broadcast_if_small(materialize(feeds.parse_cash_headers(lines)))
        )

    @step
    def usability(self) -> DataFrame:
        return sales.check_sales_usability(self.sales, self.closes)

    @step
    def sales_totals(self) -> DataFrame:
        return sales.sales_totals(self.month_sales, self.closes)

    @step
    def order_shapes(self) -> DataFrame:
        return sales.order_shapes(self.month_sales, self.closes)

    @step
    def sales_metrics(self) -> DataFrame:
        return join_close_tables(self.sales_totals, self.order_shapes)

    @step
    def order_metrics(self) -> DataFrame:
        """Sales totals with the fees billed on those sales."""
        self._keep_typed_rows()
        return fees.linked_fee_metrics(
            self.linked_figures, self.sales_totals, self.closes
        )

    @step
    def bill_metrics(self) -> DataFrame:
        return fees.bill_metrics(self.month_charges, self.closes)

    @step
    def account_fees(self) -> DataFrame:
        return fees.account_fees(self.month_charges, self.closes, self.tables.glossary)

    @step
    def bill_level_fees(self) -> DataFrame:
        self.keep("ledger")
        return fees.bill_level_fees(self.account_fees, self.bill_metrics)

    @step
    def unknown_fees(self) -> DataFrame:
        return fees.unknown_fees(self.month_charges)

    @step
    def fee_detail(self) -> DataFrame:
        return fees.fee_detail(self.month_charges, self.sales_totals)

    @step
    def fee_basis_compare(self) -> DataFrame:
        return fees.fee_basis_compare(
            join_close_tables(self.order_metrics, self.bill_metrics), self.account_fees
        )

    @step
    def cycles(self) -> DataFrame:
        return billing.billing_cycles(self.dated_closes)

    @step
    def bill_payments(self) -> DataFrame:
        self.keep("dated_closes")
        return billing.bill_payments(
            self.cycles, self.table("payment_rows"), self.exports, self.ledger
        )

    @step
    def bridge_invoice(self) -> DataFrame:
        return billing.bridge_invoice(self.bill_metrics, self.bill_payments)

    @step
    def warehouse_fee_totals(self) -> DataFrame:
        self.keep("dated_closes")
        df = self.table("warehouse_fee_rows")
        return billing.warehouse_fee_totals(
            self.dated_closes, df, self.exports, self.bill_metrics
        )

    @step
    def storage_accruals(self) -> DataFrame:
        self.keep("dated_closes")
        df = self.table("storage_rows")
        return billing.compare_storage_accruals(
            self.dated_closes,
            self.exports,
            feeds.extract_storage_totals(df),
            feeds.unpivot_daily_storage(df),
            self.ledger,
        )

    @step
    def settlements(self) -> DataFrame:
        return cash.month_settlements(self.movements, self.closes)

    @step
    def settlement_stats(self) -> DataFrame:
        self.keep("settlements")
        stats = join_close_tables(
            cash.settlement_totals(self.settlements),
            cash.withholding_rate_stats(self.settlements),
        )
        return stats.fillna(0, ["rated", "at_median"])

    @step
    def feed_tax(self) -> DataFrame:
        """Withheld tax according to the settlement feed. Closes without a feed have no row."""
        return cash.settlement_totals(self.settlements).selectExpr(
            *CLOSE_KEY, "tax AS feed_tax"
        )

    @step
    def reconciled(self) -> DataFrame:
        matched = self._match(self.charges, self.month_sales)
        return cash.reconcile_cash(
            self.month_sales, matched, cash.settled_payments(self.movements)
        )

    @step
    def cash_outcomes(self) -> DataFrame:
        """Payout-to-cash reconciliation result per sale, without the other sales columns."""
        return self.reconciled.select(
            *CLOSE_KEY, *ROW_KEY, "order_id", "payout", "cash", "difference", "outcome"
        )

    @step
    def top_cash_differences(self) -> DataFrame:
        return cash.top_cash_differences(
            materialize(self.cash_outcomes.filter("outcome = 'differ'"))
        )

    @step
    def payment_clusters(self) -> DataFrame:
        return cash.payment_clusters(
            self.sales, self.charges, cash.settled_payments(self.movements)
        )

    @step
    def orphan_charges(self) -> DataFrame:
        return audits.orphan_charges(self._match(self.charges, self.sales))

    @step
    def unreversed_cancellations(self) -> DataFrame:
        return audits.unreversed_cancellations(
            self.month_sales, self._match(self.charges, self.sales)
        )

    @step
    def partial_refunds(self) -> DataFrame:
        self._keep_typed_rows("movements")
        charges = self.charges
        candidates = materialize(
            audits.find_partial_refund_candidates(self._match(charges, self.sales))
        )
        cash_received = cash.cash_by_payment(self.movements, candidates)
        return audits.partial_refund_audit(
            self.month_sales, charges, candidates, cash_received
        )

    @step
    def bridge_tax(self) -> DataFrame:
        self._keep_typed_rows()
        agreement = statements.commission_agreement(
            self.month_sales, self.commission_by_order, self.closes
        )
        return statements.bridge_tax(
            join_close_tables(self.order_metrics, self.feed_tax, agreement)
        )

    def keep_books(self) -> None:
        """Materialize the row-level tables that nearly every metric depends on."""
        self.keep("downloaded", "movements")
        self.keep("runs")
        self.keep("sales", "ledger")
        self.keep("matched", "sales_totals", "bill_metrics")

    def _keep_typed_rows(self, *extra_steps: str) -> None:
        """Materialize the parsed sales and charges so that a step's branches do not each parse them again."""
        self.keep(
            "sales",
            "ledger" if self.is_kept("ledger") else "charge_lines",
            *extra_steps,
        )

    def _match(self, charges: DataFrame, sales_df: DataFrame) -> DataFrame:
        """Reuse the full match if it is materialized; otherwise match only the given charges and sales."""
        return (
            self.matched
            if self.is_kept("matched")
            else ledger.match_charges(charges, ledger.order_keys(sales_df))
        )
