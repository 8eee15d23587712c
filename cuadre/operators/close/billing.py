"""Billing cycles, bill payments, and reconciliation of bills against the warehouse reports that itemise them.

Most bills cover a calendar month. Chilean billing cycles start on a store-specific day, so a month overlaps two bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import is_in_month, month_of, month_start, add_months
from cuadre.functions.numbers import to_money, total
from cuadre.functions.sql import exprs, case_when, aliased_columns, only
from cuadre.functions.text import matches
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY, RUN
from cuadre.operators.close.fees import payable_aggregates
from cuadre.operators.close.selection import (
    aggregate_per_close,
    join_to_closes,
    join_close_tables,
)
from cuadre.operators.skew import join_null_safe
from cuadre.sites import site_config_expr, within_tolerance

# Days between storage usage and the corresponding charge.
STORAGE_BILLING_LAG = 1

# The billing months whose cycles overlap a close's month.
BILLS_OF_MONTH = (
    f"IF(cycle_day = 1, array(period), array(period, {add_months('period', 1)}))"
)

_BILL_KEY = (*STORE_MONTH_KEY, "bill_month")


def with_cycle_day(
    closes: DataFrame, charge_rows: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the start day of the store's billing cycle, which is inferred because no export contains it.

    Non-calendar cycles use the mode over the run's files. An invoice contributes the day of its first charge, if that
    is after the 1st in the month before the bill's, and a storage report its first day. Ties go to the lowest day.
    """
    file_key = [*RUN, "source_file"]
    first_charges = (
        charge_rows.filter("amount IS NOT NULL")
        .groupBy(*file_key)
        .agg(*aliased_columns(began="min(charged_at)"))
    )
    invoice_start_days = (
        catalog.filter("report = 'invoice'")
        .join(first_charges, file_key)
        .filter(
            f"{month_of('began')} = {add_months('bill_month', -1)} AND day(began) > 1"
        )
        .selectExpr(*RUN, "day(began) AS vote")
    )
    storage_start_days = catalog.filter("report = 'storage'").selectExpr(
        *RUN, "day(range_start) AS vote"
    )
    inferred_days = (
        invoice_start_days.union(storage_start_days)
        .groupBy(*RUN)
        .agg(*aliased_columns(elected="mode(vote, true)"))
    )
    default_day = site_config_expr("cycle_day")
    cycle_day = f"IF({default_day} = 1, 1, coalesce(elected, {default_day}))"
    return (
        closes.join(inferred_days, list(RUN), "left")
        .withColumns(exprs(cycle_day=cycle_day))
        .drop("elected")
    )


def billing_cycles(closes: DataFrame) -> DataFrame:
    """Return the one or two bills overlapping each month, their dates, and whether the run has their final versions."""

    def cycle_boundary(month_offset: int) -> str:
        first_of_month = f"add_months({month_start('bill_month')}, {month_offset} + IF(cycle_day = 1, 1, 0))"
        return f"least(date_add({first_of_month}, cycle_day - 1), last_day({first_of_month}))"

    return closes.selectExpr("*", f"explode({BILLS_OF_MONTH}) AS bill_month").select(
        *CLOSE_KEY,
        "bill_month",
        "cycle_day",
        *aliased_columns(
            cycle_start=cycle_boundary(-1),
            cycle_end=f"date_sub({cycle_boundary(0)}, 1)",
            present="array_contains(invoice_months, bill_month)",
            still_open="array_contains(open_months, bill_month)",
            has_file="array_contains(payment_months, bill_month)",
        ),
    )


def _filter_by_report(df: DataFrame, catalog: DataFrame, report: str) -> DataFrame:
    files = catalog.filter(f"report = '{report}'").select(
        "source_file", *RUN, "bill_month"
    )
    return df.drop(*RUN).join(files, "source_file")


def bill_payments(
    cycles: DataFrame, payment_rows: DataFrame, catalog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute each bill's amount payable, amount paid, and amount applied to charges in the close's month."""
    report_rows = _filter_by_report(payment_rows, catalog, "payments").join(
        cycles.select(*RUN, "period", "bill_month"), [*RUN, "bill_month"]
    )
    is_credit_note = "sheet = 'summary' AND contains(pay_type, 'Nota')"
    is_payment = "sheet = 'summary' AND NOT contains(pay_type, 'Nota') AND " + matches(
        "pay_type", r"(?U)\S"
    )
    credit_notes = report_rows.filter(
        f"{is_credit_note} AND credit_note_no IS NOT NULL"
    ).selectExpr(*_BILL_KEY, "credit_note_no AS payment_no", "true AS by_note")
    payments = (
        join_null_safe(report_rows, credit_notes.distinct(), [*_BILL_KEY, "payment_no"])
        .groupBy(*_BILL_KEY)
        .agg(
            *aliased_columns(
                paid=total("amount", is_payment),
                credit_notes=total("amount", is_credit_note),
                applied=total(
                    "amount",
                    f"sheet = 'detail' AND {is_in_month('charged_on')} AND by_note IS NULL",
                ),
                pay_types=f"sort_array(collect_set({only('pay_type', is_payment)}))",
                last_paid_on=f"max({only('paid_on', is_payment)})",
                complete=f"{total('amount', is_payment)} <> 0 AND bool_or(sheet = 'detail')",
            )
        )
    )
    payable = (
        ledger.join(
            cycles.select(*_BILL_KEY, "cycle_start", "cycle_end"), list(STORE_MONTH_KEY)
        )
        .filter("CAST(charged_at AS DATE) BETWEEN cycle_start AND cycle_end")
        .groupBy(*_BILL_KEY)
        .agg(*aliased_columns(bill_payable=payable_aggregates()["payable"]))
    )
    return (
        cycles.join(payments, list(_BILL_KEY), "left")
        .join(payable, list(_BILL_KEY), "left")
        .withColumns(
            exprs(
                **{
                    name: f"coalesce({name}, 0)"
                    for name in ("bill_payable", "paid", "credit_notes", "applied")
                },
                pay_types="coalesce(pay_types, array())",
                complete="coalesce(complete, false)",
            )
        )
    )


def _check_outcome(precondition: str, difference: str) -> str:
    return case_when(
        {
            f"NOT ({precondition})": "skipped",
            within_tolerance("total_tolerance", difference): "passed",
        },
        "failed",
    )


def bridge_invoice(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile the month's charges to the amounts payable and paid.

    The check is skipped if payment reports are missing, since a missing file does not mean nothing was paid.
    """
    payment_totals = payments.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(
            by_calendar="max(cycle_day) = 1",
            paid=total("IF(cycle_day = 1, paid, applied)"),
            credit_notes=total("credit_notes"),
            checkable="bool_and(IF(cycle_day = 1, has_file, complete))",
            incomplete_payments="count_if(cycle_day <> 1 AND NOT complete)",
        )
    )
    return join_close_tables(bills, payment_totals).select(
        *CLOSE_KEY,
        *(
            "billed",
            "deducted",
            "invoiced",
            "cancelled",
            "payable",
            "paid",
            "incomplete_payments",
        ),
        *aliased_columns(
            order_linked=to_money("payable - bill_fees"),
            credit_notes="IF(by_calendar, credit_notes, noted)",
            difference=to_money("payable - paid"),
            outcome=_check_outcome("checkable", "difference"),
        ),
    )


def warehouse_fee_totals(
    closes: DataFrame,
    warehouse_fee_rows: DataFrame,
    catalog: DataFrame,
    bills: DataFrame,
) -> DataFrame:
    """Reconcile the warehouse fee reports with the bill. Both list the same fees, so adding them would double count."""
    report_rows = _filter_by_report(
        warehouse_fee_rows.filter("amount IS NOT NULL"), catalog, "warehouse_fees"
    )
    sheet_totals = (
        join_to_closes(report_rows, closes, "cycle_day", f"{BILLS_OF_MONTH} AS bills")
        .filter(
            f"array_contains(bills, bill_month) AND (cycle_day = 1 OR {is_in_month('charged_on')})"
        )
        .groupBy(*CLOSE_KEY, "sheet")
        .agg(*aliased_columns(charges="count(*)", amount=total("amount")))
    )
    report_totals = aggregate_per_close(
        closes,
        sheet_totals,
        sheets=f"sort_array(collect_list({only('struct(sheet, charges, amount)', 'sheet IS NOT NULL')}))",
        reported=total("amount"),
    )
    return join_close_tables(
        closes, report_totals, bills.selectExpr(*CLOSE_KEY, "warehouse AS billed")
    ).select(
        *CLOSE_KEY,
        *("sheets", "reported", "billed"),
        *aliased_columns(
            missing_bills=f"CAST(size(array_except({BILLS_OF_MONTH}, warehouse_months)) AS BIGINT)",
            outcome=_check_outcome("missing_bills = 0", "reported - billed"),
        ),
    )


def _calendar_accruals(
    closes: DataFrame, catalog: DataFrame, storage_totals: DataFrame
) -> DataFrame:
    """Return the total of the storage report that overlaps the month the most, breaking ties by file name."""
    period_start = month_start("period")
    overlap_days = f"datediff(least(range_end, last_day({period_start})), greatest(range_start, {period_start})) + 1L"
    report_struct = "struct(-days_covered, source_file, range_start AS first_day, range_end AS last_day, days_covered)"
    selected_reports = (
        join_to_closes(
            catalog.filter("report = 'storage' AND range_start IS NOT NULL"),
            closes,
            "cycle_day",
        )
        .withColumns(exprs(days_covered=overlap_days))
        .filter("days_covered > 0")
        .groupBy(*CLOSE_KEY, "cycle_day")
        .agg(*aliased_columns(best=f"min({report_struct})"))
        .select(
            *CLOSE_KEY,
            "cycle_day",
            "best.source_file",
            "best.first_day",
            "best.last_day",
            "best.days_covered",
        )
    )
    accruals = join_null_safe(
        selected_reports, storage_totals, ["source_file"]
    ).withColumns(exprs(accrued="coalesce(accrued, 0)"))
    return accruals.drop("source_file")


def _daily_accruals(closes: DataFrame, storage_daily: DataFrame) -> DataFrame:
    """Sum the month's daily storage costs across the storage reports that cover it."""
    return (
        join_to_closes(storage_daily, closes, "cycle_day")
        .filter(is_in_month("stored_on"))
        .groupBy(*CLOSE_KEY, "cycle_day")
        .agg(
            *aliased_columns(
                first_day="min(stored_on)",
                last_day="max(stored_on)",
                days_covered="count(DISTINCT stored_on)",
                accrued=total("cost"),
            )
        )
    )


def compare_storage_accruals(
    closes: DataFrame,
    catalog: DataFrame,
    storage_totals: DataFrame,
    storage_daily: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Compare the costs accrued in the storage reports with the billed storage charges.

    For calendar billing cycles, the month's report is compared with the month's charges. Otherwise the
    covered days are compared with the charges for those same days, shifted by the billing lag.
    """
    accruals = _calendar_accruals(
        closes.filter("cycle_day = 1"), catalog, storage_totals
    ).unionByName(_daily_accruals(closes.filter("cycle_day <> 1"), storage_daily))
    charges = (
        ledger.filter("bucket = 'storage'")
        .groupBy(
            *STORE_MONTH_KEY,
            *aliased_columns(
                used_on=f"date_sub(CAST(charged_at AS DATE), {STORAGE_BILLING_LAG})"
            ),
        )
        .agg(
            *aliased_columns(
                amount="sum(amount)",
                of_month=total("amount", "in_period AND sold_at IS NULL"),
            )
        )
    )
    billed_amount = f"IF(cycle_day = 1, of_month, {only('amount', 'used_on BETWEEN first_day AND last_day')})"
    return (
        accruals.join(charges, list(STORE_MONTH_KEY), "left")
        .groupBy(*accruals.columns)
        .agg(*aliased_columns(billed=total(billed_amount)))
        .withColumns(exprs(difference=to_money("billed - accrued")))
    )
