"""Validation checks for each close, and the publish gate based on their results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cuadre.functions.dates import month_start
from cuadre.functions.numbers import to_money, ratio
from cuadre.functions.sql import (
    array,
    exprs,
    case_when,
    literal,
    lookup,
    aliased_columns,
    only,
    named_struct,
)
from cuadre.keys import CLOSE_KEY, COUNTRY_MONTH_KEY
from cuadre.operators.close.billing import BILLS_OF_MONTH
from cuadre.operators.close.countries import CountryTable
from cuadre.operators.close.selection import with_country_aggregates
from cuadre.sites import site_config_expr, within_tolerance

# Expected withholding as a share of gross sales in Mexico, and the tolerance around zero elsewhere.
MIN_WITHHOLDING, MAX_WITHHOLDING = 0.085, 0.095
NO_WITHHOLDING_MARGIN = 0.005

ERROR, WARNING = "error", "warn"
STORE_USABLE = "store_usable"
INCOMPLETE_EXPORT = "ventas_incomplete"

# Month-end run status codes: success; results written but need review; some results not written.
CLEAN, NEEDS_A_LOOK, NOT_WRITTEN = 0, 1, 2

# Evidence schema: two amounts and their difference, the difference as a share of sales, the limits on that share (or
# else on the difference), the tax in the cash feed, the count of failing rows, files or days, and missing bill months.
EVIDENCE_TYPES = {
    **dict.fromkeys(("amount", "compared", "difference"), "DECIMAL(18,2)"),
    **dict.fromkeys(("rate", "low_limit", "high_limit"), "DOUBLE"),
    "feed_tax": "DECIMAL(18,2)",
    "items": "BIGINT",
    "missing_bills": "ARRAY<STRING>",
}


@dataclass(frozen=True)
class Check:
    """A named validation rule on a close's metrics. Its conditions and evidence (``shows``) are SQL expressions."""

    key: str
    severity: str
    passes: str
    shows: Mapping[str, str] = field(default_factory=dict)
    skipped: str = "false"
    applies: str = "true"


def _amount_evidence(
    amount: str, compared: str = "0", tolerance: str | None = None, **extra_fields: str
) -> dict[str, str]:
    limits = (
        {
            "low_limit": f"-{site_config_expr(tolerance)}",
            "high_limit": site_config_expr(tolerance),
        }
        if tolerance
        else {}
    )
    return {
        "amount": amount,
        "compared": compared,
        "difference": to_money(f"{amount} - ({compared})"),
        **limits,
        **extra_fields,
    }


def _rate_evidence(
    amount: str, compared: str, low: float, high: float, **extra_fields: str
) -> dict[str, str]:
    rate = ratio(f"{amount} - {compared}", "gmv")
    return _amount_evidence(
        amount,
        compared,
        rate=rate,
        low_limit=str(low),
        high_limit=str(high),
        **extra_fields,
    )


def _failure_only_check(
    key: str, severity: str, failure_condition: str, count_expr: str
) -> Check:
    """Build a check that is reported only when it fails."""
    return Check(
        key, severity, "false", {"items": count_expr}, applies=failure_condition
    )


def _zero_count_check(key: str, severity: str, count_expr: str, amount: str) -> Check:
    return Check(
        key, severity, f"{count_expr} = 0", _amount_evidence(amount, items=count_expr)
    )


def _cross_check(key: str, outcome_col: str, amount: str, compared: str) -> Check:
    evidence = _amount_evidence(amount, compared, "total_tolerance")
    return Check(
        key,
        ERROR,
        f"{outcome_col} = 'passed'",
        evidence,
        skipped=f"{outcome_col} = 'skipped'",
    )


_WITHHOLDS = site_config_expr("withholds_tax")
_MISSING_BILLS = f"array_except({BILLS_OF_MONTH}, invoice_months)"
_DAYS_LATE = f"datediff(window_start, {month_start('period')})"

INPUT_CHECKS = (
    _failure_only_check(STORE_USABLE, ERROR, "NOT usable", "export_rows"),
    _failure_only_check(
        INCOMPLETE_EXPORT, WARNING, "incomplete_files > 0", "incomplete_files"
    ),
    _failure_only_check(
        "files_readable",
        ERROR,
        "failed_files > lost_files",
        "failed_files - lost_files",
    ),
    _failure_only_check(
        "best_run_readable", ERROR, "lost_run IS NOT NULL", "lost_files"
    ),
    Check(
        "billing_present",
        ERROR,
        f"charges > 0 AND (cycle_day = 1 OR size({_MISSING_BILLS}) = 0)",
        {"items": "charges", "missing_bills": _MISSING_BILLS},
    ),
    Check(
        "sales_window",
        ERROR,
        f"{_DAYS_LATE} <= 0",
        {"items": _DAYS_LATE},
        applies="window_start IS NOT NULL",
    ),
    Check(
        "sales_window",
        WARNING,
        passes="false",
        skipped="true",
        applies="window_start IS NULL",
    ),
)

MONEY_CHECKS = (
    Check(
        "bridge_a",
        ERROR,
        within_tolerance("order_tolerance", "residual"),
        _amount_evidence("payout", "payout - residual", "order_tolerance"),
    ),
    _cross_check("bridge_b", "payment_outcome", "payable", "paid"),
    _cross_check("cargos_full", "warehouse_outcome", "warehouse_reported", "warehouse"),
    _zero_count_check(
        "fee_catalog", ERROR, "unregistered_names", "billed_unclassified"
    ),
    Check(
        "tax_rate",
        ERROR,
        f"withheld_rate BETWEEN {MIN_WITHHOLDING} AND {MAX_WITHHOLDING}",
        _rate_evidence("fee_and_tax", "commission", MIN_WITHHOLDING, MAX_WITHHOLDING),
        applies=_WITHHOLDS,
    ),
    Check(
        "no_withholding",
        ERROR,
        f"abs({ratio('withheld - return_fee', 'gmv')}) <= {NO_WITHHOLDING_MARGIN}"
        f" AND {within_tolerance('total_tolerance', 'coalesce(feed_tax, 0)')}",
        _rate_evidence(
            "withheld",
            "return_fee",
            -NO_WITHHOLDING_MARGIN,
            NO_WITHHOLDING_MARGIN,
            feed_tax="feed_tax",
        ),
        applies=f"NOT {_WITHHOLDS}",
    ),
    _zero_count_check("cn_orphan", ERROR, "orphans", "orphan_amount"),
    _zero_count_check("cn_unreversed", ERROR, "unreversed", "unreversed_amount"),
    Check(
        "bill_block_balance",
        WARNING,
        within_tolerance("total_tolerance", "unknown_bill"),
        _amount_evidence("unknown_bill", tolerance="total_tolerance"),
    ),
    Check(
        "mp_settlement",
        WARNING,
        "cash_differing = 0",
        _amount_evidence("cash_received", "cash_expected", items="cash_differing"),
        skipped="cash_differing + cash_agreeing = 0",
    ),
    _zero_count_check("cn_partial", WARNING, "partial_refunds", "partial_adj"),
)


def run_checks(metrics: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per close and applicable check: ``passed``, ``failed``, or ``skipped`` if a report is missing.

    The ``evidence`` struct has the fields in :data:`EVIDENCE_TYPES`.
    """

    def build_result_struct(check: Check) -> str:
        evidence_fields = {
            name: f"CAST({check.shows.get(name, 'NULL')} AS {dtype})"
            for name, dtype in EVIDENCE_TYPES.items()
        }
        return named_struct(
            check_key=literal(check.key),
            severity=literal(check.severity),
            outcome=f"CASE WHEN {check.skipped} THEN 'skipped' WHEN {check.passes} THEN 'passed' ELSE 'failed' END",
            evidence=named_struct(**evidence_fields),
            applies=check.applies,
        )

    return (
        metrics.selectExpr(
            *CLOSE_KEY, f"inline({array(map(build_result_struct, checks))})"
        )
        .filter("applies")
        .drop("applies")
    )


def _failed_checks(check_results: DataFrame) -> DataFrame:
    """Return the failed checks. For an unusable store, keep only ``store_usable``, the root cause of the rest."""
    is_unusable = (
        f"bool_or(check_key = '{STORE_USABLE}') OVER (PARTITION BY store, period)"
    )
    failed = check_results.filter("outcome = 'failed'").withColumns(
        exprs(unusable=is_unusable)
    )
    return failed.filter(f"check_key = '{STORE_USABLE}' OR NOT unusable")


def check_evidence(check_results: DataFrame) -> DataFrame:
    """Return one row per failed check, with its evidence flattened into columns."""
    return _failed_checks(check_results).select(
        *CLOSE_KEY, "check_key", "severity", "evidence.*"
    )


def check_rollup(check_results: DataFrame) -> DataFrame:
    """Count and list the stores that failed each check, per country and month."""
    by_check = _failed_checks(check_results).groupBy(
        *COUNTRY_MONTH_KEY, "severity", "check_key"
    )
    return by_check.agg(
        *aliased_columns(
            store_count="count(*)", stores="sort_array(collect_list(store))"
        )
    )


def apply_publish_gate(check_results: DataFrame, strict: bool = True) -> DataFrame:
    """Mark each close ``excluded`` if unusable, ``blocked`` on an error or incomplete export, else ``published``.

    If ``strict`` is false, nothing is blocked, but ``blocking`` still lists the checks that would have blocked it.
    """
    is_blocking = f"outcome = 'failed' AND (severity = '{ERROR}' OR check_key = '{INCOMPLETE_EXPORT}')"
    decision_cases = {f"array_contains(blocking, '{STORE_USABLE}')": "excluded"}
    if strict:
        decision_cases["size(blocking) > 0"] = "blocked"
    return (
        check_results.groupBy(*CLOSE_KEY)
        .agg(
            *aliased_columns(
                errors=f"count_if(outcome = 'failed' AND severity = '{ERROR}')",
                warnings=f"count_if(outcome = 'failed' AND severity = '{WARNING}')",
                blocking=f"sort_array(collect_list({only('check_key', is_blocking)}))",
            )
        )
        .withColumns(exprs(decision=case_when(decision_cases, "published")))
    )


def with_combined_decision(decisions: DataFrame) -> DataFrame:
    """Mark a country's total as published if at least one of its stores is published and none is blocked.

    ``decisions`` must cover all of the country's stores.
    """
    is_publishable = (
        "bool_or(decision = 'published') AND NOT bool_or(decision = 'blocked')"
    )
    return with_country_aggregates(
        decisions.drop("combined_published"), combined_published=is_publishable
    )


def close_status(
    check_results: DataFrame, stores_without_run: DataFrame
) -> CountryTable:
    """Return the month-end status of each close and of each store that has no usable run.

    A country takes the worst ``status`` of its stores. In strict mode, only clean results are written.
    """
    outcome_cases = {
        "decision = 'excluded'": "excluded",
        "errors > 0": "checks_failed",
        f"array_contains(blocking, '{INCOMPLETE_EXPORT}')": "data_incomplete",
    }
    status_by_outcome = {
        "ok": CLEAN,
        "checks_failed": NEEDS_A_LOOK,
        "data_incomplete": NEEDS_A_LOOK,
    }
    close_outcomes = apply_publish_gate(check_results).selectExpr(
        *COUNTRY_MONTH_KEY, "store", f"{case_when(outcome_cases, 'ok')} AS outcome"
    )
    stores = close_outcomes.union(
        stores_without_run.selectExpr(*COUNTRY_MONTH_KEY, "store", "'no_usable_run'")
    ).withColumns(
        exprs(
            status=lookup("outcome", status_by_outcome, NOT_WRITTEN),
            strict_status=f"IF(outcome = 'ok', {CLEAN}, {NOT_WRITTEN})",
            stores="1L",
            written=f"IF(status < {NOT_WRITTEN}, 1L, 0L)",
        )
    )
    status_aggs = {name: f"max({name})" for name in ("status", "strict_status")}
    count_aggs = {name: f"sum({name})" for name in ("stores", "written")}
    return CountryTable(
        stores,
        lambda df: df.groupBy(*COUNTRY_MONTH_KEY).agg(
            *aliased_columns(**status_aggs, **count_aggs)
        ),
    )
