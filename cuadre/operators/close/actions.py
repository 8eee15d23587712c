"""Action items triggered by each close's metrics, reported as codes and numeric values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cuadre.functions.dates import is_in_month, month_start
from cuadre.functions.numbers import ratio, total
from cuadre.functions.sql import (
    array,
    exprs,
    is_in,
    literal,
    aliased_columns,
    only,
    named_struct,
)
from cuadre.keys import CLOSE_KEY
from cuadre.operators.close.selection import join_to_closes
from cuadre.sites import site_config_expr

# Fees for extra warehouse space, exceeding the allotted space, and aged inventory.
SPACE_AND_AGEING_FEES = (
    "Cargo por ampliar espacio en bodega",
    "Cargo por exceder espacio en bodega",
    "Cargo por inventario antiguo en bodega",
)


@dataclass(frozen=True)
class Action:
    """A rule that fires when ``figure`` exceeds ``threshold``. Both are SQL expressions; a null figure never fires."""

    code: str
    priority: str
    figure: str
    threshold: str = "0"


ACTIONS = (
    Action("incomplete_export", "high", "incomplete_files"),
    Action("costs_needed", "high", "uncosted_skus"),
    Action("unknown_fees", "high", "unregistered_names"),
    Action("no_cash_feed", "high", "feed_tax IS NULL"),
    Action("ads_high", "high", ratio("ads", "gmv"), threshold="0.04"),
    Action("cash_differences", "medium", "cash_differing"),
    Action("pickup_share", "medium", "pickup_share", threshold="0.3"),
    Action("penalties", "medium", "penalty"),
    Action("coupons", "medium", "coupon_rows"),
    Action(
        "no_warehouse_report",
        "medium",
        only("missing_warehouse_reports", site_config_expr("has_warehouse")),
    ),
    Action("wrong_level", "medium", "misplaced_names"),
    Action(
        "receipts_only",
        "medium",
        only("receipts_only", site_config_expr("issues_receipts")),
    ),
    Action("payments_incomplete", "medium", "incomplete_payments"),
    Action(
        "storage_gap",
        "low",
        "abs(storage_difference)",
        threshold=site_config_expr("total_tolerance"),
    ),
    Action("partial_months", "low", "partial_months"),
)


def action_items(metrics: DataFrame) -> DataFrame:
    """Return one row per close and triggered action, ranked in the order of :data:`ACTIONS`."""
    candidates = array(
        named_struct(
            code=literal(action.code),
            priority=literal(action.priority),
            figure=f"double({action.figure})",
            threshold=f"double({action.threshold})",
        )
        for action in ACTIONS
    )
    triggered = f"posexplode(filter({candidates}, action -> action.figure > action.threshold)) AS (offset, action)"
    return metrics.selectExpr(*CLOSE_KEY, triggered).selectExpr(
        *CLOSE_KEY,
        "action.code",
        "action.priority",
        "offset + 1 AS list_rank",
        "action.figure",
    )


def warehouse_findings(
    earnings: DataFrame, fees: DataFrame, inspections: DataFrame, accruals: DataFrame
) -> DataFrame:
    """Return up to three warehouse findings for each close in ``earnings``.

    ``space_and_ageing`` reports avoidable storage fees as a share of the contribution. ``inspection_period`` gives
    the actual date range of the inspection report, and the share of its units that fall in the month.
    ``storage_partial`` flags stores on a non-calendar billing cycle whose storage reports cover only part of the month.
    """
    closes = earnings.select(*CLOSE_KEY, "contribution")
    avoidable_fees = (
        fees.filter(is_in("fee", SPACE_AND_AGEING_FEES))
        .groupBy(*CLOSE_KEY)
        .agg(*aliased_columns(amount=total("amount")))
    )
    space_findings = avoidable_fees.filter("amount > 0").join(closes, list(CLOSE_KEY))
    space_findings = space_findings.select(
        *CLOSE_KEY,
        "amount",
        *aliased_columns(
            code="'space_and_ageing'",
            priority="'medium'",
            share=ratio("amount", "contribution"),
        ),
    )
    date_range = {"first_day": "min(reviewed_on)", "last_day": "max(reviewed_on)"}
    inspection_findings = (
        join_to_closes(inspections, closes)
        .groupBy(*CLOSE_KEY)
        .agg(
            *aliased_columns(
                units="count(*)",
                share=f"count_if({is_in_month('reviewed_on')}) / count(*)",
                **date_range,
            )
        )
        .withColumns(exprs(code="'inspection_period'", priority="'medium'"))
    )
    coverage = f"days_covered / day(last_day({month_start('period')}))"
    storage_findings = accruals.filter(f"cycle_day <> 1 AND {coverage} < 1").join(
        closes, list(CLOSE_KEY), "left_semi"
    )
    storage_findings = storage_findings.select(
        *CLOSE_KEY,
        *date_range,
        *aliased_columns(
            code="'storage_partial'", priority="'low'", amount="accrued", share=coverage
        ),
    )
    return space_findings.unionByName(
        inspection_findings, allowMissingColumns=True
    ).unionByName(storage_findings, allowMissingColumns=True)
