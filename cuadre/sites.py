"""Per-country configuration for the sites where a store can sell."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from cuadre.functions.sql import lookup


@dataclass(frozen=True)
class SiteConfig:
    """Tax rules, billing conventions and rounding tolerances for one country."""

    currency: str
    vat: Decimal
    withholds_tax: bool = False
    # Share of gross sales assumed withheld in months that no bill covers.
    usual_withholding: Decimal = Decimal("0")
    # Share of a month's orders that must be billed before its commission counts as measured.
    measured_coverage: Decimal = Decimal("0.95")
    # Day 1 means calendar-month billing. Any other value is only a default: each store has its own cycle day.
    cycle_day: int = 1
    has_warehouse: bool = True
    discount_is_subsidy: bool = False
    # Fees billed on a consumer receipt (series B) rather than an invoice (series F) earn no VAT credit.
    issues_receipts: bool = False
    total_tolerance: Decimal = Decimal("0.01")
    order_tolerance: Decimal = Decimal("0.05")
    coupon_tolerance: Decimal = Decimal("0.02")
    zero_tolerance: Decimal = Decimal("0.005")


SITES = {
    "mx": SiteConfig(
        "MXN",
        vat=Decimal("0.16"),
        withholds_tax=True,
        usual_withholding=Decimal("0.0905"),
        measured_coverage=Decimal("0.5"),
    ),
    "cl": SiteConfig(
        "CLP",
        vat=Decimal("0.19"),
        cycle_day=8,
        total_tolerance=Decimal("1"),
        order_tolerance=Decimal("1"),
        coupon_tolerance=Decimal("1"),
        zero_tolerance=Decimal("0.5"),
    ),
    "pe": SiteConfig(
        "PEN",
        vat=Decimal("0.18"),
        has_warehouse=False,
        discount_is_subsidy=True,
        issues_receipts=True,
    ),
}


def site_config_expr(field_name: str) -> str:
    """Return a SQL expression that looks up a :class:`SiteConfig` field by the row's ``site`` column."""
    return lookup(
        "site",
        {site_code: getattr(config, field_name) for site_code, config in SITES.items()},
    )


def within_tolerance(tolerance_field: str, amount_expr: str) -> str:
    """Return a SQL predicate that checks whether the absolute amount is within the site's named tolerance."""
    return f"(abs({amount_expr}) <= {site_config_expr(tolerance_field)})"
