"""Check that a close never silently drops an unreadable download. All stores and failures are synthetic."""

from __future__ import annotations

import pytest

from cuadre.jobs import close as jobs
from cuadre.plans.close import Close
from cuadre.plans.selection import Scope, Selection
from cuadre.sources.datasets import Dataset
from cuadre.sources.tables import FrameTables
from tests.sellers import DownloadsBuilder, make_order_fee, make_sale
from tests.support import COMMISSION, make_df, values

OLD, NEW = "20260905", "20261005"
LOST_RECORDS_CHECK = "best_run_readable"


@pytest.fixture(scope="module")
def tables(spark):
    """Build the input tables, marking files with ``roto`` in their name as unreadable."""
    downloads = DownloadsBuilder()

    def add_run(
        store: str, run_id: str, *file_names: str, site: str = "mx", month: int = 9
    ) -> None:
        downloads.run(store, site, f"2026-{month:02}", run_id)
        for name in file_names:
            is_bill = "factura" in name
            rows = (
                [make_order_fee(1, COMMISSION, 26, month)]
                if is_bill
                else [make_sale(1, month, 260, 49.4, 210.6)]
            )
            downloads.file(
                name,
                "charge_rows" if is_bill else "order_rows",
                [] if "roto" in name else rows,
            )

    readable_files = ("Ventas_MX.xlsx", "factura_Sept2026.xlsx")
    add_run("zeroed", OLD, "Ventas_MX.xlsx", "factura_Ago2026.xlsx", month=8)
    add_run(
        "zeroed",
        NEW,
        "roto_Ventas_MX.xlsx",
        "factura_Sept2026.xlsx",
        "roto_returns_1.xlsx",
    )
    add_run("stale", OLD, *readable_files)
    add_run("stale", NEW, "Ventas_MX.xlsx", "roto_factura_Sept2026.xlsx")
    add_run("mended", OLD, "roto_Ventas_MX.xlsx", "factura_Sept2026.xlsx")
    add_run("mended", NEW, *readable_files, "roto_pagos_Sept2026.xlsx")
    add_run("stranded", NEW, "roto_Ventas_MX.xlsx", "factura_Sept2026.xlsx")
    add_run(
        "two_bills",
        OLD,
        "Ventas_CL.xlsx",
        "factura_Sept2026.xlsx",
        "roto_factura_Oct2026.xlsx",
        site="cl",
    )
    add_run(
        "two_bills",
        NEW,
        "Ventas_CL.xlsx",
        "factura_Sept2026.xlsx",
        "roto_nota_Sept2026.xlsx",
        site="cl",
    )
    dfs = {name: make_df(spark, name, rows) for name, rows in downloads.tables.items()}
    failure_expr = "IF(contains(source_file, 'roto'), 'unreadable', NULL) AS failure"
    return FrameTables(
        spark, dfs | {"export_files": dfs["export_files"].selectExpr("*", failure_expr)}
    )


@pytest.fixture(scope="module")
def close(tables):
    plan = Close(tables)
    plan.keep("checks")
    return plan


def test_failed_downloads_map_to_affected_periods(close):
    assert values(
        close.failed_downloads, "store period report effect used_run best_run"
    ) == [
        ("mended", "2026-09", "payments", "report_missing", NEW, NEW),
        ("stale", "2026-09", "invoice", "run_passed_over", OLD, NEW),
        ("stranded", "2026-09", "sales", "not_closed", None, NEW),
        ("two_bills", "2026-09", "credit_note", "records_missing", NEW, OLD),
        ("two_bills", "2026-09", "invoice", "run_passed_over", NEW, OLD),
        ("zeroed", "2026-09", "sales", "run_passed_over", OLD, NEW),
    ]


def test_close_reports_preferred_run_skipped_due_to_failures(close):
    assert values(close.earnings, "store period run_id lost_run failed_files gmv") == [
        ("mended", "2026-09", NEW, None, 0, 260),
        ("stale", "2026-09", OLD, NEW, 1, 260),
        ("two_bills", "2026-09", NEW, OLD, 2, 260),
        ("zeroed", "2026-08", OLD, None, 0, 260),
        ("zeroed", "2026-09", OLD, NEW, 1, 0),
    ]


def test_strict_publish_is_blocked_and_records_failed_files(spark, close, tmp_path):
    log = jobs.publish(close, tmp_path).read()
    assert values(log, "store period decision blocking") == [
        ("mended", "2026-09", "published", []),
        ("stale", "2026-09", "blocked", [LOST_RECORDS_CHECK]),
        (
            "two_bills",
            "2026-09",
            "blocked",
            [LOST_RECORDS_CHECK, "billing_present", "files_readable", "no_withholding"],
        ),
        ("zeroed", "2026-08", "published", []),
        (
            "zeroed",
            "2026-09",
            "blocked",
            [LOST_RECORDS_CHECK, "billing_present", "tax_rate"],
        ),
    ]
    assert values(
        Dataset(spark, tmp_path, "published_totals").read(), "site period"
    ) == [("mx", "2026-08")]
    failures = (
        Dataset(spark, tmp_path, "failed_downloads").read().filter("report = 'sales'")
    )
    assert values(failures, "source_file") == [
        f"{store}/{NEW}/roto_Ventas_MX.xlsx" for store in ("stranded", "zeroed")
    ]


def test_check_evidence_reports_missing_bills_and_rates(close):
    bills = close.check_evidence.filter("check_key = 'billing_present'")
    assert values(bills, "store items missing_bills") == [
        ("two_bills", 1, ["2026-10"]),
        ("zeroed", 0, ["2026-09"]),
    ]
    rates = close.check_evidence.filter("rate IS NOT NULL")
    assert values(rates, "store check_key amount rate low_limit high_limit") == [
        ("two_bills", "no_withholding", 23.4, 0.09, -0.005, 0.005),
        ("zeroed", "tax_rate", 0, 0, 0.085, 0.095),
    ]


def test_scope_filters_failed_downloads_and_closes(tables):
    selection = Selection(tables, Scope(sites=["cl"], periods=["2026-09"]))
    assert values(selection.failed_downloads, "store") == ["two_bills"] * 2
    assert values(selection.closes, "store lost_run") == [("two_bills", OLD)]
