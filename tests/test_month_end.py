"""Month-end close tests for the stores in ``tests.sellers``. All expected values are calculated by hand."""

from __future__ import annotations

from datetime import date

import pytest

from cuadre.jobs import close as jobs
from cuadre.operators.close import cash, checks, products, sales, statements, trend
from cuadre.plans.close import Close
from cuadre.plans.selection import Scope
from cuadre.session import run_concurrently
from cuadre.sources import feeds
from cuadre.sources.datasets import Dataset
from tests.sellers import (
    NEW_FEE,
    INCOMPLETE_NOTICE,
    SPACE_FEE,
    DownloadsBuilder,
    add_sur,
    build_all_stores,
)
from tests.support import (
    ADS,
    COMMISSION,
    PAGE_FEE,
    RELISTED_STATUS,
    STORAGE,
    assert_same_rows,
    make_tables,
    values,
)


@pytest.fixture(scope="module")
def close(spark):
    plan = Close(make_tables(spark, **build_all_stores()))
    plan.keep_books()
    plan.keep("checks")
    return plan


def of(df, store="norte"):
    return df.filter(f"store = '{store}'")


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_commission_is_measured_for_billed_months_and_imputed_otherwise(close):
    # July has no bills, so its tax is imputed as 1000 * (200 + 157.5 + 10) / (2320 + 1740 + 100).
    assert values(
        of(close.sale_months), "sale_month coverage measured commission tax suspect"
    ) == [
        ("2026-07", 0, False, 61.66, 88.34, True),
        ("2026-08", 1, True, 300, 200, False),
        ("2026-09", 1, True, 225, 157.5, False),
        ("2026-10", 1, True, 15, 10, False),
    ]


def test_monthly_trend_and_extremes(close):
    columns = "sale_month row_count units gmv_per_row shipping_rate payout_rate after_sales_rate is_partial"
    assert values(of(close.trend), columns) == approx_rows(
        ("2026-07", 1, 1, 1000, 0, 0.85, 0, True),
        ("2026-08", 1, 1, 2320, 0.05, 1704 / 2320, 0, False),
        ("2026-09", 2, 3, 870, 50 / 1740, 835 / 1740, 0.5, False),
        ("2026-10", 1, 1, 100, 0, 0.75, 0, True),
    )
    extremes = of(trend.trend_extremes(close.trend))
    assert values(
        extremes, "peak_month change_from_peak tax_low tax_high worst_refund_month"
    ) == approx_rows(("2026-08", -0.25, 200 / 2320, 157.5 / 1740, "2026-09"))


def test_profit_and_loss_on_order_and_billed_basis(close):
    # September's bill includes an August sale's commission and a reversal. Shipping is not billed until October.
    assert values(
        of(close.profit_and_loss.stores), "line order_basis billed_basis", "line_no"
    ) == [
        *[
            ("gmv", 1740, 1740),
            ("ship_income", 0, 0),
            ("coupon", -20, -20),
            ("revenue", 1720, 1720),
        ],
        *[
            ("refund", -452.5, -452.5),
            ("partial_adj", 0, 0),
            ("net_sales", 1267.5, 1267.5),
        ],
        *[
            ("commission", -225, -450),
            ("ship_cost", -50, 0),
            ("return_fee", -30, -30),
            ("unknown_order", 0, 0),
        ],
        *[("order_fees", -305, -480), ("order_margin", 962.5, 787.5)],
        *[
            (STORAGE, -12, -12),
            (SPACE_FEE, -8, -8),
            (ADS, -100, -100),
            (PAGE_FEE, 0, 0),
            ("unknown_bill", -3, -3),
        ],
        *[
            ("bill_fees", -123, -123),
            ("contribution", 839.5, 664.5),
            ("cogs", -200, -200),
        ],
        ("pretax_profit", 639.5, 464.5),
    ]
    mexico = close.profit_and_loss.rows().filter(
        "store IS NULL AND site = 'mx' AND line = 'contribution'"
    )
    assert values(mexico, "line_no order_basis gmv_share difference") == approx_rows(
        (20, 1073.5, 1073.5 / 2000, -175)
    )


def test_payout_bridges(close):
    lines = of(statements.payout_bridges(close.profit)).filter("amount <> 0")
    assert values(lines, "line amount", "bridge line_no") == [
        *[
            ("fee_and_tax", 382.5),
            ("ship_cost", 50),
            ("withheld", -157.5),
            ("commission", -225),
            ("shipping", -50),
        ],
        *[
            ("gmv", 1740),
            ("fee_and_tax", -382.5),
            ("ship_cost", -50),
            ("refund", -452.5),
            ("coupon", -20),
        ],
        ("payout", 835),
        *[
            ("payout", 835),
            ("withheld", 157.5),
            ("return_fee", -30),
            ("ads", -100),
            ("warehouse", -20),
        ],
        *[
            ("unknown_bill", -3),
            ("contribution", 839.5),
            ("cogs", -200),
            ("pretax_profit", 639.5),
        ],
    ]


def test_action_items(close):
    # No settlement falls in September in UTC, so the month has no cash feed.
    assert values(of(close.action_items), "code figure", "list_rank") == approx_rows(
        *[
            ("costs_needed", 1),
            ("unknown_fees", 1),
            ("no_cash_feed", 1),
            ("ads_high", 100 / 1740),
        ],
        *[
            ("cash_differences", 1),
            ("pickup_share", 0.5),
            ("penalties", 8),
            ("coupons", 1),
        ],
        *[("no_warehouse_report", 1), ("partial_months", 2)],
    )


def test_chilean_month_payments_span_two_bills(close):
    bills = of(close.bill_payments, "santiago")
    bridge = of(close.bridge_invoice, "santiago")
    assert values(
        bills, "bill_month bill_payable paid credit_notes applied complete"
    ) == [
        ("2026-09", 3300, 3300, 100, 2300, True),
        ("2026-10", 550, 550, 0, 500, True),
    ]
    assert values(bridge, "payable paid credit_notes outcome") == [
        (2800, 2800, 0, "passed")
    ]


def test_chilean_warehouse_reports_are_filtered_to_days_in_period(close):
    daily_costs = [
        (date(2026, 8, 31), 70),
        (date(2026, 9, 1), 290),
        (date(2026, 9, 2), 5),
    ]
    assert (
        values(
            feeds.unpivot_daily_storage(close.table("storage_rows")), "stored_on cost"
        )
        == daily_costs
    )
    assert values(
        of(close.warehouse_fee_totals, "santiago"), "reported billed outcome"
    ) == [(300, 300, "passed")]
    assert values(close.storage_accruals, "days_covered accrued billed difference") == [
        (2, 295, 300, 5)
    ]


def test_fees_by_channel_basis_and_finding(close):
    subtotals = of(close.fee_detail).filter("scope <> 'fee'")
    assert values(subtotals, "channel charges amount note_reversals") == [
        (None, 9, 603, -75),
        ("No", 4, 123, 0),
        ("Si", 5, 480, -75),
    ]
    mismatches = of(close.fee_basis_compare).filter("difference <> 0")
    assert values(mismatches, "item statement billed") == [
        ("commission", 225, 450),
        ("shipping", 50, 0),
    ]
    assert values(close.unknown_fees, "store finding detail amount") == [
        ("norte", "unregistered", NEW_FEE, 3)
    ]
    assert values(
        sales.coupon_denominations(close.month_sales), "store coupon row_count"
    ) == [("norte", 20, 1)]


def test_cash_reconciliation_prefers_release_feed_and_flags_shipping_shortfall(close):
    received = values(
        cash.cash_by_payment(close.movements), "store payment_id feed movements cash"
    )
    assert received == [
        ("lima", "p1", "settlement", 1, 90),
        ("norte", "p1", "release", 2, 835),
    ]
    mismatches = values(
        close.reconciled.filter("outcome = 'differ'"),
        "store difference shipping_explained",
    )
    assert mismatches == [("lima", -4, True), ("norte", -5, False)]


def test_returns_and_inspections(close):
    assert values(
        close.returns_by_status.filter("status IS NOT NULL"),
        "status units refund stock_to",
    ) == [(RELISTED_STATUS, 1, 452.5, "relisted")]
    kpis = values(
        of(close.returns_kpis),
        "after_sales_rate refund_rate return_fee relisted_rows lost_rows",
    )
    assert kpis == approx_rows((0.5, 452.5 / 1740, 30, 1, 0))
    outcomes = values(
        close.abnormal_outcomes, "order_id verdict_source resellable kind"
    )
    assert outcomes == [("2", "inspection", True, "back")]
    assert values(close.inspection_summary, "label units share refunded") == [
        (label, 1, 0.5, 1) for label in ("De nuevo a la venta", "Para retirar", "Usado")
    ]


def test_sku_profit_and_stock_structure(close):
    assert values(
        of(products.sku_normal_profit(close.product_sales)),
        "kind sku commission cogs profit",
    ) == [
        ("back", None, 75, 0, 0),
        ("normal", "A", 150, 200, 635),
        ("total", None, 225, 200, 635),
    ]
    structure = values(
        close.stock_structure.rows(),
        "store skus total_units platform_units own_units turnover_days",
    )
    assert structure == [(store, 1, 7, 3, 1, 50) for store in (None, "norte")]


def test_stores_are_compared_within_their_country(close):
    mexico = close.store_comparison.filter("site = 'mx'")
    assert values(
        mexico, "stores gmv largest_store highest_rate lowest_store notable tax_rate"
    ) == approx_rows((2, 2000, "norte", 432.5 / 1740, "sur", True, 180.9 / 2000))


def test_status_per_store_and_country(close):
    assert values(
        close.status.rows(), "site store outcome status strict_status stores written"
    ) == [
        ("cl", None, None, 2, 2, 2, 1),
        ("cl", "arica", "no_usable_run", 2, 2, 1, 0),
        ("cl", "santiago", "ok", 0, 0, 1, 1),
        ("mx", None, None, 1, 2, 2, 2),
        ("mx", "norte", "checks_failed", 1, 2, 1, 1),
        ("mx", "sur", "ok", 0, 0, 1, 1),
        ("pe", None, None, 2, 2, 2, 1),
        ("pe", "cusco", "excluded", 2, 2, 1, 0),
        ("pe", "lima", "data_incomplete", 1, 2, 1, 1),
    ]
    assert values(close.usability.filter("NOT usable"), "store why_unusable") == [
        ("cusco", "unreadable_dates")
    ]
    errors = checks.check_rollup(close.checks).filter("severity = 'error'")
    assert values(errors, "check_key stores") == [
        ("fee_catalog", ["norte"]),
        ("store_usable", ["cusco"]),
    ]


def test_each_failed_check_reports_evidence(close):
    assert values(
        close.check_evidence,
        "store check_key amount compared difference low_limit high_limit items",
    ) == [
        ("cusco", "store_usable", None, None, None, None, None, 1),
        ("lima", "mp_settlement", 90, 94, -4, None, None, 1),
        ("lima", "ventas_incomplete", None, None, None, None, None, 1),
        ("norte", "bill_block_balance", 3, 0, 3, -0.01, 0.01, None),
        ("norte", "fee_catalog", 3, 0, 3, None, None, 1),
        ("norte", "mp_settlement", 830, 835, -5, None, None, 1),
    ]


def test_warehouse_findings(close):
    assert values(
        close.warehouse_findings, "store code amount units share first_day last_day"
    ) == approx_rows(
        (
            "norte",
            "inspection_period",
            None,
            4,
            0.5,
            date(2026, 8, 31),
            date(2026, 9, 25),
        ),
        ("norte", "space_and_ageing", 8, None, 8 / 839.5, None, None),
        (
            "santiago",
            "storage_partial",
            295,
            None,
            2 / 30,
            date(2026, 9, 1),
            date(2026, 9, 2),
        ),
        ("sur", "inspection_period", None, 2, 1, date(2026, 9, 2), date(2026, 9, 2)),
    )


def test_country_rate_denominators_include_stores_without_the_label(close):
    rates = close.country_rates.rows().filter("store IS NULL")
    rates = rates.filter(f"section <> 'fee' OR label IN ('{ADS}', '{COMMISSION}')")
    assert values(rates, "site section label amount base") == [
        ("cl", "fee", ADS, 2500, 0),
        ("cl", "storage", "total", 295, 300),
        ("cl", "warehouse", "total", 300, 300),
        ("mx", "fee", ADS, 100, 2000),
        ("mx", "fee", COMMISSION, 551, 2000),
        ("mx", "reason", "Usado", 1, 4),
        ("mx", "result", "De nuevo a la venta", 1, 4),
        ("mx", "result", "Para retirar", 1, 4),
        ("mx", "tax", "gross", 180.9, 2000),
        ("mx", "tax", "net", 180.9, 1724.14),
        ("mx", "tax", "vat", 180.9, 275.86),
        ("pe", "fee", COMMISSION, 10, 100),
    ]


def test_full_metrics_include_storage_and_notice(close):
    assert values(
        close.full_metrics, "store notice storage_billed storage_accrued"
    ) == [
        ("lima", INCOMPLETE_NOTICE, 0, 0),
        ("norte", "", 12, 0),
        ("santiago", "", 300, 295),
        ("sur", "", 0, 0),
    ]


def test_out_of_order_metrics_upsert_is_idempotent_and_changes_are_null_after_gaps(
    spark, tmp_path
):
    downloads = DownloadsBuilder()
    for month, scale in ((7, 1), (9, 2), (10, 4)):
        add_sur(downloads, scale, month, f"2026{month + 1:02}05")
    earlier, later = (
        Close(make_tables(spark, **downloads.tables), Scope(months))
        for months in (["2026-07", "2026-09"], ["2026-10"])
    )
    run_concurrently(
        spark, lambda: earlier.keep("full_metrics"), lambda: later.keep("full_metrics")
    )
    for plan in (later, earlier, later):
        library = jobs.upsert_metrics_library(plan, tmp_path, date(2026, 12, 1))
    assert values(
        jobs.with_monthly_changes(library.read()),
        "period built_on gmv_change contribution_change",
    ) == [
        ("2026-07", date(2026, 12, 1), None, None),
        ("2026-09", date(2026, 12, 1), None, None),
        ("2026-10", date(2026, 12, 1), 520, 468),
    ]


def test_single_store_rerun_matches_fresh_full_run(spark, close, tmp_path):
    def write_all(plan: Close, output_dir) -> None:
        plan.keep("checks", "metrics")
        writers = (
            jobs.write_statements,
            jobs.write_billed_statements,
            jobs.write_country_rates,
            jobs.report_unusable,
        )
        writers += (lambda *args: jobs.publish(*args, strict=False),)
        run_concurrently(
            spark, *(lambda write=write: write(plan, output_dir) for write in writers)
        )

    updated_tables = make_tables(spark, **build_all_stores(sur_scale=2))
    full_plan = Close(updated_tables)
    sur_plan = Close(updated_tables, Scope(stores=["sur"]))
    run_concurrently(
        spark,
        lambda: write_all(close, tmp_path / "rerun"),
        lambda: write_all(full_plan, tmp_path / "fresh"),
    )
    write_all(sur_plan, tmp_path / "rerun")
    datasets = [
        Dataset(spark, tmp_path / "fresh", file.parent.name)
        for file in tmp_path.glob("fresh/*/_layout.json")
    ]
    assert len(datasets) == 8
    for fresh in datasets:
        assert_same_rows(
            Dataset(spark, tmp_path / "rerun", fresh.name).read().toArrow(),
            fresh.read().toArrow(),
        )
    totals = Dataset(spark, tmp_path / "rerun", "published_totals").read()
    assert values(totals.filter("site = 'mx'"), "stores gmv") == [(2, 2260)]


def test_out_of_scope_blocked_store_still_blocks_country_total(spark, close, tmp_path):
    jobs.publish(close, tmp_path)
    log = (
        jobs.publish(Close(close.tables, Scope(stores=["sur"])), tmp_path)
        .read()
        .filter("site = 'mx'")
    )
    decisions = values(log, "store decision combined_published")
    assert decisions == [("norte", "blocked", False), ("sur", "published", False)]
    assert values(Dataset(spark, tmp_path, "published_totals").read(), "site") == ["cl"]


def test_missing_exports_and_malformed_manifests(spark):
    downloads = DownloadsBuilder()
    downloads.run("lima", "pe")
    for name in ("Ventas_PE.xlsx", "settlement.csv", "factura_Sept2026.xlsx"):
        downloads.file(name)
    # Synthetic manifests, deliberately malformed.
    manifests = {
        "cut": '{"site": "cl", "month": "2026-',
        "list": '[{"site": "cl"}]',
        "odd": '{"month": 13}',
    }
    for store, text in manifests.items():
        downloads.tables["export_files"].append(
            {"source_file": f"{store}/20260105/run_meta.json", "head_text": text}
        )
    plan = Close(make_tables(spark, **downloads.tables))
    missing_required = of(plan.missing_exports, "lima").filter("affects_close")
    assert values(missing_required, "report bill_month") == [
        ("invoice", "2026-10"),
        ("release", None),
    ]
    assert values(
        plan.runs.filter("store <> 'lima'"), "store has_manifest site period"
    ) == [(store, store == "odd", "mx", "2025-12") for store in ("cut", "list", "odd")]
