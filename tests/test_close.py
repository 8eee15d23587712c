"""Monthly close tests with hand-calculated results. Each synthetic store covers one behaviour for September 2026."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime

import pytest

from cuadre.operators.close import products
from cuadre.plans.close import Close
from tests.support import (
    ADS,
    COMMISSION,
    RELISTED_STATUS,
    SHIPPING,
    make_file_rows,
    reversal_of,
    make_tables,
    values,
)

CASH_HEADER = "TRANSACTION_DATE;SOURCE_ID;TRANSACTION_TYPE;TRANSACTION_AMOUNT;TAXES_AMOUNT;REAL_AMOUNT"
MID_MONTH = datetime(2026, 9, 15)
INPUT: dict[str, list[dict]] = defaultdict(list)


def add_download(
    store,
    sales=(),
    charges=(),
    settlements=(),
    stock=(),
    site="mx",
    run="20261005",
    bills=("Sept",),
) -> None:
    """Append the rows for one download folder to ``INPUT``."""
    folder = f"{store}/{run}"
    manifest = {
        "site": site,
        "month": "2026-09",
        "downloaded_at": "2026-10-05T08:00:00",
        "sales_window_months": 2,
    }
    filenames = [
        f"Ventas_{site.upper()}.xlsx",
        *(f"factura_{month}2026.xlsx" for month in bills),
    ]
    INPUT["export_files"] += [
        {"source_file": f"{folder}/{name}", "size_bytes": 1} for name in filenames
    ]
    INPUT["export_files"].append(
        {"source_file": f"{folder}/run_meta.json", "head_text": json.dumps(manifest)}
    )
    sale_defaults = {"sold_at": "15 de septiembre de 2026", "sku": "A", "units": 1}
    INPUT["order_rows"] += make_file_rows(
        f"{folder}/{filenames[0]}", (sale_defaults | row for row in sales)
    )
    charge_defaults = {
        "doc": "FAC",
        "detail": COMMISSION,
        "channel": "Si",
        "charged_at": MID_MONTH,
        "sold_at": MID_MONTH,
    }
    INPUT["charge_rows"] += make_file_rows(
        f"{folder}/{filenames[-1]}", (charge_defaults | row for row in charges)
    )
    lines = [
        CASH_HEADER,
        *(f"2026-09-16T10:00:00-06:00;{line}" for line in settlements),
    ]
    INPUT["cash_lines"] += make_file_rows(
        f"{folder}/settlement.csv", ({"line_text": line} for line in lines)
    )
    stock_defaults = {
        "listing_code": "L",
        "updated_text": "Actualizado el 5 de octubre",
    }
    INPUT["stock_rows"] += make_file_rows(
        f"{folder}/stock.xlsx", (stock_defaults | row for row in stock)
    )


add_download("two_runs", [{"order_id": 1, "revenue": 10}], run="20261002")
add_download(
    "two_runs", [{"order_id": 1, "revenue": 99}], run="20261009", bills=["Oct"]
)
add_download("no_bills", bills=[])
add_download(
    "day_24", charges=[{"amount": 1, "charged_at": datetime(2026, 8, 24)}], site="cl"
)
add_download(
    "day_31", charges=[{"amount": 1, "charged_at": datetime(2026, 8, 31)}], site="cl"
)
add_download("day_unknown", site="cl", bills=["Sept", "Oct"])
add_download(
    "cash",
    [
        {"order_id": "P", "status": "Paquete de 2 productos", "total": 336},
        {"order_id": 1, "package_flag": "Sí"},
        {"order_id": 2, "package_flag": "Sí"},
        {"order_id": 3, "total": 120},
        {"order_id": 4, "total": 5},
    ],
    [
        {
            "sale_key": n,
            "pack_key": "P" if n < 3 else None,
            "payment_id": f"{n}.0",
            "amount": 1,
        }
        for n in (1, 2, 3)
    ],
    [
        "1;SETTLEMENT;200;-18.09;206",
        "2;SETTLEMENT;100;-9.04;130",
        "3;SETTLEMENT;100;-20;99",
    ],
)
add_download(
    "many_gaps",
    [{"order_id": n, "total": 100 + n} for n in range(1, 19)],
    [{"sale_key": n, "payment_id": n, "amount": 1} for n in range(1, 19)],
    [f"{n};SETTLEMENT;0;0;100" for n in range(1, 19)],
)
add_download(
    "audits",
    [
        {"order_id": 1, "pack_id": 9, "status": "Cancelada"},
        {"order_id": 2, "status": "Cancelada"},
        {"order_id": 3, "revenue": 200, "fee_and_tax": -50, "refund": -105},
    ],
    [
        {"sale_key": 1, "pack_key": 9, "amount": 10},
        {"sale_key": 9, "detail": SHIPPING, "amount": 5},
        {"sale_key": 2, "amount": 10},
        {"sale_key": 2, "amount": -1, "doc": "NC", "detail": reversal_of(COMMISSION)},
        {
            "sale_key": 3,
            "amount": 30,
            "charge_id": "c",
            "status": "Anulado parcialmente",
        },
        {
            "sale_key": 3,
            "amount": -15,
            "reverses_id": "c",
            "detail": reversal_of(COMMISSION),
        },
        {"sale_key": 4, "amount": 7},
    ],
)
add_download(
    "commission",
    [
        {"order_id": 1, "fee_and_tax": -20},
        {"order_id": 2, "pack_id": 9, "fee_and_tax": -30},
        {"order_id": 3, "pack_id": 9, "fee_and_tax": -10},
        {"order_id": 1, "fee_and_tax": 0},
        {"order_id": 4, "fee_and_tax": -5},
    ],
    [{"sale_key": 1, "amount": 12}, {"pack_key": 9, "amount": 24}],
)
add_download(
    "products",
    [
        {
            "order_id": "P",
            "status": "Paquete de 2 productos",
            "revenue": 100,
            "total": 100,
        },
        {"order_id": 1, "units": 2},
        {"order_id": 2, "sku": "B"},
        {
            "order_id": 3,
            "sku": None,
            "revenue": 40,
            "total": 40,
            "status": "Cambio completado",
        },
        {"order_id": 3, "sku": "B", "status": "Cambio completado"},
        {"order_id": 4, "status": RELISTED_STATUS},
    ],
)
INPUT["unit_costs"] += [
    {"store": "products", "sku": sku, "unit_cost": 10} for sku in "AAB"
]
add_download(
    "payable",
    charges=[
        {
            "detail": ADS,
            "channel": "No",
            "sold_at": None,
            "amount": 50,
            "charged_at": datetime(2026, 9, 30, 23, 59),
        },
        {
            "detail": reversal_of(ADS),
            "channel": "No aplica",
            "sold_at": None,
            "amount": -20,
        },
        {"detail": "Cargo nuevo", "channel": "No", "sold_at": None, "amount": 3},
    ],
)
add_download(
    "stock",
    [{"sku": "OUT", "units": 30}, {"sku": "UNSTOCKED"}],
    stock=[
        {"sku": "OUT", "sales30_units": 31},
        {"sku": " IDLE ", "sellable": 5},
        {"sku": "COMING", "in_transit": 4},
        {"sku": "SUM", "sellable": 5, "listing_code": None},
    ],
)


@pytest.fixture(scope="module")
def close(spark):
    plan = Close(make_tables(spark, **INPUT))
    plan.keep_books()
    return plan


def of(df, store):
    return df.filter(f"store = '{store}'")


def test_prefers_run_with_matching_bill_over_newer_run(close):
    assert values(of(close.closes, "two_runs"), "run_id tier candidates") == [
        ("20261002", 2, 2)
    ]
    assert values(of(close.sales_metrics, "two_runs"), "gmv") == [10]


def test_store_without_bills_is_reported_and_not_closed(close):
    assert of(close.closes, "no_bills").count() == 0
    assert values(close.unusable_downloads, "store problem") == [
        ("no_bills", "no_invoice")
    ]


def test_non_calendar_billing_cycles(close):
    assert values(
        close.cycles.filter("site = 'cl'"), "store cycle_start cycle_end present"
    ) == [
        ("day_24", date(2026, 8, 24), date(2026, 9, 23), True),
        ("day_24", date(2026, 9, 24), date(2026, 10, 23), False),
        ("day_31", date(2026, 8, 31), date(2026, 9, 29), True),
        ("day_31", date(2026, 9, 30), date(2026, 10, 30), False),
        ("day_unknown", date(2026, 8, 8), date(2026, 9, 7), True),
        ("day_unknown", date(2026, 9, 8), date(2026, 10, 7), True),
    ]


def test_reconciles_package_with_two_payments(close):
    expected = [
        ("agree", 336),
        ("skipped", 206),
        ("skipped", 130),
        ("differ", 99),
        ("unlinked", None),
    ]
    assert values(of(close.reconciled, "cash"), "outcome cash", "row_index") == expected


def test_payment_clusters_group_package_with_its_items(close):
    expected = [("1", 3, 2, True), ("3", 1, 1, False), ("4", 1, 0, None)]
    assert (
        values(
            of(close.payment_clusters, "cash"), "cluster_key sale_rows payments agrees"
        )
        == expected
    )


def test_settlement_rate_rounds_half_to_even(close):
    assert values(
        of(close.settlement_stats, "cash"), "rated rate_median at_median"
    ) == [(3, 0.09045, 2)]


def test_aggregates_cash_differences_beyond_top_n(close):
    tail_df = of(close.top_cash_differences, "many_gaps").filter("place >= 15")
    assert values(tail_df, "place order_id row_count difference") == [
        (15, "4", 1, -4),
        (16, None, 3, -6),
    ]


def test_orphan_charge_does_not_match_sale_from_another_store(close):
    assert values(close.orphan_charges, "store order_key amount") == [
        ("audits", "4", 7)
    ]


def test_unreversed_cancellations_deduplicate_charges_and_exclude_credited_sales(close):
    assert values(close.unreversed_cancellations, "order_id charges amount") == [
        ("1", 2, 15)
    ]


def test_partial_refund_double_deduction_is_added_back(close):
    assert values(
        close.partial_refunds, "commission expected_refund by_cash accepted"
    ) == [(30, 105, False, True)]


def test_commission_allocation_falls_back_from_order_to_pack_to_remainder(close):
    expected = [("order", 12), ("pack", 18), ("pack", 6), ("order", 12), ("none", -12)]
    assert (
        values(
            of(close.commission_split, "commission"), "basis commission", "row_index"
        )
        == expected
    )


def test_allocates_revenue_to_skus_and_excludes_relisted_units_from_cogs(close):
    profit_df = of(products.sku_true_profit(close.product_sales), "products")
    assert values(profit_df, "kind sku gmv cogs lost_units") == [
        ("back", None, 0, 0, 0),
        ("sku", "A", 66.67, 20, 0),
        ("sku", "B", 73.33, 20, 1),
        ("total", None, 140, 40, 1),
    ]
    assert values(of(close.cost_of_goods, "products"), "cogs") == [40]


def test_payable_matches_unlinked_reversals_by_name_and_includes_last_day(close):
    assert values(
        of(close.bill_metrics, "payable"), "payable by_name ads unknown_bill"
    ) == [(33, True, 30, 3)]


def test_stock_worklist(close):
    assert values(close.stock_worklist, "list_rank sku actions verdict") == [
        (1, "OUT", ["stock_out"], "agrees"),
        (2, "UNSTOCKED", [], "not_in_stock"),
        (3, "IDLE", ["no_sales"], "agrees"),
    ]


def test_empty_input_returns_empty_results(spark):
    empty_close = Close(make_tables(spark, glossary=[]))
    assert empty_close.profit_and_loss.rows().count() == empty_close.checks.count() == 0
