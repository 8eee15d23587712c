"""Test summary queries on a synthetic Mexican export and its invoice. Expected values are calculated by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from cuadre.queries import reconciliation, records, rules
from tests.sellers import build_all_stores
from tests.support import (
    COMMISSION,
    GLOSSARY_ROWS,
    SHIPPING,
    STORAGE,
    make_file_rows,
    reversal_of,
    values,
    write_rows,
)

# The tax ID and all other details are synthetic.
DETAILS = {
    "shipped_at": "31 de diciembre | 08:00",
    "delivered_at": "2 de enero | 18:00",
    "tax_document": "RFC: XAXX010101000",
    "tax_use": "S01 Sin efectos fiscales.",
    "invoice_note": "Factura NO adjunta",
    "variant_text": "Talla : M | sin nombre | Color : Ocre | Talla : L: larga",
}
SALES = [
    {
        "order_id": 1,
        "revenue": 116,
        "fee_and_tax": -25.5,
        "ship_cost": -10,
        "total": 80.5,
        **DETAILS,
    },
    {"order_id": 2, "revenue": 232, "fee_and_tax": -51, "total": 176},
    {"order_id": 3, "revenue": 58, "refund": -58, "total": 0, "status": "Cancelada"},
    {
        "order_id": 4,
        "revenue": 116,
        "fee_and_tax": -20.5,
        "total": 95.5,
        "status": "Paquete de 1 producto",
    },
    {"order_id": 5, "unit_price": 116},
]
CHARGES = [
    {"sale_key": 1, "detail": COMMISSION, "amount": 15},
    {"sale_key": 1, "detail": SHIPPING, "amount": 10, "sales_channel": "Tienda"},
    {"sale_key": 3, "detail": COMMISSION, "amount": 7},
    {"sale_key": 3, "detail": reversal_of(COMMISSION), "amount": -7},
    {"detail": STORAGE, "amount": 4},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    sales = (
        {"sold_at": "30 de diciembre de 2026 12:00 hs.", "units": 1, **row}
        for row in SALES
    )
    charge_defaults = {"doc": "FAC", "charged_at": datetime(2026, 12, 30)}
    charges = (
        {"charge_id": charge_id, **charge_defaults, **row}
        for charge_id, row in enumerate(CHARGES)
    )
    write_rows(
        data_dir / "order_rows.parquet",
        "order_rows",
        make_file_rows("s/2/Ventas_MX_700001.xlsx", sales),
    )
    write_rows(
        data_dir / "charge_rows.parquet",
        "charge_rows",
        make_file_rows("s/2/factura_Dic2026.xlsx", charges),
    )
    write_rows(data_dir / "glossary.parquet", "glossary", GLOSSARY_ROWS)
    return str(data_dir)


def test_monthly_summary(spark, folder):
    # Tax is 10.5 per 116 of revenue; the platform fee is 25.5 + 51 + 20.5 minus that tax.
    columns = "orders units revenue tax platform_fee payout unexplained excluded_revenue gross_revenue net_after_costs"
    assert values(rules.monthly_summary(spark, folder), columns) == [
        (3, 3, 464, -42, -55, 352, 5, 58, 522, 348)
    ]


def test_row_counts_reconcile_and_flagged_rows_are_listed_for_review(spark, folder):
    columns = "rows_in parents_removed parents_kept rows_out matching differing unchecked largest_difference"
    assert values(rules.row_accounting(spark, folder), columns) == [
        (5, 1, 0, 4, 3, 1, 0, 5)
    ]
    assert values(
        rules.review_lists(spark, folder),
        "list_name list_rank order_id exclusion_reason",
    ) == [
        ("difference", 1, "2", None),
        ("excluded", 1, "3", "cancelled"),
        ("package", 1, "5", None),
    ]
    assert values(
        rules.validated_sales(spark, folder), "sales_channel", "row_index"
    ) == ["Tienda", None, None, None]


def test_fees_by_order_and_by_description(spark, folder):
    order_fees = values(
        rules.fees_by_order(spark, folder), "order_id commission shipping fee_total"
    )
    assert order_fees == [("1", 15, 10, 25), ("3", 0, None, 0)]
    assert values(
        rules.cost_breakdown(spark, folder), "category charges tied_to_sale amount"
    ) == [
        (None, 5, 4, 29),
        ("commission", 2, 2, 22),
        ("commission_reversal", 1, 1, -7),
        ("shipping", 1, 1, 10),
        ("storage", 1, 0, 4),
    ]


def test_derived_and_split_fields(spark, folder):
    derived_df = records.sale_derived_fields(spark, folder).filter(
        "row_index IN (1, 5)"
    )
    assert values(
        derived_df, "delivered_at sale_month days_to_deliver net_margin", "row_index"
    ) == [
        (datetime(2027, 1, 2, 18), "2026-12", 3.25, 80.5),
        (None, "2026-12", None, None),
    ]
    split_df = records.split_composite_fields(spark, folder).filter("row_index = 1")
    assert values(
        split_df, "tax_id tax_use_code tax_use_label invoice_attached attributes"
    ) == [
        (
            "XAXX010101000",
            "S01",
            "Sin efectos fiscales",
            False,
            [("Color", "Ocre"), ("Talla", "L: larga")],
        )
    ]


def test_restatements_track_payout_changes_across_snapshots(spark, tmp_path):
    snapshots = [
        ("Enviado", None, 90),
        ("Entregado", None, 90),
        ("Devuelto", -30, 60),
        ("Devuelto", -90, 0),
    ]
    rows = []
    for month, (status, refund, total) in enumerate(snapshots, 1):
        sale = {"order_id": 1, "status": status, "refund": refund, "total": total}
        rows += make_file_rows(
            f"s/{month}/Ventas_MX_700001.xlsx", [sale], datetime(2026, month, 1)
        )
    write_rows(tmp_path / "order_rows.parquet", "order_rows", rows)
    changes = values(
        records.sales_restatements(spark, tmp_path),
        "run_id previous_run old_status payout_change",
    )
    assert changes == [("3", "2", "Entregado", -30), ("4", "3", "Devuelto", -60)]


def test_cash_received_after_midnight_utc_falls_in_next_month(spark, tmp_path):
    for table, rows in build_all_stores().items():
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    lags_df = reconciliation.order_to_cash_lag(spark, tmp_path).filter(
        "store = 'norte'"
    )
    assert values(lags_df, "charge_month cash_month row_count payout payout_share") == [
        ("2026-09", None, 1, 0, 0),
        ("2026-09", "2026-10", 1, 835, 1),
    ]
