"""Test the accounting rules against hand-calculated examples."""

from __future__ import annotations

from datetime import datetime

import pytest

from cuadre.jobs import validate
from cuadre.operators.sales import BUYER_IDENTITY
from cuadre.plans.validation import Validation
from cuadre.sources.datasets import Dataset
from cuadre.sources.schemas import MissingColumnsError
from cuadre.sources.tables import FrameTables
from tests.support import (
    COMMISSION,
    STORAGE,
    list_data_files,
    make_file_rows,
    make_df,
    make_tables,
    values,
)

SOLD_AT = "3 de agosto de 2026 09:24 hs."
RETURNED_STATUS = "Devolución finalizada con reembolso"


def make_package(size: int, **amounts) -> dict:
    return {"order_id": "p", "status": f"Paquete de {size} productos", **amounts}


def make_product(price: float, **overrides) -> dict:
    return {"unit_price": price, "units": 1, **overrides}


SALES = {
    "by_price": [
        make_package(2, fee_and_tax=-80),
        make_product(300),
        make_product(100),
    ],
    "residue": [
        make_package(3, revenue=100),
        make_product(10),
        make_product(10),
        make_product(10),
    ],
    "refunded": [
        make_package(2, revenue=300, refund=-100, total=130),
        make_product(200),
        make_product(100, status=RETURNED_STATUS),
    ],
    "no_prices": [make_package(2, revenue=50), make_product(0), make_product(0)],
    "all_returned": [
        make_package(1, refund=-9),
        make_product(9, status=RETURNED_STATUS),
    ],
    "unexplained": [
        make_package(1, refund=-9),
        make_product(9, status="Devolución. Te dimos el dinero"),
    ],
    "nested": [
        make_package(3, revenue=10),
        make_package(1, revenue=7),
        make_product(1),
        make_product(1),
    ],
    "cut_off": [make_package(2, revenue=10), make_product(1)],
    "rows": [
        {
            "revenue": 878.80,
            "fee_and_tax": -172.92,
            "ship_cost": -88.50,
            "total": 587.38,
            "buyer_name": "Ana Ejemplo",
        },
        {},
        {"total": 0, "status": "Cancelada tras mediación"},
        {"total": -667.50, "refund": -667.50},
    ],
    "tiny": [
        {"sold_at": SOLD_AT, "sku": "A", "listing_id": "L", "units": 1, "revenue": 0.05}
    ]
    * 3,
}
CHARGES = [
    {"detail": COMMISSION, "amount": 100},
    {"detail": COMMISSION, "amount": 50, "status": "Anulado en factura"},
    {"detail": COMMISSION, "amount": 40, "status": "Anulado en nota de crédito"},
]


def order_rows(*stores: str) -> list[dict]:
    return [
        row
        for store in stores
        for row in make_file_rows(f"{store}/2026/Ventas_MX_{store}.xlsx", SALES[store])
    ]


@pytest.fixture(scope="module")
def rules(spark):
    day = datetime(2026, 8, 3)
    lines = [
        {"sold_at": day, "listing_id": "L", "sale_total": 399, **line}
        for line in CHARGES
    ]
    lines += [
        {"detail": STORAGE, "amount": 663},
        {"detail": "Cargo por colecta", "amount": 4497.66},
    ]
    charges = make_file_rows(
        "tiny/2026/factura_Ago2026.xlsx",
        ({"doc": "FAC", "charged_at": day, **line} for line in lines),
    )
    plan = Validation(
        make_tables(spark, order_rows=order_rows(*SALES), charge_rows=charges)
    )
    plan.keep("checked")
    return plan


@pytest.mark.parametrize(
    ("store", "columns", "expected"),
    [
        (
            "by_price",
            "fee_and_tax revenue allocated",
            [(-60, None, True), (-20, None, True)],
        ),
        ("residue", "revenue", [33.34, 33.33, 33.33]),
        (
            "refunded",
            "revenue total refund is_returned",
            [(200, 130, None, False), (None, None, None, True)],
        ),
        ("no_prices", "package_note", ["no_unit_prices_to_split_on"] * 3),
        ("all_returned", "package_note", ["fully_returned"] * 2),
        ("unexplained", "package_note", ["refund_without_identifiable_item"] * 2),
        ("nested", "row_index revenue", [(3, 7), (4, 10)]),
        ("cut_off", "row_role revenue", [("standalone", 10), ("standalone", None)]),
        (
            "rows",
            "difference matches",
            [(30, False), (None, None), (None, None), (0, True)],
        ),
        (
            "rows",
            "counted exclusion_reason",
            [(True, None), (True, None), (False, "mediation"), (True, None)],
        ),
        ("rows", "tax platform_fee", [(-79.55, -93.37), *[(None, None)] * 3]),
    ],
)
def test_rule(rules, store, columns, expected):
    assert (
        values(rules.checked.filter(f"store = '{store}'"), columns, "row_index")
        == expected
    )


def test_control_totals_differ_only_by_offsetting_revenue_and_refund(rules):
    changed = rules.control_totals.filter("difference <> 0 AND metric <> 'rows'")
    assert values(changed, "store metric difference") == [
        ("refunded", "refund", 100),
        ("refunded", "revenue", -100),
    ]


def test_sku_summary_rounds_tax_once_and_excludes_credit_note_voids(rules):
    assert values(
        rules.sku_summary.filter("store = 'tiny'"), "revenue tax fee_total"
    ) == [(0.15, -0.01, -150)]


def test_account_costs_are_null_when_absent(rules):
    assert values(rules.account_costs, "advertising storage") == [(None, -5160.66)]


def test_ledger_deducts_a_credit_note_void_in_its_month(rules):
    lines = rules.charge_detail.filter("code = 'YJ'")
    expected = [(36.12, False, None), (36.12, False, None), (36.12, True, "2026-08")]
    assert values(lines, "tax deductible deduction_month", "row_index") == expected


def test_validating_one_export_preserves_other_store_partitions(spark, tmp_path):
    tables = make_tables(spark, order_rows=order_rows("rows", "residue"))
    dataset = validate.validate_sales(Validation(tables), tmp_path)
    assert not set(BUYER_IDENTITY) & set(dataset.read().columns)
    assert values(
        Dataset(spark, tmp_path, "differing_rows").read(), "store difference"
    ) == [("rows", 30)]
    original_files = list_data_files(tmp_path / "validated_sales" / "store=residue")

    corrected = [
        {**row, "total": 617.38} for row in order_rows("rows")[:1]
    ] + order_rows("residue")
    validate.validate_sales(
        Validation(make_tables(spark, order_rows=corrected), "Ventas_MX_rows.xlsx"),
        tmp_path,
    )
    assert values(dataset.read(), "store") == ["residue"] * 3 + ["rows"]
    assert Dataset(spark, tmp_path, "differing_rows").read().count() == 0
    assert (
        list_data_files(tmp_path / "validated_sales" / "store=residue")
        == original_files
    )


def test_missing_amount_column_raises_error_with_column_name(spark, tmp_path):
    tables = FrameTables(
        spark,
        {"order_rows": make_df(spark, "order_rows", order_rows("rows")).drop("refund")},
    )
    with pytest.raises(
        MissingColumnsError, match="order_rows lacks required columns: refund"
    ):
        validate.validate_sales(Validation(tables), tmp_path)
