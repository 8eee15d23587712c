"""Six synthetic stores for the September 2026 close, small enough to verify every figure by hand."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime

from tests.support import (
    ADS,
    COMMISSION,
    GLOSSARY_ROWS,
    RELISTED_STATUS,
    RETURN_FEE,
    SHIPPING,
    STORAGE,
    make_file_rows,
    reversal_of,
)

SPACE_FEE = "Cargo por exceder espacio en bodega"
NEW_FEE = "Cargo nuevo"
INCOMPLETE_NOTICE = "No pudimos mostrar algunos datos."
_MONTHS = {7: "julio", 8: "agosto", 9: "septiembre", 10: "octubre"}


class DownloadsBuilder:
    """Accumulates input table rows, one run folder at a time."""

    def __init__(self):
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.tables["glossary"] = [
            *GLOSSARY_ROWS,
            {"term": SPACE_FEE, "kind": "fee", "meaning": "penalty"},
        ]

    def run(
        self,
        store: str,
        site: str = "mx",
        month: str = "2026-09",
        run_id: str = "20261005",
    ) -> None:
        self._folder = f"{store}/{run_id}"
        manifest = {
            "site": site,
            "month": month,
            "downloaded_at": "2026-10-05T08:00:00",
            "sales_window_months": 4,
        }
        self.file("run_meta.json", head_text=json.dumps(manifest))

    def file(
        self,
        filename: str,
        table: str = "order_rows",
        rows=(),
        head_text: str | None = None,
    ) -> None:
        path = f"{self._folder}/{filename}"
        self.tables["export_files"].append(
            {"source_file": path, "size_bytes": 1, "head_text": head_text}
        )
        self.tables[table] += make_file_rows(path, rows)

    def cash(self, filename: str, *lines: str) -> None:
        self.file(filename, "cash_lines", ({"line_text": line} for line in lines))


def make_sale(
    order_id: int, month: int, revenue: float, fee: float, total: float, **overrides
) -> dict:
    amounts = {"revenue": revenue, "fee_and_tax": -fee, "total": total}
    return {
        "order_id": order_id,
        "sold_at": f"2 de {_MONTHS[month]} de 2026",
        "sku": "A",
        "units": 1,
        **amounts,
        **overrides,
    }


def make_order_fee(
    order_id: int, fee_name: str, amount: float, month: int = 9, **overrides
) -> dict:
    dates = {"charged_at": datetime(2026, month, 3), "sold_at": datetime(2026, 9, 2)}
    keys = {"sale_key": order_id, "payment_id": f"p{order_id}"}
    return {
        "doc": "FAC",
        "detail": fee_name,
        "channel": "Si",
        "amount": amount,
        **dates,
        **keys,
        **overrides,
    }


def make_account_fee(
    fee_name: str, amount: float, month: int = 9, day: int = 10
) -> dict:
    return {
        "doc": "FAC",
        "detail": fee_name,
        "channel": "No",
        "amount": amount,
        "charged_at": datetime(2026, month, day),
    }


def make_payment(payment_no: int, amount: float) -> dict:
    return {
        "sheet": "summary",
        "payment_no": payment_no,
        "pay_type": "Débito",
        "amount": amount,
    }


def make_payment_detail(payment_no: int, month: int, day: int, amount: float) -> dict:
    return {
        "sheet": "detail",
        "payment_no": payment_no,
        "charged_on": date(2026, month, day),
        "amount": amount,
    }


def make_storage_charge(month: int, day: int, amount: float) -> dict:
    return {"sheet": "Uso", "charged_on": date(2026, month, day), "amount": amount}


def make_inspection(
    order_id: int,
    reviewed_on: str | None,
    product_state: str | None,
    result: str | None,
) -> dict:
    outcome = {
        "product_state": product_state,
        "review_result": result,
        "money_state": "Reembolsado",
    }
    return {"order_id": order_id, "reviewed_on": reviewed_on, **outcome}


def add_norte(downloads: DownloadsBuilder) -> None:
    """Add a store with four months of sales (no bills for July), a return, a coupon and a fee not in the glossary."""
    downloads.run("norte")
    sales = [
        make_sale(1, 9, 1160, 255, 835, ship_cost=-50, units=2),
        make_sale(2, 9, 580, 127.5, 0, refund=-452.5, status=RELISTED_STATUS, sku="B"),
        make_sale(3, 8, 2320, 500, 1704, ship_cost=-116),
        make_sale(4, 7, 1000, 150, 850),
        make_sale(5, 10, 100, 25, 75),
    ]
    charges = [
        make_order_fee(1, COMMISSION, 150),
        make_order_fee(1, SHIPPING, 50, month=10),
        make_order_fee(2, COMMISSION, 75, charge_id="c2"),
        make_order_fee(2, reversal_of(COMMISSION), -75, reverses_id="c2", doc="NC"),
        make_order_fee(2, RETURN_FEE, 30),
        make_order_fee(3, COMMISSION, 300),
        make_order_fee(5, COMMISSION, 15, month=10),
        *(
            make_account_fee(fee, amount)
            for fee, amount in ((ADS, 100), (STORAGE, 12), (SPACE_FEE, 8), (NEW_FEE, 3))
        ),
    ]
    inspections = [
        make_inspection(2, "20-09-2026", "Usado", "Back on sale"),
        make_inspection(8, "25-09-2026", None, "Para retirar"),
        make_inspection(9, "31-08-2026", "Roto", "Para retirar"),
        make_inspection(9, None, "Roto", None),
    ]
    listing = {
        "listing_code": "L",
        "sku": "A",
        "sellable": 6,
        "lost": 1,
        "sales30_units": 3,
        "avg_stock": 5.0,
    }
    downloads.file("Ventas_MX.xlsx", "order_rows", sales)
    downloads.file("factura_Sept2026.xlsx", "charge_rows", charges)
    downloads.file("returns_1.xlsx", "inspection_rows", inspections)
    downloads.file(
        "stock_general_full.xlsx",
        "stock_rows",
        [listing | {"updated_text": "el 5 de octubre"}],
    )
    downloads.cash(
        "reserve-release-1.csv",
        "SOURCE_ID;NET_CREDIT_AMOUNT;NET_DEBIT_AMOUNT",
        "p1;840;0",
        "p1;0;5",
    )
    settlements = (
        "2026-09-30T20:00:00-06:00;p1;SETTLEMENT;830",
        "2026-08-09T10:00:00-06:00;p3;SETTLEMENT;1704",
    )
    downloads.cash(
        "settlement.csv",
        "TRANSACTION_DATE;SOURCE_ID;TRANSACTION_TYPE;REAL_AMOUNT",
        *settlements,
    )
    downloads.tables["unit_costs"].append(
        {"store": "norte", "sku": "A", "unit_cost": 100}
    )


def add_sur(
    downloads: DownloadsBuilder,
    scale: int = 1,
    month: int = 9,
    run_id: str = "20261005",
) -> None:
    """Add a store with a single sale that passes every check."""
    downloads.run("sur", month=f"2026-{month:02}", run_id=run_id)
    downloads.file(
        "Ventas_MX.xlsx",
        "order_rows",
        [make_sale(1, month, 260 * scale, 49.4 * scale, 210.6 * scale)],
    )
    charges = [make_order_fee(1, COMMISSION, 26 * scale, month)]
    downloads.file(f"factura_{_MONTHS[month][:3]}2026.xlsx", "charge_rows", charges)
    downloads.file(
        "returns_1.xlsx",
        "inspection_rows",
        [make_inspection(7, "02-09-2026", None, None)] * 2,
    )


def add_santiago(downloads: DownloadsBuilder) -> None:
    """Add a store whose billing cycle starts on the 24th, so September overlaps two bills.

    Its storage report covers two days of September.
    """
    downloads.run("santiago", "cl")
    downloads.file("Ventas_CL.xlsx")
    charges = [
        make_account_fee(ADS, 1000, 8, 24),
        make_account_fee(STORAGE, 300, 9, 2),
        make_account_fee(ADS, 2000, 9, 10),
    ]
    downloads.file("factura_Sept2026.xlsx", "charge_rows", charges)
    downloads.file(
        "factura_Oct2026.xlsx",
        "charge_rows",
        [make_account_fee(ADS, 500, 9, 24), make_account_fee(STORAGE, 50, 10)],
    )
    credit_note = {
        "sheet": "summary",
        "pay_type": "Nota de crédito",
        "credit_note_no": 9,
        "amount": 100,
    }
    details = [
        make_payment_detail(1, 8, 24, 1000),
        make_payment_detail(1, 9, 2, 300),
        make_payment_detail(1, 9, 10, 2000),
        make_payment_detail(9, 9, 10, 100),
    ]
    downloads.file(
        "pagos_Sept2026.xlsx",
        "payment_rows",
        [make_payment(1, 3300), credit_note, *details],
    )
    details = [make_payment_detail(2, 9, 24, 500), make_payment_detail(2, 10, 10, 50)]
    downloads.file(
        "pagos_Oct2026.xlsx", "payment_rows", [make_payment(2, 550), *details]
    )
    downloads.file(
        "bodega_Sept2026.xlsx",
        "warehouse_fee_rows",
        [make_storage_charge(8, 30, 70), make_storage_charge(9, 2, 300)],
    )
    downloads.file(
        "bodega_Oct2026.xlsx", "warehouse_fee_rows", [make_storage_charge(10, 10, 50)]
    )
    grid = [
        ["SKU", "31/08/2026", "01/09/2026", "02/09/2026"],
        ["A", "70", "290", "5"],
        [None, "9 u", "9 u", "-"],
    ]
    rows = (
        {"sheet": "Detalle", "row_index": row_index, "cells": cells}
        for row_index, cells in enumerate(grid, 5)
    )
    downloads.file("24-08-26_23-09-26_almacenamiento.xlsx", "storage_rows", rows)


def add_edge_case_stores(downloads: DownloadsBuilder) -> None:
    """Add three stores: an incomplete export with shipping paid separately, unparseable dates, and a missing bill."""
    downloads.run("lima", "pe")
    sales = [make_sale(1, 9, 100, 10, 94, ship_income=4)]
    downloads.file(
        "Ventas_PE.xlsx", rows=sales, head_text=f"Ventas\n {INCOMPLETE_NOTICE} \nHoy"
    )
    downloads.file(
        "factura_Sept2026.xlsx", "charge_rows", [make_order_fee(1, COMMISSION, 10)]
    )
    downloads.cash("settlement.csv", "SOURCE_ID;REAL_AMOUNT", "p1;90")
    downloads.run("cusco", "pe")
    downloads.file(
        "Ventas_PE.xlsx",
        rows=[make_sale(1, 9, 100, 10, 90, sold_at="September 2, 2026")],
    )
    downloads.file("factura_Sept2026.xlsx", "charge_rows", [make_account_fee(ADS, 7)])
    downloads.run("arica", "cl")
    downloads.file("Ventas_CL.xlsx")


def build_all_stores(sur_scale: int = 1) -> dict[str, list[dict]]:
    """Build the input tables for all six stores."""
    downloads = DownloadsBuilder()
    add_norte(downloads)
    add_sur(downloads, sur_scale)
    add_santiago(downloads)
    add_edge_case_stores(downloads)
    return downloads.tables
