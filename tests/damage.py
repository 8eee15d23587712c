"""Copy the sample tables with synthetic corruption: nulls, hot keys, inconsistent packages and numeric edge cases."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

from cuadre.sources.schemas import SCHEMAS
from tests.support import read_rows, write_rows

_NON_NULLABLE_COLUMNS = {
    *(
        "source_file",
        "row_index",
        "store",
        "run_id",
        "source_modified_at",
        "modified_at",
    ),
    *("size_bytes", "doc", "sheet", "cells"),
}
_UNCORRUPTED_TABLES = (
    "download_files",
    "export_headers",
    "workbooks",
    "unit_costs",
    "glossary",
)

_SALES_EDGE_CASES = {
    "status": [
        "Paquete de 3 productos",
        "paquete de 1 producto",
        "Paquete de 0 productos",
        "Paquete de 40 productos",
    ]
    + ["Cancelada", "Devolución con reembolso", "Devolución. Te dimos el dinero"],
    "units": ["0", "-1", "2.0", "1.5", "3"],
    "unit_price": ["0", "-20", "0.01", "100"],
    "revenue": ["0.125", "0.135", "-7", "$ 1,200.00", "1.2.3", "+5", "9" * 30],
    "refund": ["-10.01", "0"],
    "total": ["0", "N/A"],
    "sku": [" ", "\xa0A\xa0", "None"],
    "sold_at": [
        "31 de febrero de 2026 10:00",
        "30 de diciembre de 2025 | 23:59",
        "1 de SETIEMBRE de 2025, 0:00",
    ],
    "delivered_at": ["2 de enero | 08:00", "29 de febrero", "5 de julio de 2024"],
    "variant_text": ["A : 1 | A : 2 | : | sin par", "a:b:c", "|"],
    "review_result": ["Apto para la venta", " - ", "Regresado al comprador", "Otro"],
    "reviewed_at": ["1 de enero", "30 de diciembre", "pronto"],
}
_CHARGE_EDGE_CASES = {
    "status": ["Anulado parcialmente", "Anulado en nota de crédito"],
    "detail": [
        "Cargo por venta",
        "CARGO  POR ENVÍOS",
        "Anulación del cargo por venta",
        "Anulación del cargo raro",
    ],
    "amount": [Decimal("0"), Decimal("-3.33")],
    "channel": ["No", "no"],
}
_EDGE_CASES_BY_TABLE = {
    "order_rows": _SALES_EDGE_CASES,
    "charge_rows": _CHARGE_EDGE_CASES,
    "cash_lines": {
        "line_text": [
            "",
            ";",
            '"a;""b";" 7.0 ";"";1e3;+2.005;;0.015;x;y;z',
            "2025-11-30T23:00:00-03:00;7",
        ]
    },
    "payment_rows": {
        "pay_type": ["\xa0", "nota", "Nota de débito"],
        "amount": [Decimal("0")],
    },
    "storage_rows": {
        "cells": [[], [None, " 1.005 ", "-2"], ["A", "28 u", "31/02/2026", "Total"]]
    },
    "inspection_rows": {
        "reviewed_on": ["31-02-2026", "1-11-2025", "15-11-2025 "],
        "order_id": [" 777.0", ""],
    },
    "stock_rows": {
        "updated_text": ["el 31 de DICIEMBRE", "30 de febrero", "hoy"],
        "sku": ["\xa0A ", ""],
        "sellable": [-1, 0],
        "avg_stock": [float("nan")],
    },
}
_MANIFEST_EDGE_CASES = [
    '{"site": "CL", "month": "2025-13", "downloaded_at": "2025-12-31T08:00:00", "sales_window_months": 1}',
    '{"site": "", "month": "2025-10", "downloaded_at": "ayer", "sales_window_months": 3}',
    '{"site": "pe", "downloaded_at": "2026-01-31T08:00:00", "sales_window_months": "3", "more": {"a": []}}',
    '{"site": null, "month": 202510, "sales_window_months": 2.5}',
    '{"site": "cl"} and more',
    '[{"site": "cl"}]',
    "{'site': 'cl'}",
    "{}",
]


def _corrupt_rows(table: str, rows: list[dict], rng: Random) -> None:
    for previous, row in zip(rows, rows[1:]):
        if row["source_file"].endswith(".json") and rng.random() < 0.3:
            row["head_text"] = rng.choice(_MANIFEST_EDGE_CASES)
        for column, choices in _EDGE_CASES_BY_TABLE.get(table, {}).items():
            if rng.random() < 0.06:
                row[column] = rng.choice(choices)
        for order_col, pack_col in (("order_id", "pack_id"), ("sale_key", "pack_key")):
            if pack_col in row and rng.random() < 0.25:
                row[rng.choice([order_col, pack_col])] = rng.choice(
                    ["777", "777", row[order_col], previous[order_col]]
                )
        if "reverses_id" in row and rng.random() < 0.08:
            row[rng.choice(["reverses_id", "charge_id"])] = previous["charge_id"]
        for column in row:
            if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.03:
                row[column] = None


def write_corrupted_copy(source: Path, target: Path, seed: int = 1) -> Path:
    """Copy the input tables, corrupting values and dropping some sales rows. Deterministic for a given ``seed``."""
    rng = Random(seed)
    for table in SCHEMAS:
        rows = read_rows(source, table)
        if table not in _UNCORRUPTED_TABLES:
            _corrupt_rows(table, rows, rng)
        if table == "order_rows":
            rows = [row for row in rows if rng.random() > 0.02]
        rng.shuffle(rows)
        write_rows(target / f"{table}.parquet", table, rows)
    return target
