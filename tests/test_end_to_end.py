"""End-to-end CLI tests, from downloaded files to published metrics."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from cuadre import cli
from cuadre.jobs import close as jobs
from cuadre.jobs.reports import SECTIONS, write_report_set
from cuadre.operators.close.checks import CLEAN, NEEDS_A_LOOK, NOT_WRITTEN
from cuadre.plans.close import Close
from cuadre.sources.datasets import Dataset
from cuadre.sources.tables import ParquetTables
from tests.spreadsheets import make_bill_workbook, make_sales_workbook, make_workbook
from tests.support import (
    ADS,
    COMMISSION,
    GLOSSARY_ROWS,
    HEADER_ROWS,
    PAGE_FEE,
    SHIPPING,
    STORAGE,
    reversal_of,
    values,
)

BROKEN_PAYMENTS = {"pagos_Sept2026.xlsx": b"<html>a made-up error page</html>"}


def september_day(day: int) -> datetime:
    return datetime(2026, 9, day, 10)


def make_sale(
    order_id: int, revenue, fee, ship_income, ship_cost, discount, total, sku="A"
) -> list:
    sold_at = f"{order_id} de septiembre de 2026 10:00 hs."
    return [
        order_id,
        sold_at,
        "Entregado",
        1,
        revenue,
        fee,
        ship_income,
        ship_cost,
        discount,
        total,
        sku,
    ]


def make_order_fee(order: int, fee: str, amount: float) -> list:
    return [
        f"{order}{len(fee)}",
        september_day(order),
        fee,
        "Si",
        amount,
        order,
        900 + order,
        september_day(order),
    ]


def make_payments_workbook(amount: float) -> bytes:
    header = [
        "Número de pago",
        "Tipo de pago",
        "Fecha de pago / Emisión de NC",
        "Importe total",
    ]
    return make_workbook(
        {
            "Pagos y notas de crédito": [
                *[[]] * 9,
                header,
                [1, "Débito automático", "2026-10-06", amount],
            ]
        }
    )


def make_mexican_files(seller_id: int, notices=()) -> dict[str, bytes]:
    sales = [
        make_sale(1, 100, -24, None, -10, None, 66),
        make_sale(2, 200, -48, None, -20, None, 132, sku="B"),
    ]
    fees = [
        make_order_fee(n, fee, rate * n)
        for n in (1, 2)
        for fee, rate in ((COMMISSION, 15), (SHIPPING, 10))
    ]
    inspections = [
        ["Order", "SKU", "Review date", "Review result"],
        [2, "B", "20-09-2026", "Back on sale"],
    ]
    stock = [
        ["Actualizado el 1 de octubre"],
        ["Código ML", "SKU", "Aptas para vender"],
        [],
        [],
        ["L1", "A", 3],
    ]
    return {
        f"Ventas_MX_{seller_id}.xlsx": make_sales_workbook(sales, notices=notices),
        "factura_Sept2026.xlsx": make_bill_workbook(
            [*fees, [50, september_day(30), STORAGE, "No", 5]]
        ),
        "pagos_Sept2026.xlsx": make_payments_workbook(5),
        "bodega_Sept2026.xlsx": make_workbook(
            {
                "Uso": [
                    ["Fecha de cargo", "Tamaño", "Monto del cargo"],
                    [september_day(30), "M", 5],
                ]
            }
        ),
        "01-09-26_30-09-26_almacenamiento.xlsx": make_workbook(
            {"Resumen": [*[[]] * 4, ["Tamaño", "Total"], ["M", 4.5]]}
        ),
        "returns_1.xlsx": make_workbook({"Triages": [[], [], *inspections]}),
        "stock_general_full.xlsx": make_workbook({"Resumen": stock}),
    }


def make_peruvian_files() -> dict[str, bytes]:
    sales = [
        make_sale(1, 118, -14.16, None, None, 4.35, 108.19),
        make_sale(2, 200, -24, 3.9, -7.7, None, 172.2),
        make_sale(3, 100, -10, None, -5, None, 85),
    ]
    fees = [
        make_order_fee(n, COMMISSION, amount)
        for n, amount in ((1, 14.16), (2, 24), (3, 10))
    ]
    fees += [make_order_fee(2, SHIPPING, 7.7), make_order_fee(3, SHIPPING, 5)]
    fees += [
        [61, september_day(9), ADS, "No", 80],
        [62, september_day(9), PAGE_FEE, "No", 39],
    ]
    fees += [
        [
            63,
            september_day(9),
            reversal_of(PAGE_FEE),
            "No aplica",
            -39,
            None,
            None,
            None,
            62,
        ]
    ]
    cash = ["\ufeffSOURCE_ID;DESCRIPTION;TRANSACTION_DATE;TRANSACTION_TYPE;REAL_AMOUNT"]
    for payment_id, net in ((901, 103.84), (902, 168.3), (903, 85)):
        cash.append(
            f'{payment_id};"a; ""b""";2026-09-20T10:00:00.000-05:00;SETTLEMENT;{net}'
        )
    return {
        "Ventas_PE_700002.xlsx": make_sales_workbook(sales, "PE", "PEN"),
        "factura_Set2026.xlsx": make_bill_workbook(fees),
        "nota_Set2026.xlsx": b"made-up bytes of a failed download",
        "pagos_Set2026.xlsx": make_payments_workbook(80),
        "settlement.csv": "\r\n".join(cash).encode(),
    }


def run(*args: object) -> int:
    return cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("seller")
    stores = (
        ("norte", "mx", make_mexican_files(700001)),
        (
            "sur",
            "mx",
            make_mexican_files(700003, notices=["No pudimos mostrar algunos datos"])
            | BROKEN_PAYMENTS,
        ),
        ("lima", "pe", make_peruvian_files()),
    )
    for store, site, files in stores:
        folder = root / "downloads" / store / "20261005_080000"
        folder.mkdir(parents=True)
        manifest = {
            "site": site,
            "downloaded_at": "2026-10-05T08:00:00",
            "sales_window_months": 2,
        }
        for name, content in {
            **files,
            "run_meta.json": json.dumps(manifest).encode(),
        }.items():
            (folder / name).write_bytes(content)
    for name, rows in (("glossary", GLOSSARY_ROWS), ("headers", HEADER_ROWS)):
        with (root / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [rows[0].keys(), *(row.values() for row in rows)]
            )
    (root / "costs.csv").write_text("store,sku,unit_cost\nnorte,A,30\n")
    options = ("--glossary", root / "glossary.csv", "--unit-costs", root / "costs.csv")
    options += ("--export-headers", root / "headers.csv")
    assert run("decode", root / "downloads", root / "tables", *options) == cli.PARTIAL
    return root / "tables"


@pytest.fixture(scope="module")
def close(spark, tables) -> Close:
    return Close(ParquetTables(spark, tables))


def test_report_contains_all_sections_and_expected_metrics(spark, close, tmp_path):
    index = write_report_set(close, tmp_path)
    assert set(values(index.filter("store = 'norte'"), "section")) == set(SECTIONS)
    assert set(values(index.filter("store IS NULL AND site = 'mx'"), "section")) == set(
        SECTIONS
    )

    def read_table(name: str, predicate: str = "true"):
        return Dataset(spark, tmp_path, name).read().filter(predicate)

    profits = values(
        read_table("statement_lines", "line = 'pretax_profit'"),
        "store order_basis",
        "site store",
    )
    assert profits == [
        (None, 410),
        ("norte", 190),
        ("sur", 220),
        (None, 285.39),
        ("lima", 285.39),
    ]
    assert values(
        read_table("statement_memos", "store = 'norte'"), "withheld payout"
    ) == [(27, 198)]
    assert values(
        read_table("bridges_invoice", "store = 'lima'"), "payable paid outcome"
    ) == [(80, 80, "passed")]
    assert values(read_table("bridges_tax", "store = 'lima'"), "compared agreeing") == [
        (3, 3)
    ]
    assert values(read_table("bridges_cash_differences"), "difference") == [-4.35, -3.9]
    assert values(
        read_table("fees_warehouse", "store = 'norte'"), "reported outcome"
    ) == [(5, "passed")]
    assert values(read_table("fees_storage", "store = 'norte'"), "accrued billed") == [
        (4.5, 5)
    ]
    assert values(
        read_table("inspections_units", "store = 'norte'"), "review_result"
    ) == ["De nuevo a la venta"]
    assert values(
        read_table("stock_skus", "store = 'norte' AND sku = 'A'"),
        "own_units stock_value",
    ) == [(1, 90)]
    assert values(
        read_table("bridges_invoice", "store = 'sur'"), "payable outcome"
    ) == [(5, "skipped")]
    mx_filter = "store IS NULL AND site = 'mx'"
    assert values(read_table("bridges_tax", mx_filter), "withheld share_of_gross") == [
        (54, 0.09)
    ]
    assert values(
        read_table("fees_detail", f"{mx_filter} AND detail = '{COMMISSION}'"),
        "amount gmv_share",
    ) == [(90, 0.15)]
    assert values(read_table("fees_warehouse", mx_filter), "reported billed") == [
        (10, 10)
    ]
    assert values(read_table("fees_storage", mx_filter), "accrued difference") == [
        (9, 1)
    ]
    assert values(
        read_table("inspections_summary", f"{mx_filter} AND grouped_by = 'result'"),
        "units share",
    ) == [(2, 1)]
    failed_checks = [
        ("lima", "files_readable"),
        ("lima", "mp_settlement"),
        ("sur", "ventas_incomplete"),
    ]
    assert (
        values(read_table("notes_checks", "outcome = 'failed'"), "store check_key")
        == failed_checks
    )


def test_rerunning_close_for_one_store_replaces_only_its_records(
    spark, tables, close, tmp_path, capsys
):
    metrics = jobs.close_months(close, tmp_path)
    stale_df = metrics.read().selectExpr("* EXCEPT (orders)", "-1L AS orders")
    metrics.upsert(stale_df, ["store", "period"])
    assert (
        run("close", tables, tmp_path, "--store", "lima", "--month", "2026-09")
        == NEEDS_A_LOOK
    )
    assert capsys.readouterr().out.splitlines() == [
        "2026-09 lima error: files_readable items=1",
        "2026-09 lima records_missing: lima/20261005_080000/nota_Set2026.xlsx (unreadable)",
        "2026-09 lima warn: mp_settlement amount=357.14 compared=365.39 difference=-8.25 items=2",
    ]
    evidence = values(
        Dataset(spark, tmp_path, "check_evidence").read(), "store check_key items"
    )
    assert evidence == [
        ("lima", "files_readable", 1),
        ("lima", "mp_settlement", 2),
        ("sur", "ventas_incomplete", 1),
    ]
    failed_downloads = values(
        Dataset(spark, tmp_path, "failed_downloads").read(), "store report effect"
    )
    assert failed_downloads == [
        ("lima", "credit_note", "records_missing"),
        ("sur", "payments", "report_missing"),
    ]
    expected = [("lima", 3, False), ("norte", -1, False), ("sur", -1, True)]
    assert values(metrics.read(), "store orders incomplete") == expected
    records = [
        json.loads(line)
        for file in tmp_path.glob("metrics/*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(record["account_fees"][ADS] for record in records) == [0, 0, 80]


@pytest.mark.parametrize(
    ("store", "status"), [("norte", CLEAN), ("nowhere", NOT_WRITTEN)]
)
def test_statements_exit_code_reflects_selected_store(tables, tmp_path, store, status):
    assert run("statements", tables, tmp_path, "--store", store) == status


def test_blocked_close_preserves_previously_published_output(spark, close, tmp_path):
    def read_values(name: str, columns: str) -> list:
        return values(Dataset(spark, tmp_path, name).read(), columns)

    jobs.publish(close, tmp_path)
    assert read_values("publication_log", "store decision blocking") == [
        ("lima", "blocked", ["files_readable"]),
        ("norte", "published", []),
        ("sur", "blocked", ["ventas_incomplete"]),
    ]
    assert read_values("published_metrics", "store") == ["norte"]
    assert read_values("published_totals", "site") == []
    jobs.publish(close, tmp_path, strict=False)
    jobs.publish(close, tmp_path)
    assert read_values("published_metrics", "store") == ["lima", "norte", "sur"]
    assert read_values("published_totals", "site contribution") == [
        ("mx", 440),
        ("pe", 285.39),
    ]


def test_records_can_be_queried_in_sql(spark, tables, tmp_path, capsys):
    assert run("records", tables, tmp_path) == cli.SUCCESS
    assert (
        run("sql", tmp_path, "SELECT currency, sum(total) FROM sales GROUP BY currency")
        == cli.SUCCESS
    )
    stdout = capsys.readouterr().out
    assert "396.00" in stdout and "365.39" in stdout


def test_validate_fails_and_reports_unknown_export_name(tables, tmp_path, capsys):
    assert run("validate", tables, tmp_path, "--file", "absent.xlsx") == cli.FAILURE
    assert "absent.xlsx" in capsys.readouterr().err
