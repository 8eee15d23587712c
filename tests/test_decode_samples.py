"""Compare the decoding queries with a plain Python reference implementation on the sample downloads."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal, InvalidOperation

import pytest

from cuadre.queries import ingestion
from cuadre.sources.tables import ParquetTables
from cuadre.sources.xlsx import decode_workbooks
from tests.support import read_rows
from tests.test_workbooks import slugify

PAYMENT_TABS = {
    "Pagos y notas de crédito": "summary",
    "Detalle de Pagos del mes": "detail",
}
MAIN_TABS = {
    "sales": ["Ventas MX", "Ventas CL", "Ventas PE"],
    "payments": ["Pagos y notas de crédito"],
    "inspections": ["Triages"],
    **dict.fromkeys(("invoice", "credit_note"), ["REPORT"]),
    **dict.fromkeys(("storage", "stock"), ["Resumen"]),
}
CENT = Decimal("0.01")


def plain_number(cell):
    if isinstance(cell, str):
        return (
            Decimal(cell)
            if re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", cell)
            else None
        )
    return cell


def loose_number(cell):
    try:
        return Decimal(re.sub("[^0-9.-]", "", cell)) if isinstance(cell, str) else cell
    except InvalidOperation:
        return None


def parse_cell(column, cell):
    if cell is None or column in ("amount", "payment_no", "credit_note_no"):
        number = plain_number(cell)
        return number and number.quantize(CENT)
    if column not in ("paid_on", "charged_on"):
        return cell if isinstance(cell, str) else f"{cell.normalize():f}"
    try:
        return (
            date.fromisoformat(cell.strip())
            if isinstance(cell, str)
            else date(1899, 12, 30) + timedelta(int(cell))
        )
    except ValueError:
        return None


def read_records_below_header(grid, column_map, required_columns, grouped=False):
    """Return the rows below the header as dicts keyed by column name, or None if there is no header.

    The header is the first of the top 20 rows that maps to all the required columns.
    """
    for header_row_no in range(1, 21):
        names, group_prefix = [], ""
        for col_idx, cell in enumerate(grid.get(header_row_no, ())):
            group_cells = (
                grid.get(header_row_no - 1, ())[col_idx : col_idx + 1]
                if grouped
                else ()
            )
            group_prefix = (
                f"{slugify(str(group_cells[0]))}__"
                if any(group_cells)
                else group_prefix
            )
            names.append(column_map.get(group_prefix + slugify(str(cell))))
        if required_columns <= set(names):
            rows = (
                row + [None] * len(names)
                for row_no, row in sorted(grid.items())
                if row_no > header_row_no
            )
            return [
                {name: row[names.index(name)] for name in names if name} for row in rows
            ]
    return None


def read_cash(content):
    try:
        header, *lines = csv.reader(
            io.StringIO(content.decode("utf-8-sig")), delimiter=";"
        )
    except ValueError:
        return "unreadable", []
    if "SOURCE_ID" not in header:
        return "no_header", []
    signs = {"REAL_AMOUNT": 1, "NET_CREDIT_AMOUNT": 1, "NET_DEBIT_AMOUNT": -1}
    rows = (dict(zip(header, line)) for line in lines if line)
    return None, [
        sum(
            sign * (parse_cell("amount", row.get(name)) or 0)
            for name, sign in signs.items()
        )
        for row in rows
    ]


def read_tab(report, grid, column_map):
    """Return the amount for each row of a worksheet, or None if it has no header."""
    if report == "stock":
        for header_row_no, row in sorted(grid.items()):
            if "código ml" in (
                labels := [str(cell).split("\n")[0].strip().lower() for cell in row]
            ):
                idx = labels.index("código ml")
                return [
                    0
                    for row_no, cells in grid.items()
                    if row_no > header_row_no and any(cells[idx : idx + 1])
                ]
        return None
    required_columns = {
        "sales": {"order_id", "sold_at"},
        "inspections": {"order_id"},
    }.get(report, {"amount"})
    records = read_records_below_header(
        grid, column_map, required_columns, grouped=report == "sales"
    )
    parse_number = (
        plain_number if report in ("payments", "warehouse_fees") else loose_number
    )
    return records and [
        parse_number(record.get("total", record.get("amount"))) for record in records
    ]


def read_workbook(report, tabs, column_map):
    names = [name for name in MAIN_TABS.get(report, tabs) if name in tabs]
    if not names:
        return "no_sheet" if tabs else "unreadable", []
    if report == "storage":
        detail = tabs.get("Detalle", {})
        day_cols = [
            i
            for i, cell in enumerate(detail.get(5, ()))
            if re.fullmatch(r"\d\d/\d\d/\d{4}", str(cell))
        ]
        costs = (
            plain_number(row[i])
            for row_no, row in detail.items()
            if row_no > 5
            for i in day_cols
            if i < len(row)
        )
        return (
            (None, [cost for cost in costs if cost is not None])
            if 5 in tabs["Resumen"]
            else ("no_header", [])
        )
    tab_amounts = [
        amounts
        for name in names
        if (amounts := read_tab(report, tabs[name], column_map)) is not None
    ]
    if tab_amounts and report == "payments":
        tab_amounts.append(
            read_tab(report, tabs.get("Detalle de Pagos del mes", {}), column_map) or []
        )
    return None if tab_amounts else "no_header", [
        amount for amounts in tab_amounts for amount in amounts
    ]


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.1"


@pytest.fixture(scope="module")
def downloads(spark, folder):
    """Return each export's path, report type, bytes, cells by tab and row, and header-to-column mapping."""
    tables = ParquetTables(spark, folder)
    tabs = defaultdict(dict)
    column_maps = defaultdict(dict)
    workbooks = (
        tables["workbooks"]
        .union(tables["download_files"])
        .filter("source_file ILIKE '%.xlsx'")
    )
    for row in (
        decode_workbooks(workbooks).filter("sheet IS NOT NULL").toArrow().to_pylist()
    ):
        cells = [
            Decimal(cell) if is_number else cell
            for cell, is_number in zip(row["cells"], row["numeric"])
        ]
        tabs[row["source_file"]].setdefault(row["sheet"], {})[row["row_no"]] = cells
    for row in read_rows(folder, "export_headers"):
        column_maps[row["report"]][row["header"]] = row["column_name"]
    markers = tables.glossary.terms("file")
    exports = []
    for file in read_rows(folder, "workbooks") + read_rows(folder, "download_files"):
        path = file["source_file"]
        name = path.rpartition("/")[2].lower()
        marker = max(
            (marker for marker in markers if marker in name), key=len, default=None
        )
        if (
            marker
            and re.fullmatch(r"(?!~\$).*\.(xlsx?|csv)", name)
            and not re.search("/(data|tests)/", path)
        ):
            exports.append(
                (
                    path,
                    markers[marker],
                    file["file_bytes"],
                    tabs[path],
                    column_maps[markers[marker]],
                )
            )
    return exports


def test_decode_status_and_control_totals_match_reference(spark, folder, downloads):
    expected = {}
    for path, report, content, tabs, column_map in downloads:
        if report in ingestion.DECODED_REPORTS:
            is_cash = report in ("settlement", "release")
            failure, amounts = (
                read_cash(content)
                if is_cash
                else read_workbook(report, tabs, column_map)
            )
            expected[path] = (
                report,
                failure,
                len(amounts),
                sum(Decimal(a or 0).quantize(CENT) for a in amounts),
            )
    assert {
        row.source_file: row[3:7]
        for row in ingestion.decode_downloads(spark, folder).collect()
    } == expected


def test_side_report_rows_match_reference(spark, folder, downloads):
    expected = {}
    for path, report, _, tabs, column_map in downloads:
        all_tabs = dict(zip(tabs, tabs))
        sheets = {
            "payments": PAYMENT_TABS,
            "inspections": {"Triages": "Triages"},
            "warehouse_fees": all_tabs,
        }
        if report in sheets and read_workbook(report, tabs, column_map)[0] is None:
            for tab, sheet in sheets[report].items():
                required_column = "order_id" if report == "inspections" else "amount"
                for index, record in enumerate(
                    read_records_below_header(
                        tabs.get(tab, {}), column_map, {required_column}
                    )
                    or (),
                    1,
                ):
                    cells = {
                        column: parse_cell(column, cell)
                        for column, cell in record.items()
                    }
                    expected[path, sheet, index] = {
                        column: cell
                        for column, cell in cells.items()
                        if cell is not None
                    }
    rows = ingestion.side_report_rows(spark, folder).collect()
    assert {
        row[:3]: {k: v for k, v in list(row.asDict().items())[6:] if v is not None}
        for row in rows
    } == expected
