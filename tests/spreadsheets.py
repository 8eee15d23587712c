"""Helpers for building small .xlsx files."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

SALES_HEADER = (
    *(
        "# de venta",
        "Fecha de venta",
        "Estado",
        "Unidades",
        "Ingresos ({0})",
        "Cargos ({0})",
    ),
    *(
        "Ingresos por envío ({0})",
        "Costos de envío ({0})",
        "Descuentos",
        "Total ({0})",
        "SKU",
    ),
)
BILL_HEADER = (
    *(
        "Número del cargo",
        "Fecha del cargo",
        "Detalle",
        "Descontado",
        "Valor del cargo",
    ),
    *("Número de venta", "Pago", "Fecha de venta", "Cargo que bonifica"),
)


class NumericCell(str):
    """A numeric cell that is stored exactly as written."""


class RichTextCell(str):
    """Raw XML content of a text cell, used for rich text runs."""


def _cell_address(row_no: int, column_no: int) -> str:
    letters = ""
    while column_no:
        column_no, letter_index = divmod(column_no - 1, 26)
        letters = chr(ord("A") + letter_index) + letters
    return f"{letters}{row_no}"


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build a workbook from rows of cell values: strings, numbers, datetimes, or None for an empty cell."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)).total_seconds() / 86400
        if isinstance(value, NumericCell | int | float):
            return f'<c r="{address}"><v>{value}</v></c>'
        if value is None:
            return f'<c r="{address}"/>'
        text_xml = (
            value
            if isinstance(value, RichTextCell)
            else f'<t xml:space="preserve">{escape(value)}</t>'
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, cells: Sequence) -> str:
        return f'<row r="{row_no}">{"".join(render_cell(_cell_address(row_no, n), v) for n, v in enumerate(cells, 1))}</row>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = ""
    with ZipFile(buffer, "w") as archive:
        for sheet_id, (name, rows) in enumerate(sheets.items(), 1):
            sheet_data = f"<sheetData>{''.join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))}</sheetData>"
            archive.writestr(
                f"xl/worksheets/s{sheet_id}.xml",
                f'<worksheet xmlns="{_MAIN_NS}">{sheet_data}</worksheet>',
            )
            sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="link{sheet_id}"/>'
            rels_xml += f'<Relationship Id="link{sheet_id}" Target="worksheets/s{sheet_id}.xml"/>'
        workbook_xml = f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>',
            )
    return buffer.getvalue()


def make_sales_workbook(
    rows: Sequence[Sequence],
    site: str = "MX",
    currency: str = "MXN",
    notices: Sequence = (),
) -> bytes:
    """Build a sales export whose rows follow :data:`SALES_HEADER`. Each notice shifts the header down one row."""
    title_rows = [*([notice] for notice in notices), ["Tus ventas"], [], [], []]
    group_header = ["Ventas", *[None] * (len(SALES_HEADER) - 2), "Publicaciones"]
    return make_workbook(
        {
            f"Ventas {site}": [
                *title_rows,
                group_header,
                [name.format(currency) for name in SALES_HEADER],
                *rows,
            ]
        }
    )


def make_bill_workbook(rows: Sequence[Sequence]) -> bytes:
    """Build an invoice or credit note whose rows follow :data:`BILL_HEADER`."""
    return make_workbook(
        {"REPORT": [["Detalle de cargos"], *[[]] * 6, BILL_HEADER, *rows]}
    )
