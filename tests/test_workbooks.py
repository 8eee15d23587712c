"""Test workbook decoding: exact round trips, layout drift, invalid files and parity with a pure-Python reference."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest
from cuadre.plans.workbooks import Exports, Sheets
from cuadre.queries import ingestion, month_end, records
from cuadre.sources import sheets, workbooks, xlsx
from tests.spreadsheets import (
    RichTextCell,
    NumericCell,
    make_bill_workbook,
    make_sales_workbook,
    make_workbook,
)
from tests.support import (
    COMMISSION,
    GLOSSARY,
    GLOSSARY_ROWS,
    HEADER_ROWS,
    make_df,
    values,
    write_rows,
)

SALE = [
    NumericCell("2.000017697366516E15"),
    "3 de agosto de 2026 09:24 hs.",
    "Entregado",
    1,
    NumericCell("1E3"),
]
CHARGE = [7, datetime(2026, 8, 3, 9, 25), COMMISSION, "Si", 15.5]


def files(spark, contents: dict[str, bytes]):
    rows = (
        {"source_file": path, "modified_at": datetime(2026, 9, 1), "file_bytes": b}
        for path, b in contents.items()
    )
    return make_df(spark, "workbooks", rows)


def test_round_trip_preserves_cells(spark):
    rng = Random(2)
    choices = [
        None,
        None,
        " ",
        "a & <b>",
        "línea\nnueva ☀",
        "x" * 5000,
        NumericCell("1.10"),
        NumericCell("-2.5E-3"),
    ]
    grids = {
        name: [rng.choices(choices, k=rng.randrange(40)) for _ in range(30)]
        for name in ("Uno", "D&s")
    }
    expected = [
        (path, name, row_no, col_no, str(cell), isinstance(cell, NumericCell))
        for path in ("inline.XLSX", "shared.xlsx")
        for name, grid in sorted(grids.items())
        for row_no, row in enumerate(grid, 1)
        for col_no, cell in enumerate(row, 1)
        if cell is not None
    ]
    valid_workbook = make_workbook(grids)
    contents = {
        "inline.XLSX": make_workbook(grids, inline=True),
        "shared.xlsx": valid_workbook,
    }
    # Synthetic invalid files: truncated, empty, a lock file and a legacy format.
    contents |= {
        "cut.xlsx": valid_workbook[:-40],
        "empty.xlsx": b"",
        "~$lock.xlsx": valid_workbook,
        "old.xls": valid_workbook,
    }
    cells_df = sheets.explode_cells(Sheets(files(spark, contents)).rows)
    assert (
        values(cells_df, "source_file sheet row_no col_no cell_text is_number")
        == expected
    )


def test_rich_text_runs_are_concatenated_and_escapes_decoded(spark):
    rich_text = RichTextCell(
        "<r><rPr><b/></rPr><t>Ven</t></r><r><t>tas_x000D_</t></r><rPh><t>hint</t></rPh>"
    )
    rows_df = Sheets(
        files(
            spark,
            {
                "a.xlsx": make_workbook(
                    {"S": [[rich_text, "_x005F_x0041_", "_xD83D__xDE00_"]]}
                )
            },
        )
    ).rows
    assert values(rows_df, "cells") == [["Ventas\r", "_x0041_", "😀"]]


def test_multi_batch_workbook_is_decoded_atomically(spark, monkeypatch):
    monkeypatch.setattr("cuadre.sources.xlsx._BATCH_CELLS", 2)
    rows = [[number] for number in range(100)]
    # The second workbook deliberately has malformed XML in its last row.
    contents = {
        "whole.xlsx": make_workbook({"A": rows}),
        "cut.xlsx": make_workbook({"A": [*rows, [RichTextCell("<t>")]]}, inline=True),
    }
    row_counts_df = (
        Sheets(files(spark, contents)).rows.groupBy("source_file", "sheet").count()
    )
    assert values(row_counts_df, "source_file sheet count") == [
        ("cut.xlsx", None, 1),
        ("whole.xlsx", "A", 100),
    ]


def test_workbook_is_parsed_once_and_streamed(monkeypatch):
    opened_archives = []
    original_shared_strings = xlsx._shared_strings
    monkeypatch.setattr(
        xlsx,
        "_shared_strings",
        lambda archive: opened_archives.append(archive)
        or original_shared_strings(archive),
    )
    monkeypatch.setattr(xlsx, "_BATCH_CELLS", 2)
    batches = xlsx._decode_file(
        ("a.xlsx", None), make_workbook({"A": [[number] for number in range(1000)]})
    )
    assert len(next(batches)) == 2 and opened_archives[0].fp is not None
    assert sum(map(len, batches)) == 998 and len(opened_archives) == 1


def test_banners_do_not_affect_parsed_rows(spark):
    contents = {
        f"s/r/Ventas_MX_{n}.xlsx": make_sales_workbook(
            [SALE, [], SALE], notices=["Aviso"] * n
        )
        for n in range(3)
    }
    exports = Exports(files(spark, contents), GLOSSARY)
    expected = [
        (row_index, "2000017697366516", "1000", None)
        for _ in contents
        for row_index in (1, 2)
    ]
    assert (
        values(
            exports.order_rows,
            "row_index order_id revenue refund",
            "source_file row_index",
        )
        == expected
    )
    assert values(exports.headers, "header_row") == [6, 7, 8]


def test_detects_headers_notices_and_field_names_in_irregular_sheets(spark, tmp_path):
    grids = {
        "REPORT": [
            ["El detalle PODRIA tener cambios hasta el cierre"],
            [" DÉTALLE ", "Valor  del cargo"],
            ["x"],
        ],
        "Ventas MX": [
            ["No pudimos mostrar algunos datos"],
            *[[]] * 3,
            ["G", None, " "],
            ["a", "a", "a"],
            [1, 2, 3, 4],
        ],
        "Densa": [[1, 2], [1, 2, 3], [4, 5, 6]],
        "Rala": [[1, 2], *[[]] * 19, [1, 2, 3]],
    }
    workbook_row = {"source_file": "a.xlsx", "file_bytes": make_workbook(grids)}
    write_rows(tmp_path / "workbooks.parquet", "workbooks", [workbook_row])
    assert values(
        ingestion.header_rows(spark, tmp_path), "sheet header_row method header_cells"
    ) == [
        ("Densa", 2, "densest", 3),
        ("REPORT", 2, "anchor", 2),
        ("Rala", None, "none", 0),
        ("Ventas MX", 6, "default", 3),
    ]
    flagged_df = ingestion.export_notices(spark, tmp_path).filter(
        "incomplete OR still_open"
    )
    assert values(flagged_df, "sheet incomplete still_open") == [
        ("REPORT", False, True),
        ("Ventas MX", True, False),
    ]
    fields_df = ingestion.sheet_records(spark, tmp_path).filter("sheet = 'Ventas MX'")
    assert values(fields_df, "field", "col_no") == ["g__a", "g__a_1", "a", "unnamed"]


def test_outcome_is_nothing_when_all_files_fail(spark, tmp_path):
    paths = (
        "Ventas_MX.xlsx",
        "s/r/~$Ventas_MX.xlsx",
        "s/data/Ventas_MX.xlsx",
        "s/r/foto.png",
    )
    write_rows(
        tmp_path / "workbooks.parquet",
        "workbooks",
        ({"source_file": path, "file_bytes": b""} for path in paths),
    )
    write_rows(tmp_path / "glossary.parquet", "glossary", GLOSSARY_ROWS)
    file_status_df = ingestion.ingest_quarantine(spark, tmp_path)
    assert values(file_status_df, "store failure row_count is_current outcome") == [
        (None, "unreadable", 0, False, "nothing")
    ]


def test_close_from_workbooks_reports_run_with_unreadable_sales(spark, tmp_path):
    bill = make_bill_workbook([[*CHARGE, "2000017697366516", None, CHARGE[1]]])
    contents = {
        "s/20260902/Ventas_MX.xlsx": make_sales_workbook([SALE]),
        "s/20260909/Ventas_MX.xlsx": b"made-up bytes",
    }
    contents |= {
        f"s/{run_id}/factura_Ago2026.xlsx": bill for run_id in ("20260902", "20260909")
    }
    contents["s/20260902/nota_Ago2026.xlsx"] = b""
    rows = (
        {"source_file": path, "file_bytes": content}
        for path, content in contents.items()
    )
    write_rows(tmp_path / "workbooks.parquet", "workbooks", rows)
    write_rows(tmp_path / "glossary.parquet", "glossary", GLOSSARY_ROWS)
    write_rows(tmp_path / "export_headers.parquet", "export_headers", HEADER_ROWS)
    close_df = month_end.close_from_workbooks(spark, tmp_path)
    assert values(close_df, "period run_id orders commission contribution") == [
        ("2026-08", "20260902", 1, 15.5, 984.5)
    ]
    failed_paths = ["s/20260902/nota_Ago2026.xlsx", "s/20260909/Ventas_MX.xlsx"]
    assert values(close_df, "failed_files lost_run failed_paths") == [
        (2, "20260909", failed_paths)
    ]


def test_stock_columns_are_resolved_by_name_and_group(spark):
    grid = [
        ["Actualizado el 5 de octubre"],
        ["SKU", "Código ML\n¿Qué es?", "Acciones", None, "En camino", "En bodega"],
        [
            None,
            None,
            "Pendientes de ingreso",
            "Otra",
            "Pendientes de ingreso",
            "Estado",
        ],
        [None, None, None, None, None, " APTAS PARA VENDER "],
        [" A ", " L1 ", 99, 1, 4, NumericCell("6.0")],
        ["B", "L2", 99, 1, "muchas", 2.5],
        ["Suma", None, 198],
    ]
    rows_df = Sheets(
        files(spark, {"s/r/stock_general_full.xlsx": make_workbook({"Resumen": grid})})
    ).rows
    listings_df = workbooks.normalize_stock_listings(
        workbooks.stock_rows(rows_df, GLOSSARY)
    )
    assert values(
        listings_df, "row_no listing_code sku in_transit total_units updated_text"
    ) == [
        (5, "L1", "A", 4, 10, grid[0][0]),
        (6, "L2", "B", 0, 0, grid[0][0]),
    ]


def slugify(text: str) -> str:
    normalized = (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower()
    )
    return "_".join(re.findall("[a-z0-9]+", normalized))


def read_sheet(
    sheet_name: str, grid: dict[int, dict[int, dict]]
) -> list[list[tuple[str, dict]]]:
    """Parse a sheet row by row, returning each record as a list of (field name, cell) pairs."""
    slugs = {
        row_no: {n: slugify(cell["cell_text"]) for n, cell in row.items()}
        for row_no, row in sorted(grid.items())
    }
    header_candidates = [row_no for row_no in slugs if row_no <= 20]
    layout = sheets.HEADER_LAYOUTS.get(sheet_name)
    if layout:
        header_row = next(
            (
                n
                for n in header_candidates
                if set(layout.anchors) <= set(slugs[n].values())
            ),
            layout.default_row,
        )
    else:
        header_row = max(
            (n for n in header_candidates if len(grid[n]) >= 3),
            key=lambda n: len(grid[n]),
            default=max(grid),
        )
    fields, field_counts, group = {}, Counter(), ""
    for column in sorted({column for row in grid.values() for column in row}):
        if layout and layout.grouped:
            group = slugs.get(header_row - 1, {}).get(column, group)
        field = (f"{group}__" if group else "") + slugs.get(header_row, {}).get(
            column, ""
        ) or "unnamed"
        fields[column] = (
            f"{field}_{field_counts[field]}" if field_counts[field] else field
        )
        field_counts[field] += 1
    return [
        [(fields[n], cell) for n, cell in grid[row_no].items()]
        for row_no in slugs
        if row_no > header_row
    ]


@pytest.fixture(scope="module")
def sample_records(
    spark, samples
) -> dict[tuple[str, str], list[list[tuple[str, dict]]]]:
    grids = defaultdict(lambda: defaultdict(dict))
    for cell in (
        ingestion.workbook_cells(spark, samples / "sf0.01").toArrow().to_pylist()
    ):
        grids[cell["source_file"], cell["sheet"]][cell["row_no"]][cell["col_no"]] = cell
    return {key: read_sheet(key[1], grid) for key, grid in grids.items()}


def test_sheet_records_match_python_reference(spark, samples, sample_records):
    expected = sorted(
        (*sheet_key, row_index, cell["col_no"], field, cell["cell_text"])
        for sheet_key, rows in sample_records.items()
        for row_index, row in enumerate(rows, 1)
        for field, cell in row
    )
    assert (
        sorted(map(tuple, ingestion.sheet_records(spark, samples / "sf0.01").collect()))
        == expected
    )
