"""Convert sheet grids to records. Layouts are detected because banners shift headers and columns vary by account."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cuadre.functions.numbers import normalize_number
from cuadre.functions.sql import (
    array,
    exprs,
    case_when,
    is_in,
    literal,
    lookup,
    aliased_columns,
    only,
    named_struct,
)
from cuadre.functions.text import slugify
from cuadre.operators.skew import join_null_safe

SHEET_KEY = ("source_file", "sheet")

# Number of top rows searched for a header, and the minimum non-empty cells for a row to be inferred as one.
HEADER_SEARCH_ROWS = 20
MIN_HEADER_CELLS = 3

# A row's cells with numeric values normalized to plain decimal notation.
PLAIN_CELLS_EXPR = f"zip_with(cells, numeric, (cell, is_number) -> IF(is_number, {normalize_number('cell')}, cell))"


@dataclass(frozen=True)
class HeaderLayout:
    """Header detection rules for one sheet type."""

    # Slugs the header row must contain, and the fallback row number when no row matches.
    anchors: tuple[str, ...]
    default_row: int | None
    # Whether the row above the header contains group labels, which are forward-filled across columns.
    grouped: bool = False
    # Whether the anchors are alternative names for the same header, so matching any one is enough.
    alternatives: bool = False

    def fits(self, slugs_expr: str) -> str:
        """Return a SQL predicate that checks whether a row's slugs match the header anchors."""
        anchors_expr = f"CAST({array(map(literal, self.anchors))} AS ARRAY<STRING>)"
        match_count_expr = f"size(array_intersect({anchors_expr}, {slugs_expr}))"
        return f"{match_count_expr} >= {1 if self.alternatives else max(len(self.anchors), 1)}"


SALES_SHEET, BILL_SHEET = "Ventas MX", "REPORT"
HEADER_LAYOUTS = {
    SALES_SHEET: HeaderLayout(
        ("de_venta", "fecha_de_venta"), default_row=6, grouped=True
    ),
    BILL_SHEET: HeaderLayout(("detalle", "valor_del_cargo"), default_row=8),
}


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell, keeping the source row's other columns."""
    return (
        rows.selectExpr("*", "posexplode(cells) AS (offset, cell_text)")
        .filter("cell_text IS NOT NULL")
        .withColumns(exprs(col_no="offset + 1", is_number="numeric[offset]"))
        .drop("offset", "cells", "numeric")
    )


def detect_header_rows(
    rows: DataFrame,
    layouts: Mapping[str, HeaderLayout] = HEADER_LAYOUTS,
    kind: str = "sheet",
) -> DataFrame:
    """Detect each sheet's header row by its anchors if its ``kind`` has a layout, otherwise as the densest top row.

    The result has the row number, the detection ``method``, the raw header (``titles``), its slugs (``names``),
    the group label slugs (``labels``), the text above it, and the count of non-empty rows up to and including it.
    """
    slugs_expr = f"transform(cells, cell -> {slugify('cell')})"
    anchor_cases = {
        f"kind = {literal(name)} AND {layout.fits('slugs')}": True
        for name, layout in layouts.items()
    }
    in_search_range = f"row_no <= {HEADER_SEARCH_ROWS}"
    header_candidates = (
        rows.filter("sheet IS NOT NULL")
        .withColumns(
            exprs(
                slugs=only(slugs_expr, in_search_range),
                filled=only("size(array_compact(cells))", in_search_range),
            )
        )
        .withColumns(exprs(kind=kind))
        .groupBy(*SHEET_KEY, "kind")
        .agg(
            *aliased_columns(
                anchored=f"min({only('row_no', case_when(anchor_cases, False))})",
                densest=f"min_by(row_no, {only('struct(-filled, row_no)', f'filled >= {MIN_HEADER_CELLS}')})",
                top=f"sort_array(collect_list({only('struct(row_no, filled, slugs, cells)', in_search_range)}))",
                filled_rows="count(*)",
            )
        )
    )

    def get_top_row(row_no: str) -> str:
        return f"get(filter(top, seen -> seen.row_no = {row_no}), 0)"

    method_cases = {
        "anchored IS NOT NULL": "anchor",
        "usual IS NOT NULL": "default",
        "densest IS NOT NULL": "densest",
    }
    default_row_expr = lookup(
        "kind",
        {
            name: layout.default_row
            for name, layout in layouts.items()
            if layout.default_row
        },
    )
    has_group_labels = is_in(
        "kind", (name for name, layout in layouts.items() if layout.grouped)
    )
    return (
        header_candidates.withColumns(
            exprs(
                usual=f"CAST({default_row_expr} AS INT)",
                header_row="coalesce(anchored, usual, densest)",
            )
        )
        .withColumns(
            exprs(
                method=case_when(method_cases, "none"),
                header_cells=f"CAST(coalesce({get_top_row('header_row')}.filled, 0) AS BIGINT)",
                titles=f"{get_top_row('header_row')}.cells",
                names=f"{get_top_row('header_row')}.slugs",
                labels=only(f"{get_top_row('header_row - 1')}.slugs", has_group_labels),
                head_text="array_join(flatten(filter(top, seen -> seen.row_no < header_row).cells), '\\n')",
                head_rows="size(filter(top, seen -> seen.row_no <= header_row))",
            )
        )
        .drop("kind", "anchored", "usual", "densest", "top")
    )


def derive_field_names(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Name each non-empty column ``group__header``, ``header`` or ``unnamed``, suffixing duplicates with ``_1``, ``_2``.

    ``title`` is the raw header text. Each window partition covers one sheet's columns, which .xlsx limits to 16,384.
    """
    used_columns = explode_cells(rows).select(*SHEET_KEY, "col_no").distinct()
    detected_headers = headers.filter("header_row IS NOT NULL").select(
        *SHEET_KEY, "titles", "names", "labels"
    )
    label_expr = (
        "last(label, true) OVER (PARTITION BY source_file, sheet ORDER BY col_no)"
    )
    duplicate_index_expr = (
        "row_number() OVER (PARTITION BY source_file, sheet, name ORDER BY col_no) - 1"
    )
    name_expr = "CASE WHEN label <> '' THEN concat(label, '__', header) WHEN header <> '' THEN header ELSE 'unnamed' END"
    return (
        used_columns.join(detected_headers, list(SHEET_KEY))
        .select(
            *SHEET_KEY,
            "col_no",
            *aliased_columns(
                **{
                    part: f"get({part}s, col_no - 1)"
                    for part in ("title", "name", "label")
                }
            ),
        )
        .withColumns(exprs(header="coalesce(name, '')", label=label_expr))
        .withColumns(exprs(name=name_expr))
        .withColumns(exprs(repeats=duplicate_index_expr))
        .select(
            *SHEET_KEY,
            "col_no",
            "title",
            *aliased_columns(field="IF(repeats = 0, name, concat(name, '_', repeats))"),
        )
    )


def get_body_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the rows below each header, with a 1-based ``row_index`` that skips blank rows."""
    return (
        join_null_safe(
            rows,
            headers.select(*SHEET_KEY, "header_row", "head_rows"),
            SHEET_KEY,
            "inner",
        )
        .filter("row_no > header_row")
        .withColumns(exprs(row_index="row_seq - head_rows"))
    )


def explode_record_cells(body: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per non-null cell below a header, with its record number and field name."""
    return join_null_safe(explode_cells(body), fields, [*SHEET_KEY, "col_no"], "inner")


def select_mapped_columns(
    body: DataFrame, mapped_fields: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Project cell arrays into named string columns, using null for columns missing from the sheet.

    ``mapped_fields`` maps each sheet's ``col_no`` to a ``target`` column; if several share a target, the leftmost is used.
    Numbers are normalized to plain decimal notation, so an ID stored in scientific notation keeps all its digits.
    """
    offsets_expr = named_struct(
        **{
            name: f"min({only('col_no - 1', f'target = {literal(name)}')})"
            for name in columns
        }
    )
    sheet_offsets = mapped_fields.groupBy(*SHEET_KEY).agg(
        *aliased_columns(offsets=offsets_expr)
    )
    return (
        join_null_safe(
            body.withColumns(exprs(cells=PLAIN_CELLS_EXPR)),
            sheet_offsets,
            SHEET_KEY,
            "inner",
        )
        .withColumns(exprs(**{name: f"get(cells, offsets.{name})" for name in columns}))
        .drop("cells", "numeric", "offsets")
    )
