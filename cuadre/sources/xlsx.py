"""Extract cell values from .xlsx files. Only decoding runs in Python; Spark handles header detection and casting.

The unit of work is one file, which the format limits to about a million rows per sheet.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "modified_at": pa.timestamp("us"),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "row_seq": pa.int64(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "error": pa.string(),
    }
)
_BATCH_CELLS = 100_000
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode workbooks into one row per non-empty sheet row.

    ``cells`` has the text of columns A, B and so on, with null for empty cells, and ``numeric`` flags
    the cells stored as numbers. ``row_no`` is the position on the sheet and ``row_seq`` counts only
    non-empty rows. An empty or unreadable file produces a single row with a null ``sheet`` and an ``error``.

    Decoding is all-or-nothing per file, since a partial workbook would look like a complete export. Each file is parsed
    once and streamed into a staging table; if it fails partway, its error row is used to filter out its earlier rows.
    """
    files = workbooks.select("source_file", "modified_at", "file_bytes")
    rows = materialize(
        files.mapInArrow(
            _decode_batches, from_arrow_schema(_ROW_SCHEMA, prefer_timestamp_ntz=True)
        )
    )
    error_rows = rows.where("sheet IS NULL")
    partial_files = error_rows.where("row_seq > 0").select("source_file")
    if partial_files.isEmpty():
        return rows
    return join_null_safe(
        rows.where("sheet IS NOT NULL"),
        materialize(partial_files),
        ["source_file"],
        "left_anti",
    ).union(error_rows)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, modified_at, content in zip(*batch.columns):
            yield from _decode_file(
                (path.as_py(), modified_at.as_py()), content.as_py()
            )


def _decode_file(
    file_metadata: tuple, content: bytes | None
) -> Iterator[pa.RecordBatch]:
    """Stream a file's rows in batches. On failure, end with an error row whose ``row_seq`` counts the rows emitted."""
    emitted_count, error_message = 0, None
    try:
        for batch in _iter_row_batches(file_metadata, content):
            emitted_count += len(batch)
            yield batch
    except _CORRUPT_FILE_ERRORS as exc:
        error_message = f"Not a readable .xlsx file: {exc}"
    if error_message or not emitted_count:
        yield _to_arrow(
            [
                (
                    *file_metadata,
                    None,
                    None,
                    emitted_count,
                    None,
                    None,
                    error_message or "The workbook has no cell with a value.",
                )
            ]
        )


def _iter_row_batches(
    file_metadata: tuple, content: bytes | None
) -> Iterator[pa.RecordBatch]:
    """Yield row batches sized by cell count, including empty cells, so very wide rows cannot inflate a batch."""
    rows, cell_count = [], 0
    with ZipFile(io.BytesIO(content)) as archive:
        shared_strings = _shared_strings(archive)
        for sheet, part in _iter_sheet_parts(archive):
            for row_seq, (row_no, cells, numeric) in enumerate(
                _iter_non_empty_rows(archive, part, shared_strings), 1
            ):
                rows.append(
                    (*file_metadata, sheet, row_no, row_seq, cells, numeric, None)
                )
                cell_count += len(cells)
                if cell_count >= _BATCH_CELLS:
                    yield _to_arrow(rows)
                    rows, cell_count = [], 0
    if rows:
        yield _to_arrow(rows)


def _to_arrow(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_ROW_SCHEMA)


def _iter_sheet_parts(archive: ZipFile) -> Iterator[tuple[str, str]]:
    """Yield each sheet's name and the path of its XML part in the archive."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield attributes["name"], posixpath.normpath(
            posixpath.join("/xl", targets[attributes["id"]])
        ).lstrip("/")


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _shared_strings(archive: ZipFile) -> list[str]:
    part = "xl/sharedStrings.xml"
    return (
        [_extract_rich_text(item) for item in _iter_elements(archive, part, "si")]
        if part in archive.namelist()
        else []
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    elements = (
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else (child,))
    )
    return _unescape(
        "".join(
            element.text or "" for element in elements if element.tag.endswith("}t")
        )
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _iter_non_empty_rows(
    archive: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, tuple, tuple]]:
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"row number {row_no} is out of range")
        values, col_no = {}, 0
        for cell in row:
            col_no = (
                _parse_column_number(cell.get("r"))
                if "r" in cell.attrib
                else col_no + 1
            )
            if text := _read_cell_text(cell, shared_strings):
                values[col_no] = (text, cell.get("t", "n") == "n")
        if values:
            cells, numeric = zip(
                *(
                    values.get(column, (None, False))
                    for column in range(1, max(values) + 1)
                )
            )
            yield row_no, cells, numeric


def _parse_column_number(address: str) -> int:
    match = _CELL_ADDRESS.fullmatch(address)
    if not match:
        raise ValueError(f"{address!r} is no cell address")
    col_no = 0
    for letter in match[1]:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no


def _read_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_rich_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)]
                if cell.get("t") == "s"
                else _unescape(child.text)
            )
    return None
